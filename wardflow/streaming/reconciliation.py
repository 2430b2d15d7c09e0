"""Record unmatched request and prediction log rows using a watermarked stream-stream outer join."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.errors import FinishedJobError
from wardflow.functions.clock import DAY_S, MICROS, add_seconds
from wardflow.operators.frames import broadcast_if_small, create_local_df
from wardflow.operators.reconciliation import find_gaps, find_unreconciled_ids
from wardflow.sources.storage import Location, ScratchSpace
from wardflow.streaming.feeds import read_file_stream
from wardflow.streaming.job import StreamJob
from wardflow.streaming.monitoring import MAX_LATENESS_S, STATE_SHIFT_S
from wardflow.streaming.sinks import AppendSink

# Beyond the year 9999.
_END_SENTINEL_S = 4_000_000 * DAY_S
_END_SENTINEL_SCHEMA = "is_request boolean, request_id long, pos int"
_MIN_TIMESTAMP_MICROS = -(2**62)


class LogReconciliation(StreamJob):
    """Finds the gaps defined by ``operators.reconciliation`` in a combined stream of both logs.

    Each log must arrive in ``logged_at`` order. Either may run ahead, because each has its own
    watermark and Spark uses the minimum. Rows logged more than ``lateness_s`` after their ``ts``
    are neither reported nor matched. A gap is appended once, when no match can still arrive, and
    its row is then evicted, so the state holds about a minute of both logs. After a restart, the
    watermark advances only once both logs have new rows.
    """

    emits_without_data = True

    def __init__(self, root: Location, lateness_s: int = MAX_LATENESS_S):
        super().__init__(root)
        self._lateness_s = lateness_s
        self._gaps = AppendSink(root / "gaps")
        self._end = root / "end"
        self._finished = root / "finished"
        self._input: DataFrame | None = None

    @property
    def has_run(self) -> bool:
        """Whether this instance has been started on an input stream."""
        return self._input is not None

    def require_open(self) -> None:
        if self._finished.is_file():
            raise FinishedJobError(
                f"the input of {self.root.path} was declared to have ended"
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        self.require_open()
        if not self._end.names():
            (self._end / "_watched").touch()
        self._input = stream_df
        on_time_df = _drop_late_rows(stream_df, self._lateness_s)
        sentinels_df = read_file_stream(self._end, _END_SENTINEL_SCHEMA)
        sentinels_df = sentinels_df.withColumn(
            "ts", F.timestamp_seconds(F.lit(_END_SENTINEL_S))
        )
        events_df = on_time_df.unionByName(sentinels_df, allowMissingColumns=True)
        events_df = events_df.withColumn("ts", add_seconds("ts", STATE_SHIFT_S))
        # Add one second: Spark drops rows exactly on the watermark, but they are still on time.
        join_sides = (
            events_df.filter(predicate).withWatermark(
                "ts", f"{self._lateness_s + 1} seconds"
            )
            for predicate in ("is_request", "NOT is_request")
        )
        return find_gaps(*join_sides).withColumn(
            "ts", add_seconds("ts", -STATE_SHIFT_S)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._gaps.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._gaps.read()

    def finish(self) -> DataFrame:
        """Flush pending rows from the join state by adding a far-future sentinel to each side.

        Call this after this instance has caught up with both logs.
        """
        if not self._finished.is_file():
            if self._input is None:
                raise ValueError("catch up with the logs before declaring their end")
            sentinels = [
                dict(is_request=side, request_id=0, pos=0) for side in (True, False)
            ]
            target = self._end / str(len(self._end.names()))
            target.write(
                create_local_df(
                    self.root.spark, sentinels, _END_SENTINEL_SCHEMA
                ).coalesce(1)
            )
            self.catch_up(self._input)
            self._finished.touch()
        return self.read()


class BulkReconciliation(StreamJob):
    """``LogReconciliation`` for micro-batches that span much more than a minute, as in a backfill.

    Spark's stream-stream join writes every row to state, even if its match is in the same batch.
    This job first matches calls within each micro-batch using a single aggregation. Only calls
    that are unmatched or near a batch boundary are forwarded to the join. It finds the same gaps,
    and appends each once.
    """

    def __init__(self, root: Location, lateness_s: int = MAX_LATENESS_S):
        super().__init__(root)
        self._lateness_s = lateness_s
        self._join = LogReconciliation(root / "join", lateness_s)
        self._unsettled = root / "unsettled"
        self._newest = AppendSink(root / "newest")
        self._schema: str | None = None

    def transform(self, stream_df: DataFrame) -> DataFrame:
        self._join.require_open()
        if not self._unsettled.names():
            (self._unsettled / "_watched").touch()
        self._schema = stream_df.schema.toDDL()
        return _drop_late_rows(stream_df, self._lateness_s)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._newest.last_batch() != batch_id:
            self._pass_on(batch_df, batch_id)
        self._run_join(
            int(batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )

    def read(self) -> DataFrame:
        return self._join.read()

    def finish(self) -> DataFrame:
        """Flush the join state. Call this after this instance has caught up with both logs."""
        if self._schema is not None and not self._join.has_run:
            self._run_join()
        return self._join.finish()

    def obsolete_folders(self) -> list[Location]:
        last_batch_id = self._newest.last_batch() or 0
        names = self._unsettled.names("[0-9]*")
        processed_dirs = [
            self._unsettled / name for name in names if int(name) < last_batch_id
        ]
        return [
            *super().obsolete_folders(),
            *processed_dirs,
            *self._join.obsolete_folders(),
        ]

    def _pass_on(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage rows for the join. A replay may write them twice, but duplicates count once."""
        spark = batch_df.sparkSession
        max_ts_by_side = dict(
            batch_df.groupBy("is_request").agg(F.max(F.unix_micros("ts"))).collect()
        )
        max_timestamps = [
            max_ts_by_side.get(side, _MIN_TIMESTAMP_MICROS) for side in (True, False)
        ]
        lower_bound = _MIN_TIMESTAMP_MICROS
        if batch_id > 0:
            lower_bound = self._newest.read().agg(F.max("micros")).first()[0]
        upper_bound = min(max_timestamps) - (self._lateness_s + 1) * MICROS
        with ScratchSpace(spark, "unsettled-calls") as scratch:
            ids_df = scratch.store(
                find_unreconciled_ids(batch_df, lower_bound, upper_bound).toDF(
                    "open_id"
                ),
                "ids",
            )
            join_cond = F.col("request_id").eqNullSafe(F.col("open_id"))
            pending_df = batch_df.join(
                broadcast_if_small(ids_df, ids_df.count()), join_cond, "semi"
            )
            (self._unsettled / str(batch_id) / uuid.uuid4().hex).write(pending_df)
        self._newest.write(
            create_local_df(spark, [{"micros": max(max_timestamps)}], "micros long"),
            batch_id,
        )

    def _run_join(self, state_partitions: int | None = None) -> None:
        self._join.catch_up(
            read_file_stream(self._unsettled, self._schema), state_partitions
        )


def _drop_late_rows(df: DataFrame, lateness_s: int) -> DataFrame:
    return df.filter(F.col("logged_at") <= add_seconds("ts", lateness_s))
