"""Streaming dashboard panels and alerts.

Spark deduplicates rows and aggregates them into 15-second slots, with watermark-bounded state.
After each micro-batch, the batch operators run over the last few minutes of slots, so streaming
results match a batch recomputation. Ticks that can no longer change are appended as final. Panels
and alert states also include the latest provisional ticks, which are overwritten until final.

A tick is finalized when event time passes it by the allowed lateness or, with
``TickJob.keep_time``, based on wall-clock time.
"""

from __future__ import annotations

import threading
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.errors import FinishedJobError
from wardflow.functions.clock import DAY_S, TICK_S, add_seconds
from wardflow.functions.histogram import DURATION_BUCKETS, HistogramBuckets
from wardflow.operators import alerts, panels, windows
from wardflow.operators.logs import LATENCY_OBJECTIVE_S
from wardflow.sources.storage import Location
from wardflow.sources.versions import VersionedOutput
from wardflow.streaming.job import StreamJob
from wardflow.streaming.sinks import TickSink, deduplicate_by_key

MAX_LATENESS_S = 30
_MIN_TICK_S = -(2**62)
# Spark's watermark starts in 1970, so event times are shifted forward 2,000 years in state.
STATE_SHIFT_S = 730_500 * DAY_S


@dataclass(frozen=True)
class BatchContext:
    """Micro-batch context: the last finalized tick (epoch seconds) and the state directories."""

    closed: int
    previous: Location | None
    folder: Location

    def is_open(self) -> Column:
        return F.unix_seconds("tick") > self.closed


class TickJob(StreamJob):
    """A job that aggregates a log, arriving in ``logged_at`` order, into per-tick results.

    Rows logged more than ``lateness_s`` after their ``ts`` are dropped. Lateness depends only on
    the row itself, so results are independent of micro-batch boundaries.
    """

    output_mode = "update"
    slot_keys: Sequence[str]

    def __init__(self, root: Location, lateness_s: int = MAX_LATENESS_S):
        super().__init__(root)
        self._lateness_s = lateness_s
        self._steps = VersionedOutput(root / "steps")
        self._ticks = TickSink(root / "ticks")
        # Versions hold no data; the version number records the last tick finalized by wall clock.
        self._clock = VersionedOutput(root / "clock")
        self._writing = threading.Lock()

    @abstractmethod
    def slots(self, log_df: DataFrame) -> DataFrame:
        """Aggregate the log by ``slot_keys`` and slot."""

    @abstractmethod
    def evaluate(self, slots_df: DataFrame, ctx: BatchContext) -> DataFrame:
        """Compute results for the open ticks. Rows returned for other ticks are ignored."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        if "logged_at" in stream_df.columns:
            stream_df = stream_df.filter(
                F.col("logged_at") <= add_seconds("ts", self._lateness_s)
            )
        shifted_df = stream_df.withColumn("ts", add_seconds("ts", STATE_SHIFT_S))
        # Add one second: Spark drops rows exactly on the watermark, but they are still on time.
        slots_df = self.slots(
            shifted_df.withWatermark("ts", f"{self._lateness_s + 1} seconds")
        )
        return slots_df.withColumn("slot_end", add_seconds("slot_end", -STATE_SHIFT_S))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_dir = self._steps.get(batch_id - 1)
        cutoff_s = (
            (previous_dir / "closed.json").read_note() if previous_dir else _MIN_TICK_S
        )
        with self._writing, self._steps.commit(batch_id) as batch_dir:
            ctx = BatchContext(cutoff_s, previous_dir, batch_dir)
            clock_cutoff_s = self._closed_by_clock()
            on_time_df = batch_df.filter(F.unix_seconds("slot_end") > clock_cutoff_s)
            slots_df = (batch_dir / "slots").write(
                self._with_recent_slots(on_time_df, ctx)
            )
            cutoff_s = max(cutoff_s, clock_cutoff_s)
            (max_end_s,) = slots_df.agg(F.max(F.unix_seconds("slot_end"))).first()
            if max_end_s is not None:
                cutoff_s = max(
                    cutoff_s, (max_end_s - TICK_S - self._lateness_s) // TICK_S * TICK_S
                )
            ticks_df = self.evaluate(slots_df, ctx).filter(ctx.is_open())
            is_final = F.unix_seconds("tick") <= cutoff_s
            self._ticks.write(ticks_df.withColumn("is_final", is_final), batch_id)
            (batch_dir / "closed.json").write_note(cutoff_s)

    def advance(self, complete_until: datetime) -> None:
        """Record that all rows logged before ``complete_until`` have been processed.

        Ticks that only those rows could affect are finalized, and stay final across restarts. They
        are already stored, so no Spark job runs. Rows that arrive for them later are dropped.
        This is a no-op while an interrupted micro-batch is awaiting replay.
        """
        tick_index = int(complete_until.timestamp() - self._lateness_s) // TICK_S
        with self._writing:
            is_committed = self._ticks.last_batch() == self._steps.last_number()
            if is_committed and tick_index > (self._clock.last_number() or 0):
                with self._clock.commit(tick_index):
                    pass

    def keep_time(self, query: StreamingQuery, grace_s: int) -> None:
        """Finalize ticks by wall-clock time, even without input, until this job's ``query`` ends.

        ``grace_s`` is the maximum ingestion delay for a logged row. All available files are
        processed before the clock advances, so a backlog after a restart is counted in full.
        """
        while query.isActive:
            complete_until = datetime.now(UTC) - timedelta(seconds=grace_s)
            query.processAllAvailable()
            if query.isActive:
                self.advance(complete_until)
        query.awaitTermination()

    def read(self, final_only: bool = False) -> DataFrame:
        is_final = F.col("is_final") | (
            F.unix_seconds("tick") <= self._closed_by_clock()
        )
        ticks_df = self._ticks.read()
        return (ticks_df.filter(is_final) if final_only else ticks_df).drop("is_final")

    def obsolete_folders(self) -> list[Location]:
        last_batch_id = self._steps.last_number() or 0
        return super().obsolete_folders() + self._steps.folders_below(last_batch_id - 1)

    def _closed_by_clock(self) -> int:
        tick_index = self._clock.last_number()
        return _MIN_TICK_S if tick_index is None else tick_index * TICK_S

    def _with_recent_slots(self, updates_df: DataFrame, ctx: BatchContext) -> DataFrame:
        """Upsert this batch's slots into the previous slots still within an open tick's window."""
        if ctx.previous is None:
            return updates_df
        recent_df = (ctx.previous / "slots").read(updates_df.schema)
        recent_df = recent_df.filter(
            F.unix_seconds("slot_end") > ctx.closed - windows.LONG_WINDOW_S
        )
        new_df = updates_df.withColumn("is_new", F.lit(True))
        union_df = new_df.unionByName(recent_df.withColumn("is_new", F.lit(False)))
        return deduplicate_by_key(
            union_df, [*self.slot_keys, "slot_end"], F.desc("is_new")
        ).drop("is_new")


class RequestPanels(TickJob):
    """Computes request rate, latency quantiles and error rate from the request log."""

    slot_keys = ("endpoint",)
    unused_columns = ("instance_name", "http_method")

    def slots(self, log_df: DataFrame) -> DataFrame:
        binned_df = log_df.withColumn(
            "duration_s", DURATION_BUCKETS.round_up("duration_s")
        )
        return windows.request_slots(binned_df, self.slot_keys)

    def evaluate(self, slots_df: DataFrame, ctx: BatchContext) -> DataFrame:
        return panels.request_series(slots_df)


class PredictionPanels(TickJob):
    """Computes inference latency and confidence metrics from the prediction log."""

    slot_keys = ("instance_name", "backend")
    unused_columns = ("endpoint", "model_version", "predicted")

    def slots(self, log_df: DataFrame) -> DataFrame:
        binned_df = log_df.withColumn(
            "inference_s", DURATION_BUCKETS.round_up("inference_s")
        )
        return windows.prediction_slots(binned_df, self.slot_keys)

    def evaluate(self, slots_df: DataFrame, ctx: BatchContext) -> DataFrame:
        return panels.prediction_series(slots_df)


class RequestAlerts(TickJob):
    """Computes latency and error alert states from the request log for each breaching tick."""

    slot_keys = ("instance_name", "endpoint")
    unused_columns = ("http_method",)

    def slots(self, log_df: DataFrame) -> DataFrame:
        # Rules only check whether a request met the latency SLO, so bin on it to shuffle less data.
        duration = HistogramBuckets((LATENCY_OBJECTIVE_S,)).round_up("duration_s")
        binned_df = log_df.withColumn("duration_s", duration)
        return windows.request_slots(binned_df, self.slot_keys).drop("latency")

    def evaluate(self, slots_df: DataFrame, ctx: BatchContext) -> DataFrame:
        # Alert states read the breaches twice, so materialize them to aggregate the windows once.
        breaches_df = (ctx.folder / "true_ticks").write(
            alerts.request_ticks(slots_df, gather=True)
        )
        return _resume_alert_states(breaches_df, ctx)


class DownNotifications(TickJob):
    """Emits instance-down alert state transitions from probes that arrive in ``ts`` order.

    Notifications are never retracted, so each appears only once its tick is final. Notifications
    for ticks that are still open are emitted once, by wall-clock finalization or by ``finish``.
    """

    slot_keys = ("instance_name",)
    unused_columns = ("requests_total",)

    def __init__(self, root: Location):
        super().__init__(root, lateness_s=0)
        self._finished = root / "finished"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        if self._finished.is_file():
            raise FinishedJobError(
                f"the input of {self.root.path} was declared to have ended"
            )
        return super().transform(stream_df)

    def finish(self) -> DataFrame:
        if not self._finished.is_file():
            self._finished.touch()
        return self.read()

    def read(self, final_only: bool = True) -> DataFrame:
        return super().read(final_only and not self._finished.is_file())

    def slots(self, log_df: DataFrame) -> DataFrame:
        return windows.probe_slots(log_df)

    def evaluate(self, slots_df: DataFrame, ctx: BatchContext) -> DataFrame:
        transitions_df = alerts.build_transitions(
            _resume_alert_states(alerts.down_ticks(slots_df), ctx)
        )
        return transitions_df.drop("rule_name", "endpoint")


def _resume_alert_states(breaches_df: DataFrame, ctx: BatchContext) -> DataFrame:
    """Compute alert states from the last finalized tick on, and store them to survive restarts."""
    open_df = breaches_df.filter(ctx.is_open())
    if ctx.previous is None:
        return (ctx.folder / "alerts").write(alerts.states(open_df))
    active_df = (
        (ctx.previous / "alerts").read().filter(F.unix_seconds("tick") == ctx.closed)
    )
    return (ctx.folder / "alerts").write(
        alerts.states(open_df, active_df).unionByName(active_df)
    )
