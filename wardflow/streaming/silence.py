"""Streaming alerts for silent instances, using per-instance last-probe state with a timeout."""

from __future__ import annotations

import time
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardflow.functions.clock import MICROS, TICK_S
from wardflow.operators.silence import TICKS_TO_FIRE, gaps_to_alerts, fired_at
from wardflow.sources.storage import Location
from wardflow.streaming.job import StreamJob
from wardflow.streaming.sinks import UpsertSink

_TICK_MICROS = TICK_S * MICROS
# Event time is encoded as one millisecond per tick from this origin, so that timestamps from any
# year stay within the range supported by watermarks and pandas.
_CLOCK_ORIGIN = 1 << 40
_PROBE_RANGE_SCHEMA = "instance_name string, tick long, first long, last long"
_GAP_SCHEMA = "instance_name string, last_seen long, back_at long"


class SilenceAlerts(StreamJob):
    """Produces one row per alert, as defined in ``operators.silence``, from probes in ``ts`` order.

    An alert is written as soon as a probe from any other instance shows that its due tick has
    passed. Its ``back_at`` is set when the silent instance is probed again. Probes from different
    instances may be out of order by up to ``grace_s``, which delays alerts by the same amount.

    With ``follow_clock``, ticks advance with processing time, so alerts fire even if the entire
    stream stops. Probes must then arrive within ``grace_s``. A false positive caused by a late
    probe is closed with ``n_silent_ticks`` set to 0. The mode must not change across restarts.
    """

    unused_columns = ("is_up", "requests_total")
    emits_without_data = True

    def __init__(self, root: Location, follow_clock: bool = False, grace_s: int = 0):
        super().__init__(root)
        self._follow_clock = follow_clock
        self._grace_s = grace_s
        closed_first = [F.desc("back_at")]
        self._pauses = UpsertSink(
            root / "alerts", ["instance_name", "last_seen"], closed_first
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        probes = stream.select("instance_name", F.unix_micros("ts").alias("ts"))
        probe_ranges = probes.mapInArrow(_aggregate_probe_ranges, _PROBE_RANGE_SCHEMA)
        if self._follow_clock:
            timeout = GroupStateTimeout.ProcessingTimeTimeout
            set_timeout = partial(_set_processing_time_timeout, self._grace_s)
        else:
            timeout, set_timeout = (
                GroupStateTimeout.EventTimeTimeout,
                _set_event_time_timeout,
            )
            timestamped = probe_ranges.withColumn(
                "clock", F.timestamp_millis(F.col("tick") + _CLOCK_ORIGIN)
            )
            probe_ranges = timestamped.withWatermark(
                "clock", f"{1 - (-self._grace_s // TICK_S)} milliseconds"
            )
        return probe_ranges.groupBy("instance_name").applyInPandasWithState(
            lambda key, pdf_iter, state: _detect_gaps(
                set_timeout, key[0], pdf_iter, state
            ),
            _GAP_SCHEMA,
            "last_seen long, has_fired boolean",
            self.output_mode,
            timeout,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        gaps = batch.groupBy("instance_name", "last_seen").agg(
            F.max("back_at").alias("back_at")
        )
        timestamp_cols = {
            name: F.timestamp_micros(name) for name in ("last_seen", "back_at")
        }
        self._pauses.write(
            gaps.withColumns(timestamp_cols).withColumn("fired_at", fired_at()),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return alerts, counting open alerts' ticks at read time to avoid a rewrite per tick."""
        gaps = self._pauses.read()
        if self._follow_clock:
            now = F.timestamp_seconds(F.lit(int(time.time()) - self._grace_s))
        else:
            now = gaps.agg(F.max("back_at")).scalar()
        return gaps_to_alerts(gaps.where("instance_name IS NOT NULL"), now)

    def catch_up(
        self, stream: DataFrame, state_partitions: int | None = None
    ) -> StreamingQuery:
        if self._follow_clock:
            raise ValueError("a job that follows the clock never catches up: use start")
        return super().catch_up(stream, state_partitions)


def _aggregate_probe_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate to the first and last probe per instance and tick to reduce shuffle size."""
    for batch in batches:
        probes = pa.table(batch).append_column(
            "tick", [batch["ts"].to_numpy() // _TICK_MICROS]
        )
        by_tick = probes.group_by(["instance_name", "tick"], use_threads=False)
        ranges = by_tick.aggregate([("ts", "min"), ("ts", "max")])
        yield from ranges.rename_columns(
            {"ts_min": "first", "ts_max": "last"}
        ).to_batches()


def _detect_gaps(
    set_timeout, instance: str, pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator:
    """Emit gaps that opened or closed. Rows with a null instance track event-time progress."""
    if state.hasTimedOut:
        last_seen, _ = state.get
        state.update((last_seen, True))
        gaps = [(instance, last_seen, None)]
    else:
        (last_seen, has_fired), gaps = state.getOption or (None, False), []
        for first, last in _sort_probe_ranges(pdf_iter).tolist():
            if last_seen is not None and last <= last_seen:
                continue
            is_overdue = (
                last_seen is not None
                and first // _TICK_MICROS >= _alert_due_tick(last_seen)
            )
            if has_fired or is_overdue:
                gaps.append((instance, last_seen, first if first > last_seen else last))
            last_seen, has_fired = last, False
        state.update((last_seen, has_fired))
        if not has_fired:
            set_timeout(state, _alert_due_tick(last_seen))
        gaps.append((None, None, last_seen))
    yield pd.DataFrame(
        gaps, columns=["instance_name", "last_seen", "back_at"], dtype=object
    )


def _sort_probe_ranges(pdf_iter: Iterator[pd.DataFrame]) -> np.ndarray:
    """Merge and sort ranges by tick, as input is unordered and a tick may span multiple tasks."""

    def merge_by_tick(ranges: pd.DataFrame) -> pd.DataFrame:
        return ranges.groupby("tick").agg({"first": "min", "last": "max"})

    return merge_by_tick(pd.concat(map(merge_by_tick, pdf_iter))).to_numpy()


def _alert_due_tick(last_seen: int) -> int:
    return last_seen // _TICK_MICROS + TICKS_TO_FIRE


def _set_event_time_timeout(state: GroupState, tick: int) -> None:
    """Set the timeout two ticks early, as the watermark lags by one and must strictly exceed it."""
    state.setTimeoutTimestamp(
        max(_CLOCK_ORIGIN + tick - 2, state.getCurrentWatermarkMs())
    )


def _set_processing_time_timeout(grace_s: int, state: GroupState, tick: int) -> None:
    due_ms = 1000 * (tick * TICK_S + grace_s)
    state.setTimeoutDuration(max(due_ms - state.getCurrentProcessingTimeMs(), 1))
