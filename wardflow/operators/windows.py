"""Sliding window aggregations over the logs, evaluated at every tick.

A five-minute window with a 15-second slide would duplicate each log row twenty times. To avoid
this, rows are pre-aggregated into 15-second tumbling windows (slots) per key, and the sliding
windows are computed from those. A slot is identified by ``slot_end``, the first tick whose window
includes it. The slot functions accept both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.clock import TICK_S, add_seconds
from wardflow.functions.histogram import DURATION_BUCKETS, HistogramBuckets
from wardflow.operators import logs
from wardflow.operators.frames import explode_records

# Window durations used by dashboard panels and alert rules.
SHORT_WINDOW_S = 60
LONG_WINDOW_S = 300
# With ``gather``, slots are repartitioned into spans of this many blocks. Slots in the last block
# are also replicated to the next span.
BLOCKS_PER_SPAN = 12


def request_slots(request_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _aggregate_slots(
        logs.get_completed_requests(request_log),
        keys,
        n_requests=F.count("*"),
        n_4xx=F.count_if(F.col("status_code").between(400, 499)),
        n_5xx=F.count_if(F.col("status_code").between(500, 599)),
        n_slow=F.count_if(F.col("duration_s") > logs.LATENCY_OBJECTIVE_S),
        latency=DURATION_BUCKETS.observe("duration_s"),
    )


def prediction_slots(prediction_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _aggregate_slots(
        logs.get_successful_predictions(prediction_log),
        keys,
        n_predictions=F.count("*"),
        n_rated=F.count("confidence"),
        confidence_sum=F.sum("confidence"),
        inference=DURATION_BUCKETS.observe("inference_s"),
    )


def probe_slots(heartbeats: DataFrame) -> DataFrame:
    """Return each instance's latest probe status per slot. Duplicate rows do not affect it."""
    return _aggregate_slots(
        heartbeats, ["instance_name"], is_up=F.max_by("is_up", "ts")
    )


def sum_sliding_windows(
    slots: DataFrame,
    keys: Sequence[str],
    window_s: int,
    value_cols: Sequence[str],
    buckets: HistogramBuckets | None = None,
    gather: bool = False,
) -> DataFrame:
    """Sum ``value_cols`` over the trailing ``window_s`` seconds, per ``keys`` and ``tick``.

    The columns hold numbers, or histograms if ``buckets`` is given. Windows with no value for the
    first column are dropped. The shuffle carries one row per block of ticks, with a column per
    tick, so each slot contributes to at most two rows. Histograms are wide, so their blocks are
    limited to one window.

    When a key has only a few slots per tick, partial aggregation saves little and shuffles wide,
    mostly empty rows. In that case, set ``gather`` to shuffle the narrow slots before aggregating.
    """
    if buckets is None:
        agg_func, total, block_s = (
            F.sum,
            F.col(value_cols[0]),
            max(window_s, LONG_WINDOW_S),
        )
    else:
        agg_func, total, block_s = buckets.merge, buckets.total(value_cols[0]), window_s
    lookback_s = window_s - TICK_S
    span_s = BLOCKS_PER_SPAN * block_s
    narrow_slots = slots.select(
        *keys, F.unix_seconds("slot_end").alias("offset"), *value_cols
    )
    if gather:
        span_slots = _explode_to_periods(
            narrow_slots, "span", span_s, lookback_s
        ).repartition(*keys, "span")
        block_slots = _explode_to_periods(span_slots, "block", block_s, lookback_s)
        block_slots = block_slots.filter(F.col("block").between(0, BLOCKS_PER_SPAN - 1))
        period_cols = ["span", "block"]
        start = F.col("span") * span_s + F.col("block") * block_s
    else:
        block_slots = _explode_to_periods(narrow_slots, "block", block_s, lookback_s)
        period_cols = ["block"]
        start = F.col("block") * block_s

    offsets = range(0, block_s, TICK_S)
    in_window = {
        offset: F.col("offset").between(offset - lookback_s, offset)
        for offset in offsets
    }
    tick_cols = {
        f"{name}_{offset}": F.when(in_window[offset], F.col(name))
        for name in value_cols
        for offset in offsets
    }
    grouped = block_slots.withColumns(tick_cols).groupBy(*keys, *period_cols)
    sums = grouped.agg(*(agg_func(name).alias(name) for name in tick_cols))

    ticks = (
        {"offset": offset} | {name: F.col(f"{name}_{offset}") for name in value_cols}
        for offset in offsets
    )
    return (
        sums.select(*keys, *period_cols, explode_records(ticks))
        .filter(total.isNotNull())
        .select(
            *keys,
            F.timestamp_seconds(start + F.col("offset")).alias("tick"),
            *value_cols,
        )
    )


def _explode_to_periods(
    slots: DataFrame, period_col: str, period_s: int, lookback_s: int
) -> DataFrame:
    """Replicate each slot to every period it contributes to, with a period-relative ``offset``."""
    offset = F.col("offset")
    period_ids = F.sequence(
        F.floor(offset / period_s), F.floor((offset + lookback_s) / period_s)
    )
    exploded = slots.select(F.explode(period_ids).alias(period_col), "*")
    return exploded.withColumn("offset", offset - F.col(period_col) * period_s)


def _aggregate_slots(
    df: DataFrame, keys: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    return (
        df.groupBy(F.window("ts", f"{TICK_S} seconds"), *keys)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(*keys, F.col("window.end").alias("slot_end"), *agg_exprs)
    )
