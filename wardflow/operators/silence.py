"""Missing-heartbeat alerts for instances that are no longer probed, which the ``down`` rule misses.

An instance is silent at a tick if it was probed before, but not in the last ``SILENCE_TIMEOUT_S``
seconds. Successful and failed probes both count. Each run of consecutive silent ticks is one alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.clock import DAY_S, TICK_S, period_start, add_seconds
from wardflow.operators.running import with_adjacent_value

SILENCE_TIMEOUT_S = 30
# An alert fires this many ticks after the last probe's timestamp, rounded down to a tick.
TICKS_TO_FIRE = SILENCE_TIMEOUT_S // TICK_S + 1


def detect_silence_alerts(heartbeats: DataFrame) -> DataFrame:
    """Return all silence alerts in ``heartbeats``, up to the latest probe of any instance."""
    slots = heartbeats.groupBy(
        "instance_name", period_start("ts", TICK_S).alias("slot")
    ).agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    gaps = with_adjacent_value(
        slots,
        ["instance_name"],
        ["slot"],
        "first_seen",
        "back_at",
        DAY_S,
        following=True,
    )
    latest_ts = heartbeats.agg(F.max("ts")).scalar()
    return gaps_to_alerts(gaps, latest_ts).filter("n_silent_ticks > 0")


def fired_at() -> Column:
    """Return the first tick at which an instance is silent, based on ``last_seen``."""
    return add_seconds(period_start("last_seen", TICK_S), TICKS_TO_FIRE * TICK_S)


def gaps_to_alerts(gaps: DataFrame, now: Column) -> DataFrame:
    """Convert gaps from ``last_seen`` to ``back_at`` into alerts. Open gaps count up to ``now``."""
    last_tick = period_start(F.coalesce("back_at", now), TICK_S)
    n_ticks = (F.unix_seconds(last_tick) - F.unix_seconds(fired_at())) / TICK_S + 1
    return gaps.select(
        "instance_name",
        fired_at().alias("fired_at"),
        "last_seen",
        "back_at",
        F.greatest(n_ticks.cast("long"), F.lit(0)).alias("n_silent_ticks"),
    )
