"""Alert rule definitions and evaluation.

Each rule is evaluated at every tick. An alert is ``pending`` from the start of a run of consecutive
ticks where its condition is true, and ``firing`` once the run has lasted for the rule's hold time.
A tick where the condition is false or has no data ends the run. Alerts are keyed by ``ALERT_KEYS``,
with unused key columns set to empty strings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.clock import DAY_S, TICK_S, add_seconds
from wardflow.operators.frames import explode_records
from wardflow.operators.running import running_totals
from wardflow.operators.windows import (
    LONG_WINDOW_S,
    SHORT_WINDOW_S,
    sum_sliding_windows,
)

ALERT_KEYS = ("rule_name", "instance_name", "endpoint")
THRESHOLD_PERCENT = 5


@dataclass(frozen=True)
class AlertRule:
    name: str
    severity: str
    hold_s: int


# The service's alert rules: name, severity and the seconds the condition must hold before firing.
LATENCY_RULE = AlertRule("latency", "warning", 60)
ERRORS_RULE = AlertRule("errors", "critical", 120)
DOWN_RULE = AlertRule("down", "critical", 30)
RULES = (LATENCY_RULE, ERRORS_RULE, DOWN_RULE)


def slow_ticks(request_slots: DataFrame, gather: bool = False) -> DataFrame:
    """Return ticks where the one-minute p95 of an instance and endpoint exceeds the latency SLO.

    The SLO is a histogram bucket boundary, so this is equivalent to over 5% of requests being slow.
    Comparing counts avoids an interpolated p95 that could fall on either side of the threshold.
    """
    keys = ["instance_name", "endpoint"]
    return _add_rule_labels(
        _find_threshold_breaches("n_slow", request_slots, keys, SHORT_WINDOW_S, gather),
        LATENCY_RULE,
    )


def failing_ticks(request_slots: DataFrame) -> DataFrame:
    """Return ticks where the fleet-wide 5xx error rate over five minutes exceeds 5%."""
    return _add_rule_labels(
        _find_threshold_breaches("n_5xx", request_slots, [], LONG_WINDOW_S), ERRORS_RULE
    )


def request_ticks(request_slots: DataFrame, gather: bool = False) -> DataFrame:
    """Return ticks where the request log breaches the latency or error rule.

    Use ``gather`` for slots already aggregated by instance and endpoint. See ``sum_sliding_windows``.
    """
    slow = slow_ticks(request_slots, gather)
    failing = failing_ticks(request_slots)
    return slow.select(*ALERT_KEYS, "tick").unionByName(
        failing.select(*ALERT_KEYS, "tick")
    )


def down_ticks(probe_slots: DataFrame) -> DataFrame:
    """Return ticks where an instance did not respond to its latest health probe."""
    failed_probes = probe_slots.filter(~F.col("is_up"))
    return _add_rule_labels(
        failed_probes.select("instance_name", F.col("slot_end").alias("tick")),
        DOWN_RULE,
    )


def states(true_ticks: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Add ``severity``, ``active_since`` and ``alert_state`` to each tick that breaches a rule.

    ``earlier`` holds the states of previous ticks. Its runs are extended if there is no gap.
    """
    numbered = running_totals(
        true_ticks.withColumn("nth", F.lit(1)), ALERT_KEYS, "tick", ["nth"], DAY_S
    )
    # Gaps and islands: the tick time minus its scaled row number is constant within a run.
    run_window = Window.partitionBy(
        *ALERT_KEYS, F.unix_seconds("tick") - TICK_S * F.col("nth")
    )
    runs = numbered.withColumn("active_since", F.min("tick").over(run_window))
    if earlier is not None:
        previous_runs = earlier.select(
            *ALERT_KEYS,
            add_seconds("tick", TICK_S).alias("active_since"),
            F.col("active_since").alias("start"),
        )
        runs = runs.join(previous_runs, [*ALERT_KEYS, "active_since"], "left")
        runs = runs.withColumn("active_since", F.coalesce("start", "active_since"))
    state = F.when(F.col("tick") >= _fires_at(), "firing").otherwise("pending")
    return runs.select(
        *true_ticks.columns,
        _rule_field("severity").alias("severity"),
        "active_since",
        state.alias("alert_state"),
    )


def build_episodes(alert_states: DataFrame) -> DataFrame:
    """Return one row per run that fired, with its start, firing and resolution times."""
    return _aggregate_runs(alert_states).filter(F.col("n_firing_ticks") > 0)


def build_transitions(alert_states: DataFrame) -> DataFrame:
    """Return one row per state transition to ``pending``, ``firing`` or ``inactive``."""
    transition_records = [
        dict(tick=F.col("active_since"), alert_state="pending"),
        dict(
            tick=F.when(F.col("n_firing_ticks") > 0, F.col("fired_at")),
            alert_state="firing",
        ),
        dict(tick=F.col("resolved_at"), alert_state="inactive"),
    ]
    transitions = _aggregate_runs(alert_states).select(
        *ALERT_KEYS, explode_records(transition_records), "active_since"
    )
    return transitions.filter(F.col("tick").isNotNull())


def _aggregate_runs(alert_states: DataFrame) -> DataFrame:
    return alert_states.groupBy(*ALERT_KEYS, "active_since", "severity").agg(
        _fires_at().alias("fired_at"),
        add_seconds(F.max("tick"), TICK_S).alias("resolved_at"),
        F.count_if(F.col("alert_state") == "firing").alias("n_firing_ticks"),
    )


def _find_threshold_breaches(
    count_col: str,
    request_slots: DataFrame,
    keys: list[str],
    window_s: int,
    gather: bool = False,
) -> DataFrame:
    counts = sum_sliding_windows(
        request_slots, keys, window_s, ["n_requests", count_col], gather=gather
    )
    return counts.filter(
        100 * F.col(count_col) > THRESHOLD_PERCENT * F.col("n_requests")
    )


def _add_rule_labels(ticks: DataFrame, rule: AlertRule) -> DataFrame:
    key_defaults = {key: F.lit("") for key in ALERT_KEYS if key not in ticks.columns}
    return ticks.withColumns({**key_defaults, "rule_name": F.lit(rule.name)})


def _rule_field(field: str) -> Column:
    pairs = (
        F.lit(value) for rule in RULES for value in (rule.name, getattr(rule, field))
    )
    return F.create_map(*pairs)[F.col("rule_name")]


def _fires_at() -> Column:
    return add_seconds("active_since", _rule_field("hold_s"))
