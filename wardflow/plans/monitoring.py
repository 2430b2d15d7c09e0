"""Queries that compute the service's counters, dashboard panels and alerts from its logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.jobs.monitoring import publish_panels, publish_snapshot
from wardflow.operators import alerts, counters, drift, panels, silence, windows
from wardflow.sources.model_store import current_model
from wardflow.sources.storage import materialize, new_scratch_dir
from wardflow.sources.tables import read_table


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests over the full log by endpoint, method and status."""
    return counters.request_counts(read_table(spark, data_dir, "request_log"))


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors over the full log by type: ``client``, ``server`` and ``unhandled``."""
    return counters.error_counts(read_table(spark, data_dir, "request_log"))


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions over the full log by endpoint, predicted class and outcome.

    A batch request counts once in ``n_calls`` and once per text in ``n_predictions``.
    """
    return counters.prediction_counts(read_table(spark, data_dir, "prediction_log"))


def version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share and confidence of each predicted class per model version and backend.

    Given the same traffic, a different class distribution indicates a change in the model rather
    than in the patient population.
    """
    return counters.class_mix_by_version(read_table(spark, data_dir, "prediction_log"))


def served_model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model each instance last served, to identify instances that missed a release."""
    current_version = current_model(spark, data_dir).head.model_version
    return counters.get_last_served_model(
        read_table(spark, data_dir, "prediction_log"), current_version
    )


def cumulative_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service's cumulative histograms over the full logs, one row per series and bucket.

    Covers latency by endpoint, inference time by backend, and confidence.
    """
    return counters.build_histograms(*_read_service_logs(spark, data_dir))


def metrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of each instance's counters as of the end of the logs.

    One row per instance, ``metric`` and combination of ``labels``.
    """
    return publish_snapshot(
        *_read_service_logs(spark, data_dir), new_scratch_dir(spark, "metrics")
    )


def scraped_counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and uptime from scraped metrics, one row per instance and minute.

    Does not require the request log. A counter decrease is treated as a reset to zero.
    """
    return counters.scraped_rates(read_table(spark, data_dir, "heartbeats"))


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests per second over the trailing minute, per endpoint and tick."""
    return panels.request_rate(_load_request_slots(spark, data_dir, "endpoint"))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return p50, p95 and p99 latency over the trailing minute, per endpoint and tick.

    Values are estimated from histogram buckets. See ``latency_objective`` for an exact p95.
    """
    return panels.latency_quantiles(_load_request_slots(spark, data_dir, "endpoint"))


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of 4xx and 5xx responses over the trailing minute, per tick."""
    return panels.error_rate(_load_request_slots(spark, data_dir))


def inference_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histogram-based p95 inference time over the trailing minute, per backend and tick."""
    return panels.inference_p95(_load_prediction_slots(spark, data_dir, "backend"))


def confidence_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean confidence over the trailing five minutes, per instance and tick.

    Live traffic is unlabelled, so falling confidence is the earliest signal of data drift.
    """
    return panels.confidence_drift(
        _load_prediction_slots(spark, data_dir, "instance_name")
    )


def predicted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative prediction count per urgency class at each tick where it increased."""
    return panels.cumulative_class_counts(
        _load_prediction_slots(spark, data_dir, "predicted")
    )


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all dashboard panels, one value per panel, series and tick."""
    return publish_panels(
        *_read_service_logs(spark, data_dir), new_scratch_dir(spark, "panels")
    )


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per instance, endpoint and tick where the latency alert condition holds.

    The alert starts as ``pending`` and moves to ``firing`` once p95 has exceeded 100 ms for one
    minute.
    """
    slots_df = _load_request_slots(spark, data_dir, "instance_name", "endpoint")
    return alerts.states(alerts.slow_ticks(slots_df)).drop("rule_name", "severity")


def alert_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tick where the fleet-wide error rate alert condition holds.

    The alert starts as ``pending`` and moves to ``firing`` once the server error rate has
    exceeded 5% for two minutes.
    """
    ticks_df = alerts.failing_ticks(_load_request_slots(spark, data_dir))
    return alerts.states(ticks_df).drop(*alerts.ALERT_KEYS, "severity")


def alert_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per instance and tick where the latest health probe got no response.

    The alert starts as ``pending``, to avoid paging on a single failed probe, and moves to
    ``firing`` after 30 seconds.
    """
    return alerts.states(_load_down_ticks(spark, data_dir)).drop(
        "rule_name", "endpoint", "severity"
    )


def alert_silent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per heartbeat gap in which an instance was not probed for 30 seconds.

    ``back_at`` is when probes resumed, or null if they never did.
    """
    return silence.detect_silence_alerts(read_table(spark, data_dir, "heartbeats"))


def drift_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained drops in confidence, one row per affected instance.

    ``alarm_at`` is when the drift was detected, and ``onset_at`` is its estimated start.
    """
    return drift.detect_confidence_drift(read_table(spark, data_dir, "prediction_log"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per incident in which the latency, error rate or instance-down alert fired.

    Includes when the condition began, when the alert fired and when it was resolved.
    """
    slots_df = _load_request_slots(spark, data_dir, "instance_name", "endpoint").drop(
        "latency"
    )
    ticks_df = alerts.request_ticks(materialize(slots_df)).unionByName(
        _load_down_ticks(spark, data_dir)
    )
    return alerts.build_episodes(alerts.states(ticks_df))


def _read_service_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "request_log"), read_table(
        spark, data_dir, "prediction_log"
    )


def _load_request_slots(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return windows.request_slots(read_table(spark, data_dir, "request_log"), keys)


def _load_prediction_slots(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return windows.prediction_slots(read_table(spark, data_dir, "prediction_log"), keys)


def _load_down_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.down_ticks(
        windows.probe_slots(read_table(spark, data_dir, "heartbeats"))
    )
