"""Queries that backfill a streaming job from a full stored table and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.jobs.concurrency import run_concurrently
from wardflow.operators.frames import union_all
from wardflow.operators.reconciliation import both_logs
from wardflow.plans import inputs
from wardflow.sources.model_store import current_model
from wardflow.sources.storage import new_scratch_dir
from wardflow.sources.tables import SCHEMAS, table_location
from wardflow.streaming import monitoring, totals
from wardflow.streaming.feeds import backfill, backfill_tables
from wardflow.streaming.job import StreamJob
from wardflow.streaming.reconciliation import BulkReconciliation
from wardflow.streaming.scoring import CallScoring
from wardflow.streaming.silence import SilenceAlerts
from wardflow.streaming.silver import SilverUpsert


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score API calls as a stream. Returns one prediction per accepted call and position."""
    job = CallScoring(
        new_scratch_dir(spark, "live-scoring"), current_model(spark, data_dir)
    )
    return _run_backfill(job, data_dir, "api_calls")


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corpus stream into silver. Returns one row per text, keyed by ``doc_key``.

    The final labels match ``silver_build`` regardless of arrival order.
    """
    job = SilverUpsert(
        new_scratch_dir(spark, "live-silver"), inputs.read_taxonomy(spark, data_dir)
    )
    return _run_backfill(job, data_dir, "abstracts").drop("text")


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request and prediction logs and return the windowed dashboard panels.

    The schema matches ``dashboard_panels``. Rows logged more than 30 seconds late are dropped.
    The latest windows are included even though they are still open.
    """
    root = new_scratch_dir(spark, "live-panels")
    request_job = monitoring.RequestPanels(root / "requests")
    prediction_job = monitoring.PredictionPanels(root / "predictions")
    return union_all(
        run_concurrently(
            spark,
            lambda: _run_backfill(request_job, data_dir, "request_log", "logged_at"),
            lambda: _run_backfill(
                prediction_job, data_dir, "prediction_log", "logged_at"
            ),
        )
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and return the latency and error alert states at each active tick.

    Rows logged more than 30 seconds late are dropped.
    """
    job = monitoring.RequestAlerts(new_scratch_dir(spark, "live-alerts"))
    return _run_backfill(job, data_dir, "request_log", "logged_at")


def stream_alert_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream heartbeats and return one row per instance-down alert notification.

    A notification is a state transition to ``pending``, to ``firing`` or back to ``inactive``.
    """
    job = monitoring.DownNotifications(new_scratch_dir(spark, "live-outages"))
    return _run_backfill(job, data_dir, "heartbeats", "ts")


def stream_alert_silent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream heartbeats and return one alert per instance and heartbeat timeout (30 seconds).

    ``back_at`` is the time of the next heartbeat, or null if heartbeats never resumed.
    """
    return _run_backfill(
        SilenceAlerts(new_scratch_dir(spark, "live-silence")),
        data_dir,
        "heartbeats",
        "ts",
    )


def stream_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request and prediction logs and return unmatched responses and predictions.

    Rows logged more than 30 seconds late are dropped.
    """
    job = BulkReconciliation(new_scratch_dir(spark, "live-reconciliation"))
    table_names = ("request_log", "prediction_log")
    sources = [
        (table_location(spark, data_dir, name), SCHEMAS[name]) for name in table_names
    ]
    return backfill_tables(job, sources, both_logs, "logged_at")


def stream_predicted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log and return the cumulative count and share of each urgency."""
    return _run_backfill(
        totals.PredictedMix(new_scratch_dir(spark, "live-mix")),
        data_dir,
        "prediction_log",
    )


def stream_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and return latency histogram buckets per instance and endpoint."""
    job = totals.LatencyHistograms(new_scratch_dir(spark, "live-histograms"))
    return _run_backfill(job, data_dir, "request_log")


def _run_backfill(
    job: StreamJob, data_dir: str, table: str, arrival_col: str | None = None
) -> DataFrame:
    source = table_location(job.root.spark, data_dir, table)
    return backfill(job, source, SCHEMAS[table], arrival_col)
