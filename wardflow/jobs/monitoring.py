"""Monitoring tables and reports. Rerunning a job overwrites its table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardflow.functions.clock import TICK_S, period_start
from wardflow.functions.histogram import DURATION_BUCKETS
from wardflow.jobs.concurrency import run_concurrently
from wardflow.operators import benchmarks, counters, history, panels, windows
from wardflow.operators.frames import union_all
from wardflow.sources.storage import Location, materialize
from wardflow.sources.versions import Table

SNAPSHOT_SCHEMA = (
    "instance_name string, metric string, labels string, metric_value double"
)
BENCHMARK_REPORT_SCHEMA = """
    bench_id bigint, stage string, backend string, n_calls bigint, p50_ms double, p95_ms double,
    p99_ms double, mean_ms double, sd_ms double, speedup_p95 double"""
RELEASE_BENCHMARKS_SCHEMA = """
    run_id string, backend string, released_at timestamp, n_benchmarks bigint, n_calls bigint,
    p50_ms double, p95_ms double, previous_run_id string, p95_change_ms double,
    speedup_vs_baseline double"""


def publish_snapshot(
    request_log: DataFrame, prediction_log: DataFrame, root: Location
) -> DataFrame:
    return Table(root, SNAPSHOT_SCHEMA).replace(
        counters.build_metrics_snapshot(request_log, prediction_log)
    )


def publish_panels(
    request_log: DataFrame, prediction_log: DataFrame, root: Location
) -> DataFrame:
    """Publish all six panels. Each log is read once, into time slots shared by its three panels."""
    prediction_keys = ["instance_name", "backend", "predicted"]
    # Deduplication shuffles every request, and only its time slot and duration bucket are needed.
    # Predictions are not rounded: Spark would pack more of them into the most memory-heavy tasks.
    rounded_requests = request_log.withColumns(
        {
            "ts": period_start("ts", TICK_S),
            "duration_s": DURATION_BUCKETS.round_up("duration_s"),
        }
    )
    requests, predictions = run_concurrently(
        root.spark,
        lambda: materialize(windows.request_slots(rounded_requests, ["endpoint"])),
        lambda: materialize(windows.prediction_slots(prediction_log, prediction_keys)),
    )
    series = [
        panels.request_series(requests),
        panels.prediction_series(predictions, gather=True),
        panels.class_mix_series(predictions),
    ]
    return Table(root, panels.SERIES_SCHEMA).replace(union_all(series))


def publish_benchmark_report(bench_samples: DataFrame, root: Location) -> DataFrame:
    report = benchmarks.summarize_runs(bench_samples)
    return Table(root, BENCHMARK_REPORT_SCHEMA, "json").replace(report)


def publish_release_benchmarks(
    bench_samples: DataFrame, run_events: DataFrame, root: Location
) -> DataFrame:
    comparison = benchmarks.summarize_by_release(
        bench_samples, history.releases(run_events)
    )
    return Table(root, RELEASE_BENCHMARKS_SCHEMA).replace(comparison)
