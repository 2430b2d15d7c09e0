"""Latency queries for benchmarks, load tests and production traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.jobs.monitoring import (
    publish_benchmark_report,
    publish_release_benchmarks,
)
from wardflow.operators import benchmarks, latency
from wardflow.sources.storage import new_scratch_dir
from wardflow.sources.tables import read_table


def benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return latency statistics per benchmark run, stage and backend.

    Warm-up calls are excluded. ``speedup_p95`` is the speedup of a reduced-precision backend over
    fp64 in the same run.
    """
    samples_df = read_table(spark, data_dir, "bench_samples")
    return publish_benchmark_report(
        samples_df, new_scratch_dir(spark, "benchmark-report")
    )


def release_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a latency comparison, one row per release and benchmarked backend.

    Each p95 is compared with the previous release and with the first release at full precision.
    """
    tables = (
        read_table(spark, data_dir, name) for name in ("bench_samples", "run_events")
    )
    return publish_release_benchmarks(
        *tables, new_scratch_dir(spark, "release-benchmarks")
    )


def backend_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test latency differences for significance per benchmark run, stage and backend pair.

    The Mann-Whitney U test ranks all calls, so it is robust to outliers such as pauses.
    ``faster`` is null if the difference is not significant at the 95% confidence level.
    """
    return benchmarks.compare_backend_latency(
        read_table(spark, data_dir, "bench_samples")
    )


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency statistics per stage and backend, pooled across all benchmark runs.

    Percentiles are computed from individual calls, since per-run percentiles cannot be averaged.
    """
    return benchmarks.pooled_summary(read_table(spark, data_dir, "bench_samples"))


def stage_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down median latency by stage, one row per benchmark run and backend.

    Reduced precision only speeds up the classification stage (``classify_share``).
    """
    return benchmarks.stage_shares(read_table(spark, data_dir, "bench_samples"))


def load_test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error rate and client-side latency of each load test."""
    return benchmarks.summarize_load_tests(read_table(spark, data_dir, "load_samples"))


def inference_under_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare client p95 latency with p95 inference time, one row per load test.

    Shows whether the model was the bottleneck. Inference time covers all traffic that the target
    instance logged during the test.
    """
    samples_df = read_table(spark, data_dir, "load_samples")
    return benchmarks.model_time_under_load(
        samples_df, read_table(spark, data_dir, "prediction_log")
    )


def active_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet-wide in-flight request count per endpoint, one row each time it changes."""
    return latency.in_flight_by_endpoint(read_table(spark, data_dir, "request_log"))


def latency_by_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency of single-prediction requests by instance concurrency.

    ``in_flight`` counts the other requests on the same instance. Useful for choosing a scale-out
    threshold.
    """
    return latency.by_concurrency(read_table(spark, data_dir, "request_log"))


def http_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request time spent outside inference, per endpoint and backend.

    Only successful requests that appear in both logs are included.
    """
    request_log_df = read_table(spark, data_dir, "request_log")
    return latency.http_overhead(
        request_log_df, read_table(spark, data_dir, "prediction_log")
    )


def latency_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latency SLO (p95 under 100 ms) for each endpoint and hour."""
    return latency.check_hourly_slo(read_table(spark, data_dir, "request_log"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per instance and endpoint using mergeable sketches.

    Requests are not sampled, and the relative rank error is at most 0.0001.
    """
    return latency.approximate_percentiles(read_table(spark, data_dir, "request_log"))


def bucket_quantile_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dashboard's histogram-based inference time percentiles with the exact values.

    One row per backend and percentile. A ``ratio`` far from 1 means the buckets are too coarse.
    """
    return latency.bucket_error(read_table(spark, data_dir, "prediction_log"))
