"""Service counters and histograms aggregated over the full log history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.clock import HOUR_S, MINUTE_S, period_start
from wardflow.functions.histogram import (
    CONFIDENCE_BUCKETS,
    DURATION_BUCKETS,
    HistogramBuckets,
)
from wardflow.operators import logs
from wardflow.operators.frames import explode_records
from wardflow.operators.running import with_adjacent_value


def request_counts(request_log: DataFrame) -> DataFrame:
    grouped = logs.get_completed_requests(request_log).groupBy(
        "endpoint", "http_method", "status_code"
    )
    return grouped.agg(F.count("*").alias("n_requests"))


def error_counts(request_log: DataFrame) -> DataFrame:
    errors = logs.get_monitored_requests(
        request_log.filter("status_code IS NULL OR status_code >= 400")
    )
    return errors.groupBy(logs.error_kind().alias("error_kind")).agg(
        F.count("*").alias("n_errors")
    )


def prediction_counts(prediction_log: DataFrame) -> DataFrame:
    grouped = logs.predictions(prediction_log).groupBy(
        "endpoint", "predicted", "outcome"
    )
    return grouped.agg(
        F.count("*").alias("n_predictions"),
        F.count_distinct("request_id").alias("n_calls"),
    )


def class_totals(prediction_log: DataFrame) -> DataFrame:
    """Count successful predictions per class in a batch or streaming DataFrame."""
    grouped = logs.get_successful_predictions(prediction_log).groupBy("predicted")
    return grouped.agg(F.count("*").alias("n_predictions"))


def class_share(*partition_cols: str) -> Column:
    """Return each class's share of ``n_predictions``. With few classes, the window stays small."""
    total = F.sum("n_predictions").over(Window.partitionBy(*partition_cols))
    return (F.col("n_predictions") / total).alias("share")


def class_mix_by_version(prediction_log: DataFrame) -> DataFrame:
    """Return the class distribution and mean confidence per model version and backend."""
    keys = ["model_version", "backend"]
    totals = (
        logs.get_successful_predictions(prediction_log)
        .groupBy(*keys, "predicted")
        .agg(
            F.count("*").alias("n_predictions"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )
    return totals.select(
        *keys, "predicted", "n_predictions", class_share(*keys), "mean_confidence"
    )


def get_last_served_model(prediction_log: DataFrame, current_version: str) -> DataFrame:
    """Return each instance's latest backend and version. Duplicates do not affect the maximum."""
    latest_record = F.max(
        F.struct("ts", "request_id", "pos", "backend", "model_version")
    )
    return (
        prediction_log.groupBy("instance_name")
        .agg(latest_record.alias("last"))
        .select(
            "instance_name",
            "last.backend",
            "last.model_version",
            F.col("last.ts").alias("last_seen"),
            (F.col("last.model_version") == current_version).alias("is_current"),
        )
    )


def build_histograms(request_log: DataFrame, prediction_log: DataFrame) -> DataFrame:
    """Return a row per bucket for latency by endpoint, inference time by backend and confidence."""

    def build_series(
        metric: str, name: Column, buckets: HistogramBuckets, column: str
    ) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            name.alias("series"),
            buckets.entries(buckets.observe(column)).alias("entries"),
            F.count(column).alias("n_values"),
            F.sum(column).alias("value_sum"),
        )

    latency = build_series("latency", F.col("endpoint"), DURATION_BUCKETS, "duration_s")
    inference = build_series(
        "inference", F.col("backend"), DURATION_BUCKETS, "inference_s"
    )
    confidence = build_series(
        "confidence", F.lit("all"), CONFIDENCE_BUCKETS, "confidence"
    )
    by_endpoint = logs.get_completed_requests(request_log).groupBy("endpoint")
    by_backend = logs.get_successful_predictions(prediction_log).groupBy("backend")
    return (
        by_endpoint.agg(F.array(latency).alias("all"))
        .union(by_backend.agg(F.array(inference, confidence)))
        .select(F.inline("all"))
        .filter(F.col("n_values") > 0)
        .select("*", F.inline("entries"))
        .groupBy("metric", "series", "bucket_no", "upper_bound")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_cumulative", "n_values", "value_sum")
            )
        )
    )


def build_metrics_snapshot(
    request_log: DataFrame, prediction_log: DataFrame
) -> DataFrame:
    """Return each instance's counters and histogram totals as labelled series.

    Each log is aggregated once by all its labels, and only those totals are exploded into series.
    """

    def build_series(
        metric: str, labels: list, column: str, include: Column | bool = True
    ) -> dict:
        amount = F.when(F.lit(include), F.col(column).cast("double"))
        return dict(metric=metric, labels=F.concat_ws("|", *labels), amount=amount)

    has_status = F.col("status_code").isNotNull()
    is_success = logs.is_success()
    request_series = [
        build_series(
            "errors_total", [logs.error_kind()], "n", logs.error_kind().isNotNull()
        ),
        build_series(
            "requests_total",
            ["endpoint", "http_method", "status_code"],
            "n",
            has_status,
        ),
        build_series("latency_count", ["endpoint"], "n", has_status),
        build_series("latency_sum", ["endpoint"], "seconds", has_status),
    ]
    prediction_series = [
        build_series("predictions_total", ["endpoint", "predicted", "outcome"], "n"),
        build_series(
            "inference_count",
            ["backend"],
            "n_timed",
            is_success & (F.col("n_timed") > 0),
        ),
        build_series("inference_sum", ["backend"], "seconds", is_success),
        build_series(
            "confidence_count", [], "n_rated", is_success & (F.col("n_rated") > 0)
        ),
        build_series("confidence_sum", [], "confidence", is_success),
    ]
    request_metrics = (
        logs.get_monitored_requests(request_log)
        .groupBy("instance_name", "endpoint", "http_method", "status_code")
        .agg(F.count("*").alias("n"), F.sum("duration_s").alias("seconds"))
        .select("instance_name", explode_records(request_series))
    )
    prediction_metrics = (
        logs.predictions(prediction_log)
        .groupBy("instance_name", "endpoint", "predicted", "outcome", "backend")
        .agg(
            F.count("*").alias("n"),
            F.count("inference_s").alias("n_timed"),
            F.sum("inference_s").alias("seconds"),
            F.count("confidence").alias("n_rated"),
            F.sum("confidence").alias("confidence"),
        )
        .select("instance_name", explode_records(prediction_series))
    )
    return (
        request_metrics.unionByName(prediction_metrics)
        .filter(F.col("amount").isNotNull())
        .groupBy("instance_name", "metric", "labels")
        .agg(F.sum("amount").alias("metric_value"))
    )


def scraped_rates(heartbeats: DataFrame) -> DataFrame:
    """Return probe counts and request rates per instance and minute, handling counter resets."""
    reading = F.when(F.col("is_up"), F.col("requests_total")).alias("reading")
    probes = heartbeats.select("instance_name", "ts", "is_up", reading).distinct()
    lagged = with_adjacent_value(
        probes, ["instance_name"], ["ts"], "reading", "previous", HOUR_S
    )
    is_reset = F.col("reading") < F.col("previous")
    increase = F.when(is_reset, F.col("reading")).otherwise(
        F.col("reading") - F.col("previous")
    )
    by_minute = lagged.groupBy(
        "instance_name", period_start("ts", MINUTE_S).alias("minute_start")
    )
    return by_minute.agg(
        F.count("*").alias("n_probes"),
        F.count_if("is_up").alias("n_up"),
        F.coalesce(F.sum(increase), F.lit(0)).alias("increase"),
        F.count_if(is_reset).alias("n_resets"),
    ).withColumn("per_second", F.col("increase") / MINUTE_S)
