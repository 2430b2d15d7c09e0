"""Latency and concurrency metrics computed from the service logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.clock import HOUR_S, MICROS, period_start
from wardflow.functions.histogram import DURATION_BUCKETS
from wardflow.functions.numeric import sum_if
from wardflow.operators import logs
from wardflow.operators import percentiles as pct
from wardflow.operators.calls import SINGLE_ENDPOINT, STATUS_OK
from wardflow.operators.copies import deduplicate
from wardflow.operators.frames import explode_records
from wardflow.operators.running import running_totals

# The fleet-wide timeline has at most one row per microsecond, capping a block at ten million rows.
_FLEET_BLOCK_S = 10


def in_flight_by_endpoint(request_log: DataFrame) -> DataFrame:
    """Return the in-flight request count per endpoint at each timestamp where it changes."""
    events = [
        dict(changed_at=_started_at(), n_active=1),
        dict(changed_at=F.col("ts"), n_active=-1),
    ]
    deltas = (
        logs.get_monitored_requests(request_log)
        .select("endpoint", explode_records(events))
        .groupBy("endpoint", "changed_at")
        .agg(F.sum("n_active").alias("n_active"))
        .filter(F.col("n_active") != 0)
    )
    return running_totals(
        deltas, ["endpoint"], "changed_at", ["n_active"], _FLEET_BLOCK_S
    )


def by_concurrency(request_log: DataFrame) -> DataFrame:
    """Summarize the latency of successful single calls by concurrency level.

    Concurrency is the number of other requests in flight on the same instance. It is read from a
    running total of start and end events at each call's start event, which also carries the call's
    duration. This avoids a self-join of the requests.
    """
    is_measured = (F.col("endpoint") == SINGLE_ENDPOINT) & (
        F.col("status_code") == STATUS_OK
    )
    events = [
        dict(
            at=_started_at(),
            step=1,
            measured_s=F.when(is_measured, F.col("duration_s")),
        ),
        dict(at=F.col("ts"), step=-1, measured_s=None),
    ]
    timeline = (
        logs.get_monitored_requests(request_log)
        .select("instance_name", explode_records(events))
        .groupBy("instance_name", "at", "measured_s")
        .agg(F.sum("step").alias("step"))
        .withColumn("active", F.col("step"))
    )
    self_count = (_duration_micros("measured_s") > 0).cast("int")
    calls = running_totals(timeline, ["instance_name"], "at", ["active"]).withColumn(
        "in_flight", F.col("active") - self_count
    )
    return pct.group_distributions(
        calls, ["in_flight"], "measured_s", {"n": F.sum("step")}
    ).agg(
        pct.size().alias("n_requests"),
        pct.mean().alias("mean_s"),
        pct.percentile(95).alias("p95_s"),
    )


def http_overhead(request_log: DataFrame, prediction_log: DataFrame) -> DataFrame:
    """Summarize the non-inference time of successful requests per endpoint and backend."""
    inference_times = (
        logs.get_successful_predictions(
            prediction_log.filter(F.col("inference_s").isNotNull())
        )
        .groupBy("request_id")
        .agg(
            F.sum("inference_s").alias("model_s"),
            F.min_by("backend", "pos").alias("backend"),
            F.count("*").alias("n_texts"),
        )
    )
    successful_requests = deduplicate(
        request_log.filter(F.col("status_code") == STATUS_OK), "request_id"
    )
    overheads = pct.group_distributions(
        successful_requests.join(inference_times, "request_id"),
        ["endpoint", "backend"],
        F.col("duration_s") - F.col("model_s"),
        {name: F.sum(name) for name in ("n_texts", "duration_s", "model_s")},
    )
    return overheads.agg(
        pct.size().alias("n_requests"),
        F.sum("n_texts").alias("n_texts"),
        (F.sum("duration_s") / pct.size()).alias("mean_total_s"),
        (F.sum("model_s") / pct.size()).alias("mean_model_s"),
        pct.mean().alias("mean_overhead_s"),
        pct.percentile(95).alias("p95_overhead_s"),
    )


def check_hourly_slo(
    request_log: DataFrame, objective_s: float = logs.LATENCY_OBJECTIVE_S
) -> DataFrame:
    """Check whether the exact p95 latency is below the objective per endpoint and UTC hour."""
    requests = logs.get_completed_requests(request_log).withColumn(
        "hour_start", period_start("ts", HOUR_S)
    )
    return pct.group_distributions(
        requests, ["endpoint", "hour_start"], "duration_s"
    ).agg(
        pct.size().alias("n_requests"),
        sum_if(F.col("value") > objective_s, "n").alias("n_slow"),
        pct.percentile(95).alias("p95_s"),
        (pct.percentile(95) < objective_s).alias("met"),
    )


def approximate_percentiles(
    request_log: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate latency percentiles per instance and endpoint, with rank error ``1 / accuracy``."""
    fractions = [percent / 100 for percent in pct.REPORTED_PERCENTS]
    estimates = F.percentile_approx("duration_s", fractions, accuracy)
    return (
        logs.get_completed_requests(request_log)
        .groupBy("instance_name", "endpoint")
        .agg(
            F.count("*").alias("n_requests"),
            *(
                estimates[i].alias(f"p{percent}_s")
                for i, percent in enumerate(pct.REPORTED_PERCENTS)
            ),
        )
    )


def bucket_error(prediction_log: DataFrame) -> DataFrame:
    """Compare histogram-estimated and exact percentiles of inference time per backend."""
    cumulative_counts = (
        sum_if(F.col("value") <= bound, "n") for bound in DURATION_BUCKETS.bounds
    )
    backend_stats = pct.group_distributions(
        logs.get_successful_predictions(prediction_log), ["backend"], "inference_s"
    ).agg(
        F.array(*cumulative_counts, pct.size()).alias("histogram"),
        *(
            pct.percentile(percent).alias(f"p{percent}")
            for percent in pct.REPORTED_PERCENTS
        ),
    )
    comparisons = (
        dict(
            pct=percent,
            n_values=DURATION_BUCKETS.total("histogram"),
            exact_s=F.col(f"p{percent}"),
            bucket_s=DURATION_BUCKETS.quantile("histogram", percent),
        )
        for percent in pct.REPORTED_PERCENTS
    )
    exploded = backend_stats.select("backend", explode_records(comparisons))
    return exploded.withColumn("ratio", F.try_divide("bucket_s", "exact_s"))


def _duration_micros(seconds_col: str) -> Column:
    return F.rint(F.col(seconds_col) * MICROS).cast("bigint")


def _started_at() -> Column:
    return F.timestamp_micros(F.unix_micros("ts") - _duration_micros("duration_s"))
