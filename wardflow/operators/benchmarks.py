"""Summary statistics for latency benchmarks (``bench_samples``) and load tests (``load_samples``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.clock import DAY_S, MINUTE_S, period_start, add_seconds
from wardflow.functions.histogram import DURATION_BUCKETS
from wardflow.functions.numeric import round_half_even
from wardflow.operators import logs
from wardflow.operators import percentiles as pct
from wardflow.operators.calls import STATUS_OK
from wardflow.operators.copies import deduplicate
from wardflow.operators.frames import broadcast_if_small, explode_records
from wardflow.operators.joins import lookup_join
from wardflow.operators.running import running_totals, with_adjacent_value
from wardflow.operators.significance import Z_CRITICAL, rank_sum_tests
from wardflow.sources.storage import materialize

# Warm-up calls discarded from each benchmark series, and the load test client's request timeout.
WARM_UP_CALLS = 200
CLIENT_TIMEOUT_S = 10
NS_PER_MS = 1e6
_SERIES_KEYS = ("bench_id", "stage", "backend")


def summarize_runs(samples: DataFrame, warm_up_calls: int = WARM_UP_CALLS) -> DataFrame:
    """Summarize latency per run, stage and backend, with the end-to-end p95 speedup over fp64."""
    baseline = _value_in_same_run("p95_ms", "predict", "fp64")
    speedup = round_half_even(F.try_divide(baseline, "p95_ms"), 2)
    return _compute_latency_stats(
        _timed_calls(samples, warm_up_calls), _SERIES_KEYS
    ).withColumn("speedup_p95", F.when(F.col("stage") == "predict", speedup))


def compare_backend_latency(
    samples: DataFrame, warm_up_calls: int = WARM_UP_CALLS
) -> DataFrame:
    """Run a rank-sum test per run, stage and backend pair to find which is significantly ``faster``."""
    tests = rank_sum_tests(
        _timed_calls(samples, warm_up_calls), _SERIES_KEYS[:2], "backend", "latency_ns"
    )
    z = F.col("z_score")
    faster = F.when(z < -Z_CRITICAL, F.col("group_a")).when(
        z > Z_CRITICAL, F.col("group_b")
    )
    renames = {
        "group_a": "backend_a",
        "group_b": "backend_b",
        "share_a_larger": "share_a_slower",
    }
    return tests.withColumn("faster", faster).withColumnsRenamed(renames)


def pooled_summary(samples: DataFrame, warm_up_calls: int = WARM_UP_CALLS) -> DataFrame:
    """Summarize latency per stage and backend, pooling the calls from all runs."""
    keys = ["stage", "backend"]
    timed_samples = samples.filter(F.col("seq") >= warm_up_calls)
    run_counts = timed_samples.groupBy(*keys).agg(
        F.count_distinct("bench_id").alias("n_runs")
    )
    return run_counts.join(
        _compute_latency_stats(_timed_calls(samples, warm_up_calls), keys), keys
    )


def stage_shares(samples: DataFrame, warm_up_calls: int = WARM_UP_CALLS) -> DataFrame:
    """Break down median latency per run and backend into vectorization, classification and overhead."""
    medians = pct.group_distributions(
        _timed_calls(samples, warm_up_calls), _SERIES_KEYS, "latency_ns"
    ).agg((pct.percentile(50) / NS_PER_MS).alias("ms"))
    classify_ms = F.max(F.when(F.col("stage") == "classify", F.col("ms")))
    predict_medians = medians.withColumns(
        {
            "total_ms": F.col("ms"),
            "vectorize_ms": _value_in_same_run("ms", "vectorize", "shared"),
            "baseline_ms": _value_in_same_run("ms", "classify", "fp64"),
            "classify_ms": classify_ms.over(Window.partitionBy("bench_id", "backend")),
        }
    ).filter(F.col("stage") == "predict")
    return predict_medians.selectExpr(
        "bench_id",
        "backend",
        "total_ms",
        "vectorize_ms",
        "classify_ms",
        "vectorize_ms / total_ms AS vectorize_share",
        "classify_ms / total_ms AS classify_share",
        "(total_ms - vectorize_ms - classify_ms) / total_ms AS overhead_share",
        "baseline_ms / classify_ms AS classify_speedup",
    )


def summarize_by_release(
    samples: DataFrame, releases: DataFrame, warm_up_calls: int = WARM_UP_CALLS
) -> DataFrame:
    """Compare end-to-end latency per release and backend to the previous and first fp64 releases.

    Each call is attributed to the release that was live when its benchmark started. This as-of join
    uses a single timeline of releases and benchmark starts to avoid a cross join with the calls.
    """
    calls = _timed_calls(samples.filter(F.col("stage") == "predict"), warm_up_calls)
    served_releases = releases.filter(
        ~F.col("replaced_at").eqNullSafe(F.col("released_at"))
    ).select(
        F.col("released_at").alias("started_at"),
        F.struct("run_id", "released_at").alias("release"),
    )
    start_times = samples.select("started_at").distinct()
    timeline = served_releases.unionByName(start_times, True).withColumn(
        "is_start", F.col("release").isNull()
    )
    order_cols = ["started_at", "is_start"]
    year_s = 365 * DAY_S
    release_lookup = with_adjacent_value(
        materialize(timeline), [], order_cols, "release", "measured", year_s
    )
    release_lookup = (
        release_lookup.filter("is_start").select("started_at", "measured.*").dropna()
    )
    calls = materialize(lookup_join(calls, materialize(release_lookup), ["started_at"]))

    keys = ["run_id", "backend", "released_at"]
    benchmark_counts = calls.groupBy(*keys).agg(
        F.count_distinct("bench_id").alias("n_benchmarks")
    )
    latencies = pct.group_distributions(calls, keys, "latency_ns").agg(
        pct.size().alias("n_calls"),
        *(
            (pct.percentile(percent) / NS_PER_MS).alias(f"p{percent}_ms")
            for percent in (50, 95)
        ),
    )
    summary = materialize(benchmark_counts.join(latencies, keys))
    baseline = summary.filter(F.col("backend") == "fp64").agg(
        F.min_by("p95_ms", "released_at")
    )
    lag_input = summary.withColumn("own", F.struct("run_id", "p95_ms"))
    return with_adjacent_value(
        lag_input, ["backend"], ["released_at"], "own", "previous", year_s
    ).select(
        *summary.columns,
        F.col("previous.run_id").alias("previous_run_id"),
        (F.col("p95_ms") - F.col("previous.p95_ms")).alias("p95_change_ms"),
        (baseline.scalar() / F.col("p95_ms")).alias("speedup_vs_baseline"),
    )


def summarize_load_tests(samples: DataFrame) -> DataFrame:
    """Summarize client-side errors and latency per load test. Latency includes failed requests."""
    error_aggs = {"errors": F.count_if(~F.col("status_code").eqNullSafe(STATUS_OK))}
    return pct.group_distributions(
        samples, ["test_id", "backend"], "latency_ms", error_aggs
    ).agg(
        pct.size().alias("n_requests"),
        F.sum("errors").alias("n_errors"),
        F.bround(F.sum("errors") / pct.size(), 4).alias("error_rate"),
        *(
            F.bround(pct.percentile(p), 3).alias(f"p{p}_ms")
            for p in pct.REPORTED_PERCENTS
        ),
        round_half_even(pct.mean(), 3).alias("mean_ms"),
    )


def model_time_under_load(samples: DataFrame, prediction_log: DataFrame) -> DataFrame:
    """Compare each load test's client p95 to the inference p95 its instance logged during the test."""
    keys = ["test_id", "instance_name"]
    time_range_aggs = {"first_at": F.min("sent_at"), "last_at": F.max("sent_at")}
    load_tests = materialize(
        pct.group_distributions(samples, keys, "latency_ms", time_range_aggs).agg(
            pct.size().alias("n_requests"),
            pct.percentile(95).alias("client_p95_ms"),
            F.min("first_at").alias("first_at"),
            add_seconds(F.max("last_at"), CLIENT_TIMEOUT_S).alias("last_at"),
        )
    )
    return load_tests.join(
        _model_time_histograms(
            load_tests, logs.get_successful_predictions(prediction_log)
        ),
        keys,
    ).select(
        *keys,
        "n_requests",
        "client_p95_ms",
        DURATION_BUCKETS.total("histogram").alias("n_predictions"),
        (1000 * DURATION_BUCKETS.quantile("histogram", 95)).alias("inference_p95_ms"),
    )


def _model_time_histograms(load_tests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Build each load test's histogram of inference times logged from ``first_at`` to ``last_at``.

    Tests can overlap, so a range join to predictions would fan out rows. Instead, take the instance's
    cumulative histogram at the end of the test and subtract the one just before its start.
    """
    before_start = F.timestamp_micros(F.unix_micros("first_at") - 1)
    boundary_records = [
        dict(ts=before_start, sign=-1),
        dict(ts=F.col("last_at"), sign=1),
    ]
    boundaries = load_tests.select(
        "test_id", "instance_name", explode_records(boundary_records)
    )

    # Only minutes containing a test boundary need exact timestamps. Roll up the rest to one row each.
    minute = period_start("ts", MINUTE_S).alias("minute")
    boundary_minutes = boundaries.select(
        "instance_name", minute, F.lit(True).alias("is_cut")
    ).distinct()
    boundary_minutes = broadcast_if_small(boundary_minutes, 2 * load_tests.count())
    count_cols = [f"count_{index}" for index in range(len(DURATION_BUCKETS))]
    increments = (
        predictions.select("instance_name", "ts", "inference_s", minute)
        .join(boundary_minutes, ["instance_name", "minute"], "left")
        .groupBy("instance_name", F.expr("IF(is_cut, ts, minute)").alias("ts"))
        .agg(DURATION_BUCKETS.observe("inference_s").alias("added"))
        .select(
            "instance_name",
            "ts",
            *(F.col("added")[i].alias(c) for i, c in enumerate(count_cols)),
        )
    )
    timeline = increments.unionByName(boundaries, allowMissingColumns=True).fillna(
        0, count_cols
    )
    return (
        running_totals(timeline, ["instance_name"], "ts", count_cols)
        .filter(F.col("sign").isNotNull())
        .groupBy("test_id", "instance_name")
        .agg(
            F.array(
                *(F.expr(f"sum(sign * {count_col})") for count_col in count_cols)
            ).alias("histogram")
        )
    )


def _timed_calls(samples: DataFrame, warm_up_calls: int) -> DataFrame:
    return deduplicate(
        samples.filter(F.col("seq") >= warm_up_calls), *_SERIES_KEYS, "seq"
    )


def _compute_latency_stats(calls: DataFrame, keys: Sequence[str]) -> DataFrame:
    stats_ns = {
        **{
            f"p{percent}_ms": pct.percentile(percent)
            for percent in pct.REPORTED_PERCENTS
        },
        "mean_ms": pct.mean(),
        "sd_ms": pct.sample_stddev(),
    }
    return pct.group_distributions(calls, keys, "latency_ns").agg(
        pct.size().alias("n_calls"),
        *(
            round_half_even(ns / NS_PER_MS, 4).alias(name)
            for name, ns in stats_ns.items()
        ),
    )


def _value_in_same_run(column: str, stage: str, backend: str) -> Column:
    """Look up ``column`` for the given stage and backend within the current row's benchmark run."""
    is_target_series = (F.col("stage") == stage) & (F.col("backend") == backend)
    return F.max(F.when(is_target_series, F.col(column))).over(
        Window.partitionBy("bench_id")
    )
