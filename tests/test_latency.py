import math
import random
import statistics
from collections import defaultdict

import pytest

from tests import brute_force
from tests.builders import make_prediction, make_request
from tests.support import (
    assert_rows_equal,
    at,
    records,
    read_parquet_rows,
    to_sorted_tuples,
)
from wardflow.operators import benchmarks, latency
from wardflow.operators import percentiles as pct
from wardflow.plans import latency as queries


@pytest.mark.parametrize("max_unbanded", [0, 100, 10_000])
def test_percentiles_are_exact_for_any_distribution(table, max_unbanded):
    rng = random.Random(4)
    groups = {
        "single": [3.0],
        "tied": [0.0] * 700 + [1.0] * 300,
        "one band": [1 + rng.random() * 1e-9 for _ in range(500)],
        "signed": [rng.gauss(0, 1) * 10 ** rng.randint(-12, 6) for _ in range(2000)],
    }
    rows = [
        dict(name=name, x=x) for name, values in groups.items() for x in [*values, None]
    ]
    percents = (0, 50, 70, 95, 99)
    values = table("name string, x double", rows)
    result = pct.group_distributions(
        values, ["name"], "x", max_unbanded=max_unbanded
    ).agg(
        pct.size().alias("n"),
        pct.mean().alias("mean"),
        *(pct.percentile(p).alias(f"p{p}") for p in percents),
    )
    for name, n, mean, *actual in to_sorted_tuples(result):
        assert actual == [
            brute_force.percentile(groups[name], percent) for percent in percents
        ]
        assert n == len(groups[name]) and math.isclose(
            mean, statistics.fmean(groups[name])
        )


def make_latency_samples(stage, backend, latencies_ns):
    values = enumerate([10**10] * 200 + list(latencies_ns))
    return [
        dict(bench_id=1, stage=stage, backend=backend, seq=i, latency_ns=ns)
        for i, ns in values
    ]


def test_benchmark_summary_excludes_warmup_and_duplicates(table):
    samples = (
        make_latency_samples("predict", "fp64", range(10**6, 10**9 + 1, 10**6)) * 2
    )
    samples += make_latency_samples(
        "predict", "int8", [8 * 10**8]
    ) + make_latency_samples("predict", "fp32", [40])
    samples += make_latency_samples("classify", "int8", [250]) + make_latency_samples(
        "classify", "fp32", []
    )
    assert_rows_equal(
        benchmarks.summarize_runs(table("bench_samples", samples)).drop("bench_id"),
        [
            ("predict", "fp64", 1000, 501.0, 951.0, 991.0, 500.5, 288.8194, 1.0),
            ("predict", "int8", 1, 800.0, 800.0, 800.0, 800.0, None, 1.19),
            ("predict", "fp32", 1, 0.0, 0.0, 0.0, 0.0, None, None),
            ("classify", "int8", 1, 0.0002, 0.0002, 0.0002, 0.0002, None, None),
        ],
    )


def sample(test_id, second, latency_ms=1.0, status=200, instance="a"):
    return dict(
        test_id=test_id,
        instance_name=instance,
        backend="fp64",
        sent_at=at(second),
        latency_ms=latency_ms,
        status_code=status,
    )


def test_load_test_counts_non_200_status_as_error(table):
    samples = [
        sample(1, 0, ms, status)
        for ms, status in [(1, 200), (2, 201), (3, 422), (10_000, None)]
    ]
    summary = benchmarks.summarize_load_tests(table("load_samples", samples))
    assert to_sorted_tuples(summary) == [
        (1, "fp64", 4, 3, 0.75, 3.0, 10_000.0, 10_000.0, 2501.5)
    ]


def test_prediction_is_counted_in_every_overlapping_load_test(table):
    samples = [
        sample(1, 60),
        sample(1, 290),
        sample(2, 100),
        sample(3, 100, instance="idle"),
    ]
    seconds = [59.999999, 60, 100, 110, 110.000001, 130, 131, 300, 300.000001]
    log = [make_prediction(second) for second in seconds] * 2 + [
        make_prediction(105, inference_s=None)
    ]
    result = benchmarks.model_time_under_load(
        table("load_samples", samples), table("prediction_log", log)
    )
    assert_rows_equal(
        result.select("test_id", "n_predictions", "inference_p95_ms"),
        [(1, 7, 2.425), (2, 2, 2.425), (3, 0, None)],
    )


def test_concurrency_matches_brute_force(table):
    rng = random.Random(6)
    spans = [(rng.randrange(200), rng.choice([0, 1, 2, 5, 130])) for _ in range(300)]
    log = [
        make_request(start + duration, duration_s=float(duration))
        for start, duration in spans
    ]
    log = table(
        "request_log",
        log + log[:50] + [make_request(100, endpoint="/metrics", duration_s=99.0)],
    )

    def count_active(second):
        return sum(start <= second < start + duration for start, duration in spans)

    changes = [
        ("/predict", at(s), count_active(s))
        for s in range(400)
        if count_active(s) != count_active(s - 1)
    ]
    assert_rows_equal(latency.in_flight_by_endpoint(log), changes)

    groups = defaultdict(list)
    for start, duration in spans:
        groups[count_active(start) - (duration > 0)].append(float(duration))
    expected = [
        (n, len(v), statistics.fmean(v), brute_force.percentile(v, 95))
        for n, v in groups.items()
    ]
    assert_rows_equal(latency.by_concurrency(log), expected)


def test_http_overhead_counts_batch_once_and_can_be_negative(table):
    requests = [
        make_request(0, request_id=-1),
        make_request(0, request_id=-2, status_code=503),
        make_request(0),
    ]
    predictions = [
        make_prediction(0, request_id=-2),
        make_prediction(0, request_id=-1, inference_s=None),
    ]
    predictions += [
        make_prediction(0, request_id=-1, pos=pos, backend=f"b{pos}", inference_s=0.006)
        for pos in (2, 1, 1)
    ]
    result = latency.http_overhead(
        table("request_log", requests * 2), table("prediction_log", predictions)
    )
    assert_rows_equal(result, [("/predict", "b1", 1, 2, 0.01, 0.012, -0.002, -0.002)])


def test_approx_percentiles_are_within_rank_error_bound(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    groups = defaultdict(dict)
    for row in read_parquet_rows(data_dir, "request_log"):
        if row["endpoint"] != "/metrics" and row["status_code"] is not None:
            groups[row["instance_name"], row["endpoint"]][row["request_id"]] = row[
                "duration_s"
            ]
    estimates = records(queries.latency_percentiles_approx(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(groups[row["instance_name"], row["endpoint"]].values())
        n = len(values)
        assert row["n_requests"] == n
        for percent in (50, 95, 99):
            low = max(math.floor((percent / 100 - 0.001) * n) - 1, 0)
            high = min(math.ceil((percent / 100 + 0.001) * n), n - 1)
            assert values[low] <= row[f"p{percent}_s"] <= values[high]


@pytest.mark.parametrize("seconds", [10, 60])
def test_stddev_is_numerically_stable_for_large_similar_latencies(table, seconds):
    series = dict(bench_id=1, stage="predict", backend="fp64")
    samples = [
        dict(series, seq=i, latency_ns=seconds * 10**9 + i % 2 * 300)
        for i in range(1200)
    ]
    assert to_sorted_tuples(
        benchmarks.pooled_summary(table("bench_samples", samples)), "sd_ms"
    ) == [(0.0002,)]
