import random
from collections import Counter

import pytest

from tests import brute_force
from tests.support import assert_rows_equal, at, to_sorted_tuples
from wardflow.operators import percentiles as pct
from wardflow.operators.ranges import assign_range_buckets
from wardflow.operators.running import running_totals
from wardflow.sources.storage import session_setting

TIMEOUTS = [10 + i * 1e-9 for i in range(2000)]


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Disable AQE coalescing, which would merge these small range partitions into one."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def test_range_buckets_balance_skewed_values_and_keep_ties_together(table):
    df = table("x double", [dict(x=x) for x in [0.001, *TIMEOUTS, 500.0] * 2])
    rows = sorted(to_sorted_tuples(assign_range_buckets(df, ["x"], "part")))
    buckets = [bucket for _, bucket in rows]
    assert buckets == sorted(buckets)
    assert len(set(rows)) == len(TIMEOUTS) + 2
    assert max(Counter(buckets).values()) < len(rows) / 4


def test_empty_input_produces_no_range_buckets(table):
    assert (
        to_sorted_tuples(assign_range_buckets(table("x double", []), ["x"], "part"))
        == []
    )


def test_percentiles_are_exact_across_buckets_of_skewed_values(table):
    groups = {
        "timeouts": TIMEOUTS + TIMEOUTS[:300],
        "wide": [-(1.5**i) for i in range(400)],
    }
    rows = [dict(name=name, x=x) for name, values in groups.items() for x in values]
    percents = (0, 13, 50, 95, 99)
    grouped = pct.group_distributions(
        table("name string, x double", rows), ["name"], "x", max_unbanded=9
    )
    actual = grouped.agg(
        *(pct.percentile(percent).alias(f"p{percent}") for percent in percents)
    )
    assert sorted(to_sorted_tuples(actual)) == [
        (name, *(brute_force.percentile(values, percent) for percent in percents))
        for name, values in groups.items()
    ]


@pytest.mark.parametrize("block_s", [None, 60])
def test_running_totals_accumulate_across_time_blocks_in_a_burst(table, block_s):
    rng = random.Random(2)
    events = [
        ("busy", at(100 + rng.randrange(400) / 1000), rng.choice([1, -1]))
        for _ in range(900)
    ]
    events += [
        (rng.choice(["busy", "calm"]), at(rng.randrange(600)), 1) for _ in range(100)
    ]
    df = table(
        "key string, ts timestamp, n long",
        [dict(key=k, ts=t, n=n) for k, t, n in events],
    )
    assert_rows_equal(
        running_totals(df, ["key"], "ts", ["n"], block_s),
        [
            (key, ts, sum(n for k, t, n in events if k == key and t <= ts))
            for key, ts, _ in events
        ],
    )
