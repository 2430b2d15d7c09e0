import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, settings
from wardflow.operators import joins

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def sides(spark):
    """Return skewed rows (half with key 0, a few null) and a lookup with two rows for most keys."""
    skewed = spark.range(40_000).selectExpr(
        "nullif(id % 2 * id % 1000, 7) AS key", "id"
    )
    return skewed, spark.range(1_800).selectExpr("id DIV 2 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(sides, how):
    skewed, lookup = sides
    assert_rows_equal(
        joins.salted_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_skewed_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, sides, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined = joins.lookup_join(*sides, ["key"], "left_semi")
        sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert max(sizes) < sum(sizes) / 3


@pytest.mark.parametrize(
    "nested",
    [
        "struct(text)",
        "array(text)",
        "map(id, text)",
        "array(struct(array(text, NULL)))",
    ],
)
def test_broadcast_size_estimate_includes_nested_values(spark, monkeypatch, nested):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5_000)
    texts = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    assert joins.fits_broadcast(texts.filter("id < 3").selectExpr(f"{nested} AS value"))
    assert not joins.fits_broadcast(texts.selectExpr(f"{nested} AS value"))
