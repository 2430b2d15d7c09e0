"""Exact percentiles for groups of any size.

Percentile ``q`` of ``n`` values is the sorted value at zero-based index ``floor(n * q)``.

Spark's exact ``percentile`` collects a group's values in one task. This module pre-aggregates by
value, then splits high-cardinality groups into range buckets (bands) of roughly equal size. Each
band is ranked independently, and only the band totals are combined to compute rank offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wardflow.operators.frames import broadcast_if_small
from wardflow.operators.ranges import assign_range_buckets
from wardflow.sources.storage import materialize

REPORTED_PERCENTS = (50, 95, 99)
MAX_UNBANDED_VALUES = 100_000


def group_distributions(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    aggregates: Mapping[str, Column] | None = None,
    max_unbanded: int = MAX_UNBANDED_VALUES,
) -> GroupedData:
    """Rank non-null values and group them by non-null ``keys`` for this module's aggregations.

    ``aggregates`` are computed per key and value, and can be aggregated further by name. The
    aggregate ``n`` is the weight, and defaults to the row count.
    """
    keys, aggregates = list(keys), {"n": F.count("*"), **(aggregates or {})}
    counts = materialize(
        df.withColumn("value", F.col(value) if isinstance(value, str) else value)
        .filter(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    large_groups = (
        counts.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_unbanded)
        .select(*keys)
    )
    if (n_large_groups := large_groups.count()) == 0:
        return _with_ranks(counts, keys, "value").groupBy(*keys)
    large_groups = broadcast_if_small(large_groups, n_large_groups)
    return (
        _with_ranks(counts.join(large_groups, keys, "anti"), keys, "value")
        .unionByName(_with_banded_ranks(counts.join(large_groups, keys, "semi"), keys))
        .groupBy(*keys)
    )


def percentile(percent: int) -> Column:
    index = f"least(_total * {percent} DIV 100, _total - 1)"
    return F.expr(f"min(value) FILTER (WHERE _rank > {index})")


def size() -> Column:
    return F.sum("n")


def mean() -> Column:
    return F.sum(F.col("value").cast("double") * F.col("n")) / size()


def sample_stddev() -> Column:
    """Return the sample standard deviation, or null for a single value.

    Values are shifted by the group minimum to avoid catastrophic cancellation.
    """
    shifted = (F.col("value") - F.col("_least")).cast("double")
    total = F.sum(shifted * F.col("n"))
    sum_squares = F.sum(shifted * shifted * F.col("n"))
    centered_sum_squares = F.greatest(sum_squares - total * total / size(), F.lit(0.0))
    return F.sqrt(F.try_divide(centered_sum_squares, size() - 1))


def _with_ranks(counts: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Add the cumulative weight ``_rank``, total weight ``_total`` and min ``_least`` per key."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    start = Window.unboundedPreceding
    unbounded_window = window.rowsBetween(start, Window.unboundedFollowing)
    return counts.withColumns(
        {
            "_rank": F.sum("n").over(window.rowsBetween(start, Window.currentRow)),
            "_total": F.sum("n").over(unbounded_window),
            "_least": F.min("value").over(unbounded_window),
        }
    )


def _with_banded_ranks(counts: DataFrame, keys: list[str]) -> DataFrame:
    banded = assign_range_buckets(counts, [*keys, "value"], "_band")
    band_keys = [*keys, "_band"]
    band_stats = banded.groupBy(*band_keys).agg(
        F.sum("n").alias("n"), F.min("value").alias("value")
    )
    band_stats = _with_ranks(band_stats, keys, "_band")
    offsets = band_stats.selectExpr(
        *band_keys, "_rank - n AS _below", "_total", "_least"
    )
    local_ranks = _with_ranks(banded, band_keys, "value").drop("_total", "_least")
    ranked = local_ranks.join(offsets, band_keys).withColumn(
        "_rank", F.expr("_below + _rank")
    )
    return ranked.drop("_band", "_below")
