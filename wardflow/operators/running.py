"""Ordered window calculations that stay parallel when keys are skewed.

A window partitioned by key puts all of a key's rows into one task. This module splits them into
time blocks instead. Windows run within a block, and only one summary row per block is propagated
to the others. Keys and timestamps must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.clock import period_start
from wardflow.operators.ranges import assign_range_buckets


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    block_s: int | None = None,
) -> DataFrame:
    """Replace each value column with its cumulative sum per key, including the current timestamp.

    By default, blocks have roughly equal row counts, so a burst spans several. For rows with a
    bounded rate, such as one per tick, fixed blocks of ``block_s`` seconds save a shuffle.
    """
    with_blocks, block_keys = _assign_time_blocks(df, keys, time_col, block_s)
    prior_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = with_blocks.groupBy(*block_keys).agg(
        *(
            F.sum(F.sum(name)).over(prior_blocks).alias(f"_opening_{name}")
            for name in value_cols
        )
    )
    running_window = Window.partitionBy(*block_keys).orderBy(time_col)
    totals = {
        name: F.sum(name).over(running_window)
        + F.coalesce(f"_opening_{name}", F.lit(0))
        for name in value_cols
    }
    return (
        with_blocks.join(offsets, block_keys, "left")
        .withColumns(totals)
        .select(*df.columns)
    )


def with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    block_s: int,
    following: bool = False,
) -> DataFrame:
    """Add ``output_col`` with the nearest non-null ``value_col`` among the key's preceding rows.

    ``order_cols`` must start with a timestamp and be unique within a key. With ``following``, the
    rows after each row are searched instead.
    """
    direction, boundary_agg = (F.desc, F.min_by) if following else (F.asc, F.max_by)

    def nearest_non_null(
        column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ):
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return F.last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    with_blocks, block_keys = _assign_time_blocks(df, keys, order_cols[0], block_s)
    sort_key = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    boundary_values = with_blocks.groupBy(*block_keys).agg(
        boundary_agg(value_col, F.when(F.col(value_col).isNotNull(), sort_key)).alias(
            "_edge"
        )
    )
    fill_values = boundary_values.select(
        *block_keys, nearest_non_null("_edge", keys, ["_block"]).alias("_carried")
    )
    return with_blocks.join(fill_values, block_keys, "left").select(
        *df.columns,
        F.coalesce(
            nearest_non_null(value_col, block_keys, order_cols), "_carried"
        ).alias(output_col),
    )


def _assign_time_blocks(
    df: DataFrame, keys: Sequence[str], time_col: str, block_s: int | None
) -> tuple[DataFrame, list[str]]:
    block_keys = [*keys, "_block"]
    if block_s is None:
        with_blocks = assign_range_buckets(df, [*keys, time_col], "_block")
    else:
        with_blocks = df.withColumn("_block", period_start(time_col, block_s))
    # Spark would infer these filters only for the summary side of the join. Applying them to both
    # sides keeps the two plans identical, so ``df`` is computed once.
    for key in block_keys:
        with_blocks = with_blocks.filter(F.col(key).isNotNull())
    return with_blocks, block_keys
