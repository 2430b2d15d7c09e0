"""Range partitioning into buckets of roughly equal size, regardless of value distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.sources.storage import materialize


def assign_range_buckets(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a bucket ID as ``output_col`` that increases with ``order_cols``. Ties share a bucket.

    Each bucket holds about one shuffle partition's share of the rows. Spark samples the range
    boundaries, so the result is materialized to ensure that every reader sees the same buckets.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(
            output_col, F.spark_partition_id()
        )
    )
