"""DataFrame helpers for controlling query plans."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 1_000_000


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting predicate pushdown duplicate their evaluation.

    Catalyst pushes a filter through a projection by inlining the projected expression, which
    would parse the same value several times. It does not push one through a generator.
    """
    fields = [value.alias(name) for name, value in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``n_rows`` is within the limit, else let the join shuffle."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def explode_records(records: Iterable[dict[str, Column | str | float]]) -> Column:
    """Return a generator that explodes each row into one row per record. Strings are literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def create_local_df(
    spark: SparkSession, records: Iterable[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame, using Arrow to avoid launching Python tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(pa.Table.from_pylist(list(records), arrow_schema))
