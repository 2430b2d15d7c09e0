"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from wardflow.sources.storage import materialize

MAX_BROADCAST_BYTES = 8 << 20
MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 1_000
SAMPLE_FRACTION = 0.01


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    Uses a broadcast join if ``lookup`` is small and a salted join otherwise. Its size is estimated
    first, so it should be cheap to read twice. ``how`` is any join type driven by the left side.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size, including nested values, fits ``MAX_BROADCAST_BYTES``."""
    sizes = (_estimate_bytes(F.col(field.name), field.dataType) for field in df.schema)
    row_bytes = sum(sizes, F.lit(16).cast("long"))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``rows`` to spread it across several tasks.

    Hot keys are detected by sampling, and only their ``lookup`` rows are replicated. Sampling
    affects the partitioning but never the join result.
    """
    max_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = F.least(
        F.ceil(F.count("*") / SAMPLE_FRACTION / ROWS_PER_SALT), F.lit(max_salts)
    )
    salt_counts = (
        rows.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .agg(salts_per_key.alias("_n"))
    )
    hot_keys = F.broadcast(
        materialize(
            salt_counts.filter("_n > 1").sort(F.desc("_n")).limit(MAX_SALTED_KEYS)
        )
    )
    n_salts = F.coalesce("_n", F.lit(1))
    salted = rows.join(hot_keys, list(keys), "left").select(
        *rows.columns, F.pmod(F.xxhash64(*rows.columns), n_salts).alias("_salt")
    )
    replicated = lookup.join(hot_keys, list(keys), "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StringType() | BinaryType():
            return 16 + F.zeroifnull(F.octet_length(value)).cast("long")
        case StructType():
            return sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in kind),
                F.lit(16),
            )
        case MapType():
            key_bytes = _estimate_bytes(F.map_keys(value), ArrayType(kind.keyType))
            return key_bytes + _estimate_bytes(
                F.map_values(value), ArrayType(kind.valueType)
            )
        case ArrayType() if isinstance(kind.elementType, NumericType):
            return 24 + 8 * F.zeroifnull(F.array_size(value)).cast("long")
        case ArrayType():
            zero = F.lit(0).cast("long")
            total = F.aggregate(
                value, zero, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
            )
            return 24 + F.zeroifnull(total)
    return F.lit(8)
