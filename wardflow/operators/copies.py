"""Deduplicate redelivered rows, even when the input is heavily skewed towards one key."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows with equal ``keys`` are identical.

    For batch input this is equivalent to the ``dropDuplicates`` plan. The aggregation is explicit
    because Spark does not reuse shuffles downstream of ``dropDuplicates`` when a plan branches.
    """
    if df.isStreaming:
        return df.where(_is_first_in_batch(df, *keys)).dropDuplicates(list(keys))
    first_values = [
        F.first(name).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*first_values)


def _is_first_in_batch(df: DataFrame, *keys: str) -> Column:
    """Flag the first occurrence of each key within an Arrow batch.

    On a stream, Spark drops duplicates only after the shuffle, so every row with a hot key would
    reach the same task. Filtering on this flag before the shuffle reduces that skew.
    """

    @F.pandas_udf("boolean")
    def is_first(keys_pdf: pd.DataFrame) -> pd.Series:
        return ~keys_pdf.duplicated()

    # Pass timestamps as epoch microseconds, because pandas only supports years 1678 to 2261.
    ts_cols = {name for name, dtype in df.dtypes if dtype == "timestamp"}
    key_cols = (
        F.unix_micros(name).alias(name) if name in ts_cols else name for name in keys
    )
    return is_first.asNondeterministic()(F.struct(*key_cols))
