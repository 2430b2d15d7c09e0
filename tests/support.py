"""Helpers for comparing query results with expected rows."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

MIDNIGHT = datetime(2026, 3, 2, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timezone-aware UTC timestamps."""
    return df.toArrow().to_pylist()


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sort_rows(zip(*values, strict=True))


def read_parquet_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float values first, so rounding error cannot change the order."""

    def sort_key(row):
        exact_values = [(v is None, v) for v in row if not isinstance(v, float | list)]
        return str(exact_values), [v for v in row if isinstance(v, float)]

    utc_rows = (
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in r)
        for r in rows
    )
    return sorted(utc_rows, key=sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = (
        to_sorted_tuples(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sort_rows(expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=False)
        if not _is_close(a, b)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (got, wanted): {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: DataFrame | pa.Table, sql: str, data_dir: Path | str
) -> None:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = conn.sql(sql).to_arrow_table()
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert [(f.name, f.type.id) for f in actual_table.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert_rows_equal(actual_table, expected)


def _is_close(a, b) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
