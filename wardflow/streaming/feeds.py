"""Parquet file stream sources and backfills for streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from wardflow.functions.paths import percent_decode
from wardflow.sources.storage import Location, new_scratch_dir
from wardflow.sources.tables import SPLIT_BYTES
from wardflow.streaming.job import StreamJob

# By default, Spark ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "3650000d"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_file_stream(
    source: Location, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or all files that land under a directory, recursively.

    Files are read regardless of age, and ``column=value`` directories supply partition values.
    """
    reader = source.spark.readStream.schema(schema)
    reader = reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # Spark requires a directory or a glob, so express a single file's name as a glob.
    parent, separator, name = source.path.rpartition("/")
    df = reader.parquet(
        f"{parent}{separator}{{{name}}}" if source.is_file() else source.path
    )
    return df.select(
        *(_resolve_partition_column(field).alias(field.name) for field in df.schema)
    )


def _resolve_partition_column(field: StructField) -> Column:
    """Return the column's value, falling back to the partition value in the file path.

    Spark discovers partitions only at stream start, when the landing directory may be empty.
    """
    encoded = F.regexp_extract(
        "_metadata.file_path", f"(?i).*/{field.name}=([^/]*)/", 1
    )
    # The value is percent-encoded twice: once in the directory name and again in the URL.
    value = F.when(
        ~encoded.isin("", _NULL_PARTITION), percent_decode(percent_decode(encoded))
    )
    return F.coalesce(field.name, value.cast(field.dataType))


def backfill(
    job: StreamJob,
    table: Location,
    schema: str,
    arrival_col: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream an entire stored table through a new job and return the job's output table.

    Micro-batches hold about ``batch_bytes``, by default one file split per core. Table files are
    unordered, so time-dependent jobs must pass their arrival timestamp column as ``arrival_col``.
    A table larger than one batch is then range-partitioned by that column. These jobs evict old
    state; for all other jobs, the number of state partitions scales with the table size.
    """
    cores = table.spark.sparkContext.defaultParallelism
    n_bytes = table.size_bytes()
    batch_bytes = batch_bytes or SPLIT_BYTES * cores
    state_partitions = max(cores, math.ceil(n_bytes / SPLIT_BYTES / 8))
    if arrival_col is None:
        job.catch_up(read_file_stream(table, schema, batch_bytes), state_partitions)
    elif (n_batches := math.ceil(n_bytes / batch_bytes)) <= 1:
        job.catch_up(read_file_stream(table, schema), cores)
    else:
        _replay_in_order(job, table.read(schema), arrival_col, n_batches)
    return job.finish()


def backfill_tables(
    job: StreamJob,
    tables: Sequence[tuple[Location, str]],
    combine: Callable[..., DataFrame],
    arrival_col: str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Like ``backfill``, for several ``(location, schema)`` tables merged by ``combine``.

    Large tables are split at the same timestamps, so none runs ahead and accumulates in state.
    """
    cores = job.root.spark.sparkContext.defaultParallelism
    n_bytes = sum(table.size_bytes() for table, _ in tables)
    if (n_batches := math.ceil(n_bytes / (batch_bytes or SPLIT_BYTES * cores))) <= 1:
        job.catch_up(combine(*(read_file_stream(*source) for source in tables)), cores)
    else:
        combined_df = combine(*(table.read(schema) for table, schema in tables))
        _replay_in_order(job, combined_df, arrival_col, n_batches)
    return job.finish()


def _replay_in_order(
    job: StreamJob, df: DataFrame, arrival_col: str, n_batches: int
) -> None:
    scratch_dir = new_scratch_dir(df.sparkSession, "backfill")
    df = df.drop(*job.unused_columns)
    staging_dir = scratch_dir / "waiting"
    landing_dir = scratch_dir / "landed"
    cores = df.sparkSession.sparkContext.defaultParallelism
    staging_dir.write(
        _assign_time_ranges(df, arrival_col, n_batches), partition_by=["cut"]
    )
    # Directory moves are not atomic on object stores, so no query may run during a move.
    for partition in staging_dir.names("cut=*"):
        (staging_dir / partition).move_to(landing_dir / partition)
        job.catch_up(read_file_stream(landing_dir, df.schema.toDDL()), cores)


def _assign_time_ranges(df: DataFrame, arrival_col: str, n_ranges: int) -> DataFrame:
    """Assign rows to time ranges of similar row count, with IDs zero-padded to sort as strings."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = df.repartitionByRange(
        n_ranges * cores, arrival_col, F.xxhash64(*df.columns)
    )
    range_id = F.floor(F.spark_partition_id() / cores)
    return partitioned_df.withColumn("cut", F.format_string("%09d", range_id))
