"""Helpers for Hadoop-compatible file systems and the cluster's shared scratch space."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Location:
    """A file or directory, addressed by a Hadoop path such as ``hdfs://...`` or ``s3a://...``.

    Methods never overwrite or delete data: writing to an existing path raises an error.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def write(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` and return a DataFrame backed by the written files."""
        df.write.format(file_format).partitionBy(*partition_by).save(self.path)
        return self.read(df.schema, file_format).select(*df.columns)

    def read(
        self, schema: StructType | str | None = None, file_format="parquet"
    ) -> DataFrame:
        """Read the dataset, failing on JSON records that do not match ``schema``."""
        return self.spark.read.load(self.path, file_format, schema, mode="FAILFAST")

    def write_note(self, value: Any) -> None:
        """Write ``value`` as a small JSON metadata file."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()

    def read_note(self) -> Any:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def touch(self) -> None:
        file_system, path = self._resolve()
        file_system.create(path, False).close()

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or ``[]`` if the directory is missing."""
        file_system, path = (self / pattern)._resolve()
        return sorted(
            entry.getPath().getName() for entry in file_system.globStatus(path) or ()
        )

    def file_names(self) -> list[str]:
        """List file names non-recursively, including hidden files that Spark ignores."""
        file_system, path = self._resolve()
        entries = file_system.listStatus(path)
        return [entry.getPath().getName() for entry in entries if entry.isFile()]

    def copy_to(self, target: Location) -> None:
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        copy = self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(*self._resolve(), *target._resolve(), False, False, hadoop_conf)

    def move_to(self, target: Location) -> None:
        file_system, path = self._resolve()
        _, destination = target._resolve()
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(path, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def size_bytes(self) -> int:
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def new_scratch_dir(spark: SparkSession, prefix: str) -> Location:
    """Return a unique directory path in the shared scratch space."""
    return Location(spark, _checkpoint_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared scratch space so the result survives executor loss."""
    _checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialize``, for large results: write compressed Parquet to allow column pruning."""
    return _write_compactly(new_scratch_dir(df.sparkSession, prefix), df)


class ScratchSpace:
    """Temporary directory for a job's intermediate tables, deleted when the context exits.

    The job's results must not depend on these tables: pass them through the module-level
    ``store`` first.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = new_scratch_dir(spark, prefix)
        self._tables: dict[str, Location] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)

    def __truediv__(self, name: str) -> Location:
        return self._folder / name

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back, then delete any previous table with the same name."""
        previous_dir = self._tables.get(name)
        self._tables[name] = self._folder / uuid.uuid4().hex
        stored_df = _write_compactly(self._tables[name], df)
        if previous_dir:
            self._remove(previous_dir)
        return stored_df

    @staticmethod
    def _remove(location: Location) -> None:
        file_system, path = location._resolve()
        file_system.delete(path, True)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def _write_compactly(location: Location, df: DataFrame) -> DataFrame:
    """Write zstd Parquet and read it back, letting Spark delete shuffle files no longer needed."""
    with session_setting(location.spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(location.path, compression="zstd")
    return location.read(df.schema)


def _checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out: on a cluster, a temporary folder would not
    be the same folder on every machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wardflow-"))
    return sc.getCheckpointDir()
