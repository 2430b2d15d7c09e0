"""Exactly-once Parquet sinks whose write cost scales with the micro-batch size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.errors import MissingTableError
from wardflow.sources.storage import Location
from wardflow.sources.versions import VersionedOutput

COMPACTION_FACTOR = 32


class AppendSink:
    """An append-only table that writes one part per micro-batch.

    Parts are compacted to limit small files. By default, every 32nd part also includes the
    previous 31 batches, every 1,024th the previous 1,023, and so on.
    """

    def __init__(self, root: Location, merge_every: int = COMPACTION_FACTOR):
        self._parts = VersionedOutput(root)
        self._merge_every = merge_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        df = df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        if (span := self._span(batch_id)) > 1:
            previous_df = self._stored(batch_id - 1, after=batch_id - span)
            df = self._in_force(df.unionByName(previous_df), batch_id)
        with self._parts.commit(batch_id) as folder:
            folder.write(df)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the table snapshot after micro-batch ``as_of``, defaulting to the latest."""
        batch_id = self._parts.last_number() if as_of is None else as_of
        if batch_id is None:
            raise MissingTableError(
                f"no micro-batch has reached {self._parts.root.path}"
            )
        df = self._stored(batch_id)
        is_single_part = self._span(batch_id) > batch_id
        return (df if is_single_part else self._in_force(df, batch_id)).drop("_batch")

    def last_batch(self) -> int | None:
        return self._parts.last_number()

    def obsolete_folders(self) -> list[Location]:
        """List the folders of failed writes and of parts compacted before the last batch.

        Parts compacted by the last batch are retained because that batch may be replayed.
        """
        if (last_batch_id := self._parts.last_number()) is None:
            return []
        retained = {*self._paths(last_batch_id), *self._paths(last_batch_id - 1)}
        return [
            folder
            for folder in self._parts.folders_below(last_batch_id)
            if folder.path not in retained
        ]

    def _in_force(self, df: DataFrame, last_batch_id: int) -> DataFrame:
        """Return the rows that have not been superseded by a later batch."""
        return df

    def _span(self, batch_id: int) -> int:
        """Return the number of batches stored in the part that ends at ``batch_id``."""
        span = 1
        while (batch_id + 1) % (span * self._merge_every) == 0:
            span *= self._merge_every
        return span

    def _stored(self, last_batch_id: int, after: int = -1) -> DataFrame:
        return self._parts.root.spark.read.parquet(*self._paths(last_batch_id, after))

    def _paths(self, last_batch_id: int, after: int = -1) -> list[str]:
        paths = []
        while last_batch_id > after:
            paths.append(self._parts.get(last_batch_id).path)
            last_batch_id -= self._span(last_batch_id)
        return paths


class UpsertSink(AppendSink):
    """A table with one row per ``keys``: the first in ``ranked_by`` order, then the most recent.

    Upserts are merge-on-read: writes do not look up existing rows, and duplicates are resolved
    during compaction or at read time.
    """

    def __init__(
        self,
        root: Location,
        keys: Sequence[str],
        ranked_by: Sequence[Column | str] = (),
        merge_every: int = COMPACTION_FACTOR,
    ):
        super().__init__(root, merge_every)
        self._keys, self._ranked_by = keys, ranked_by

    def _in_force(self, df: DataFrame, last_batch_id: int) -> DataFrame:
        return deduplicate_by_key(df, self._keys, *self._ranked_by, F.desc("_batch"))


class TickSink(AppendSink):
    """A time series table that retains ``is_final`` rows and replaces the rest with each batch."""

    def _in_force(self, df: DataFrame, last_batch_id: int) -> DataFrame:
        return df.filter(F.col("is_final") | (F.col("_batch") == last_batch_id))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )
