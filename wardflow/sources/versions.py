"""Atomic replacement of a directory of tables on non-transactional file systems."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wardflow.errors import MissingTableError
from wardflow.sources.storage import Location


class VersionedOutput:
    """An output stored as numbered, immutable versions.

    Each attempt writes to its own directory and commits by creating an empty marker file. Readers
    resolve versions through the markers, so a failed job leaves the previous version in place, and
    tables written together become visible atomically. Assumes a single writer at a time.
    Superseded directories are retained; cleaning them up is the storage owner's responsibility.
    """

    def __init__(self, root: Location):
        self.root = root
        self._markers = root / "_committed"

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator[Location]:
        """Yield an empty directory and commit it if the block exits without an error.

        ``version`` defaults to the next available number. If it is already committed, as when a
        stream replays a micro-batch, the existing commit is kept.
        """
        if version is None:
            last_version = self.last_number()
            version = 0 if last_version is None else last_version + 1
        attempt_id = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        yield self.root / attempt_id
        if self.get(version) is None:
            (self._marker_folder(version) / attempt_id).touch()

    def get(self, version: int) -> Location | None:
        names = self._marker_folder(version).names(f"{version:010d}-*")
        return self.root / names[0] if names else None

    def all(self) -> list[Location]:
        """Return the committed directories, oldest first."""
        return [self.root / name for name in self._markers.names("*/*")]

    def folders_below(self, version: int) -> list[Location]:
        """Return all attempt directories for earlier versions, whether committed or not."""
        names = self.root.names("[0-9]*-*")
        return [
            self.root / name for name in names if int(name.partition("-")[0]) < version
        ]

    def last_number(self) -> int | None:
        for shard in reversed(self._markers.names()):
            if names := (self._markers / shard).names():
                return int(names[-1].partition("-")[0])
        return None

    def exists(self) -> bool:
        return self.last_number() is not None

    def latest(self) -> Location:
        if (version := self.last_number()) is None:
            raise MissingTableError(f"nothing has been committed to {self.root.path}")
        return self.get(version)

    def _marker_folder(self, version: int) -> Location:
        """Shard markers 1,000 per directory to keep listing fast for long-running streams."""
        return self._markers / f"{version // 1000:07d}"


class Table:
    """A versioned dataset that is fully replaced on each write."""

    def __init__(self, root: Location, schema: str, file_format: str = "parquet"):
        self._versions = VersionedOutput(root)
        self._schema = schema
        self._file_format = file_format

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as a new version and read it back. It may be derived from this table."""
        with self._versions.commit() as version_dir:
            version_dir.write(df, self._file_format)
        return self.read()

    def exists(self) -> bool:
        return self._versions.exists()

    def read(self) -> DataFrame:
        return self._versions.latest().read(self._schema, self._file_format)
