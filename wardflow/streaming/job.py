"""Base class for the streaming job lifecycle: starting, stopping and resuming."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.clock import TICK_S
from wardflow.sources.storage import Location, session_setting
from wardflow.streaming.sinks import AppendSink

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
_query_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint under ``root``.

    A new job with the same root resumes from the checkpoint. Spark replays an interrupted
    micro-batch, and table writes are idempotent per batch ID.
    """

    output_mode = "append"
    # Input columns that the job never reads, so a backfill need not copy them.
    unused_columns: Sequence[str] = ()
    # Whether output is triggered by the watermark or processing time. If not, state eviction can
    # wait for the next micro-batch that has data.
    emits_without_data = False

    def __init__(self, root: Location):
        self.root = root

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform``'s output to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's main table as of the last micro-batch."""

    def finish(self) -> DataFrame:
        """Mark the input as permanently ended and return the main table."""
        return self.read()

    def obsolete_folders(self) -> list[Location]:
        """Return the directories no longer needed by new readers or replayed micro-batches.

        Age-based cleanup is unsafe because some old parts stay in use. The caller handles deletion.
        """
        sinks = (
            value for value in vars(self).values() if isinstance(value, AppendSink)
        )
        return [directory for sink in sinks for directory in sink.obsolete_folders()]

    def start(
        self,
        stream_df: DataFrame,
        state_partitions: int | None = None,
        every_s: int = TICK_S,
    ) -> StreamingQuery:
        """Start the job, which runs until the returned query is stopped.

        ``state_partitions`` cannot change after the first start, so size it for future traffic.
        It defaults to the session's number of shuffle partitions.
        """
        return self._start(
            stream_df, state_partitions, processingTime=f"{every_s} seconds"
        )

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Like ``start``, but block until all available data is processed, then stop."""
        query = self._start(stream_df, state_partitions, availableNow=True)
        query.awaitTermination()
        return query

    def _start(
        self, df: DataFrame, state_partitions: int | None, **trigger
    ) -> StreamingQuery:
        settings = _apply_stream_defaults(
            df.sparkSession, state_partitions, self.emits_without_data
        )
        with _query_start_lock, settings:
            return (
                self.transform(df)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", (self.root / "checkpoint").path)
                .foreachBatch(self.store)
                .trigger(**trigger)
                .start()
            )


@contextmanager
def _apply_stream_defaults(
    spark: SparkSession, state_partitions: int | None, needs_empty_batches: bool
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, plus the job's overrides.

    A query copies the session config when it starts.
    """
    defaults = {
        # Deduplication state grows too large for the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        _NO_DATA_BATCHES_CONF: "false",
    }
    overrides = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if needs_empty_batches:
        overrides[_NO_DATA_BATCHES_CONF] = "true"
    if state_partitions is not None:
        overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
    with ExitStack() as stack:
        for key, value in overrides.items():
            stack.enter_context(session_setting(spark, key, value))
        yield
