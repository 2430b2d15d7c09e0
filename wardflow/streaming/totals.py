"""Running totals over the full history of a log.

Late rows must be counted and deduplicated regardless of their delay, so there is no watermark and
the state store retains every row's deduplication key. State is partitioned across the cluster by
that key and stored on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.histogram import DURATION_BUCKETS
from wardflow.operators import counters, logs
from wardflow.sources.storage import Location
from wardflow.streaming.job import StreamJob
from wardflow.streaming.sinks import UpsertSink


class PredictedMix(StreamJob):
    """Counts successful predictions per urgency class from the prediction log."""

    output_mode = "update"

    def __init__(self, root: Location):
        super().__init__(root)
        self._totals = UpsertSink(root / "totals", ["predicted"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return counters.class_totals(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._totals.write(batch, batch_id)

    def read(self) -> DataFrame:
        return self._totals.read().select("*", counters.class_share())


class LatencyHistograms(StreamJob):
    """Maintains a cumulative latency histogram per instance and endpoint from the request log."""

    output_mode = "update"
    _KEYS = ("instance_name", "endpoint")

    def __init__(self, root: Location):
        super().__init__(root)
        self._histograms = UpsertSink(root / "histograms", self._KEYS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            logs.get_completed_requests(stream)
            .groupBy(*self._KEYS)
            .agg(
                DURATION_BUCKETS.observe("duration_s").alias("counts"),
                F.sum("duration_s").alias("value_sum"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._histograms.write(batch, batch_id)

    def read(self) -> DataFrame:
        buckets = F.inline(DURATION_BUCKETS.entries("counts"))
        return self._histograms.read().select(*self._KEYS, buckets, "value_sum")
