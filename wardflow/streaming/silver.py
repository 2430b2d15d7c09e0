"""Streaming upserts of labelled rows into the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.digest import doc_key
from wardflow.operators import cleaning
from wardflow.operators.copies import deduplicate
from wardflow.operators.taxonomy import Taxonomy
from wardflow.sources.storage import Location
from wardflow.streaming.job import StreamJob
from wardflow.streaming.sinks import AppendSink, UpsertSink


class SilverUpsert(StreamJob):
    """Inserts new texts and updates existing ones when a higher-precedence label arrives.

    The state store tracks the labels seen for each ``doc_key`` so that duplicates are dropped.
    The sink resolves each text to its highest-precedence label, so a micro-batch never needs to
    look up existing rows. The taxonomy must not change for the lifetime of the table.
    """

    def __init__(self, root: Location, taxonomy: Taxonomy):
        super().__init__(root)
        self._taxonomy = taxonomy
        self._silver = UpsertSink(
            root / "silver", ["doc_key"], ranked_by=["precedence"]
        )
        self._rejected = AppendSink(root / "rejected")

    def transform(self, stream: DataFrame) -> DataFrame:
        df = stream.withColumnRenamed("medical_abstract", "text")
        valid_df = cleaning.select_known_rows(
            df, self._taxonomy, cleaning.MIN_CHARS
        ).select("*", doc_key())
        deduplicated_df = deduplicate(valid_df, "doc_key", "precedence").select(
            *df.columns
        )
        return deduplicated_df.unionByName(
            cleaning.select_unknown_rows(df, self._taxonomy)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        resolved_df = cleaning.resolve_labels(
            cleaning.select_known_rows(batch, self._taxonomy), self._taxonomy, "text"
        ).select(doc_key(), "*", F.length("text").alias("n_chars"))
        batch.persist()
        try:
            self._rejected.write(
                cleaning.select_unknown_rows(batch, self._taxonomy), batch_id
            )
            self._silver.write(resolved_df, batch_id)
        finally:
            batch.unpersist()

    def read(self) -> DataFrame:
        return self._silver.read().drop("precedence")

    def rejected(self) -> DataFrame:
        return self._rejected.read()
