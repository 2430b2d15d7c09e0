"""Streaming inference for triage API calls."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from wardflow.operators import calls
from wardflow.operators.models import LinearModels
from wardflow.operators.scoring import Scorer
from wardflow.sources.storage import Location, materialize
from wardflow.streaming.job import StreamJob
from wardflow.streaming.sinks import AppendSink


class CallScoring(StreamJob):
    """Appends one prediction per accepted text and writes rejected calls to a separate table.

    The model is snapshotted at job creation, so a release during the run cannot mix model versions.
    Redelivered calls are deduplicated, no matter how late they arrive.
    """

    def __init__(self, root: Location, model: LinearModels):
        super().__init__(root)
        self._scorer = Scorer(replace(model, terms=materialize(model.terms)))
        self._predictions = AppendSink(root / "predictions")
        self._rejected = AppendSink(root / "rejected")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return calls.validate_calls(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self._rejected.write(calls.build_rejections(batch_df), batch_id)
            self._predictions.write(
                self._scorer.predict(calls.explode_call_items(batch_df)), batch_id
            )
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        return self._predictions.read()

    def rejected(self) -> DataFrame:
        return self._rejected.read()
