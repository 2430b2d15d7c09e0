"""Corpus medallion layers: bronze (validated records), silver (cleaned texts) and gold (splits)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.errors import InvalidDeliveryError
from wardflow.jobs.concurrency import run_concurrently
from wardflow.operators import cleaning, ingest
from wardflow.operators.manifest import MANIFEST_SCHEMA, manifest
from wardflow.operators.split import GOLD_COLUMNS, SEED, split_silver
from wardflow.operators.taxonomy import Taxonomy
from wardflow.sources.storage import Location, new_scratch_dir
from wardflow.sources.versions import VersionedOutput

_VERDICTS_SCHEMA = "file_id bigint, file_name string, expected_rows bigint, n_rows bigint, verdict string"
_BRONZE_SCHEMA = "file_id bigint, record_no bigint, origin string, condition_label bigint, text string"
_SILVER_SCHEMA = "text string, category string, urgency string, n_chars int"
_GOLD_SCHEMA = f"doc_key string, {_SILVER_SCHEMA}, split string"


class CorpusLayers:
    """Builds and reads the three layers under one root.

    Building a layer replaces all of its tables atomically, so any step can be rerun, on its own or
    after an interruption, without duplicating rows or exposing a partially written layer.
    """

    def __init__(self, root: Location):
        self._spark = root.spark
        self._bronze = VersionedOutput(root / "bronze")
        self._silver = VersionedOutput(root / "silver")
        self._gold = VersionedOutput(root / "gold")

    def prepare(
        self,
        files: DataFrame,
        taxonomy: Taxonomy,
        strict: bool = False,
        seed: int = SEED,
    ) -> DataFrame:
        """Build every layer from the delivered files and return the ``summary``."""
        self.build_bronze(files, strict)
        self.build_silver(self.bronze(), taxonomy, strict)
        self.build_gold(self.silver(), seed)
        return self.summary()

    def summary(self) -> DataFrame:
        """Return one row with the valid file, failed file and record counts, plus the manifest."""
        validation_results = self.file_verdicts()
        is_ok = F.col("verdict") == "ok"
        return self.manifest().select(
            validation_results.agg(F.count_if(is_ok)).scalar().alias("n_files_ok"),
            validation_results.agg(F.count_if(~is_ok)).scalar().alias("n_files_failed"),
            self.bronze().agg(F.count("*")).scalar().alias("n_bronze"),
            "*",
        )

    def build_bronze(self, files: DataFrame, strict: bool = False) -> None:
        """Validate all files, ingest records from the valid ones and quarantine the rest.

        With ``strict``, any invalid file fails the step and leaves the layer unchanged. For a file
        read record by record, only the header is quarantined, since the source file still exists.
        """
        is_invalid = F.col("verdict") != "ok"
        parsed = ingest.validate_files(files).withColumns(
            {
                "csv_text": F.when(is_invalid, F.col("csv_text")),
                "records": F.when(~is_invalid, F.col("records")),
            }
        )
        validated = new_scratch_dir(self._spark, "checked-files").write(parsed)
        per_file = validated.filter(F.col("record_no") == 0)
        rejected = per_file.filter(is_invalid).select(
            *ingest.VERDICT_COLUMNS, "csv_text"
        )
        if strict and (examples := rejected.select("file_name", "verdict").take(10)):
            failures = ", ".join(f"{name} ({reason})" for name, reason in examples)
            raise InvalidDeliveryError(
                f"files that failed validation include {failures}"
            )
        with self._bronze.commit() as version_dir:
            run_concurrently(
                self._spark,
                lambda: (version_dir / "records").write(
                    ingest.build_bronze_records(validated)
                ),
                lambda: (version_dir / "verdicts").write(
                    per_file.select(*ingest.VERDICT_COLUMNS)
                ),
                lambda: (version_dir / "failed_files").write(rejected),
            )

    def build_silver(
        self, bronze: DataFrame, taxonomy: Taxonomy, strict: bool = False
    ) -> None:
        """Clean labelled rows, also writing the unknown-label rejects and the cleaning counts.

        With ``strict``, an unknown label fails the step before anything is written.
        """
        if strict:
            cleaning.require_known_labels(bronze, taxonomy)
        with self._silver.commit() as version_dir:
            run_concurrently(
                self._spark,
                lambda: (version_dir / "texts").write(
                    cleaning.build_silver_texts(bronze, taxonomy)
                ),
                lambda: (version_dir / "rejects").write(
                    cleaning.select_unknown_rows(bronze, taxonomy)
                ),
                lambda: (version_dir / "funnel").write(
                    cleaning.funnel(bronze, taxonomy)
                ),
            )

    def build_gold(self, silver: DataFrame, seed: int = SEED) -> None:
        """Assign silver rows to splits and write them partitioned by split, with a manifest."""
        with self._gold.commit() as version_dir:
            gold = (version_dir / "texts").write(
                split_silver(silver, seed), partition_by=["split"]
            )
            (version_dir / "manifest").write(manifest(gold))

    def bronze(self) -> DataFrame:
        return (self._bronze.latest() / "records").read(_BRONZE_SCHEMA)

    def file_verdicts(self) -> DataFrame:
        return (self._bronze.latest() / "verdicts").read(_VERDICTS_SCHEMA)

    def failed_files(self) -> DataFrame:
        return (self._bronze.latest() / "failed_files").read()

    def silver(self) -> DataFrame:
        return (self._silver.latest() / "texts").read(_SILVER_SCHEMA)

    def rejected_rows(self) -> DataFrame:
        return (self._silver.latest() / "rejects").read()

    def funnel(self) -> DataFrame:
        return (self._silver.latest() / "funnel").read()

    def has_gold(self) -> bool:
        return self._gold.exists()

    def gold(self) -> DataFrame:
        """Read all gold texts. Filtering on ``split`` prunes the other partitions."""
        return (self._gold.latest() / "texts").read(_GOLD_SCHEMA).select(*GOLD_COLUMNS)

    def manifest(self) -> DataFrame:
        return (self._gold.latest() / "manifest").read(MANIFEST_SCHEMA)
