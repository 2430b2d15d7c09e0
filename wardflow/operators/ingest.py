"""Validation and parsing of delivered CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wardflow.functions.csv_text import field_value, split_records
from wardflow.operators.copies import deduplicate
from wardflow.operators.frames import with_columns_computed_once
from wardflow.operators.joins import lookup_join
from wardflow.sources.storage import materialize

CORPUS_FILE_SCHEMA = (
    StructType()
    .add("condition_label", LongType())
    .add("medical_abstract", StringType())
)
LABELS_FILE_SCHEMA = (
    StructType().add("condition_label", LongType()).add("condition_name", StringType())
)

VERDICT_COLUMNS = ("file_id", "file_name", "expected_rows", "n_rows", "verdict")


def validate_files(files: DataFrame) -> DataFrame:
    """Parse each distinct file once, adding ``records``, ``record_no``, ``n_rows`` and ``verdict``.

    The input has one row per file, or one row per record if it has a ``record_no`` column. In the
    output, ``record_no`` is the index of the row's first record, so it is 0 in exactly one row per
    file. The verdict is the first match among ``unreadable`` (no header, an unclosed quote or a
    record with more fields than the header), ``bad_columns``, ``bad_count`` and ``ok``.
    """
    parsed = (
        _parse_record_rows(files)
        if "record_no" in files.columns
        else _parse_whole_files(files)
    )
    is_readable = F.col("widest") <= F.array_size("header")
    expected_header = F.when(
        F.col("file_kind") == "labels", F.lit(LABELS_FILE_SCHEMA.names)
    ).otherwise(F.lit(CORPUS_FILE_SCHEMA.names))
    verdict = (
        F.when(F.col("n_rows").isNull(), "unreadable")
        .when(F.transform("header", field_value) != expected_header, "bad_columns")
        .when(F.col("n_rows") == F.col("expected_rows"), "ok")
        .otherwise("bad_count")
    )
    with_row_counts = parsed.withColumn(
        "n_rows", F.when(is_readable, F.col("n_records") - 1)
    )
    return with_row_counts.withColumn("verdict", verdict).drop(
        "header", "widest", "n_records"
    )


def build_bronze_records(validated_files: DataFrame) -> DataFrame:
    """Return the typed records of the train and test files that passed ``validate_files``."""
    accepted = validated_files.filter(
        (F.col("verdict") == "ok") & F.col("file_kind").isin("train", "test")
    )
    records = accepted.select("*", F.posexplode("records").alias("nth", "fields"))
    values = records.withColumn("fields", F.transform("fields", field_value))
    label, text = (
        _try_cast_field(F.get("fields", i), field)
        for i, field in enumerate(CORPUS_FILE_SCHEMA)
    )
    return values.select(
        "file_id",
        (F.col("record_no") + F.col("nth")).alias("record_no"),
        F.col("file_kind").alias("origin"),
        label.alias("condition_label"),
        text.alias("text"),
    ).filter(F.col("record_no") > 0)


def _parse_whole_files(files: DataFrame) -> DataFrame:
    parsed = with_columns_computed_once(
        deduplicate(files, "file_id"), records=split_records("csv_text")
    )
    return parsed.withColumns(
        {
            "record_no": F.lit(0).cast("bigint"),
            "header": F.get("records", 0),
            "widest": F.array_max(F.transform("records", _field_count)),
            "n_records": F.array_size("records").cast("bigint"),
        }
    )


def _parse_record_rows(files: DataFrame) -> DataFrame:
    padded_text = F.concat(F.lit("\n"), "csv_text", F.lit("\n"))
    parsed = files.withColumn("records", split_records(padded_text))
    record = F.get("records", 0)
    file_stats = parsed.groupBy("file_id").agg(
        F.max(F.when(F.col("record_no") == 0, record)).alias("header"),
        F.max(_field_count(record)).alias("widest"),
        F.count("*").alias("n_records"),
    )
    return lookup_join(parsed, materialize(file_stats), ["file_id"])


def _field_count(record: Column) -> Column:
    """Count a record's fields. Malformed records get the maximum int, so they fail validation."""
    return F.coalesce(F.array_size(record), F.lit(2**31 - 1))


def _try_cast_field(value: Column, field: StructField) -> Column:
    """Cast the value to the field's type, returning null if it is empty or invalid."""
    is_valid = (
        value.rlike(r"\A[0-9]{1,18}\z") if field.dataType == LongType() else value != ""
    )
    return F.when(is_valid, value.try_cast(field.dataType))
