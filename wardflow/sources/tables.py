"""Schemas and readers for the input tables."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.storage import Location

SPLIT_BYTES = 128 << 20

SCHEMAS = {
    "abstracts": """
        row_id bigint, origin string, loaded_at timestamp, condition_label bigint,
        medical_abstract string""",
    "corpus_files": """
        file_id bigint, file_name string, file_kind string, expected_rows bigint,
        csv_text string""",
    "taxonomy": "condition_label bigint, condition_name string, urgency string, severity int",
    "documents": "doc_id bigint, text string, lang string",
    "model_store": """
        model_id bigint, slot string, trained_at timestamp, model_version string,
        b_attention double, b_normal double, b_urgent double""",
    "model_terms": """
        model_id bigint, term string, idf double,
        w_attention double, w_normal double, w_urgent double""",
    "run_events": """
        event_id bigint, run_id string, ts timestamp, event_type string, model_name string,
        fit_s double, size_kb double, n_train bigint, val_score double, test_score double,
        min_score double, backend string""",
    "api_calls": "call_id bigint, ts timestamp, endpoint string, payload string",
    "request_log": """
        request_id bigint, ts timestamp, logged_at timestamp, instance_name string,
        endpoint string, http_method string, status_code int, duration_s double""",
    "prediction_log": """
        request_id bigint, pos int, ts timestamp, logged_at timestamp, instance_name string,
        endpoint string, backend string, model_version string, outcome string, predicted string,
        confidence double, inference_s double""",
    "heartbeats": "instance_name string, ts timestamp, is_up boolean, requests_total bigint",
    "bench_samples": """
        bench_id bigint, started_at timestamp, stage string, backend string, seq bigint,
        latency_ns bigint""",
    "load_samples": """
        sample_id bigint, test_id bigint, instance_name string, backend string,
        sent_at timestamp, latency_ms double, status_code int, error_text string""",
}


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` (a file or directory) with its declared schema."""
    return table_location(spark, data_dir, name).read(SCHEMAS[name])


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled corpus, renaming the abstract column to ``text`` as operators expect."""
    return read_table(spark, data_dir, "abstracts").withColumnRenamed(
        "medical_abstract", "text"
    )


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table across all cores by a unique key before expensive processing.

    A table with few Parquet row groups would otherwise leave most cores idle. Tables with at least
    one file or one full split per core are returned unchanged to avoid a shuffle.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    file_sizes = (Location(spark, unquote(file)).size_bytes() for file in files)
    is_small = len(files) < cores and sum(file_sizes) < cores * SPLIT_BYTES
    return df.repartition(cores, key) if is_small else df
