"""Filtered, deduplicated views of the request and prediction logs, for batch and streaming.

Collectors deliver at least once, so every view is deduplicated. Filters are applied first, and
Spark prunes the columns that the caller does not use before the deduplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.copies import deduplicate

# Metrics scrapes are excluded because they do not reflect service traffic.
SCRAPE_ENDPOINT = "/metrics"
# The service aims to keep the p95 of request latency below this.
LATENCY_OBJECTIVE_S = 0.1


def get_monitored_requests(request_log: DataFrame) -> DataFrame:
    """Return all monitored requests, including those that ended in an unhandled exception."""
    return _deduplicate_log(
        request_log.filter(F.col("endpoint") != SCRAPE_ENDPOINT), "request_id"
    )


def get_completed_requests(request_log: DataFrame) -> DataFrame:
    """Return the monitored requests that have a status code."""
    return get_monitored_requests(request_log.filter(F.col("status_code").isNotNull()))


def predictions(prediction_log: DataFrame) -> DataFrame:
    """Return one row per scored text and one per failed call."""
    return _deduplicate_log(prediction_log, "request_id", "pos")


def get_successful_predictions(prediction_log: DataFrame) -> DataFrame:
    return predictions(prediction_log.filter(is_success()))


def is_success() -> Column:
    return F.col("outcome") == "success"


def error_kind() -> Column:
    """Classify an error as ``client``, ``server`` or ``unhandled``; null if there is no error."""
    status = F.col("status_code")
    return (
        F.when(status.isNull(), "unhandled")
        .when(status >= 500, "server")
        .when(status >= 400, "client")
    )


def _deduplicate_log(log: DataFrame, *keys: str) -> DataFrame:
    # Duplicates share a timestamp. Adding it to the key lets a watermarked stream evict old state.
    return deduplicate(log, *keys, *(["ts"] if log.isStreaming else []))
