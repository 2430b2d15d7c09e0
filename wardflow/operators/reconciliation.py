"""Reconciles the request log with the prediction log to find unmatched rows.

Rows match if they share a ``request_id`` and their timestamps differ by at most ``MAX_OFFSET_S``.
A gap is an unmatched successful triage request (``no_prediction``) or any unmatched prediction
(``no_request``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.clock import MICROS
from wardflow.operators.calls import BATCH_ENDPOINT, SINGLE_ENDPOINT, STATUS_OK
from wardflow.operators.copies import deduplicate

MAX_OFFSET_S = 30
TRIAGE_ENDPOINTS = (SINGLE_ENDPOINT, BATCH_ENDPOINT)
REQUEST_POS = -1
GAP_COLUMNS = ("gap_kind", "request_id", "pos", "ts", "instance_name", "endpoint")


def both_logs(request_log: DataFrame, prediction_log: DataFrame) -> DataFrame:
    """Union two batch or two streaming logs. ``gap_kind`` is the gap to report if unmatched."""
    common_cols = ("request_id", "ts", "logged_at", "instance_name", "endpoint")
    expects_prediction = (F.col("status_code") == STATUS_OK) & F.col("endpoint").isin(
        *TRIAGE_ENDPOINTS
    )
    requests = request_log.select(
        *common_cols,
        F.lit(True),
        F.lit(REQUEST_POS),
        F.when(expects_prediction, "no_prediction"),
    )
    predictions = prediction_log.select(
        *common_cols, F.lit(False), "pos", F.lit("no_request")
    )
    return requests.union(predictions).toDF(
        *common_cols, "is_request", "pos", "gap_kind"
    )


def find_gaps(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row per gap, after deduplicating the requests and predictions of ``both_logs``.

    On streams with a watermark on ``ts``, a gap is emitted once a match can no longer arrive.
    """
    unique_requests = deduplicate(
        requests.select(*GAP_COLUMNS), "request_id", "ts"
    ).alias("asked")
    unique_predictions = deduplicate(
        predictions.select(*GAP_COLUMNS), "request_id", "pos", "ts"
    ).alias("told")
    offset = f"INTERVAL {MAX_OFFSET_S} SECONDS"
    join_condition = F.expr(f"""asked.request_id = told.request_id
        AND told.ts >= asked.ts - {offset} AND told.ts <= asked.ts + {offset}""")
    return (
        unique_requests.join(unique_predictions, join_condition, "full")
        .filter("asked.request_id IS NULL OR told.request_id IS NULL")
        .select(
            *(
                F.coalesce(f"asked.{name}", f"told.{name}").alias(name)
                for name in GAP_COLUMNS
            )
        )
        .filter("gap_kind IS NOT NULL")
    )


def find_unreconciled_ids(
    logs: DataFrame, after_micros: int, before_micros: int
) -> DataFrame:
    """Return each ``request_id`` in a time range of ``both_logs`` that may affect a gap.

    ``logs`` must contain all rows with a ``ts`` between the two bounds. A call is reconciled if it
    has no gaps and is too far from the bounds to match any row outside the range. Excluding
    reconciled calls does not change the result of ``find_gaps`` on the full logs.
    """
    ts_micros = F.unix_micros("ts")
    tolerance_micros = MAX_OFFSET_S * MICROS
    min_ts = F.min(ts_micros)
    max_ts = F.max(ts_micros)
    in_both_logs = F.min("is_request") != F.max("is_request")
    has_no_gap = (in_both_logs & (max_ts - min_ts <= tolerance_micros)) | (
        F.count("gap_kind") == 0
    )
    is_within_bounds = (min_ts > after_micros + tolerance_micros) & (
        max_ts < before_micros - tolerance_micros
    )
    calls = logs.groupBy("request_id").agg(
        (has_no_gap & is_within_bounds).alias("is_settled")
    )
    return calls.filter("NOT is_settled OR request_id IS NULL").select("request_id")
