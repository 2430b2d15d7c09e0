"""Validate triage calls and build their responses.

A single call is the JSON object ``{"texto": text}``. A batch is ``{"laudos": [single, ...]}``.
Any validation error rejects the whole call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import json_values as js
from wardflow.operators.copies import deduplicate
from wardflow.operators.frames import with_columns_computed_once
from wardflow.operators.scoring import Scorer

# The wire format and limits of the triage service.
SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"
TEXT_KEY = "texto"
BATCH_KEY = "laudos"
MIN_TEXT_CHARS = 20
MAX_TEXT_CHARS = 20_000
MAX_BATCH_ITEMS = 100
STATUS_OK = 200
STATUS_REJECTED = 422


def validate_calls(calls: DataFrame) -> DataFrame:
    """Return one row per ``call_id`` with its ``faults`` in input order and, if valid, ``texts``.

    Each fault has a ``field_path`` and a ``reason``: missing, invalid, too_short or too_long.
    """
    payload = F.col("payload")
    is_batch = F.col("endpoint") == BATCH_ENDPOINT
    parsed = _with_parsed_body(
        deduplicate(calls.select("call_id", "endpoint", "payload"), "call_id")
    )

    body = F.col("body")
    batch = js.get_json_field(body, BATCH_KEY)
    elements = F.when(is_batch, js.as_array(batch)).otherwise(F.array(body))
    parsed = with_columns_computed_once(
        parsed, items=F.transform(elements, _parse_item)
    )

    n_items = F.array_size("items")
    call_fault = (
        F.when(payload.isNull() | (payload == ""), _make_fault("body", "missing"))
        .when(~js.is_object(body), _make_fault("body", "invalid"))
        .when(
            is_batch,
            _field_fault(BATCH_KEY, batch.isNotNull(), n_items, 1, MAX_BATCH_ITEMS),
        )
    )
    item_faults = F.transform(
        "items", lambda item, pos: _item_fault(item, pos, is_batch)
    )
    faults = F.when(F.col("fault").isNotNull(), F.array("fault")).otherwise(item_faults)
    validated = with_columns_computed_once(
        parsed.withColumn("fault", call_fault), faults=F.array_compact(faults)
    )
    texts = F.when(F.size("faults") == 0, F.col("items.text"))
    return validated.select("call_id", "faults", texts.alias("texts"))


def explode_call_faults(validated: DataFrame) -> DataFrame:
    return validated.select("call_id", F.inline("faults"))


def explode_call_items(validated: DataFrame) -> DataFrame:
    """Explode accepted calls into one row per text, with ``call_id``, ``pos`` and ``text``."""
    return validated.select("call_id", F.posexplode("texts").alias("pos", "text"))


def build_rejections(validated: DataFrame) -> DataFrame:
    """Return rejected calls with their ``faults``, error codes (``detail``) and a ``message``.

    The message names each invalid field and the violated constraint, and never echoes the payload.
    """
    codes = F.transform(
        "faults", lambda f: F.concat_ws("=", f["field_path"], f["reason"])
    )
    return validated.filter(F.size("faults") > 0).select(
        "call_id",
        "faults",
        F.array_join(codes, " ").alias("detail"),
        F.array_join(F.transform("faults", _format_fault_message), " ").alias(
            "message"
        ),
    )


def build_responses(validated: DataFrame, scorer: Scorer) -> DataFrame:
    """Score accepted calls and collect their ``results`` in input order (at most 100 per call)."""
    predictions = scorer.predict(explode_call_items(validated))
    result = F.struct("pos", *predictions.drop("call_id", "pos").columns)
    return predictions.groupBy("call_id").agg(
        F.sort_array(F.collect_list(result)).alias("results")
    )


def _with_parsed_body(calls: DataFrame) -> DataFrame:
    """Parse payloads into a variant ``body``, falling back to Python for the few Spark rejects."""
    parsed = with_columns_computed_once(
        calls, as_sent=js.parse_json_strict(F.col("payload"))
    )
    unparsed = F.when(F.col("as_sent").isNull(), F.col("payload"))
    pruned_json = js.prune_json(
        unparsed, (TEXT_KEY, BATCH_KEY), MAX_TEXT_CHARS, MAX_BATCH_ITEMS
    )
    parsed = parsed.withColumn("retry", pruned_json)
    return with_columns_computed_once(
        parsed, body=F.coalesce("as_sent", js.parse_json_strict(F.col("retry")))
    )


def _parse_item(element: Column) -> Column:
    value = js.get_json_field(element, TEXT_KEY)
    return F.struct(
        js.is_object(element).alias("is_object"),
        value.isNotNull().alias("has_text"),
        js.as_string(value).alias("text"),
    )


def _item_fault(item: Column, pos: Column, is_batch: Column) -> Column:
    item_path = F.when(is_batch, F.concat(F.lit(f"{BATCH_KEY}."), pos.cast("string")))
    text_path = F.concat_ws(".", item_path, F.lit(TEXT_KEY))
    length = F.length(item["text"])
    return F.when(~item["is_object"], _make_fault(item_path, "invalid")).otherwise(
        _field_fault(
            text_path, item["has_text"], length, MIN_TEXT_CHARS, MAX_TEXT_CHARS
        )
    )


def _field_fault(
    path: Column | str,
    is_present: Column,
    length: Column,
    min_length: int,
    max_length: int,
) -> Column:
    """Return a required field's fault, or null if valid. A null ``length`` means a wrong type."""
    return (
        F.when(~is_present, _make_fault(path, "missing"))
        .when(length.isNull(), _make_fault(path, "invalid"))
        .when(length < min_length, _make_fault(path, "too_short"))
        .when(length > max_length, _make_fault(path, "too_long"))
    )


def _make_fault(path: Column | str, reason: str) -> Column:
    return F.struct(F.lit(path).alias("field_path"), F.lit(reason).alias("reason"))


def _format_fault_message(fault: Column) -> Column:
    reason = fault["reason"]
    is_batch = fault["field_path"] == BATCH_KEY
    description = (
        F.when(reason == "missing", "is required")
        .when(reason == "invalid", "is invalid")
        .when(is_batch & (reason == "too_short"), "needs at least 1 item")
        .when(is_batch, f"accepts at most {MAX_BATCH_ITEMS} items")
        .when(reason == "too_short", f"must have at least {MIN_TEXT_CHARS} characters")
        .otherwise(f"must have at most {MAX_TEXT_CHARS} characters")
    )
    return F.format_string("'%s' %s.", fault["field_path"], description)
