"""Strict JSON parsing into variants, which preserve each value's original JSON type."""

from __future__ import annotations

import json
import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DEPTH = 3
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


def parse_json_strict(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON value, returning null if it is anything else.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array and accepted only if the second element is its checksum.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    verified = F.filter(
        F.array(F.try_parse_json(wrapped)),
        lambda pair: F.try_variant_get(pair, "$[1]", "bigint") == checksum,
    )
    return F.try_variant_get(F.get(verified, 0), "$[0]", "variant")


def prune_json(
    text: Column, keys: Collection[str], max_chars: int, max_items: int
) -> Column:
    """Prune JSON that Spark rejected to what is needed to validate ``keys``. Null if malformed.

    Spark rejects duplicate keys and very deep, long or large values. Pruning keeps only the last
    value of each of ``keys``, replaces numbers with zero, and nulls containers past ``MAX_DEPTH``.
    Oversized strings and arrays are truncated to their limit plus one, so they still exceed it.
    """

    def prune_value(value):
        if isinstance(value, dict):
            return {key: prune_value(value[key]) for key in keys if key in value}
        if isinstance(value, list):
            return [prune_value(item) for item in value[: max_items + 1]]
        return value[: max_chars + 1] if isinstance(value, str) else value

    def prune_document(raw: str) -> str | None:
        try:
            return json.dumps(prune_value(_loads(_truncate_nesting(raw))))
        except ValueError:
            return None

    @F.arrow_udf("string")
    def prune_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [raw and prune_document(raw) for raw in texts.to_pylist()], pa.string()
        )

    return prune_batch(text)


def get_json_field(value: Column, key: str) -> Column:
    """Return an object's value for ``key``. A missing key gives SQL null; a JSON null does not."""
    return F.try_variant_get(value, f"$.{key}", "variant")


def is_object(value: Column) -> Column:
    return value.try_cast("map<string, variant>").isNotNull()


def as_array(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other value, including numbers."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _truncate_nesting(text: str) -> str:
    """Validate each container deeper than ``MAX_DEPTH``, innermost first, and replace it with null."""
    stack, offset = [[]], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            stack[-1].append(text[offset : token.start()])
            stack.append([])
            offset = token.start()
        elif token[0] in ("]", "}") and len(stack) > 1:
            container = "".join([*stack.pop(), text[offset : token.end()]])
            if len(stack) > MAX_DEPTH:
                _loads(container)
                container = " null "
            stack[-1].append(container)
            offset = token.end()
    if len(stack) > 1:
        raise ValueError("a bracket is never closed")
    return "".join([*stack[0], text[offset:]])


def _loads(text: str):
    def reject(constant: str):
        raise ValueError(f"{constant} is no JSON")

    return json.loads(
        text, parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=reject
    )
