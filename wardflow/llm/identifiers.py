"""Detects email addresses, IP addresses, card numbers and phone numbers using only Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Regex for each kind of identifier. Possessive quantifiers, and lookbehinds that prevent retrying
# a failed match within the same run of characters, keep matching linear and avoid stack overflows.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
OFFSET_COLUMNS = ["start", "end", "byte_start", "byte_end"]


def may_contain_identifier(text: Column) -> Column:
    """Return whether any pattern matches, so other texts can be filtered out before a shuffle."""
    any_match = text.rlike(r"[@0-9]") & text.rlike("|".join(PATTERNS.values()))
    return F.coalesce(any_match, F.lit(False))


def find_identifiers(texts: DataFrame) -> DataFrame:
    """Return one row per valid identifier in ``texts(text_hash, text)``, with ``kind`` and offsets.

    Matches are leftmost and do not overlap within a kind. A match that fails validation is dropped
    without trying a shorter one. ``entity`` is a hash of the kind and the canonical value, so it
    does not depend on formatting.
    """
    splits = [
        F.struct(
            F.lit(kind).alias("kind"), split_at(F.col("text"), pattern).alias("parts")
        )
        for kind, pattern in PATTERNS.items()
    ]
    matches = explode_matches(
        texts.select("text_hash", F.inline(F.array(*splits))), ["text_hash", "kind"]
    )
    value, kind = F.col("value"), F.col("kind")
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_valid = (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(kind == "card", F.length(digits).between(12, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )
    canonical = F.when(kind.isin("card", "phone"), digits).otherwise(F.lower(value))
    return matches.filter(is_valid).withColumn("entity", F.xxhash64(kind, canonical))


def split_at(text: Column, pattern: str) -> Column:
    """Return each match of ``pattern`` as ``value``, with the unmatched text ``before`` it."""
    values = F.regexp_extract_all(text, F.lit(pattern), 0).alias("value")
    parts = F.arrays_zip(F.split(text, pattern), values)
    return parts.cast("array<struct<before: string, value: string>>")


def explode_matches(df: DataFrame, keys: list[str]) -> DataFrame:
    """Explode ``parts`` from ``split_at`` into one row per match, with ``value`` and ``OFFSET_COLUMNS``.

    Spark's regex extraction does not return positions, so offsets are computed as running sums of
    the lengths. The text between matches is dropped before the shuffle.
    """
    length_fns = {"": F.length, "byte_": F.octet_length}
    steps = {
        f"{prefix}step": length("before") + length("value")
        for prefix, length in length_fns.items()
    }
    matches = (
        df.select(*keys, F.posexplode("parts").alias("n", "part"))
        .select(*keys, "n", "part.*")
        .filter("value IS NOT NULL")
        .withColumns(steps)
        .drop("before")
    )
    running_window = (
        Window.partitionBy(*keys).orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = {}
    for prefix, length in length_fns.items():
        end = F.sum(f"{prefix}step").over(running_window)
        offsets |= {f"{prefix}start": end - length("value"), f"{prefix}end": end}
    return matches.withColumns(offsets).drop("n", *steps)


def bind_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it inside a loop."""
    return F.transform(F.array(value), func)[0]


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
