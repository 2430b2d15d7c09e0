"""Helpers for the file names that Spark reports in ``_metadata``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_decode(text: Column | str) -> Column:
    """Decode ``%XX`` escapes. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
