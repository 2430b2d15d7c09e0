"""Configurable mapping from clinical category to urgency."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.errors import SizeLimitError

# Urgency levels, from least to most severe.
URGENCY_SCALE = ("normal", "attention", "urgent")
MAX_CATEGORIES = 1_000


class Category(NamedTuple):
    condition_label: int
    condition_name: str
    urgency: str
    severity: int


class Taxonomy:
    """Categories ranked by precedence: highest severity first, then smallest label.

    ``precedence`` maps a label to its rank, so resolving a text's conflicting labels is an integer
    ``min``, which Spark partially aggregates before the shuffle. The other methods look up a
    category's attributes by rank.
    """

    def __init__(self, categories: Iterable[Category]):
        self.categories = sorted(
            categories, key=lambda c: (-c.severity, c.condition_label)
        )
        self.urgencies = sorted({category.urgency for category in self.categories})

    @classmethod
    def from_table(cls, df: DataFrame) -> Taxonomy:
        rows = df.select(*Category._fields).take(MAX_CATEGORIES + 1)
        if len(rows) > MAX_CATEGORIES:
            raise SizeLimitError(
                f"a taxonomy may hold at most {MAX_CATEGORIES} categories"
            )
        return cls(Category(*row) for row in rows)

    def precedence(self, label: Column) -> Column:
        """Return the label's 1-based rank, or null if the label is null or unknown."""
        rank = F.array_position(self._values("condition_label", "bigint"), label).cast(
            "int"
        )
        return F.when(rank > 0, rank)

    def label(self, rank: Column) -> Column:
        return F.element_at(self._values("condition_label", "bigint"), rank)

    def name(self, rank: Column) -> Column:
        return F.element_at(self._values("condition_name", "string"), rank)

    def urgency(self, rank: Column) -> Column:
        return F.element_at(self._values("urgency", "string"), rank)

    def severity(self, rank: Column) -> Column:
        return F.element_at(self._values("severity", "int"), rank)

    def _values(self, field: str, data_type: str) -> Column:
        values = [getattr(category, field) for category in self.categories]
        return F.lit(values).cast(f"array<{data_type}>")


def severity_of(urgency_col: str) -> Column:
    """Return the 0-based severity of the urgency in ``urgency_col``."""
    return F.array_position(F.lit(list(URGENCY_SCALE)), F.col(urgency_col)) - 1
