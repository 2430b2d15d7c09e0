"""Wrap an input DataFrame of documents and join operator results back to its rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite document key: the ID and a hash of the text. Both columns are non-null.
DOC_KEY_COLUMNS = ["doc_no", "text_hash"]
NULL_ID = 2**63 - 1


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


@dataclass(frozen=True)
class Corpus:
    """Input documents. Operators use the ``keyed()`` projection to avoid column name collisions."""

    rows: DataFrame
    id_col: str = "doc_id"
    text_col: str = "text"

    @property
    def text(self) -> Column:
        return named(self.text_col).cast("string")

    def keyed(self, **extra_columns: Column) -> DataFrame:
        """Select ``DOC_KEY_COLUMNS``, ``text`` and any extra columns."""
        columns = dict(
            zip(DOC_KEY_COLUMNS, self._key(), strict=True),
            text=self.text,
            **extra_columns,
        )
        return self.rows.select(
            *(column.alias(name) for name, column in columns.items())
        )

    def annotate(self, result: Column) -> DataFrame:
        """Add the fields of the ``result`` struct to the input rows, evaluating it only once."""
        return self._extended(self.rows, result)

    def annotate_from(
        self, lookup_df: DataFrame, build_result: Callable[[Column], Column]
    ) -> DataFrame:
        """Annotate the input rows from a lookup table with at most one row per document key.

        ``build_result`` receives the matching row's non-key columns as a struct (null if unmatched).
        """
        joined_df, match = self._joined(lookup_df, "left")
        return self._extended(joined_df, build_result(match))

    def only(self, keys_df: DataFrame) -> DataFrame:
        """Return the input rows whose document key appears in ``keys_df``."""
        joined_df, _ = self._joined(keys_df, "left_semi")
        return joined_df.select(*map(named, self.rows.columns))

    def _key(self) -> list[Column]:
        return [
            F.coalesce(named(self.id_col).cast("long"), F.lit(NULL_ID)),
            F.xxhash64(self.text),
        ]

    def _joined(self, lookup_df: DataFrame, how: str) -> tuple[DataFrame, Column]:
        match_col = "_match"
        while any(name.lower().startswith(match_col) for name in self.rows.columns):
            match_col += "_"
        join_keys = [match_col + name for name in DOC_KEY_COLUMNS]
        left_df = self.rows.withColumns(dict(zip(join_keys, self._key(), strict=True)))
        right_df = lookup_df.select(
            *DOC_KEY_COLUMNS, F.struct(*lookup_df.drop(*DOC_KEY_COLUMNS).columns)
        ).toDF(*join_keys, match_col)
        return left_df.join(right_df, join_keys, how), F.col(match_col)

    def _extended(self, df: DataFrame, result: Column) -> DataFrame:
        # Use a generator to stop Catalyst from duplicating the expression in downstream filters.
        fields = F.inline(F.array(result))
        result_names = {name.lower() for name in df.select(fields).columns}
        passthrough_columns = [
            named(name)
            for name in self.rows.columns
            if name.lower() not in result_names
        ]
        return df.select(*passthrough_columns, fields)
