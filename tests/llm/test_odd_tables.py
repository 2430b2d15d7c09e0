"""Contract tests shared by all document operators."""

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import generate_text
from tests.support import sort_rows, records, to_sorted_tuples
from wardflow.llm import pieces
from wardflow.llm.decontamination import decontaminate
from wardflow.llm.language_id import fit_language_filters, identify_language
from wardflow.llm.line_dedup import remove_repeated_units
from wardflow.llm.quality import fit_quality_model, score_quality
from wardflow.llm.sanitization import sanitize
from wardflow.llm.simhash import near_duplicate_groups
from wardflow.llm.suffix_dedup import remove_repeated_substrings
from wardflow.llm.url_filter import filter_urls


def quality(rows):
    labels_df = rows.selectExpr("doc_id", "doc_id % 2 AS quality")
    return score_quality(rows, fit_quality_model(rows, labels_df, steps=5))


def urls(rows):
    rules_df = rows.sparkSession.sql(
        "SELECT 'block' AS verdict, 'example' AS host, '/' AS path"
    )
    return filter_urls(rows, rules_df, id_col="doc_id", url_col="text")


# Each operator is keyed by the name of one of its output columns.
OPERATORS = {
    "kept_text": remove_repeated_units,
    "n_units": lambda rows: remove_repeated_units(rows, passage_words=20),
    "n_pieces": lambda rows: pieces.encode(rows, pieces.PieceModel.load()),
    "private_spans": sanitize,
    "lang_pred": lambda rows: identify_language(
        rows, fit_language_filters(rows, label_col="a.b")
    ),
    "kept_bytes": remove_repeated_substrings,
    "fingerprint": near_duplicate_groups,
    "score": quality,
    "verdict": urls,
    "n_hit": lambda rows: decontaminate(
        rows, rows.filter("doc_id < 3"), item_id_col="doc_id"
    ),
}
CLASHING_COLUMNS = [
    "doc_no",
    "text_hash",
    "_match",
    "_matchdoc_no",
    "_0",
    "start",
    "rank",
    "a.b",
    "c`d",
]


@pytest.fixture(params=OPERATORS)
def result(request):
    if request.param == "n_pieces":
        request.getfixturevalue("piece_model")
    return request.param


def with_clashing_columns(rows):
    return rows.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def test_preserves_rows_and_columns_and_overwrites_existing_output_column(docs, result):
    # The address is synthetic.
    text = f"x://a.example/ jo@mail.example {generate_text(0, 30)}"
    rows = [
        (1, text),
        (1, text),
        (1, "other"),
        (None, text),
        (None, None),
        (2, None),
        (3, ""),
    ]
    rows.append((4, generate_text(1, 150_000)))
    input_df = with_clashing_columns(docs(rows).coalesce(2)).withColumn(
        result.upper(), F.lit("stale")
    )
    output_df = OPERATORS[result](input_df)
    assert output_df.columns[: 2 + len(CLASHING_COLUMNS)] == [
        "doc_id",
        "text",
        *CLASHING_COLUMNS,
    ]
    assert [name.lower() for name in output_df.columns].count(result) == 1
    output_table = output_df.toArrow()
    assert to_sorted_tuples(output_table, "doc_id", "text") == sort_rows(rows)
    assert set(to_sorted_tuples(output_table, *CLASHING_COLUMNS)) == {
        ("mine",) * len(CLASHING_COLUMNS)
    }
    first, second = (
        r for r in output_table.to_pylist() if (r["doc_id"], r["text"]) == rows[0]
    )
    assert first == second and first[result] != "stale"


def test_empty_input_returns_empty_output(docs, result):
    output_df = OPERATORS[result](with_clashing_columns(docs([])))
    assert result in output_df.columns and records(output_df) == []
