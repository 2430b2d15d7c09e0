import pytest

from tests.builders import make_labelled_df, long_text
from tests.support import assert_rows_equal, to_sorted_tuples
from wardflow.errors import UnknownLabelError
from wardflow.operators import audits, cleaning
from wardflow.operators.taxonomy import Category, Taxonomy

A, B, C = map(long_text, "abc")


@pytest.mark.parametrize(
    ("labels", "category"),
    [
        ((5, 4), "heart"),
        ((4, 5), "heart"),
        ((4, 1), "growths"),
        ((3, 99, None, 2, 2), "gut"),
    ],
)
def test_dedup_prefers_highest_severity_then_smallest_label(
    table, taxonomy, labels, category
):
    silver_df = cleaning.build_silver_texts(
        make_labelled_df(table, *((label, A) for label in labels)), taxonomy
    )
    assert to_sorted_tuples(silver_df, "text", "category") == [(A, category)]


def test_texts_are_compared_exactly_and_measured_in_code_points(table, taxonomy):
    valid_texts = [A, A.upper(), A + " ", "é" * 50, "e\u0301" * 25, " " * 50]
    labelled_df = make_labelled_df(
        table, *((1, text) for text in [*valid_texts, "\U0001fa7a" * 49, "", None])
    )
    assert_rows_equal(
        cleaning.build_silver_texts(labelled_df, taxonomy),
        [(t, "growths", "urgent", len(t)) for t in valid_texts],
    )


def test_supports_custom_taxonomy(table):
    reversed_taxonomy = Taxonomy(
        [Category(1, "one", "normal", 0), Category(5, "five", "urgent", 2)]
    )
    silver_df = cleaning.build_silver_texts(
        make_labelled_df(table, (1, A), (5, A), (4, B)), reversed_taxonomy
    )
    assert to_sorted_tuples(silver_df, "category", "urgency") == [("five", "urgent")]


def test_funnel_accounts_for_every_row(table, taxonomy):
    labelled_df = make_labelled_df(
        table,
        (None, A),
        (99, None),
        (99, "x"),
        (1, A),
        (2, A),
        (1, ""),
        (1, ""),
        (5, B),
    )
    assert to_sorted_tuples(cleaning.funnel(labelled_df, taxonomy)) == [
        (8, 2, 1, 2, 1, 2)
    ]
    assert to_sorted_tuples(cleaning.funnel(make_labelled_df(table), taxonomy)) == [
        (0, 0, 0, 0, 0, 0)
    ]


def test_unknown_label_is_reported_even_for_short_text(table, taxonomy):
    labelled_df = make_labelled_df(
        table, (1, A), (99, "x"), (99, "x"), (0, None), (None, B)
    )
    assert to_sorted_tuples(
        cleaning.summarize_unknown_labels(labelled_df, taxonomy)
    ) == [(99, 2, 1, 1)]
    with pytest.raises(UnknownLabelError):
        cleaning.require_known_labels(labelled_df, taxonomy)
    cleaning.require_known_labels(labelled_df.filter("condition_label != 99"), taxonomy)


def test_keep_first_policy_orders_train_before_test(table, taxonomy):
    labelled_df = make_labelled_df(
        table, (1, A, "test"), (5, A), (5, B, "test"), (4, B), (4, C), (1, C)
    )
    undertriaged_df = audits.find_undertriaged_texts(labelled_df, taxonomy).drop(
        "doc_key"
    )
    assert to_sorted_tuples(undertriaged_df) == [(1, "normal", "urgent")]
    assert_rows_equal(
        audits.compare_dedup_policies(labelled_df, taxonomy),
        [("attention", 0, 0, 0, 0), ("normal", 2, 1, 0, 0), ("urgent", 4, 2, 3, 1)],
    )


def test_label_sets_are_listed_in_numeric_order(table):
    multi_digit_taxonomy = Taxonomy(
        Category(label, f"c{label}", "normal", 0) for label in (2, 10)
    )
    conflicts_df = audits.find_label_conflicts(
        make_labelled_df(table, (10, A), (2, A), (2, A), (2, B), (2, B)),
        multi_digit_taxonomy,
    )
    assert to_sorted_tuples(audits.rank_label_combinations(conflicts_df)) == [
        ("2,10", 1, 3, 2, 1)
    ]
