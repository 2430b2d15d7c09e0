import math

import pytest

from tests.builders import model
from tests.support import assert_rows_equal, records
from wardflow.operators.explanations import explain
from wardflow.operators.scoring import Scorer

TEXTS_SCHEMA = "id long, text string"
WEIGHTS = {
    "aa": [0, 0, 2],
    "bb": [0, 0, 2],
    "cc": [1, 0, 0],
    "dd": [0, -9, 0],
    "aa bb": [0, 1, 3],
}


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_terms_are_ranked_by_contribution_to_prediction_margin(table, broadcast_limit):
    texts = ["aa bb cc dd", "aa bb cc dd", "dd", "unknown", "", None, "cc"]
    texts_df = table(
        TEXTS_SCHEMA, (dict(id=i, text=text) for i, text in enumerate(texts))
    )
    tfidf = 1 / math.sqrt(5)
    top_terms = [(1, "aa bb", 3 * tfidf), (2, "aa", 2 * tfidf)]
    assert_rows_equal(
        explain(texts_df, Scorer(model(table, WEIGHTS), broadcast_limit), n_terms=2),
        [
            (i, rank, "urgent", "attention", 6 * tfidf, *term)
            for i in (0, 1)
            for rank, *term in top_terms
        ]
        + [(6, 1, "attention", "normal", 1.0, "cc", 1.0)],
    )


def test_contributions_and_intercepts_sum_to_margin(table):
    scorer = Scorer(model(table, WEIGHTS, intercepts=(0.5, -1.0, 0.2), idf={"aa": 3.0}))
    rows = records(explain(table(TEXTS_SCHEMA, [dict(id=1, text="aa bb bb")]), scorer))
    assert sum(row["contribution"] for row in rows) + 0.2 - 0.5 == pytest.approx(
        rows[0]["margin"]
    )
