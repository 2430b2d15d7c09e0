"""Tests for conversation repair. All chat turns are synthetic."""

import random
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import sha256
from tests.llm.plain_repair import find_min_cost_repair, sort_by_turn, build_report_row
from tests.support import assert_rows_equal, records, to_sorted_tuples
from wardflow.llm.conversations import repair_conversations
from wardflow.llm.repair_grammar import EditCosts, re_pair, compute_transfer_matrices

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def turns(table):
    def build(conversations):
        rows = (
            (conv_id, *row)
            for conv_id, conv_rows in conversations.items()
            for row in conv_rows
        )
        return table(
            TURNS_SCHEMA,
            (dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows),
        )

    return build


def make_random_turns(rng, n_turns):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "auditor", "User", "", None]
    endings = [".", "!", "? \n", ".", "", " \t", "é"]
    rows = []
    for _ in range(n_turns):
        text = rng.choice(
            [f"t{rng.randrange(3 * n_turns)}{rng.choice(endings)}"] * 8 + [" ", None]
        )
        turn = rng.choice([rng.randrange(-2, 2 * n_turns)] * 15 + [None])
        rows += [(turn, rng.choice(roles), text)] * rng.choice([1] * 9 + [3])
    return rows


@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=5))
def test_re_pair_round_trips_and_leaves_no_repeated_pairs(sequences):
    rules, compressed = re_pair(sequences, 3)

    def expand(symbols):
        return [t for s in symbols for t in ([s] if s < 3 else expand(rules[s - 3]))]

    assert list(map(expand, compressed)) == sequences
    pairs = [pair for sequence in compressed for pair in pairwise(sequence)]
    assert len(pairs) == len(set(pairs))


def test_grammar_rules_are_shared_across_conversations():
    rules, compressed = re_pair([[0, 1] * n for n in range(1, 200)], 2)
    assert len(rules) + sum(map(len, compressed)) < 600


def test_short_sequences_get_min_cost_repair_with_ties_broken_by_audit():
    sequences = ["".join(s) for n in range(5) for s in product("suaxSUA-", repeat=n)]
    for sequence, matrix in zip(
        sequences, compute_transfer_matrices([s + "$" for s in sequences], EditCosts())
    ):
        texts = [
            f"{i}." if s.islower() else str(i) * (s != "-")
            for i, s in enumerate(sequence)
        ]
        cost, _, edit_script = matrix.spelled_out()[0]
        audit = edit_script.translate(str.maketrans("uaUA", "IIRR"))
        assert (cost, audit) == find_min_cost_repair(
            list(zip(texts, sequence.lower(), texts))
        )[:2]


def test_repair_returns_expected_report_and_turns(turns):
    rows = [(0, "system", "Be brief."), (1, "user", "Hi!"), (1, "user", "Hi!")]
    rows += [(2, "user", "Hello."), (5, "assistant", " "), (6, "user", "Why?")]
    repairs = repair_conversations(turns({1: rows, 2: [(0, "assistant", "Cut o")]}))
    expected_transcript = (
        "system:Be brief.\nuser:Hi!\nassistant:\nuser:Hello.\nassistant:Why?"
    )
    # KKDRDKI has the same cost but sorts later in ASCII order.
    assert to_sorted_tuples(repairs.report()) == [
        (1, 2, 1, 1, 0, 2, 14, "KKDIKDR", sha256(expected_transcript)),
        (2, 0, 0, 0, 1, 0, 4, "D", sha256("")),
    ]
    assert to_sorted_tuples(repairs.turns(), "place", "turn", "role", "edit") == [
        (0, 0, "system", "K"),
        (1, 1, "user", "K"),
        (2, None, "assistant", "I"),
        (3, 2, "user", "K"),
        (4, 6, "assistant", "R"),
    ]


@pytest.mark.parametrize("segment_turns", [256, 5])
def test_malformed_conversations_match_reference_across_segment_sizes(
    turns, segment_turns
):
    rng = random.Random(11)
    conversations = {
        i: make_random_turns(rng, rng.choice([1, 2, 4, 7, 30]))
        for i in [None, *range(120)]
    }
    conversations[200] = [(1, "user", "Same.")] * 900 + [
        (2, "assistant", "x" * 300_000)
    ]
    conversations[201] = [(None, "user", "")] * 12
    repairs = repair_conversations(
        turns(conversations).repartition(3), segment_turns=segment_turns
    )
    assert_rows_equal(
        repairs.report(),
        [(i, *build_report_row(rows)) for i, rows in conversations.items()],
    )

    actual_turns = {i: [] for i in conversations}
    for row in records(repairs.turns().sort("segment", "place")):
        actual_turns[row["conv_id"]].append((row["role"], row["text"]))
    for i, rows in conversations.items():
        assert tuple(actual_turns[i]) == find_min_cost_repair(sort_by_turn(rows))[2]


def test_skewed_conversation_is_split_into_bounded_segments(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id < 50000, -1, id DIV 2) AS conv_id",
        "id AS turn",
        "if(id % 2 = 0 OR id = 40001, 'user', 'assistant') AS role",
        "concat(if(id = 49998, 0, id), '.') AS text",
    )
    repairs = repair_conversations(skewed_df)
    assert to_sorted_tuples(repairs.segments.agg(F.max(F.size("turns")))) == [(256,)]
    report_df = repairs.report().filter("conv_id = -1")
    [(audit, *counts)] = to_sorted_tuples(report_df, "audit", "duplicate", "cost")
    assert (audit, counts) == ("K" * 40_001 + "R" + "K" * 9_996 + "DIK", [1, 10])


def test_custom_edit_costs_change_repair(turns):
    turns_df = turns(
        {1: [(0, "user", "A?"), (1, "user", "B?"), (2, "assistant", "C.")]}
    )
    assert to_sorted_tuples(
        repair_conversations(turns_df, EditCosts(delete=1)).report(), "audit"
    ) == [("DKK",)]
    with pytest.raises(ValueError):
        repair_conversations(turns_df, EditCosts(insert=0))


def test_ignores_conflicting_columns_and_reports_expected_ids(spark, turns):
    conflicting_cols = {
        name: F.lit("mine")
        for name in ("conv", "segment", "rows", "cost", "text", "a.b")
    }
    turns_df = (
        turns({1: [(0, "user", "Hi.")]})
        .withColumnRenamed("text", "x.y")
        .withColumns(conflicting_cols)
    )
    report_df = repair_conversations(turns_df, text_col="x.y").report(
        expected=spark.range(2)
    )
    assert to_sorted_tuples(report_df) == [
        (0, *build_report_row([])),
        (1, *build_report_row([(0, "user", "Hi.")])),
    ]


def test_empty_input_returns_no_rows(turns):
    repairs = repair_conversations(turns({}))
    assert to_sorted_tuples(repairs.report()) == to_sorted_tuples(repairs.turns()) == []
