import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import GOLD_ROWS_SCHEMA, make_labelled_df, long_text
from tests.support import assert_rows_equal, settings, to_sorted_tuples
from wardflow.functions.digest import ResumableSha256
from wardflow.jobs.corpus import CorpusLayers
from wardflow.operators import cleaning, manifest, split


def test_split_sizes_use_largest_remainder_method():
    assert split.compute_split_sizes(
        {"urgent": 6113, "attention": 2720, "normal": 2394}
    ) == {
        "urgent": (4279, 917, 917),
        "attention": (1904, 408, 408),
        "normal": (1675, 359, 360),
    }


@given(st.dictionaries(st.sampled_from("abcde"), st.integers(1, 10**12), min_size=1))
def test_split_sizes_sum_to_total_and_are_stratified(class_sizes):
    sizes = split.compute_split_sizes(class_sizes)
    n = sum(class_sizes.values())
    n_train, n_val, _ = map(sum, zip(*sizes.values(), strict=True))
    assert (n_train, n_val) == (7 * n // 10, (n - 7 * n // 10) // 2)
    for name, split_counts in sizes.items():
        assert sum(split_counts) == class_sizes[name] and min(split_counts) >= 0
        assert abs(split_counts[0] * n - n_train * class_sizes[name]) < n


@pytest.mark.parametrize(
    ("n", "seed"), [(0, 42), (1, 42), (2, 42), (5, 7), (90, 42), (3000, 1)]
)
def test_split_matches_brute_force_ranking(table, taxonomy, n, seed):
    rng = random.Random(n)
    rows = [(rng.choice([1, 1, 1, 2, 5]), long_text(i)) for i in range(n)]
    urgency = {1: "urgent", 2: "attention", 5: "normal"}
    expected = brute_force.split(
        {text: urgency[label] for label, text in rows}, seed
    ).items()
    corpus = make_labelled_df(table, *rows, *rows[: n // 3])
    assert_rows_equal(
        split.build_gold_texts(corpus, taxonomy, seed=seed).select("text", "split"),
        expected,
    )
    test_only = split.build_gold_texts(corpus, taxonomy, ["test"], seed).select(
        "text", "split"
    )
    assert_rows_equal(test_only, [row for row in expected if row[1] == "test"])


def test_split_boundaries_are_exact_when_hashes_share_a_long_prefix(spark):
    hashes = spark.range(100).select(
        F.lit("urgent").alias("urgency"),
        F.format_string("abcdef012%055x", F.col("id") * 2**50).alias("lot"),
    )
    assigned = split.plan_split(hashes).assign(hashes).orderBy("lot").collect()
    assert [row.split for row in assigned] == ["train"] * 70 + ["val"] * 15 + [
        "test"
    ] * 15


def test_gold_table_is_partitioned_by_split(table, taxonomy, root):
    df = make_labelled_df(
        table, *((i % 5 + 1, long_text(f'"{i}"\r\n')) for i in range(40))
    )
    layers = CorpusLayers(root)
    layers.build_gold(cleaning.build_silver_texts(df, taxonomy))
    assert_rows_equal(layers.gold(), split.build_gold_texts(df, taxonomy))
    files = (
        layers.gold().filter("split = 'val'").select(F.input_file_name().alias("file"))
    )
    assert (
        all("/split=val/" in file for (file,) in to_sorted_tuples(files))
        and files.count() == 6
    )


def test_diff_reports_all_texts_as_new_on_initial_load(table, taxonomy):
    changes = split.diff_latest_load(
        make_labelled_df(table, (1, long_text(1))), taxonomy
    )
    assert to_sorted_tuples(changes.drop("doc_key")) == [(None, "test", None, "urgent")]


def test_split_hash_is_order_independent_and_detects_changes(table):
    rows = [
        dict(split="train", text="a", urgency="urgent"),
        dict(split="val", text="b", urgency="normal"),
    ]

    def build_manifest(*gold_rows):
        return manifest.manifest(table(GOLD_ROWS_SCHEMA, gold_rows)).first()

    original = build_manifest(*rows)
    assert original == build_manifest(*reversed(rows)) and original[:5] == (
        1,
        "urgent",
        1,
        1,
        0,
    )
    for change in ({"split": "test"}, {"text": "B"}, {"urgency": "urgent"}):
        assert (
            build_manifest(rows[0], rows[1] | change).split_hash != original.split_hash
        )
    assert build_manifest() == (0, "", 0, 0, 0, brute_force.sha256("0|0")[:16])


@pytest.mark.parametrize("n", [0, 1, 500])
def test_fingerprint_across_partitions_matches_single_pass_hash(spark, table, n):
    texts = [
        random.Random(i).choice(["a|b\n", "７", "\U0001d6fc", ""]) + str(i)
        for i in range(n)
    ]
    gold = table(
        GOLD_ROWS_SCHEMA,
        (dict(split="val", text=text, urgency="urgent") for text in texts),
    )
    lines = sorted(f"val|{text}|urgent" for text in texts)
    multi_partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    with settings(spark, multi_partition_conf):
        assert to_sorted_tuples(manifest.compute_fingerprint(gold)) == [
            (n, brute_force.sha256("\n".join(lines))[:16])
        ]


@given(st.lists(st.binary(max_size=200), max_size=5))
def test_sha256_can_resume_at_any_byte_offset(chunks):
    sha = ResumableSha256()
    for chunk in chunks:
        sha = ResumableSha256(sha.state)
        sha.update(chunk)
    assert sha.hexdigest() == hashlib.sha256(b"".join(chunks)).hexdigest()
