import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import generate_text
from tests.support import records, to_sorted_tuples
from wardflow.llm import pieces

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 20)


@pytest.fixture
def data_dir(root, table, piece_model):
    """Write clean texts, spam, a duplicate, two benchmark leaks, a synthetic email and edge cases."""
    rng = random.Random(11)
    texts = {i: generate_text(i, rng.choice([20, 60, 200, 900])) for i in range(60)}
    texts |= {
        i: f"BUY!! {generate_text(i, 1)} $$$ " * rng.randint(20, 90)
        for i in range(60, 90)
    }
    labels = [dict(doc_id=i, quality=int(i < 60)) for i in texts]
    texts |= {
        100: texts[1].capitalize(),
        101: f"{generate_text(101, 60)} {BENCHMARK_ITEM}",
        102: BENCHMARK_ITEM,
    }
    texts |= {103: f"{generate_text(103, 200)} jo@mail.example", 104: None, 105: ""}
    texts |= {106: generate_text(106, 200_000)}
    labels += [dict(doc_id=i, quality=1) for i in (104, 105, 106)]
    rows = [
        dict(doc_id=i, text=text, n_chars=len(text or "")) for i, text in texts.items()
    ]
    extra_cols = {
        name: F.lit("mine")
        for name in ("score", "row", "clean_text", "sanitized_text", "a.b")
    }
    (root / "documents.parquet").write(
        table(DOCUMENTS_SCHEMA, rows + rows[:2]).coalesce(1)
    )
    (root / "labels.parquet").write(table("doc_id long, quality int", labels))
    benchmark_df = table(
        "item_id long, text string", [dict(item_id=1, text=BENCHMARK_ITEM)]
    )
    (root / "benchmark.parquet").write(benchmark_df)
    return root.path, texts, extra_cols


def test_applies_all_stages_and_leaves_clean_documents_unchanged(spark, data_dir):
    path, texts, _ = data_dir
    rows = records(
        pieces.decode(corpus_pipeline.run(spark, path), pieces.PieceModel.load())
    )
    expected = {i: texts[i] for i in (*range(60), 104, 106)}
    expected |= {
        101: f"{generate_text(101, 60)} ",
        103: f"{generate_text(103, 200)} [email]",
    }
    actual = sorted((row["doc_id"], row["decoded_text"]) for row in rows)
    assert actual == sorted(expected.items())
    assert all(
        row["n_chars"] == len(row["text"] or "") and row["lossless"] for row in rows
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_columns(spark, data_dir, stage):
    path, _, extra_cols = data_dir
    docs_df = spark.read.parquet(f"{path}/documents.parquet").withColumns(extra_cols)
    result_df = stage(spark, docs_df, path)
    assert result_df.dtypes == docs_df.dtypes
    assert set(to_sorted_tuples(result_df, *extra_cols)) == {
        ("mine",) * len(extra_cols)
    }


def test_tokenize_overwrites_only_its_output_columns(spark, data_dir):
    path, _, extra_cols = data_dir
    docs_df = spark.read.parquet(f"{path}/documents.parquet").withColumns(extra_cols)
    result_df = corpus_pipeline.tokenize(
        spark, docs_df.withColumn("n_pieces", F.lit("stale")), path
    )
    assert result_df.columns == [*docs_df.columns, "piece_ids", "n_pieces", "lossless"]
    assert set(to_sorted_tuples(result_df, *extra_cols, "lossless")) == {
        (*["mine"] * len(extra_cols), True)
    }


@pytest.mark.parametrize("labels", [[], [dict(doc_id=i, quality=0) for i in range(9)]])
def test_empty_or_single_class_labels_keep_all_documents(
    spark, root, table, docs, caplog, labels
):
    (root / "labels.parquet").write(table("doc_id long, quality int", labels))
    input_df = docs([generate_text(i, 20) for i in range(9)])
    assert to_sorted_tuples(
        corpus_pipeline.keep_good_documents(spark, input_df, root.path)
    ) == to_sorted_tuples(input_df)
    assert "no document is judged" in caplog.text


def test_empty_input_returns_empty_output(spark, table, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert records(stage(spark, table(DOCUMENTS_SCHEMA, []), data_dir[0])) == []
