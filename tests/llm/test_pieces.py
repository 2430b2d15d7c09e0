import math
import os
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece

from tests.llm.texts import generate_text
from tests.support import records, read_parquet_rows, to_sorted_tuples
from wardflow.llm import pieces, queries

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "a▁b ▁",
    "\t\r\n\x00",
    "ﬁ é é",
    "𓀀梦😀",
    "<s></s><0x41>",
]


@pytest.fixture(scope="module")
def model(piece_model):
    return piece_model


def enumerate_segmentations(text, vocabulary):
    if not text:
        yield ()
    for piece_id, (piece, _) in vocabulary.items():
        if text.startswith(piece):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(text[len(piece) :], vocabulary)
            )


def test_samples_match_exact_segmentation_distribution(docs):
    surfaces = [" ", "a", "b", " a", "ab", "ba", "aba", " b"]
    vocabulary = {
        256 + i: (piece, -1 - i % 3 * 1.5) for i, piece in enumerate(surfaces)
    }
    weights = {
        ids: math.exp(0.5 * sum(vocabulary[i][1] for i in ids))
        for ids in enumerate_segmentations(" abab ba", vocabulary)
    }
    small_model = pieces.PieceModel.of(vocabulary, list(range(256)))
    n = 20_000
    sampled = records(pieces.encode(docs(["abab ba"] * n), small_model, alpha=0.5))
    counts = Counter(tuple(row["piece_ids"]) for row in sampled)
    assert counts.keys() == weights.keys()
    for ids, weight in weights.items():
        expected = n * weight / sum(weights.values())
        assert abs(counts[ids] - expected) < 4 * math.sqrt(expected)


def test_encode_decode_round_trip_is_lossless(docs, model):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        generate_text(1, 100_000),
        "a" * 3_000,
        " " * 3_000,
    ]
    rows = records(
        pieces.decode(pieces.encode(docs(texts), model), model).sort("doc_id")
    )
    assert [row["decoded_text"] for row in rows] == texts
    assert all(
        row["lossless"] and row["n_pieces"] == len(row["piece_ids"] or ())
        for row in rows
    )
    assert (rows[0]["piece_ids"], rows[len(EDGE_CASE_TEXTS)]["piece_ids"]) == ([], None)


def test_sampling_depends_on_key_and_seed_but_not_on_other_rows(docs, model):
    def sample(df, **options):
        encoded = records(pieces.encode(df, model, **options))
        return {(row["doc_id"], tuple(row["piece_ids"])) for row in encoded}

    text = generate_text(2, 60)
    baseline = sample(docs([(1, text), (1, text), (2, text), (None, text)]))
    assert len(baseline) == len({ids for _, ids in baseline}) == 3
    corpus = [(i + 3, generate_text(i, 30)) for i in range(50)] + [
        (key, text) for key in (None, 2, 1)
    ]
    assert baseline <= sample(docs(corpus).repartition(3))
    assert not baseline & sample(docs(corpus), seed=1)


def test_sampling_is_independent_of_chunk_size(model, monkeypatch):
    texts = pa.array(
        [generate_text(3, 400), None, *EDGE_CASE_TEXTS, "a" * 300, generate_text(4, 5)]
    )
    seeds = pa.array(range(len(texts)))
    expected_ids = pieces._encode(model, 0.2, texts, seeds)["piece_ids"]
    for chunk_bytes in (1, 7, 100):
        monkeypatch.setattr(pieces, "STRETCH_BYTES", chunk_bytes)
        chunked = pieces._encode(model, 0.2, texts, seeds)
        assert (
            chunked["piece_ids"] == expected_ids
            and chunked["lossless"].false_count == 0
        )


def test_peak_memory_for_10mb_text_is_under_10x_input_size(docs, model):
    text = (generate_text(5, 16_000) + "\n") * 100
    assert len(text) > 10_000_000
    tracemalloc.start()
    pieces._encode(model, 0.2, pa.array([text]), pa.array([0]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 10 * len(text)
    decoded_df = pieces.decode(pieces.encode(docs([text]), model), model)
    assert to_sorted_tuples(
        decoded_df.selectExpr("lossless", "decoded_text = text")
    ) == [(True, True)]


def test_missing_model_error_names_required_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        pieces.PieceModel.load()


def test_query_samples_match_exact_segmentation_distribution(spark, root, docs, model):
    (root / "documents.parquet").write(docs(["the"] * (n := 20_000)))
    vocabulary = {
        i: (surface.decode(), model.log_probs[i])
        for i, surface in enumerate(model.surfaces.to_pylist())
        if surface and surface in b" the" and i not in model.byte_ids
    }
    weights = {
        ids: math.exp(0.2 * sum(vocabulary[i][1] for i in ids))
        for ids in enumerate_segmentations(" the", vocabulary)
    }
    sampled = records(queries.sampled_pieces(spark, root.path))
    counts = Counter(tuple(row["piece_ids"]) for row in sampled)
    assert counts.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = n * weight / sum(weights.values())
        assert abs(counts[ids] - expected) < 4 * math.sqrt(expected)


def test_decode_skips_special_and_invalid_ids(table, model):
    ascii_id, lead_byte_id = (int(model.byte_ids[byte]) for byte in (0x41, 0xC3))
    rows = [
        dict(piece_ids=ids)
        for ids in ([1, ascii_id, None, -5, 10**6, 2], [lead_byte_id], [])
    ]
    decoded_df = pieces.decode(table("piece_ids array<int>", rows), model)
    assert to_sorted_tuples(decoded_df, "decoded_text") == [("",), ("A",), ("\ufffd",)]


def test_sentencepiece_decodes_query_output_to_original_texts(spark, data_root, model):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL_FILE)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = records(queries.sampled_pieces(spark, str(data_root / "sf0.001")))
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(data_root / "sf0.001", "documents")
    }
    assert {row["doc_id"]: processor.decode(row["piece_ids"]) for row in rows} == texts
