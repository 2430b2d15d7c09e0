"""The tokenizer shared by training and scoring.

Text is lowercased, NFKD-normalized and stripped of combining marks. Tokens are runs of two or
more letters, digits or underscores. Terms are unigrams and bigrams (two adjacent tokens joined
by a space).

Spark has no Unicode normalization, so texts must be processed in Python. Terms are counted in
the same pass, one chunk of texts at a time: counting them with ``groupBy`` instead would
shuffle about a hundred rows per text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
_BLANK_ASCII_SEPARATORS = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)))

# Counting terms can use about thirty times the input size in memory.
CHUNK_BYTES = 512 << 10

# Real terms are never empty, so the empty string is the "all texts" sentinel in corpus statistics.
ALL_TEXTS_TERM = ""
TERM_TOTALS_SCHEMA = "term string, df bigint, cf bigint"


def normalized(text: Column | str) -> Column:
    """Lowercase the text and strip accents, leaving everything else unchanged."""

    @F.arrow_udf("string")
    def normalize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_text_chunks(batches):
            yield pa.array(
                [value and _normalize_text(value) for value in texts.to_pylist()],
                pa.string(),
            )

    text = F.col(text) if isinstance(text, str) else text
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(normalize(F.when(~is_ascii, text)))


def term_counts(text: Column | str) -> Column:
    """Return a text's distinct terms and their frequencies as ``array<struct<term, tf>>``."""

    @F.arrow_udf("array<struct<term: string, tf: bigint>>")
    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_counts_by_text, _iter_text_chunks(batches))

    return count_terms(text)


def tfidf_vectors(text: Column | str, vocabularies: Broadcast, key_type: str) -> Column:
    """Compute one sparse TF-IDF vector per vocabulary, tokenizing the text only once.

    ``vocabularies`` holds a list of Arrow tables of ``term``, ``idf`` and ``term_key``. A vector is
    a struct of the arrays ``keys``, ``tf`` and ``weights``, in vocabulary order, with the text's
    ``n_tokens`` and ``n_known_tokens``. Weights are ``(1 + ln tf) * idf``, L2-normalized.
    """

    @F.arrow_udf(
        f"""array<struct<keys: array<{key_type}>, tf: array<int>, weights: array<double>,
                         n_tokens: bigint, n_known_tokens: bigint>>"""
    )
    def vectorize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _vectors_by_text(texts, vocabularies.value)
            for texts in _iter_text_chunks(batches)
        )

    return vectorize(text)


def partial_term_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate document (``df``) and collection (``cf``) frequencies in ``mapInArrow``."""
    return map(_totals_by_term, _iter_text_chunks(batch["text"] for batch in batches))


def _iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield texts in order, in chunks of at most ``CHUNK_BYTES``. A longer text gets its own chunk.

    Spark's batches hold thousands of texts regardless of their length. Spark also keeps idle
    workers alive, so unused memory is released to the OS at the end of the task.
    """
    for texts in batches:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(texts):
            limit = ends[start] - sizes[start] + CHUNK_BYTES
            stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
            yield texts[start:stop]
            start = stop
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _counts_by_text(texts: pa.Array) -> pa.Array:
    rows, terms = _terms(texts)
    encoded = terms.dictionary_encode()
    rows, codes, counts = _count_row_code_pairs(rows, encoded.indices.to_numpy())
    entries = pa.StructArray.from_arrays(
        [encoded.dictionary.take(codes), counts], ["term", "tf"]
    )
    return pa.ListArray.from_arrays(_offsets(rows, len(texts)), entries)


def _vectors_by_text(texts: pa.Array, vocabularies: list[pa.Table]) -> pa.Array:
    token_rows, tokens = _tokens(texts)
    rows, terms = _add_bigrams(token_rows, tokens)
    n_texts = len(texts)
    vectors = [
        _compute_tfidf_vectors(vocab, rows, terms, len(tokens), n_texts)
        for vocab in vocabularies
    ]
    text_major_indices = (
        np.arange(len(vocabularies) * n_texts)
        .reshape(len(vocabularies), n_texts)
        .T.ravel()
    )
    offsets = np.arange(n_texts + 1, dtype=np.int32) * len(vocabularies)
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(vectors).take(text_major_indices)
    )


def _totals_by_term(texts: pa.Array) -> pa.RecordBatch:
    rows, terms = _terms(texts)
    encoded = terms.dictionary_encode()
    _, codes, _ = _count_row_code_pairs(rows, encoded.indices.to_numpy())
    return pa.record_batch(
        {
            "term": pa.concat_arrays([encoded.dictionary, pa.array([ALL_TEXTS_TERM])]),
            "df": np.append(np.bincount(codes), len(texts)),
            "cf": np.append(np.bincount(encoded.indices.to_numpy()), 0),
        }
    )


def _normalize_text(text: str) -> str:
    if text.isascii():
        return text.lower()
    decomposed = unicodedata.normalize("NFKD", text.lower())
    for mark in filter(unicodedata.combining, set(decomposed)):
        decomposed = decomposed.replace(mark, "")
    return decomposed


def _replace_separators(text: str) -> bytes:
    normalized_text = _normalize_text(text)
    if not normalized_text.isascii():
        normalized_text = _NON_ASCII_SEPARATOR.sub(" ", normalized_text)
    return normalized_text.encode().translate(_BLANK_ASCII_SEPARATORS)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize a batch, returning each token's row index and the tokens in input order."""
    space_delimited = pa.array(
        [_replace_separators(text or "") for text in texts.to_pylist()], pa.string()
    )
    words = pc.ascii_split_whitespace(space_delimited)
    has_min_length = pc.greater(pc.utf8_length(words.values), 1)
    rows = pc.list_parent_indices(words).filter(has_min_length)
    return rows.to_numpy(), words.values.filter(has_min_length)


def _terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    return _add_bigrams(*_tokens(texts))


def _add_bigrams(rows: np.ndarray, tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    same_text = rows[:-1] == rows[1:]
    bigrams = pc.binary_join_element_wise(tokens[:-1], tokens[1:], " ").filter(
        same_text
    )
    return np.concatenate([rows, rows[1:][same_text]]), pa.concat_arrays(
        [tokens, bigrams]
    )


def _compute_tfidf_vectors(
    vocab: pa.Table, rows, terms: pa.Array, n_tokens: int, n_texts: int
) -> pa.Array:
    """Compute a batch's TF-IDF vectors. The first ``n_tokens`` of ``terms`` must be the unigrams."""
    codes = pc.index_in(terms, vocab["term"]).fill_null(-1).to_numpy()
    token_rows = rows[:n_tokens], rows[:n_tokens][codes[:n_tokens] >= 0]
    rows, codes, counts = _count_row_code_pairs(rows[codes >= 0], codes[codes >= 0])
    weights = (1 + np.log(counts)) * vocab["idf"].to_numpy()[codes]
    weights /= np.sqrt(np.bincount(rows, weights * weights))[rows]
    offsets = _offsets(rows, n_texts)
    fields = (
        vocab["term_key"].take(codes).combine_chunks(),
        counts.astype(np.int32),
        weights,
    )
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, field) for field in fields]
        + [np.bincount(row_indices, minlength=n_texts) for row_indices in token_rows],
        ["keys", "tf", "weights", "n_tokens", "n_known_tokens"],
    )


def _count_row_code_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, code) pairs in ascending order, with their counts."""
    packed, counts = np.unique(rows << 32 | codes, return_counts=True)
    return packed >> 32, packed & 0xFFFFFFFF, counts


def _offsets(sorted_rows: np.ndarray, n_rows: int) -> np.ndarray:
    return np.searchsorted(sorted_rows, np.arange(n_rows + 1)).astype(np.int32)
