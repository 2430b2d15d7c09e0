"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored by slot, one bit per language, so a few lookups and a bitwise AND give
the bitmask of all languages that contain an n-gram. The predicted language is the one with the
most hits, after correcting for its filter's false positive rate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import (
    EncodedWords,
    to_ragged_bytes,
    sizes_to_offsets,
    map_text_chunks,
    concat_ranges,
    row_sums,
    splitmix64,
    text_chunks,
)
from wardflow.llm.corpus import Corpus, named
from wardflow.sources.storage import ScratchSpace

UNDETERMINED = "und"
MAX_LANGUAGES = 256
ORDERS = (2, 3, 4, 5)
N_HASHES = 3
_LETTERS_ONLY = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)).lower())


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``i`` of row ``s`` of ``slices`` is slot ``s`` of the filter for ``languages[i]``.
    """

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a packed bitmask for each n-gram of the languages whose filter contains it."""
        rows = (
            self.slices.take(slots, axis=0)
            for slots in _hash_to_slots(ngrams, len(self.slices))
        )
        return reduce(np.bitwise_and, rows)


def fit_language_filters(
    docs: DataFrame,
    min_frequency: float = 5e-6,
    min_ratio: float = 0.25,
    n_slots: int = 1 << 20,
    label_col: str = "lang",
    text_col: str = "text",
) -> LanguageFilters:
    """Fit the filters on the n-gram counts of all rows with a non-null label.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    ``min_frequency``, and at least ``min_ratio`` times its highest frequency in any language. The
    first threshold caps a filter at ``1 / min_frequency`` entries at any corpus size. The second
    excludes foreign-language quotations. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` labels.
    """
    labelled = docs.select(
        *(named(name).cast("string") for name in (label_col, text_col))
    )
    labelled = labelled.toDF("lang", "text").dropna()
    with ScratchSpace(docs.sparkSession, "language-grams") as scratch:
        counts = labelled.mapInArrow(_count_ngrams, "lang string, gram long, n long")
        counts = scratch.store(
            counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "counts"
        )
        totals = dict(
            counts.groupBy("lang").agg(F.sum("n")).limit(MAX_LANGUAGES + 1).collect()
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"{label_col} holds more than {MAX_LANGUAGES} languages")
        totals_map = F.create_map(
            *(F.lit(item) for entry in totals.items() for item in entry)
        )
        frequency = F.col("n") / totals_map.cast("map<string, long>")[F.col("lang")]
        lang_frequencies = F.collect_list(F.struct("lang", "share")).alias("uses")
        filters = sorted(
            counts.withColumn("share", frequency)
            .filter(F.col("share") >= min_frequency)
            .groupBy("gram")
            .agg(lang_frequencies, F.max("share").alias("top"))
            .select("gram", "top", F.inline("uses"))
            .filter(F.col("share") >= min_ratio * F.col("top"))
            .groupBy("lang")
            .agg(F.collect_list("gram").alias("grams"))
            .mapInArrow(
                partial(_build_bloom_filters, n_slots), "lang string, bits binary"
            )
            .collect()
        )
    slices = np.zeros((n_slots, (len(filters) + 7) // 8), np.uint8)
    fill_ratios = np.zeros(len(filters))
    for i, (_, packed) in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=n_slots)
        slices[:, i // 8] |= bits << (7 - i % 8)
        fill_ratios[i] = bits.mean()
    return LanguageFilters(
        [language for language, _ in filters], slices, fill_ratios**N_HASHES
    )


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text_col="text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams that match that language.

    Reads only the text column and needs no shuffle. Ties go to the first language in sorted order.
    Null texts and texts without letters get ``und`` and 0, as do all texts if ``filters`` has no
    languages. Duplicate rows and column name collisions follow the rules of ``wardflow.llm``.
    """
    corpus = Corpus(docs, text_col=text_col)
    predict = partial(_identify, filters)
    return corpus.annotate(
        map_text_chunks(predict, "lang_pred string, score double", corpus.text)
    )


def _identify(filters: LanguageFilters, texts: pa.Array) -> dict:
    n_languages = len(filters.languages)
    if not n_languages:
        return {
            "lang_pred": pa.repeat(UNDETERMINED, len(texts)),
            "score": np.zeros(len(texts)),
        }
    words = EncodedWords.of(texts, _LETTERS_ONLY)
    # One row per distinct word: its hit count for each language, then its total n-gram count.
    word_stats = np.zeros((len(words.distinct), n_languages + 1), np.int32)
    for ngrams, offsets in _extract_char_ngrams(words.distinct):
        masks = filters.masks(ngrams)
        for i in range(n_languages):
            word_stats[:, i] += row_sums(
                masks[:, i // 8] >> (7 - i % 8) & 1, offsets, np.int32
            )
        word_stats[:, -1] += np.diff(offsets)
    totals = np.stack(
        [row_sums(counts[words.codes], words.offsets) for counts in word_stats.T],
        axis=1,
    )
    hits = totals[:, :-1]
    ngram_counts = totals[:, -1:]
    fp_rates = filters.false_positive_rates
    scores = (
        (hits / np.maximum(ngram_counts, 1) - fp_rates) / np.maximum(1 - fp_rates, 1e-9)
    ).clip(0, 1)
    best_indices = np.where(ngram_counts[:, 0] > 0, scores.argmax(axis=1), n_languages)
    return {
        "lang_pred": pa.array([*filters.languages, UNDETERMINED]).take(best_indices),
        "score": scores.max(axis=1),
    }


def _extract_char_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a ragged array of each word's n-grams, packed into integers, for each n-gram order.

    A word may contain zero or more runs of letters. Each run is lowercased and padded with spaces.
    """
    letter_runs = EncodedWords.of(
        pc.utf8_lower(pc.replace_substring_regex(words, r"\P{L}+", " ")), _LETTERS_ONLY
    )
    padded = pc.binary_join_element_wise(
        "", letter_runs.distinct.take(letter_runs.codes), "", " "
    )
    data, offsets = to_ragged_bytes(padded)
    byte_windows = np.ndarray(len(data), "<i8", data.tobytes() + bytes(8), strides=(1,))
    for order in ORDERS:
        sizes = np.maximum(np.diff(offsets) - order + 1, 0)
        ngrams = byte_windows[concat_ranges(offsets[:-1], sizes)] & (1 << 8 * order) - 1
        yield ngrams, sizes_to_offsets(sizes)[letter_runs.offsets]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            chunks = (
                EncodedWords.of(texts[rows], _LETTERS_ONLY)
                for rows in text_chunks(texts)
            )
            words, word_counts = _sum_by_key(
                (chunk.distinct, np.bincount(chunk.codes)) for chunk in chunks
            )
            for rows in text_chunks(words):
                ngrams, counts = _sum_by_key(
                    (ngrams, np.repeat(word_counts[rows], np.diff(offsets)))
                    for ngrams, offsets in _extract_char_ngrams(words[rows])
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def _sum_by_key(partial_counts) -> tuple[pa.Array, np.ndarray]:
    """Merge ``(keys, counts)`` pairs and return the distinct keys with their total counts."""
    table = pa.concat_tables(
        pa.table(list(pair), ["key", "n"]) for pair in partial_counts
    )
    sums = table.group_by("key", use_threads=False).aggregate([("n", "sum")])
    return sums["key"].combine_chunks(), sums["n_sum"].to_numpy()


def _build_bloom_filters(
    n_slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, ngrams in zip(batch["lang"], batch["grams"], strict=True):
            bits = np.zeros(n_slots, bool)
            for slots in _hash_to_slots(ngrams.values.to_numpy(), n_slots):
                bits[slots] = True
            yield pa.record_batch(
                {"lang": [language], "bits": [np.packbits(bits).tobytes()]}
            )


def _hash_to_slots(ngrams: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    """Yield ``N_HASHES`` slots per n-gram by double hashing with the two halves of a 64-bit hash."""
    hashes = splitmix64(ngrams)
    base, step = hashes >> 32, hashes & 0xFFFFFFFF
    for i in range(N_HASHES):
        yield ((base + i * step & 0xFFFFFFFF) * n_slots >> 32).view(np.int64)
