"""Detect and remove benchmark passages from training texts using a suffix automaton."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    EncodedWords,
    merge_spans,
    map_text_chunks,
    find_runs,
    without,
)
from wardflow.llm.corpus import DOC_KEY_COLUMNS, Corpus, named
from wardflow.llm.suffix_automaton import SuffixAutomaton
from wardflow.operators.frames import union_all
from wardflow.sources.storage import store

# An automaton is roughly 10x the size of its items, counting at least five bytes per word.
AUTOMATON_BYTES = 24 << 20
_WORD_BYTES = 5
# A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = re.sub(rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower())
_FINDING_TYPE = (
    f"struct<word_spans: {SPANS_TYPE}, longest_match: long, item_ids: array<string>>"
)
_RESULT_SCHEMA = f"""
    n_words long, n_hit long, word_spans {SPANS_TYPE}, longest_match long, item_ids array<string>,
    removed_spans {SPANS_TYPE}, clean_text string, discard boolean"""
_ARROW_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "word_spans": ARROW_SPANS_TYPE,
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "removed_spans": ARROW_SPANS_TYPE,
        "clean_text": pa.string(),
        "discard": pa.bool_(),
    }
)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    item_coverage: float = 1.0,
    max_hit_share: float = 0.5,
    automaton_bytes: int = AUTOMATON_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Remove benchmark matches spanning at least ``window`` words or ``item_coverage`` of an item.

    Adds ``n_words``, ``n_hit`` (matched word count), ``word_spans`` (matched ranges in words),
    ``removed_spans`` (in code points), ``longest_match`` (in words), ``item_ids`` (sorted strings),
    ``clean_text`` and ``discard`` (true if the fraction of matched words exceeds ``max_hit_share``).

    Null and empty texts have no words. Items without words never match, duplicate items count
    once, and items with a null ID are matched but omitted from ``item_ids``. Duplicate rows, null
    IDs and column name collisions follow the conventions in ``wardflow.llm``.

    The benchmark size is computed first. If it fits in ``automaton_bytes``, a single automaton is
    broadcast and the corpus is scanned once without a shuffle. Larger benchmarks are split into
    shards of that size, with one corpus scan per shard. The final scan merges all the results.
    """
    if window < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "window must be positive, and item_coverage above 0 and at most 1"
        )
    corpus = Corpus(docs, id_col, text_col)
    items = items.select(
        *(named(c).cast("string") for c in (item_id_col, item_text_col))
    )
    items = items.toDF("item_id", "text").where("text IS NOT NULL").distinct()
    n_words = F.regexp_count("text", F.lit(_WORD.pattern))
    item_bytes = F.greatest(
        F.octet_length(F.concat_ws(" ", "item_id", "text")), _WORD_BYTES * n_words
    )
    n_shards = math.ceil(
        (items.agg(F.sum(item_bytes)).first()[0] or 1) / automaton_bytes
    )

    def scan_shard(shard: int, text: Column, earlier: Column | None = None) -> Column:
        shard_df = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        index = _BenchmarkIndex.of(shard_df.toArrow(), window, item_coverage)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            index.as_plain_values()
        )
        earlier = F.lit(earlier).cast(f"array<{_FINDING_TYPE}>")
        return map_text_chunks(
            partial(_scan_for_matches, broadcast_index, max_hit_share),
            _RESULT_SCHEMA,
            text,
            earlier,
        )

    def store_shard_findings(shard: int) -> DataFrame:
        matched_df = (
            Corpus(corpus.keyed())
            .annotate(scan_shard(shard, F.col("text")))
            .where("n_hit > 0")
        )
        finding = F.struct("word_spans", "longest_match", "item_ids").alias("finding")
        return store(matched_df.select(*DOC_KEY_COLUMNS, finding), "benchmark-hits")

    if n_shards == 1:
        return corpus.annotate(scan_shard(0, corpus.text))
    findings_df = union_all(map(store_shard_findings, range(1, n_shards)))
    return corpus.annotate_from(
        findings_df.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_set("finding").alias("findings")
        ),
        lambda match: scan_shard(0, corpus.text, match["findings"]),
    )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A suffix automaton with its vocabulary and benchmark item IDs."""

    automaton: SuffixAutomaton
    words: pd.Index
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int, item_coverage: float) -> _BenchmarkIndex:
        words = EncodedWords.of(items["text"].combine_chunks(), _NORMALIZATION_TABLE)
        encoded_items = (
            words.codes[start:end].tolist() for start, end in pairwise(words.offsets)
        )
        automaton = SuffixAutomaton.of(
            (codes, min(window, math.ceil(item_coverage * len(codes))))
            for codes in encoded_items
        )
        vocabulary = pd.Index(words.distinct.to_numpy(zero_copy_only=False), object)
        return cls(automaton, vocabulary, items["item_id"].combine_chunks())

    def as_plain_values(self) -> tuple:
        """Convert to plain values, since broadcasts can only use classes installed on executors."""
        return vars(self.automaton), self.words, self.item_ids

    @classmethod
    def from_plain_values(
        cls, arrays: dict, words: pd.Index, item_ids: pa.Array
    ) -> _BenchmarkIndex:
        return cls(SuffixAutomaton(**arrays), words, item_ids)

    def findings(self, words: EncodedWords) -> dict[int, dict]:
        """Return match details keyed by row index, omitting texts with no matches."""
        batch_vocabulary = pd.Index(
            words.distinct.to_numpy(zero_copy_only=False), object
        )
        # Append an out-of-vocabulary code to each text so matches cannot cross text boundaries.
        codes = np.insert(
            self.words.get_indexer(batch_vocabulary)[words.codes], words.offsets[1:], -1
        )
        offsets = words.offsets + np.arange(len(words.offsets))
        matches = self.automaton.matches(codes)
        order = np.argsort(matches.ends)
        ends, windows, longest = (column[order] for column in matches)
        rows = np.searchsorted(offsets, ends) - 1
        ends -= offsets[rows]
        starts = ends - self.automaton.window_sizes[windows]
        findings_by_row = {}
        for run_start, run_length in zip(*find_runs(rows)):
            row_slice = slice(run_start, run_start + run_length)
            spans = merge_spans(
                zip(starts[row_slice].tolist(), ends[row_slice].tolist())
            )
            findings_by_row[rows[run_start]] = {
                "word_spans": [{"start": start, "end": end} for start, end in spans],
                "longest_match": longest[row_slice].max(),
                "item_ids": self.item_ids.take(
                    self.automaton.items_with(windows[row_slice])
                ).to_pylist(),
            }
        return findings_by_row


def _scan_for_matches(
    index: Broadcast, max_hit_share: float, texts: pa.Array, earlier: pa.Array
) -> dict:
    words = EncodedWords.of(texts, _NORMALIZATION_TABLE)
    new_findings = _BenchmarkIndex.from_plain_values(*index.value).findings(words)
    results = []
    rows = zip(texts.to_pylist(), np.diff(words.offsets).tolist(), earlier.to_pylist())
    for row, (text, n_words, findings) in enumerate(rows):
        findings = (findings or []) + (
            [new_findings[row]] if row in new_findings else []
        )
        word_spans = merge_spans(
            (s["start"], s["end"]) for f in findings for s in f["word_spans"]
        )
        longest_match = max(
            (finding["longest_match"] for finding in findings), default=0
        )
        matched_ids = {
            item_id for finding in findings for item_id in finding["item_ids"]
        }
        n_hit = sum(end - start for start, end in word_spans)
        word_offsets = (
            [word.span() for word in _WORD.finditer(text)] if word_spans else []
        )
        char_spans = [
            (word_offsets[start][0], word_offsets[end - 1][1])
            for start, end in word_spans
        ]
        removal_fields = (
            char_spans,
            text and without(text, char_spans),
            n_hit > max_hit_share * n_words,
        )
        results.append(
            (
                n_words,
                n_hit,
                word_spans,
                longest_match,
                sorted(matched_ids - {None}),
                *removal_fields,
            )
        )
    return dict(
        zip(_ARROW_RESULT_TYPE.names, pa.array(results, _ARROW_RESULT_TYPE).flatten())
    )
