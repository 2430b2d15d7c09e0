"""Deduplicates lines or paragraphs across a corpus by digest, keeping the first occurrence."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    to_list_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    map_text_chunks,
    concat_ranges,
    without,
)
from wardflow.llm.corpus import DOC_KEY_COLUMNS, Corpus, named
from wardflow.llm.word_windows import WordWindows, normalize_text, word_spans, words
from wardflow.operators.joins import lookup_join
from wardflow.sources.storage import ScratchSpace, store

# Separator for each unit type. A separator belongs to the preceding unit and is removed with it.
SEPARATORS = {
    "line": re.compile(r"\n"),
    "paragraph": re.compile(r"\n(?:[ \t\r]*+\n)++"),
}
_LETTER_OR_DIGIT = re.compile(r"[^\W_]")
# A unit covers ``size`` of a text's ``total`` lines or windows, starting at index ``place``.
# ``seed`` is null for lines.
_HASHED_UNITS_SCHEMA = "units array<struct<digest: binary, place: int, size: int, total: int, seed: bigint>>"
_RESULT_SCHEMA = (
    f"n_units long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
)


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_chars: int = 1,
    rank_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    passage_words: int | None = None,
) -> DataFrame:
    """Deduplicate lines or paragraphs, keeping the first occurrence of each.

    Units are compared after normalizing whitespace, case, Unicode form (NFKC) and trailing
    punctuation on words, so ``dose > 10`` is not a duplicate of ``dose < 10``. Units with no letter
    or digit, or with fewer than ``min_chars`` characters after normalization, are always kept.
    Occurrences are ordered by ``rank_col`` (ascending, nulls last), then id, then offset, so
    duplicates within a single text are also removed.

    Whole-line matching misses a passage pasted into the middle of a line. If ``passage_words`` is
    set, sliding windows of that many words are also deduplicated, so a duplicate passage of at
    least that length is removed in full. If a window overlaps its own first occurrence, as in
    periodic text, only the words after that occurrence are removed.

    Adds ``n_units`` (lines or paragraphs), ``removed_spans`` (code point offsets into the original
    text, one span per unit or group of overlapping units), ``n_removed`` (the number of spans) and
    ``kept_text``. A null or empty text has no units. Duplicate rows, null ids and column name
    collisions follow the rules of ``wardflow.llm``.

    Only digests are grouped, with map-side aggregation, so a line that appears in every document
    shuffles one row per task. Each document is joined to the units it keeps, never its duplicates.
    """
    if unit not in SEPARATORS:
        raise ValueError(f"unit must be one of {sorted(SEPARATORS)}, not {unit!r}")
    if passage_words is not None and passage_words < 2:
        raise ValueError("a passage needs at least two words")
    corpus = Corpus(docs, id_col, text_col)
    deduplicator = _UnitDeduplicator(SEPARATORS[unit], min_chars, passage_words)
    rank = F.struct(named(rank_col).isNull(), named(rank_col)) if rank_col else F.lit(0)
    texts = corpus.keyed(rank=rank)
    first_occurrences = _find_first_occurrences(texts, deduplicator.digests)
    if passage_words:
        retained_units = _find_first_lines_and_windows(
            texts, first_occurrences, deduplicator
        )
    else:
        retained_units = _group_by_document(
            first_occurrences.withColumn("is_shared", F.lit(False))
        )

    def rewrite_text(doc_units: Column) -> Column:
        retained_cols = (
            doc_units[name] for name in ("lines", "all_lines", "windows", "all_windows")
        )
        return map_text_chunks(
            deduplicator.rewrite, _RESULT_SCHEMA, corpus.text, *retained_cols
        )

    return corpus.annotate_from(retained_units.drop("shared"), rewrite_text)


def normalize_unit(unit: str) -> str:
    return (
        normalize_text(" ".join(words(unit))) if _LETTER_OR_DIGIT.search(unit) else ""
    )


def _find_first_occurrences(
    texts: DataFrame, digest_fn: Callable[..., dict], *extra_cols: Column
) -> DataFrame:
    hashed = map_text_chunks(
        digest_fn, _HASHED_UNITS_SCHEMA, F.col("text"), *extra_cols
    )
    return (
        texts.select("rank", *DOC_KEY_COLUMNS, F.inline_outer(hashed["units"]))
        .filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min(
                F.struct("rank", *DOC_KEY_COLUMNS, "place", "size", "total", "seed")
            ).alias("first")
        )
        .select("first.*")
        .drop("rank")
    )


def _find_first_lines_and_windows(
    texts: DataFrame, first_occurrences: DataFrame, deduplicator: _UnitDeduplicator
) -> DataFrame:
    """Return, for each document, the lines and windows whose first occurrence it contains.

    Identical windows have the same seed, so all windows in a fragment's first occurrence are first
    occurrences too, unless a different fragment shares its seed, as at passage boundaries. Only
    fragments with a shared seed are compared window by window.
    """
    with ScratchSpace(texts.sparkSession, "line-dedup") as scratch:
        first_occurrences = scratch.store(first_occurrences, "firsts")
        lines, fragments = first_occurrences.filter(
            "seed IS NULL"
        ), first_occurrences.filter("seed IS NOT NULL")
        seeds = fragments.groupBy("seed").agg((F.count("*") > 1).alias("is_shared"))
        seeds = scratch.store(seeds.filter("is_shared"), "seeds")
        fragments = lookup_join(fragments, seeds, ["seed"], "left")
        flagged_units = fragments.unionByName(lines, allowMissingColumns=True)
        retained_units = scratch.store(_group_by_document(flagged_units), "firsts")
        unresolved_docs = texts.join(
            retained_units.filter(F.size("shared") > 0).select(
                *DOC_KEY_COLUMNS, "shared"
            ),
            DOC_KEY_COLUMNS,
        )
        first_windows = (
            _find_first_occurrences(
                unresolved_docs, deduplicator.window_digests, F.col("shared")
            )
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(F.collect_list(F.array("place", "size")).alias("singles"))
        )
        windows = F.concat("windows", F.coalesce("singles", F.array()))
        retained_units = retained_units.join(
            first_windows, DOC_KEY_COLUMNS, "left"
        ).withColumn("windows", windows)
        return store(retained_units.drop("shared", "singles"), "kept-units")


def _group_by_document(first_occurrences: DataFrame) -> DataFrame:
    """Collect each document's retained ``lines`` and ``windows``, and its ``shared`` fragments.

    Each column is an array of ``[place, size]`` ranges.
    """
    is_line = F.col("seed").isNull()
    is_shared = F.col("is_shared").eqNullSafe(True)
    has_unique_seed = ~is_line & ~is_shared

    def collect_ranges(condition: Column) -> Column:
        return F.collect_list(F.when(condition, F.array("place", "size")))

    def covers_document(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("size"))) == F.max(
            F.when(condition, F.col("total"))
        )

    # A document's units are spread across all tasks, so map-side aggregation would not help.
    grouped = first_occurrences.repartition(*DOC_KEY_COLUMNS).groupBy(*DOC_KEY_COLUMNS)
    retained_units = grouped.agg(
        collect_ranges(is_line).alias("lines"),
        covers_document(is_line).alias("all_lines"),
        collect_ranges(has_unique_seed).alias("windows"),
        covers_document(has_unique_seed).alias("all_windows"),
        collect_ranges(is_shared).alias("shared"),
    )
    for name in ("lines", "windows"):
        retained_units = retained_units.withColumn(
            name, F.when(F.col(f"all_{name}"), F.array()).otherwise(F.col(name))
        )
    return retained_units


@dataclass(frozen=True)
class _UnitDeduplicator:
    separator: re.Pattern
    min_chars: int
    passage_words: int | None

    def spans(self, text: str) -> list[tuple[int, int]]:
        boundaries = [
            0,
            *(match.end() for match in self.separator.finditer(text)),
            len(text),
        ]
        return [
            (start, end)
            for start, end in zip(boundaries, boundaries[1:])
            if start < end
        ]

    def hashed(self, text: str) -> list[tuple[int, int, bytes]]:
        """Return ``(start, end, digest)`` for each line eligible for removal, in text order."""
        return [
            (start, end, xxhash.xxh3_128_digest(normalized.encode()))
            for start, end in self.spans(text)
            if len(normalized := normalize_unit(text[start:end])) >= self.min_chars
        ]

    def digests(self, texts: pa.Array) -> dict:
        texts = texts.fill_null("").to_pylist()
        lines = list(map(self.hashed, texts))
        totals = np.fromiter(map(len, lines), np.int64)
        digests = [digest for hashed_lines in lines for _, _, digest in hashed_lines]
        rows = offsets_to_row_indices(sizes_to_offsets(totals))
        units = _to_unit_array(
            digests, concat_ranges(np.zeros_like(totals), totals), 1, totals[rows]
        )
        if self.passage_words:
            windows = WordWindows(texts, self.passage_words)
            fragment_rows, positions, sizes, seeds = windows.fragments()
            digests = windows.digests(fragment_rows, positions, sizes)
            fragments = _to_unit_array(
                digests, positions, sizes, windows.totals[fragment_rows], seeds
            )
            rows = np.append(rows, fragment_rows)
            units = pa.concat_arrays([units, fragments])
        return _group_units_by_text(units, rows, len(texts))

    def window_digests(self, texts: pa.Array, fragments: pa.Array) -> dict:
        windows = WordWindows(texts.to_pylist(), self.passage_words)
        starts, sizes = fragments.flatten().flatten().to_numpy().reshape(-1, 2).T
        rows = np.repeat(
            offsets_to_row_indices(
                sizes_to_offsets(fragments.value_lengths().to_numpy())
            ),
            sizes,
        )
        positions = concat_ranges(starts, sizes)
        units = _to_unit_array(
            windows.digests(rows, positions), positions, 1, windows.totals[rows]
        )
        return _group_units_by_text(units, rows, len(texts))

    def rewrite(self, texts: pa.Array, *retained_cols: pa.Array) -> dict:
        """Remove duplicate spans from each text.

        If a text retains all of its lines, or all of its windows, they are not hashed again.
        """
        n_units, removed_spans, deduped_texts = [], [], []
        texts, *retained_cols = (
            column.to_pylist() for column in (texts, *retained_cols)
        )
        passages = self._repeated_passages(texts, *retained_cols[2:])
        for text, lines, all_lines, spans in zip(texts, *retained_cols[:2], passages):
            merged_spans = []
            if text and not all_lines:
                hashed_lines = self.hashed(text)
                spans += [
                    hashed_lines[i][:2]
                    for i in np.flatnonzero(~_coverage_mask(lines, len(hashed_lines)))
                ]
            for start, end in sorted(spans):
                if merged_spans and start < merged_spans[-1][1]:
                    merged_spans[-1] = (
                        merged_spans[-1][0],
                        max(end, merged_spans[-1][1]),
                    )
                else:
                    merged_spans.append((start, end))
            n_units.append(len(self.spans(text or "")))
            removed_spans.append(merged_spans)
            deduped_texts.append(text and without(text, merged_spans))
        return {
            "n_units": pa.array(n_units, pa.int64()),
            "n_removed": pa.array(map(len, removed_spans), pa.int64()),
            "removed_spans": pa.array(removed_spans, ARROW_SPANS_TYPE),
            "kept_text": pa.array(deduped_texts, pa.string()),
        }

    def _repeated_passages(
        self, texts: list, retained_ranges: list, retain_all_flags: list
    ) -> Iterator[list]:
        """Yield, for each text, the spans of the windows outside ``retained_ranges``."""
        if not self.passage_words:
            yield from ([] for _ in texts)
            return
        texts = [
            "" if retain_all else text or ""
            for text, retain_all in zip(texts, retain_all_flags)
        ]
        windows = WordWindows(texts, self.passage_words)
        for row, (text, ranges, total) in enumerate(
            zip(texts, retained_ranges, windows.totals.tolist())
        ):
            if (is_first := _coverage_mask(ranges, total)).all():
                yield []
            else:
                (first_words, last_words), spans = windows.repeats(
                    row, is_first
                ), word_spans(text)
                yield list(
                    zip(spans[first_words, 0].tolist(), spans[last_words, 1].tolist())
                )


def _to_unit_array(
    digests: list[bytes], positions, sizes, totals, seeds=None
) -> pa.Array:
    int_fields = (
        values.astype(np.int32)
        for values in np.broadcast_arrays(positions, sizes, totals)
    )
    seeds = pa.nulls(len(digests), pa.int64()) if seeds is None else seeds
    names = ["digest", "place", "size", "total", "seed"]
    return pa.StructArray.from_arrays(
        [pa.array(digests, pa.binary()), *int_fields, seeds], names
    )


def _group_units_by_text(units: pa.Array, rows: np.ndarray, n_texts: int) -> dict:
    offsets = sizes_to_offsets(np.bincount(rows, minlength=n_texts))
    return {
        "units": to_list_array(units.take(np.argsort(rows, kind="stable")), offsets)
    }


def _coverage_mask(ranges: list[list[int]] | None, total: int) -> np.ndarray:
    is_covered = np.zeros(total, bool)
    for start, size in ranges or ():
        is_covered[start : start + size] = True
    return is_covered
