"""Redacts PII and the terms that could reveal it, using only Spark SQL.

Masking an address is not enough if a nearby name only ever co-occurs with that address.
``identifiers`` detects the protected entities, and ``disclosure`` finds the terms that leak too
much information about them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.corpus import DOC_KEY_COLUMNS, Corpus
from wardflow.llm.disclosure import (
    WORD_PATTERN,
    DisclosurePolicy,
    find_revealing_terms,
    term_of,
)
from wardflow.llm.identifiers import (
    KINDS,
    OFFSET_COLUMNS,
    bind_once,
    find_identifiers,
    explode_matches,
    may_contain_identifier,
    split_at,
)
from wardflow.operators.joins import lookup_join
from wardflow.sources.storage import ScratchSpace, materialize, store

TERM = "term"


def sanitize(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Redact PII, adding the ``private_spans`` and ``sanitized_text`` columns.

    Identifiers of the kinds in ``identifiers.KINDS`` are replaced with a placeholder such as
    ``[email]``. Each span has a ``kind`` (an identifier kind or ``term``) and ``start`` and ``end``
    offsets in code points. Spans are sorted by start, then by kind. Identifiers of different kinds
    may overlap, and terms inside an identifier are omitted.

    Null and empty texts have no spans and are returned unchanged. Long texts are scanned in full,
    and runtime is linear in text length even with thousands of identifiers. Duplicate rows are
    counted once per occurrence. See ``wardflow.llm`` for null ids and column name conflicts.
    """
    corpus = Corpus(docs, id_col, text_col)
    is_candidate = (
        F.lit(True) if policy.everywhere else may_contain_identifier(corpus.text)
    )
    candidates = Corpus(materialize(docs.filter(is_candidate)), id_col, text_col)
    with ScratchSpace(docs.sparkSession, "sanitization") as scratch:
        texts = (
            candidates.keyed()
            .groupBy("text_hash", "text")
            .agg(F.count("*").alias("n_rows"))
        )
        texts = scratch.store(texts, "texts")
        mentions = scratch.store(find_identifiers(texts), "mentions")
        revealing_terms = find_revealing_terms(corpus, texts, mentions, policy, scratch)
        revealing_terms = scratch.store(revealing_terms, "exposed")
        placeholder = F.format_string("[%s]", "kind").alias("replacement")
        identifier_spans = mentions.select(
            "text_hash", "kind", *OFFSET_COLUMNS, placeholder
        )
        spans = identifier_spans.unionByName(
            _find_term_spans(texts, revealing_terms, policy)
        )
        edits = scratch.store(_collect_edits(spans), "edits")
        doc_keys = candidates.keyed().select(*DOC_KEY_COLUMNS).distinct()
        edits = store(lookup_join(doc_keys, edits, ["text_hash"]), "private-spans")
    no_edits = F.lit(None).cast(edits.drop(*DOC_KEY_COLUMNS).schema)
    skipped = Corpus(docs.filter(~is_candidate)).annotate(
        _apply_edits(corpus.text, no_edits)
    )
    return candidates.annotate_from(
        edits, lambda row: _apply_edits(corpus.text, row)
    ).union(skipped)


def _find_term_spans(
    texts: DataFrame, terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return a span for every occurrence of the revealing ``terms`` in their texts.

    The terms are prepended to each text as zero-length marker tokens, so the actual words can be
    matched against them without a shuffle.
    """
    replacement = F.when(F.col("worst.disclosure") >= policy.remove_at, "").otherwise(
        F.format_string("[%s-related]", "worst.kind")
    )
    schema = (
        "array<struct<before: string, value: string, term: long, replacement: string>>"
    )
    markers = F.collect_list(F.struct(F.lit(""), F.lit(""), "term", replacement)).cast(
        schema
    )
    words = F.transform(
        split_at(F.col("text"), WORD_PATTERN),
        lambda word: F.struct(
            word["before"], word["value"], term_of(word["value"]), F.lit(None)
        ),
    )
    markers_by_text = terms.groupBy("text_hash").agg(markers.alias("marks"))
    affected = lookup_join(texts, markers_by_text, ["text_hash"]).repartition(
        "text_hash"
    )
    tokens = affected.select(
        "text_hash", F.concat("marks", words.cast(schema)).alias("parts")
    )
    term_window = Window.partitionBy("text_hash", "term")
    return (
        explode_matches(tokens, ["text_hash"])
        .withColumn("replacement", F.max("replacement").over(term_window))
        .filter("replacement IS NOT NULL AND value <> ''")
        .select("text_hash", F.lit(TERM).alias("kind"), *OFFSET_COLUMNS, "replacement")
    )


def _collect_edits(spans: DataFrame) -> DataFrame:
    """Collect sorted edits per text. ``covered`` is the max byte end of the preceding spans."""
    ranked = spans.withColumn(
        "rank", F.array_position(F.lit([*KINDS, TERM]), F.col("kind"))
    )
    text_window = Window.partitionBy("text_hash").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding = text_window.orderBy("start", "rank")
    following = text_window.orderBy(F.desc("start"), F.desc("rank"))
    is_identifier = F.col("kind") != TERM
    has_overlap = (
        F.max(F.when(is_identifier, F.col("end"))).over(preceding) > F.col("start")
    ) | (F.min(F.when(is_identifier, F.col("start"))).over(following) < F.col("end"))
    edit = F.struct(
        "start", "rank", "kind", *OFFSET_COLUMNS[1:], "covered", "replacement"
    )
    return (
        ranked.withColumn("is_listed", is_identifier | ~has_overlap.eqNullSafe(True))
        .filter("is_listed")
        .withColumn("covered", F.coalesce(F.max("byte_end").over(preceding), F.lit(0)))
        .groupBy("text_hash")
        .agg(
            F.sort_array(F.collect_list(edit)).alias("edits"),
            F.max("byte_end").alias("last_end"),
        )
    )


def _apply_edits(text: Column, row: Column) -> Column:
    """Apply edits by byte offset, which is O(1) per span, unlike slicing by code point."""

    def redact(data: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            size = F.greatest(end - start, F.lit(0))
            return F.substring(data, (start + 1).cast("int"), size.cast("int")).cast(
                "string"
            )

        def render_edit(edit: Column) -> Column:
            mask = F.when(
                edit["byte_end"] > edit["covered"], edit["replacement"]
            ).otherwise("")
            return F.concat(slice_bytes(edit["covered"], edit["byte_start"]), mask)

        tail = slice_bytes(row["last_end"], F.octet_length(data))
        return F.concat(F.array_join(F.transform(row["edits"], render_edit), ""), tail)

    fields = ("kind", "start", "end")
    spans = F.transform(
        row["edits"], lambda edit: F.struct(*(edit[f].alias(f) for f in fields))
    )
    sanitized = F.when(row.isNull(), text).otherwise(
        bind_once(text.cast("binary"), redact)
    )
    return F.struct(
        F.coalesce(spans, F.array()).alias("private_spans"),
        sanitized.alias("sanitized_text"),
    )
