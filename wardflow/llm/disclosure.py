"""Score how much each term reveals about the identifiers in a text, using only Spark SQL.

Following Sanchez and Batet (2016, "C-sanitized"), an entity ``e`` has information content
``IC(e) = -log p(e)``, of which a term ``t`` reveals ``PMI(e; t) = log(p(e, t) / (p(e) p(t)))``.
The disclosure score is ``PMI / IC``: 1 if the term only occurs with the entity, and 0 or less if it
reveals nothing about it. Probabilities are document frequencies relative to the whole corpus.

Pairing every entity with every word is quadratic for texts such as staff directories, so each text
is paired with its *subjects* instead. For an ordinary text, these are its entities. For a list,
entities of the same kind that appear in the same lists are grouped into one subject, a cohort,
whose members inherit its counts. Among members with no additional counts, the rarest has the
highest score and represents the cohort. The result is equivalent to scoring all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.corpus import Corpus
from wardflow.operators.joins import lookup_join
from wardflow.sources.storage import ScratchSpace, materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"
# Treat capitalized words as names unless they start a sentence.
_NAME_PATTERN = r"(?<=[\p{L}\p{M}\p{N},;:] )(?=\p{Lu})" + WORD_PATTERN
# Allowed lengths for a name embedded in an identifier. Shorter substrings match by chance.
INFIX_CHARS = range(3, 33)
# Texts with more entities than this are treated as lists. Affects performance only, not results.
LIST_ENTITIES = 8
SKETCH_TERMS = 16
# Subjects in more documents than this are hot keys, pre-aggregated map-side to avoid skew.
HOT_DOCUMENTS = 1_000
_SUBJECT_COLUMNS = ["subject", "kind", "n_entity", "cohort"]
_PAIR_KEYS = ["subject", "term"]


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for detecting and sanitizing terms that reveal an entity.

    A term and an entity co-occur if they appear anywhere in the same document. Any rare word scores
    highly after a single co-occurrence, so supporting evidence is required: the term is part of
    the identifier, is capitalized as a name, or co-occurs with the entity in ``recurs_in`` distinct
    texts. Texts that all share ``copy_overlap`` of their words, as estimated by a sketch, are
    near-duplicates and count once. Terms scoring at least ``generalize_at`` are replaced with a
    placeholder for the entity kind, such as ``[email-related]``, and those reaching ``remove_at``
    are removed. This applies to documents that mention the entity, or all if ``everywhere`` is set.

    All pairs are scored by default. Increase ``min_texts`` to skip pairs seen in fewer texts.
    """

    recurs_in: int = 2
    min_texts: int = 1
    generalize_at: float = 0.8
    remove_at: float = 0.95
    everywhere: bool = False
    copy_overlap: float = 0.65


def term_of(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def find_revealing_terms(
    corpus: Corpus,
    texts: DataFrame,
    mentions: DataFrame,
    policy: DisclosurePolicy,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the top score and its kind (``worst``) per ``text_hash`` and ``term`` to sanitize.

    ``texts`` contains the distinct texts eligible for sanitization and their corpus row counts
    (``n_rows``). ``mentions`` contains the identifiers found in those texts.
    """
    holders, members = _build_subjects(texts, mentions, scratch)
    vocab_df = scratch.store(_build_vocabularies(texts), "words")
    pairs_df = _count_cooccurrences(holders, vocab_df, policy)
    if not members.isEmpty():
        pairs_df = _with_cohort_counts(
            scratch.store(pairs_df, "pairs"),
            _find_member_parts_in_lists(members, vocab_df),
        )
    pairs_df = pairs_df.filter(_has_sufficient_evidence(policy)).select(
        *_SUBJECT_COLUMNS, "term", "n_both"
    )
    pairs_df = scratch.store(pairs_df, "pairs")
    information_content = F.log(F.lit(float(corpus.rows.count())) / F.col("n_entity"))
    disclosure = F.try_divide(
        information_content + F.log(F.col("n_both") / F.col("n_term")),
        information_content,
    )
    revealing_df = scratch.store(
        lookup_join(
            pairs_df,
            scratch.store(_count_document_frequencies(corpus, pairs_df), "terms"),
            ["term"],
        )
        .withColumn("disclosure", disclosure)
        .filter(F.col("disclosure") >= min(policy.generalize_at, policy.remove_at))
        .withColumn("subject", F.explode(F.array_compact(F.array("subject", "cohort"))))
        .groupBy(*(["term"] if policy.everywhere else _PAIR_KEYS))
        .agg(F.max(F.struct("disclosure", "kind")).alias("worst")),
        "pairs",
    )
    text_terms_df = vocab_df.select("text_hash", F.explode("terms").alias("term"))
    if policy.everywhere:
        return lookup_join(text_terms_df, revealing_df, ["term"])
    text_terms_df = lookup_join(
        text_terms_df, revealing_df.select("term").distinct(), ["term"], "left_semi"
    )
    candidates_df = text_terms_df.join(
        holders.select("text_hash", "subject"), "text_hash"
    )
    matched_df = lookup_join(candidates_df, revealing_df, _PAIR_KEYS)
    return matched_df.groupBy("text_hash", "term").agg(F.max("worst").alias("worst"))


def _build_subjects(
    texts: DataFrame, mentions: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, ...]:
    """Return the subjects of each text and the cohort members (entities) of each list."""
    entity = F.struct("entity", "kind", F.lower("value").alias("value"))
    text_entities_df = scratch.store(
        mentions.groupBy("text_hash")
        .agg(
            F.collect_set(entity).alias("spellings"),
            F.collect_set("entity").alias("entities"),
        )
        .join(texts.select("text_hash", "n_rows"), "text_hash")
        .withColumn("is_list", F.size("entities") > LIST_ENTITIES)
        .select("text_hash", "n_rows", "is_list", F.inline("spellings"))
        .groupBy("text_hash", "n_rows", "is_list", "entity", "kind")
        .agg(F.min("value").alias("value")),
        "named",
    )
    lists = F.bit_xor(F.when(F.col("is_list"), F.col("text_hash")))
    entities_df = text_entities_df.groupBy(
        F.col("entity").alias("subject"), "kind"
    ).agg(
        F.min("value").alias("value"),
        F.sum("n_rows").alias("n_entity"),
        F.when(lists.isNotNull(), F.xxhash64("kind", lists)).alias("cohort"),
    )
    entities_df = scratch.store(entities_df, "entities")
    text_subjects_df = text_entities_df.select(
        "text_hash", "n_rows", "is_list", F.col("entity").alias("subject")
    )
    text_subjects_df = scratch.store(
        lookup_join(text_subjects_df, entities_df, ["subject"]), "named"
    )
    members = text_subjects_df.filter("is_list")
    may_recur = F.col("n_entity") > F.col("n_rows")
    holders = text_subjects_df.filter("NOT is_list").withColumn("may_recur", may_recur)
    holders = holders.select("text_hash", *_SUBJECT_COLUMNS, "value", "may_recur")
    if not members.isEmpty():
        min_counts_df = members.groupBy("cohort").agg(
            F.min("n_entity").alias("n_entity")
        )
        lists = members.select("text_hash", "cohort", "kind").distinct()
        lists = lookup_join(lists, scratch.store(min_counts_df, "cohorts"), ["cohort"])
        subject_exprs = (
            "text_hash",
            "cohort",
            "kind",
            "n_entity",
            "NULL",
            "''",
            "true",
        )
        holders = scratch.store(
            holders.union(lists.selectExpr(*subject_exprs)), "holders"
        )
    return holders, members.select("text_hash", *_SUBJECT_COLUMNS, "value")


def _terms(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), term_of)
    )


def _build_vocabularies(texts: DataFrame) -> DataFrame:
    """Build each text's distinct ``terms``, ``names`` and a bit ``sketch`` of its lowest hashes."""
    sketch = F.aggregate(
        F.slice(F.sort_array("terms"), 1, SKETCH_TERMS),
        F.lit(0).cast("long"),
        lambda acc, term: acc.bitwiseOR(
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), F.pmod(term, 64).cast("int")
            )
        ),
    )
    term_columns = {"terms": _terms("text"), "names": _terms("text", _NAME_PATTERN)}
    return texts.withColumns(term_columns).drop("text").withColumn("sketch", sketch)


def _parts(identifier: Column | str) -> Column:
    """Return term hashes for an identifier's words, letter or digit runs, and substrings."""

    def extract_all(pattern: str, group: int = 0) -> Column:
        return F.regexp_extract_all(identifier, F.lit(pattern), group)

    def get_prefixes(suffix: Column) -> Column:
        lengths = F.sequence(F.lit(INFIX_CHARS[0]), F.length(suffix))
        return F.transform(lengths, lambda length: F.left(suffix, length))

    suffixes = extract_all(f"(?=([a-z0-9]{{{INFIX_CHARS[0]},{INFIX_CHARS[-1]}}}))", 1)
    substrings = F.flatten(F.transform(F.array_distinct(suffixes), get_prefixes))
    parts = F.concat(
        extract_all("[a-z0-9]++"), extract_all("[a-z]++|[0-9]++"), substrings
    )
    return F.array_distinct(F.transform(parts, term_of))


def _count_cooccurrences(
    holders: DataFrame, vocab_df: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Count subject-term co-occurrences.

    For a subject in a single text, only names and identifier parts count, unless ``recurs_in <= 1``.
    """
    evidence_terms = F.array_union("names", F.array_intersect("terms", _parts("value")))
    include_all_terms = F.col("may_recur") | F.lit(policy.recurs_in <= 1)
    terms = F.when(include_all_terms, F.array_union("signed", "terms")).otherwise(
        F.col("signed")
    )
    subject_terms_df = (
        lookup_join(vocab_df, holders, ["text_hash"])
        .withColumn("signed", evidence_terms)
        .withColumn("n_signed", F.size("signed"))
        .select(*_SUBJECT_COLUMNS, "n_rows", "sketch", "n_signed", terms.alias("terms"))
    )

    def count_pairs(df: DataFrame) -> DataFrame:
        return _merge_cooccurrences(
            df.select("*", F.posexplode("terms").alias("at", "term")).select(
                *_SUBJECT_COLUMNS,
                "term",
                F.col("n_rows").alias("n_both"),
                F.lit(1).alias("n_texts"),
                F.col("sketch").alias("in_all"),
                F.col("sketch").alias("in_any"),
                (F.col("at") < F.col("n_signed")).alias("has_sign"),
            )
        )

    # Repartition before exploding: shuffling arrays is much cheaper than one row per term.
    is_hot_key = F.col("n_entity") > HOT_DOCUMENTS
    return count_pairs(
        subject_terms_df.filter(~is_hot_key).repartition("subject")
    ).union(count_pairs(subject_terms_df.filter(is_hot_key)))


def _merge_cooccurrences(cooccurrences_df: DataFrame) -> DataFrame:
    return cooccurrences_df.groupBy(*_SUBJECT_COLUMNS, "term").agg(
        F.sum("n_both").alias("n_both"),
        F.sum("n_texts").alias("n_texts"),
        F.bit_and("in_all").alias("in_all"),
        F.bit_or("in_any").alias("in_any"),
        F.bool_or("has_sign").alias("has_sign"),
    )


def _find_member_parts_in_lists(members: DataFrame, vocab_df: DataFrame) -> DataFrame:
    """Return each member's identifier parts that occur as words in a list containing it."""
    list_vocab_df = lookup_join(
        vocab_df, members.select("text_hash").distinct(), ["text_hash"], "left_semi"
    )
    combined_df = members.unionByName(
        list_vocab_df.select("text_hash", "terms"), allowMissingColumns=True
    )
    is_word = F.bool_or(F.col("subject").isNull()).over(
        Window.partitionBy("text_hash", "term")
    )
    return (
        combined_df.repartition("text_hash")
        .withColumn("terms", F.coalesce("terms", _parts("value")))
        .select("text_hash", *_SUBJECT_COLUMNS, F.explode("terms").alias("term"))
        .withColumn("is_word", is_word)
        .filter("is_word AND subject IS NOT NULL")
        .select(*_SUBJECT_COLUMNS, "term")
    )


def _with_cohort_counts(cooccurrences_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Add cohort counts to each member's identifier parts and its co-occurrences outside lists."""
    member_pairs_df = cooccurrences_df.filter("cohort IS NOT NULL")
    other_pairs_df = cooccurrences_df.filter("cohort IS NULL")
    member_terms_df = (
        parts_df.withColumn("is_part", F.lit(True))
        .unionByName(
            member_pairs_df.select(*parts_df.columns), allowMissingColumns=True
        )
        .groupBy(*parts_df.columns)
        .agg((F.count("is_part") > 0).alias("is_part"))
    )
    cohort_counts_df = other_pairs_df.drop(*_SUBJECT_COLUMNS[1:]).withColumnRenamed(
        "subject", "cohort"
    )
    inherited_df = lookup_join(
        materialize(member_terms_df), cohort_counts_df, ["cohort", "term"]
    )
    inherited_df = inherited_df.withColumn(
        "has_sign", F.col("has_sign") | F.col("is_part")
    )
    return other_pairs_df.union(
        _merge_cooccurrences(
            member_pairs_df.union(inherited_df.select(*cooccurrences_df.columns))
        )
    )


def _has_sufficient_evidence(policy: DisclosurePolicy) -> Column:
    are_near_duplicates = F.bit_count("in_all") >= policy.copy_overlap * F.bit_count(
        "in_any"
    )
    is_recurring = (
        F.when(are_near_duplicates, 1).otherwise(F.col("n_texts")) >= policy.recurs_in
    )
    return (F.col("has_sign") | is_recurring) & (F.col("n_texts") >= policy.min_texts)


def _count_document_frequencies(corpus: Corpus, pairs_df: DataFrame) -> DataFrame:
    """Return the corpus-wide document frequency (``n_term``) of each term in ``pairs_df``."""
    terms_df = corpus.rows.select(F.explode(_terms(corpus.text)).alias("term"))
    counts_df = terms_df.groupBy("term").agg(F.count("*").alias("n_term"))
    return counts_df.join(pairs_df.select("term").distinct(), "term")
