"""An exact, deterministic 70/15/15 split, stratified by urgency, without sorting the data.

Each text gets a split hash (the ``lot`` column): the SHA-256 of the seed and the text. Within an
urgency, the lowest hashes go to train, then val, then test. Ranking the hashes would put a whole
class in one window partition. Instead, each class's two split boundaries are found by counting
hashes per hex prefix and narrowing down to the prefix that contains the boundary. Assigning a
split is then a per-row comparison that needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.digest import doc_key
from wardflow.operators.cleaning import (
    MIN_CHARS,
    select_known_rows,
    resolve_labels,
    build_silver_texts,
)
from wardflow.operators.taxonomy import Taxonomy
from wardflow.sources.storage import materialize

SEED = 42
TRAIN_PERCENT = 70
SPLITS = ("train", "val", "test")
HELD_OUT_SPLITS = ("val", "test")
GOLD_COLUMNS = ("doc_key", "split", "text", "category", "urgency", "n_chars")

_SPLIT_HASH_DIGITS = 64
_DIGITS_PER_PASS = 3
_HASH_UPPER_BOUND = "g"


def compute_split_hash(seed: int = SEED) -> Column:
    return F.sha2(F.concat(F.lit(f"{seed}|"), F.col("text")), 256).alias("lot")


def filter_splits(gold: DataFrame, *splits: str) -> DataFrame:
    return gold.filter(F.col("split").isin(*splits))


def compute_split_sizes(
    class_sizes: Mapping[str, int],
) -> dict[str, tuple[int, int, int]]:
    """Return each class's train, val and test sizes. Val gets half of the held-out rows."""
    train = _allocate_proportionally(
        sum(class_sizes.values()) * TRAIN_PERCENT // 100, class_sizes
    )
    held_out = {name: size - train[name] for name, size in class_sizes.items()}
    val = _allocate_proportionally(sum(held_out.values()) // 2, held_out)
    return {
        name: (train[name], val[name], held_out[name] - val[name])
        for name in class_sizes
    }


@dataclass(frozen=True)
class SplitPlan:
    """The inclusive lower bound of the split hash for each urgency and held-out split."""

    starts: Mapping[tuple[str, str], str]

    def split_of(self, urgency: Column, split_hash: Column) -> Column:
        split_expr = F.lit("train")
        for held_out in HELD_OUT_SPLITS:
            starts = {
                name: bound
                for (name, split), bound in self.starts.items()
                if split == held_out
            }
            lookup = F.create_map(
                *(F.lit(value) for pair in starts.items() for value in pair)
            )
            start = F.try_element_at(lookup.cast("map<string, string>"), urgency)
            split_expr = F.when(split_hash >= start, held_out).otherwise(split_expr)
        return split_expr

    def assign(self, hashed_df: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
        """Add a ``split`` column based on ``urgency`` and ``lot``, and filter to ``splits``."""
        if "train" not in splits:
            # This filter depends only on the text, so Spark pushes it down below label resolution.
            hashed_df = hashed_df.filter(
                F.col("lot") >= min(self.starts.values(), default="")
            )
        assigned_df = hashed_df.withColumn(
            "split", self.split_of(F.col("urgency"), F.col("lot"))
        )
        return (
            assigned_df
            if set(splits) == set(SPLITS)
            else filter_splits(assigned_df, *splits)
        )


def plan_split(hashed_df: DataFrame) -> SplitPlan:
    """Find the split boundaries, given one row per text with ``urgency`` and ``lot``.

    ``hashed_df`` is scanned once per pass, so it should be materialized. Each pass collects at
    most 4,096 counts per boundary and narrows the search 4,096-fold: a million texts take two
    passes, and a trillion take four.
    """
    counts = _count_prefixes(hashed_df, 0)
    class_sizes = {
        name: sum(n for _, n in buckets) for (name, _), buckets in counts.items()
    }
    pending = {}
    for name, (n_train, n_val, _) in compute_split_sizes(class_sizes).items():
        pending[name, "val"] = ("", n_train)
        pending[name, "test"] = ("", n_train + n_val)

    starts = {}
    for prefix_len in range(_DIGITS_PER_PASS, _SPLIT_HASH_DIGITS, _DIGITS_PER_PASS):
        for (name, split), (prefix, offset) in list(pending.items()):
            pending[name, split] = prefix, offset = _find_boundary_bucket(
                counts[name, prefix], offset
            )
            if offset == 0:
                starts[name, split] = prefix
                del pending[name, split]
        if not pending:
            return SplitPlan(starts)
        pending_keys = [prefix + name for (name, _), (prefix, _) in pending.items()]
        bucket_key = F.concat(F.substring("lot", 1, prefix_len), F.col("urgency"))
        counts = _count_prefixes(
            hashed_df.filter(bucket_key.isin(pending_keys)), prefix_len
        )
    raise ValueError("a text is repeated; resolve labels before splitting")


def split_silver(silver: DataFrame, seed: int = SEED) -> DataFrame:
    """Build gold by assigning splits to a materialized silver table."""
    hashed_df = silver.select("*", compute_split_hash(seed), doc_key())
    plan = plan_split(materialize(hashed_df.select("urgency", "lot")))
    return plan.assign(hashed_df).select(*GOLD_COLUMNS)


def build_gold_texts(
    corpus: DataFrame,
    taxonomy: Taxonomy,
    splits: Sequence[str] = SPLITS,
    seed: int = SEED,
) -> DataFrame:
    """Build the requested gold splits from labelled rows without materializing any text."""
    hashed_df = resolve_labels(
        select_known_rows(corpus, taxonomy, MIN_CHARS),
        taxonomy,
        compute_split_hash(seed),
    )
    plan = plan_split(materialize(hashed_df.select("urgency", "lot")))
    silver = build_silver_texts(corpus, taxonomy).select(
        "*", compute_split_hash(seed), doc_key()
    )
    return plan.assign(silver, splits).select(*GOLD_COLUMNS)


def build_gold_keys(
    corpus: DataFrame, taxonomy: Taxonomy, seed: int = SEED
) -> DataFrame:
    """Return each gold text's ``doc_key``, ``split`` and ``urgency``, shuffling only hashes."""
    resolved_df = resolve_labels(
        select_known_rows(corpus, taxonomy, MIN_CHARS),
        taxonomy,
        doc_key(),
        compute_split_hash(seed),
    )
    hashed_df = materialize(resolved_df.select("doc_key", "urgency", "lot"))
    return plan_split(hashed_df).assign(hashed_df).select("doc_key", "split", "urgency")


def diff_latest_load(
    corpus: DataFrame, taxonomy: Taxonomy, seed: int = SEED
) -> DataFrame:
    """Return the gold texts that the latest load (by ``loaded_at``) adds, relabels or moves.

    One aggregation computes both the old and new labels, avoiding a join of the two gold versions.
    """
    loaded_at = F.unix_micros("loaded_at")
    latest_loaded_at = corpus.agg(F.max(loaded_at)).first()[0]
    old_precedence = F.when(loaded_at < F.lit(latest_loaded_at), F.col("precedence"))
    texts = materialize(
        select_known_rows(corpus, taxonomy, MIN_CHARS)
        .groupBy(doc_key(), compute_split_hash(seed))
        .agg(
            taxonomy.urgency(F.min(old_precedence)).alias("old_urgency"),
            taxonomy.urgency(F.min("precedence")).alias("new_urgency"),
        )
    )

    def assign_split(urgency: Column) -> Column:
        plan = plan_split(
            texts.filter(urgency.isNotNull()).select(urgency.alias("urgency"), "lot")
        )
        return F.when(urgency.isNotNull(), plan.split_of(urgency, F.col("lot")))

    return texts.select(
        "doc_key",
        assign_split(F.col("old_urgency")).alias("old_split"),
        assign_split(F.col("new_urgency")).alias("new_split"),
        "old_urgency",
        "new_urgency",
    ).filter("NOT (old_split <=> new_split AND old_urgency <=> new_urgency)")


def _allocate_proportionally(n_rows: int, sizes: Mapping[str, int]) -> dict[str, int]:
    """Allocate ``n_rows`` in proportion to ``sizes`` by largest remainder, breaking ties by name."""
    total = sum(sizes.values())
    quotas = {name: n_rows * size // total for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(n_rows * sizes[name] % total), name)
    )
    for name in by_remainder[: n_rows - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def _count_prefixes(
    hashed_df: DataFrame, prefix_len: int
) -> dict[tuple[str, str], list[tuple[str, int]]]:
    """Map each urgency and ``prefix_len``-digit prefix to its sorted child prefixes and counts."""
    child_prefix = F.substring("lot", 1, prefix_len + _DIGITS_PER_PASS)
    buckets: dict[tuple[str, str], list[tuple[str, int]]] = {}
    for urgency, prefix, n in sorted(
        hashed_df.groupBy("urgency", child_prefix).count().collect()
    ):
        buckets.setdefault((urgency, prefix[:prefix_len]), []).append((prefix, n))
    return buckets


def _find_boundary_bucket(
    buckets: Sequence[tuple[str, int]], offset: int
) -> tuple[str, int]:
    """Return the prefix of the bucket containing row ``offset``, and the offset within it."""
    for prefix, n in buckets:
        if offset < n:
            return prefix, offset
        offset -= n
    return _HASH_UPPER_BOUND, 0
