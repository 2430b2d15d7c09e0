"""A quality classifier: a factorisation machine over words, structure and metadata.

The logit of a document with features ``x`` is ``b + <w, x> + sum over i < j of <v_i, v_j> x_i x_j``
(Rendle 2010). The pairwise term is computed as ``(|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2``, which
takes one pass over the features and avoids enumerating the pairs.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardflow.llm.batches import (
    EncodedWords,
    to_ragged_bytes,
    to_list_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    map_text_chunks,
    concat_ranges,
    row_sums,
)
from wardflow.llm.corpus import DOC_KEY_COLUMNS, Corpus, named

N_BUCKETS = 1 << 14
# The fraction of a text's bytes in each of these classes is used as a feature.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    "\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
N_STATISTICS = len(BYTE_CLASSES) + 7
_BYTE_CLASS_TABLES = [
    bytes(chr(byte) in chars for byte in range(256)) for chars in BYTE_CLASSES
]
_LOWERCASE_TABLE = bytes(range(256)).lower()
_FEATURES_SCHEMA = "buckets array<int>, values array<float>, statistics array<float>"


@dataclass(frozen=True)
class QualityModel:
    """Rows of ``weights`` and ``factors`` are the hash buckets, followed by the text statistics."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    means: np.ndarray
    scales: np.ndarray
    metadata_cols: tuple[str, ...]
    n_good: float = 0
    n_bad: float = 0

    @property
    def can_judge(self) -> bool:
        """Whether the training data contained examples of both classes."""
        return self.n_good > 0 and self.n_bad > 0

    def inputs(
        self, buckets: pa.Array, values: pa.Array, statistics: pa.Array
    ) -> SparseRows:
        """Build one sparse row per document: hashed features, then standardised statistics."""
        offsets = sizes_to_offsets(buckets.value_lengths().to_numpy())
        dense = statistics.flatten().to_numpy().reshape(-1, N_STATISTICS)
        dense = ((dense - self.means) / self.scales).clip(-4, 4)
        row_ends = np.repeat(offsets[1:], N_STATISTICS)
        dense_ids = np.tile(N_BUCKETS + np.arange(N_STATISTICS), len(dense))
        return SparseRows(
            np.insert(buckets.flatten().to_numpy(), row_ends, dense_ids),
            np.insert(values.flatten().to_numpy(), row_ends, dense.ravel()),
            offsets + N_STATISTICS * np.arange(len(offsets)),
        )

    def forward(self, x: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability of label 1 and its sum of ``v_i x_i``."""

        def row_dot(coefficients: np.ndarray, values: np.ndarray) -> np.ndarray:
            return row_sums(
                coefficients.take(x.features) * values, x.offsets, np.float64
            )

        factor_sums = np.stack(
            [row_dot(factor, x.values) for factor in self.factors.T], axis=1
        )
        sum_of_squares = row_dot(
            (self.factors**2).sum(axis=1), x.values.astype(np.float64) ** 2
        )
        interactions = ((factor_sums**2).sum(axis=1) - sum_of_squares) / 2
        logits = self.bias + row_dot(self.weights, x.values) + interactions
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


@dataclass(frozen=True)
class SparseRows:
    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], sizes)
        return SparseRows(
            self.features[entries], self.values[entries], sizes_to_offsets(sizes)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = (),
    max_examples: int = 10_000,
    rank: int = 8,
    steps: int = 600,
    seed: int = 0,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the model on at most ``max_examples`` labelled documents, sampled by a hash of the id.

    ``labels`` must contain ``id_col`` and ``label_col``. Null ids, ids without a document and
    labels other than 0 and 1 are ignored. Multiple labels for an id are averaged. ``metadata_cols``
    lists extra feature columns in ``docs``: numeric values are bucketed by order of magnitude,
    other types are categorical, and null is a separate category. With no training examples, every
    text scores 0.5.

    Only the sample's features are collected to the driver, with at most ``N_BUCKETS`` word
    features per document.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_no")
    doc_ids = docs.select(named(id_col).cast("long").alias("doc_no")).distinct()
    targets = (
        labels.select(named(id_col).cast("long"), named(label_col).cast("double"))
        .toDF("doc_no", "label")
        .filter("doc_no IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_no")
        .agg(F.avg("label").alias("target"))
        .join(doc_ids, "doc_no", "left_semi")
        .sort(sample_key, "doc_no")
        .limit(max_examples)
    )
    features = map_text_chunks(
        _extract_features, _FEATURES_SCHEMA, F.col("text"), F.col("metadata")
    )
    sample = (
        Corpus(docs, id_col, text_col)
        .keyed(metadata=_metadata_buckets(docs, metadata_cols))
        .join(F.broadcast(targets), "doc_no")
        .select(*DOC_KEY_COLUMNS, "target", features.alias("features"))
        .groupBy("doc_no", "target")
        .agg(F.min(F.struct("text_hash", "features.*")).alias("example"))
        .select("doc_no", "target", "example.*")
        .toArrow()
        .sort_by("doc_no")
    )
    columns = [
        sample[name].combine_chunks() for name in ("buckets", "values", "statistics")
    ]
    statistics = columns[2].flatten().to_numpy().reshape(-1, N_STATISTICS)
    target_values = sample["target"].to_numpy()
    model = QualityModel(
        bias=np.zeros(1),
        weights=np.zeros(N_BUCKETS + N_STATISTICS),
        factors=np.zeros((N_BUCKETS + N_STATISTICS, rank), order="F"),
        means=statistics.mean(axis=0) if len(sample) else np.zeros(N_STATISTICS),
        scales=statistics.std(axis=0) + 0.02 if len(sample) else np.ones(N_STATISTICS),
        metadata_cols=tuple(metadata_cols),
        n_good=float(target_values.sum()),
        n_bad=float((1 - target_values).sum()),
    )
    if len(sample):
        _train_adagrad(model, model.inputs(*columns), target_values, steps, seed)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Reads only the text and the model's metadata columns, and requires no shuffle. Null text is
    scored as empty. See ``wardflow.llm`` for how duplicate rows and name collisions are handled.
    """
    corpus = Corpus(docs, text_col=text_col)
    metadata = _metadata_buckets(docs, model.metadata_cols)
    score_batch = partial(_score_batch, model, threshold)
    return corpus.annotate(
        map_text_chunks(
            score_batch, "score double, predicted int", corpus.text, metadata
        )
    )


def _score_batch(
    model: QualityModel, threshold: float, texts: pa.Array, metadata: pa.Array
) -> dict:
    scores, _ = model.forward(model.inputs(**_extract_features(texts, metadata)))
    return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}


def _train_adagrad(
    model: QualityModel, examples: SparseRows, targets, steps: int, seed: int
) -> None:
    """Minimise the L2-regularised log loss in place, using AdaGrad on random mini-batches."""
    batch_size, learning_rate, l2 = 64, 0.2, 1e-3
    rng = np.random.default_rng(seed)
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
    parameters = (model.bias, model.weights, model.factors)
    squared_gradients = [np.full_like(parameter, 0.01) for parameter in parameters]
    for _ in range(steps):
        batch_idx = rng.integers(len(targets), size=batch_size)
        x = examples.take(batch_idx)
        scores, factor_sums = model.forward(x)
        errors, rows = (
            scores - targets[batch_idx]
        ) / batch_size, offsets_to_row_indices(x.offsets)
        entry_grads = errors[rows] * x.values
        sum_by_feature = partial(np.bincount, x.features, minlength=len(model.weights))
        cross_terms = np.stack(
            [sum_by_feature(entry_grads * col[rows]) for col in factor_sums.T]
        ).T
        gradients = (
            errors.sum(keepdims=True),
            sum_by_feature(entry_grads) + l2 * model.weights,
            cross_terms
            + (10 * l2 - sum_by_feature(entry_grads * x.values))[:, None]
            * model.factors,
        )
        for parameter, gradient, accumulator in zip(
            parameters, gradients, squared_gradients
        ):
            accumulator += gradient**2
            parameter -= learning_rate * gradient / np.sqrt(accumulator)


def _metadata_buckets(docs: DataFrame, metadata_cols: Sequence[str]) -> Column:
    def hash_to_bucket(name: str) -> Column:
        value = named(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = F.rint(F.asinh(value.cast("double")))
        return F.pmod(F.hash(F.lit(name), value.cast("string")), F.lit(N_BUCKETS))

    return F.array(*map(hash_to_bucket, metadata_cols)).cast("array<int>")


def _extract_features(texts: pa.Array, metadata: pa.Array) -> dict:
    """Extract features, weighting words by sqrt(relative frequency) and metadata values by 1/4."""
    words = EncodedWords.of(texts, _LOWERCASE_TABLE)
    hashes = np.fromiter(
        map(zlib.crc32, words.distinct.cast(pa.binary()).to_pylist()), np.int64
    )
    keys = (
        offsets_to_row_indices(words.offsets) * N_BUCKETS
        + (hashes % N_BUCKETS)[words.codes]
    )
    keys, counts = np.unique(keys, return_counts=True)
    rows, buckets = np.divmod(keys, N_BUCKETS)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    values = np.sqrt(counts / np.diff(words.offsets)[rows]).astype(np.float32)
    statistics = _compute_text_statistics(texts, words, counts, offsets)

    n_metadata = metadata.value_lengths().to_numpy()
    row_ends = np.repeat(offsets[1:], n_metadata)
    buckets = np.insert(
        buckets.astype(np.int32), row_ends, metadata.flatten().to_numpy()
    )
    offsets = offsets + sizes_to_offsets(n_metadata)
    return {
        "buckets": to_list_array(buckets, offsets),
        "values": to_list_array(np.insert(values, row_ends, 0.25), offsets),
        "statistics": to_list_array(
            statistics.ravel(), np.arange(len(texts) + 1) * N_STATISTICS
        ),
    }


def _compute_text_statistics(
    texts: pa.Array, words: EncodedWords, counts, count_offsets
) -> np.ndarray:
    """Compute text statistics, smoothing ratios towards zero to avoid extremes on short texts."""
    data, offsets = to_ragged_bytes(texts)
    n_bytes = np.diff(offsets)
    n_words = np.diff(words.offsets)
    raw = data.tobytes()
    byte_stats = [
        row_sums(np.frombuffer(raw.translate(t), np.uint8), offsets)
        for t in _BYTE_CLASS_TABLES
    ]

    rows = offsets_to_row_indices(words.offsets)
    bigram_idx = np.flatnonzero(rows[:-1] == rows[1:])
    first = words.codes[bigram_idx]
    second = words.codes[bigram_idx + 1]
    rows = rows[bigram_idx]
    n_codes = max(len(words.distinct), 1)
    bigrams = np.sort((rows * n_codes + first) * n_codes + second)
    count_per_text = partial(np.bincount, minlength=len(texts))
    word_sizes = np.diff(to_ragged_bytes(words.distinct)[1])[words.codes]
    word_stats = [
        count_per_text(rows[first == second]),
        count_per_text(bigrams[1:][bigrams[1:] == bigrams[:-1]] // n_codes**2),
        n_words - np.diff(count_offsets),
        np.sqrt(row_sums(counts * (counts - 1), count_offsets)),
        row_sums(word_sizes == 1, words.offsets),
        row_sums(word_sizes > 20, words.offsets),
    ]
    ratios = [n / (n_bytes + 30) for n in byte_stats] + [
        n / (n_words + 5) for n in word_stats
    ]
    return np.stack([*ratios, np.log1p(n_words)], axis=1).astype(np.float32)
