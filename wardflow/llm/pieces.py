"""Sampled SentencePiece segmentations, by forward filtering and backward sampling.

A segmentation is drawn with a probability proportional to the product of its pieces'
probabilities, raised to ``alpha`` (Kudo 2018, "Subword Regularization"). A byte pair that occurs
in no piece is always a piece boundary, so a text's lattice splits into short, independent
segments. Each task runs the forward pass once per distinct segment, then samples all occurrences
in a vectorised pass. Long texts are processed in batches of whole segments, which does not affect
the samples.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import (
    to_binary_array,
    to_ragged_bytes,
    sizes_to_offsets,
    offsets_to_row_indices,
    map_text_chunks,
    find_runs,
    splitmix64,
)
from wardflow.llm.corpus import Corpus, named

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
STRETCH_BYTES = 256 << 10
_SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary as arrays. All but the trie are indexed by piece id or byte.

    Trie node ``i + 1`` is reached by the transition ``trie_steps[i]``, encoded as
    ``parent << 8 | byte``. ``trie_pieces[i]`` is the id of the piece ending there, or -1 if none.
    """

    surfaces: pa.Array
    log_probs: np.ndarray
    byte_ids: np.ndarray
    trie_steps: pd.Index
    trie_pieces: np.ndarray
    adjacent: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, defaulting to ``DEFAULT_MODEL_FILE`` in ``TOKENIZER_DIR``.

        Byte fallback is required so that every text can be decoded. Unigram scores are used as log
        probabilities. BPE scores are only ranks, so probabilities are estimated with Zipf's law.
        """
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give a model's path, or set TOKENIZER_DIR for {DEFAULT_MODEL_FILE}"
            )
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback")
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        texts = [piece.replace(_SPACE_MARKER, " ") for piece in model.id_to_piece(ids)]
        return cls.of(dict(zip(ids, zip(texts, scores))), byte_ids)

    @classmethod
    def of(
        cls, pieces: dict[int, tuple[str, float]], byte_ids: list[int]
    ) -> PieceModel:
        """Build a model from ``{id: (text, log probability)}`` and the 256 byte fallback ids."""
        surfaces = [b""] * (max(*pieces, *byte_ids) + 1)
        log_probs = np.full(len(surfaces), min(score for _, score in pieces.values()))
        adjacent = np.zeros((256, 256), bool)
        adjacent[:, 0x80:0xC0] = True
        nodes: dict[int, int] = {}
        terminals: dict[int, int] = {}
        for piece_id, (text, score) in pieces.items():
            surface, node = text.encode(), 0
            surfaces[piece_id], log_probs[piece_id] = surface, score
            for byte in surface:
                node = nodes.setdefault(node << 8 | byte, len(nodes) + 1)
            for pair in zip(surface, surface[1:]):
                adjacent[pair] = True
            terminals[node] = piece_id
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        trie = pd.Index(list(nodes)), np.array(
            [terminals.get(node, -1) for node in nodes.values()]
        )
        return cls(pa.array(surfaces), log_probs, np.array(byte_ids), *trie, adjacent)


def encode(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.2,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample a segmentation of each text, adding ``piece_ids``, ``n_pieces`` and ``lossless``.

    The sample depends only on the text, the row key and ``seed``, so retries are deterministic.
    Use a different seed for each training epoch. A larger ``alpha`` favours likelier segmentations.
    ``lossless`` indicates whether the ids decode to the original text, byte for byte.

    Texts are not normalised. The standard leading space is added, and out-of-vocabulary characters
    fall back to bytes. Empty text has no pieces, and null text has null ``piece_ids``. Null keys
    are valid, and duplicate rows get the same sample. No shuffle is required.
    """
    corpus = Corpus(docs, text_col=text_col)
    encode_batch = partial(_encode, model, alpha)
    schema = "piece_ids array<int>, n_pieces long, lossless boolean"
    row_seed = F.xxhash64(F.lit(seed).cast("long"), named(key_col).cast("string"))
    return corpus.annotate(map_text_chunks(encode_batch, schema, corpus.text, row_seed))


def decode(rows: DataFrame, model: PieceModel, ids_col: str = "piece_ids") -> DataFrame:
    """Decode piece ids into ``decoded_text``, which is null for a null array. Control, null and
    unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_pieces(ids: pa.Array) -> pa.Array:
        texts = _decode(model, ids).to_pylist()
        return pa.array(
            [text and text.decode(errors="replace") for text in texts], pa.string()
        )

    return Corpus(rows).annotate(
        F.struct(decode_pieces(named(ids_col)).alias("decoded_text"))
    )


def _encode(model: PieceModel, alpha: float, texts: pa.Array, seeds: pa.Array) -> dict:
    is_nonempty = pc.greater(pc.binary_length(texts), 0)
    data, offsets = to_ragged_bytes(
        pc.if_else(is_nonempty, pc.utf8_replace_slice(texts, 0, 0, " "), None)
    )
    # Each random draw is keyed by the row seed plus the byte offset within the text.
    row_streams = seeds.to_numpy() - offsets[:-1]
    id_batches = [np.empty(0, np.int32)]
    id_offsets = np.zeros(len(offsets), np.int32)
    for bounds in _iter_segment_batches(model, data, offsets):
        batch_start = bounds[0]
        segments = to_binary_array(data, bounds).dictionary_encode()
        lattice = _Lattice.filtered(model, alpha, *to_ragged_bytes(segments.dictionary))
        streams = (
            row_streams[np.searchsorted(offsets, bounds[:-1], "right") - 1]
            + batch_start
        )
        piece_at = lattice.sample(
            segments.indices.to_numpy(), bounds - batch_start, streams
        )
        starts = np.flatnonzero(piece_at >= 0)
        id_offsets += np.searchsorted(starts, offsets - batch_start)
        id_batches.append(piece_at[starts])
    ids = pa.ListArray.from_arrays(
        id_offsets, np.concatenate(id_batches), mask=texts.is_null()
    )
    return {
        "piece_ids": ids,
        "n_pieces": np.diff(id_offsets).astype(np.int64),
        "lossless": pc.equal(_decode(model, ids), texts.cast(pa.binary())).fill_null(
            True
        ),
    }


def _iter_segment_batches(
    model: PieceModel, data: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield segment boundaries in batches covering about ``STRETCH_BYTES`` bytes each."""
    batch_start = 0
    for start in range(0, len(data), STRETCH_BYTES):
        end = min(start + STRETCH_BYTES, len(data))
        chunk = data[start : end + 1].astype(np.uint16)
        is_segment_end = np.ones(end - start, bool)
        is_segment_end[: len(chunk) - 1] = ~model.adjacent.take(
            chunk[:-1] << 8 | chunk[1:]
        )
        is_segment_end[offsets[(offsets > start) & (offsets <= end)] - start - 1] = True
        if len(ends := np.flatnonzero(is_segment_end) + start + 1):
            yield np.append(batch_start, ends)
            batch_start = ends[-1]


def _decode(model: PieceModel, ids: pa.Array) -> pa.Array:
    flat_ids = ids.flatten()
    id_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    data = bytearray()
    offsets = np.zeros(len(id_offsets), np.int64)
    for start in range(0, len(flat_ids), STRETCH_BYTES):
        chunk = flat_ids[start : start + STRETCH_BYTES].fill_null(-1).to_numpy()
        valid_ids = pa.array(chunk, mask=(chunk < 0) | (chunk >= len(model.surfaces)))
        surfaces, piece_offsets = to_ragged_bytes(model.surfaces.take(valid_ids))
        offsets += piece_offsets[(id_offsets - start).clip(0, len(chunk))]
        data += surfaces.data
    texts = to_binary_array(data, offsets)
    has_leading_space = pc.starts_with(texts, " ")
    stripped = pc.if_else(
        has_leading_space, pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
    return pc.if_else(ids.is_valid(), stripped, None)


@dataclass(frozen=True)
class _Lattice:
    """The concatenated lattices of distinct segments. A node is the offset after a byte.

    A node's incoming edges are stored contiguously, starting at ``first_edge[node]``. ``chances``
    holds the probability that a path to the node ends with each edge.
    """

    segment_ends: np.ndarray
    first_edge: np.ndarray
    chances: np.ndarray
    lengths: np.ndarray
    piece_ids: np.ndarray

    @classmethod
    def filtered(cls, model: PieceModel, alpha: float, data, offsets) -> _Lattice:
        """Run the forward pass, vectorised over nodes at the same depth in their segments."""
        segment_ids = offsets_to_row_indices(offsets)
        starts, lengths, piece_ids = _find_lattice_edges(
            model, data, offsets, offsets[1:][segment_ids]
        )
        depths = starts + lengths - offsets[segment_ids[starts]]
        order = np.argsort(depths << 32 | starts)
        starts, lengths, depths = starts[order], lengths[order], depths[order]
        piece_ids = piece_ids[order]
        ends = starts + lengths
        sources = np.where(depths == lengths, 0, starts)
        scores = alpha * model.log_probs[piece_ids]
        log_mass = np.zeros(len(data) + 1)
        run_starts, n_edges = find_runs(ends)
        bounds = np.append(run_starts, len(ends))
        for node, n_nodes in zip(
            *(array.tolist() for array in find_runs(depths[run_starts]))
        ):
            level = slice(bounds[node], bounds[node + n_nodes])
            edge_idx = run_starts[node : node + n_nodes]
            scores[level] += log_mass[sources[level]]
            log_mass[ends[edge_idx]] = np.logaddexp.reduceat(
                scores[level], edge_idx - level.start
            )
        edge_probs = np.exp(scores - log_mass[ends])
        edge_probs[run_starts + n_edges - 1] = (
            np.inf
        )  # A node's last edge absorbs rounding error.
        first_edge = np.zeros(len(data) + 1, np.int64)
        first_edge[ends[run_starts]] = run_starts
        return cls(offsets[1:], first_edge, edge_probs, lengths, piece_ids)

    def sample(
        self, segments: np.ndarray, bounds: np.ndarray, streams: np.ndarray
    ) -> np.ndarray:
        """Run backward sampling. Return the id of the piece starting at each byte, or -1."""
        piece_at = np.full(bounds[-1], -1, np.int32)
        nodes, offsets, starts = self.segment_ends[segments], bounds[1:], bounds[:-1]
        while len(nodes):
            draws = (splitmix64(streams + offsets) >> 11) * 2.0**-53
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(draws >= self.chances[edges])
            while len(pending):
                draws[pending] -= self.chances[edges[pending]]
                edges[pending] += 1
                pending = pending[draws[pending] >= self.chances[edges[pending]]]
            lengths = self.lengths[edges]
            nodes, offsets = nodes - lengths, offsets - lengths
            piece_at[offsets] = self.piece_ids[edges]
            active = np.flatnonzero(offsets > starts)
            nodes, offsets, starts, streams = (
                a[active] for a in (nodes, offsets, starts, streams)
            )
        return piece_at


def _find_lattice_edges(
    model: PieceModel, data, offsets, segment_ends
) -> list[np.ndarray]:
    """Return the start, length and id of every piece that occurs within a segment."""
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    is_char_start[offsets] = True
    char_offsets = np.flatnonzero(is_char_start)
    byte_to_char = offsets_to_row_indices(char_offsets)
    has_piece = np.zeros(len(char_offsets), bool)
    edges = []
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    length = 0
    while len(starts):
        steps = model.trie_steps.get_indexer(nodes << 8 | data[starts + length])
        length += 1
        piece_ids = np.where(steps >= 0, model.trie_pieces[steps], -1)
        matched = starts[piece_ids >= 0]
        edges.append(
            (matched, np.full(len(matched), length), piece_ids[piece_ids >= 0])
        )
        chars = byte_to_char[matched]
        has_piece[chars[char_offsets[chars + 1] == matched + length]] = True
        active = (steps >= 0) & (starts + length < segment_ends[starts])
        starts, nodes = starts[active], steps[active] + 1
    fallback_idx = np.flatnonzero(~has_piece[byte_to_char])
    edges.append(
        (fallback_idx, np.ones_like(fallback_idx), model.byte_ids[data[fallback_idx]])
    )
    return [np.concatenate(arrays) for arrays in zip(*edges)]
