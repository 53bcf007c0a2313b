"""SentencePiece segmentation sampling for subword regularisation (Kudo, 2018), and decoding.

The lattice of a text has a node at every byte and an edge for every piece. Forward filtering sums
the weights of all paths to each node, and backward sampling then samples a path in proportion to
its weight. Texts are first split at boundaries that no piece can span, so a batch needs one lattice
per distinct word; each occurrence is still sampled independently. Samples depend only on the row
key, the seed and the position in the text, so batching and task retries do not change the result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, starmap
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pagemill.llm.batches import (
    GOLDEN_GAMMA,
    SPACE_BYTE,
    broadcast_model,
    flatten_to_bytes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    splitmix64,
    as_binary_array,
    with_arrow_columns,
)

# Exponent for piece probabilities: 0 samples paths uniformly, large values favour the best path.
SMOOTHING = 0.5
# The lattice uses a few hundred bytes of memory per byte of distinct words.
LATTICE_BATCH_BYTES = 1 << 20
# Words up to this size are backtracked in lockstep. Longer ones would be stragglers in that loop.
LOCKSTEP_WORD_BYTES = 64

_SPACE_MARKER = "▁"
_NO_PIECE = -1
_DEAD, _ROOT = 0, 1


class _Lattice(NamedTuple):
    """Lattice edges, grouped by destination node and sorted longest first."""

    # For each byte of the words, the indices of the first and last edge ending at that byte.
    firsts: np.ndarray
    lasts: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    # Each edge's fraction of the total weight of all paths to its destination node.
    shares: np.ndarray

    def draw(
        self, streams: np.ndarray, text_pos: np.ndarray, word_pos: np.ndarray
    ) -> np.ndarray:
        """Sample an edge ending at each byte, given its positions in the text and word buffers."""
        variates = (
            splitmix64(streams + text_pos.view(np.uint64) * GOLDEN_GAMMA) >> 11
        ) / 2.0**53
        edges = self.firsts[word_pos]
        variates -= self.shares[edges]
        pending = np.flatnonzero(variates >= 0)
        while len(pending := pending[edges[pending] < self.lasts[word_pos[pending]]]):
            edges[pending] += 1
            variates[pending] -= self.shares[edges[pending]]
            pending = pending[variates[pending] >= 0]
        return edges

    def walk_in_lockstep(
        self,
        streams: np.ndarray,
        text_pos: np.ndarray,
        word_pos: np.ndarray,
        remaining: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Backtrack ``remaining`` bytes from each word's end, yielding piece ends and edges."""
        while len(remaining):
            yield text_pos, (edges := self.draw(streams, text_pos, word_pos))
            steps = self.lengths[edges]
            active = np.flatnonzero(remaining > steps)
            text_pos, word_pos, remaining = (
                (pos - steps)[active] for pos in (text_pos, word_pos, remaining)
            )
            streams = streams[active]

    def walk_alone(
        self,
        streams: np.ndarray,
        text_pos: np.ndarray,
        word_pos: np.ndarray,
        remaining: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Match ``walk_in_lockstep`` by sampling at every byte up front, then backtracking."""
        text_pos, word_pos = (
            concat_ranges(last + 1 - remaining, remaining)
            for last in (text_pos, word_pos)
        )
        edges = self.draw(streams.repeat(remaining), text_pos, word_pos)
        steps = self.lengths[edges].data
        pos = len(edges) - 1
        on_path = np.zeros(len(edges), bool)
        while pos >= 0:
            on_path[pos] = True
            pos -= steps[pos]
        yield text_pos[on_path], edges[on_path]


class PieceVocabulary:
    """The vocabulary of a SentencePiece model with byte fallback, stored as a byte-level trie.

    Unigram model scores are log probabilities. BPE model scores are ranks, which are converted to
    probabilities using Zipf's law. Text is never normalised, so encoding is lossless.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        ids = range(model.get_piece_size())
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{n:02X}>") for n in range(256)], np.int32
        )
        if not all(map(model.is_byte, self._byte_ids.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        self._adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARKER)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        surfaces = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARKER, " ").encode()
            for piece in ids
            if not any(check(piece) for check in special_checks)
        }
        self._index(surfaces)
        scores = np.array([model.get_score(piece) for piece in surfaces])
        if (scores == scores.round()).all():
            frequencies = 1 / np.arange(10, len(scores) + 10)
            scores = np.log(frequencies / frequencies.sum())
        self.log_probabilities = np.full(len(ids), scores.min())
        self.log_probabilities[list(surfaces)] = scores
        surfaces |= {
            piece: bytes([n]) for n, piece in enumerate(self._byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [surfaces.get(piece, b"") for piece in ids], pa.large_binary()
        )

    def _index(self, surfaces: dict[int, bytes]) -> None:
        nodes = {b"": _ROOT}
        for surface in surfaces.values():
            for length in range(1, len(surface) + 1):
                nodes.setdefault(surface[:length], len(nodes) + 1)
        self._trie = np.zeros((len(nodes) + 1, 256), np.min_scalar_type(len(nodes)))
        # Byte pairs that can be adjacent within a piece or a UTF-8 character.
        self._adjoin = np.zeros((256, 256), bool)
        self._adjoin[0x80:, 0x80:0xC0] = True
        for prefix, node in list(nodes.items())[1:]:
            self._trie[nodes[prefix[:-1]], prefix[-1]] = node
            if len(prefix) > 1:
                self._adjoin[prefix[-2], prefix[-1]] = True
        self._piece_at = np.full(len(self._trie), _NO_PIECE, np.int32)
        self._piece_at[[nodes[surface] for surface in surfaces.values()]] = list(
            surfaces
        )

    def _edges(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the end positions and ids of the pieces in the words, for each length from 1."""
        has_next = np.ones(len(data), bool)
        has_next[offsets[1:] - 1] = False
        is_char_start = (data & 0xC0) != 0x80
        is_char_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_char_start)
        widths = np.diff(starts, append=len(data))
        has_piece = np.zeros(len(starts), bool)
        edges = []
        candidates = np.arange(len(starts))
        nodes = np.full(len(starts), _ROOT)
        while len(candidates):
            ends = starts[candidates] + len(edges)
            nodes = self._trie[nodes, data[ends]]
            pieces = self._piece_at[nodes]
            matches = np.flatnonzero(pieces != _NO_PIECE)
            edges.append((ends[matches], pieces[matches]))
            has_piece[
                candidates[matches][widths[candidates[matches]] == len(edges)]
            ] = True
            active = np.flatnonzero((nodes != _DEAD) & has_next[ends])
            candidates = candidates[active]
            nodes = nodes[active]
        fallback_pos = concat_ranges(starts[~has_piece], widths[~has_piece])
        edges[0] = tuple(
            map(np.append, edges[0], (fallback_pos, self._byte_ids[data[fallback_pos]]))
        )
        return edges

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray, smoothing: float
    ) -> _Lattice:
        """Build the lattice and run forward filtering. Words must be sorted longest first.

        Nodes are numbered by their depth in the word, so one slice covers a step for all words.
        """
        n_bytes = np.diff(offsets)
        depth_starts = lengths_to_offsets(
            len(n_bytes) - np.cumsum(np.bincount(n_bytes))[:-1]
        )
        depths = concat_ranges(np.zeros_like(n_bytes), n_bytes)
        node_at = depth_starts[depths] + segment_ids(n_bytes)
        edges = self._edges(data, offsets)
        n_edges = np.zeros(len(data), np.int64)
        n_edges[node_at] = np.bincount(np.concatenate([ends for ends, _ in edges]))
        edge_offsets = lengths_to_offsets(n_edges)
        firsts = edge_offsets[node_at]
        next_slot = firsts.copy()
        pieces, lengths, sources = np.empty((3, edge_offsets[-1]), np.int32)
        for length, (ends, ids) in reversed(list(enumerate(edges, 1))):
            slots = next_slot[ends]
            next_slot[ends] += 1
            pieces[slots], lengths[slots] = ids, length
            # All words share one extra start node, stored at the last index.
            sources[slots] = np.where(depths[ends] < length, -1, node_at[ends - length])

        log_weights = (smoothing * self.log_probabilities)[pieces]
        log_totals = np.zeros(len(data) + 1)
        # No edge ends in the middle of a character that is itself a piece.
        reachable = np.flatnonzero(n_edges)
        first_edges = np.append(edge_offsets[reachable], edge_offsets[-1])
        steps = np.searchsorted(reachable, depth_starts)
        steps = steps[run_start_mask(steps)]
        local_offsets = first_edges[:-1] - first_edges[steps[:-1]].repeat(
            np.diff(steps)
        )
        slices = (
            starmap(slice, pairwise(bounds.data))
            for bounds in (steps, first_edges[steps])
        )
        for node_slice, edge_slice in zip(*slices):
            incoming = log_weights[edge_slice]
            incoming += log_totals.take(sources[edge_slice])
            log_totals[reachable[node_slice]] = np.logaddexp.reduceat(
                incoming, local_offsets[node_slice]
            )
        shares = np.exp(log_weights - log_totals[:-1].repeat(n_edges))
        return _Lattice(firsts, next_slot - 1, pieces, lengths, shares)

    def sample(
        self, texts: pa.Array, seeds: np.ndarray, smoothing: float
    ) -> pa.ListArray:
        """Sample a segmentation of each text, as a list of piece ids."""
        data, offsets = flatten_to_bytes(texts)
        if self._adds_space:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], SPACE_BYTE)
            offsets = offsets + lengths_to_offsets(has_text)
        piece_ending_at = np.full(len(data), _NO_PIECE, np.int32)
        if len(data):
            self._sample_backward(data, offsets, seeds, smoothing, piece_ending_at)
        ends = np.flatnonzero(piece_ending_at != _NO_PIECE)
        list_offsets = np.searchsorted(ends, offsets)
        return pa.ListArray.from_arrays(
            list_offsets, piece_ending_at[ends], mask=texts.is_null()
        )

    def _sample_backward(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        seeds: np.ndarray,
        smoothing: float,
        piece_ending_at: np.ndarray,
    ) -> None:
        is_boundary = np.concatenate(
            [[True], ~self._adjoin[data[:-1], data[1:]], [True]]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = as_binary_array(data, boundaries).dictionary_encode()
        longest_first = np.argsort(
            -pc.binary_length(words.dictionary).to_numpy(), kind="stable"
        )
        word_data, word_offsets = flatten_to_bytes(words.dictionary.take(longest_first))
        lattice = self._filter_forward(word_data, word_offsets, smoothing)

        # Backtrack each occurrence from its last byte, tracking both its text and word positions.
        last_bytes = np.empty_like(longest_first)
        last_bytes[longest_first] = word_offsets[1:] - 1
        text_pos = boundaries[1:] - 1
        word_pos = last_bytes[words.indices.to_numpy()]
        lengths = np.diff(boundaries)
        streams = (
            seeds.astype(np.uint64) - offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA
        )
        streams = streams.repeat(np.diff(np.searchsorted(boundaries, offsets)))
        is_long = lengths > LOCKSTEP_WORD_BYTES
        for backtrack, mask in (
            (lattice.walk_in_lockstep, ~is_long),
            (lattice.walk_alone, is_long),
        ):
            for ends, edges in backtrack(
                streams[mask], text_pos[mask], word_pos[mask], lengths[mask]
            ):
                piece_ending_at[ends] = lattice.pieces[edges]

    def decode(self, encoded: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text by concatenating its pieces."""
        ids = encoded.flatten().fill_null(_NO_PIECE).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.surfaces)))
        data, offsets = flatten_to_bytes(self.surfaces.take(valid_ids))
        counts = pc.list_value_length(encoded).fill_null(0).to_numpy()
        texts = pc.if_else(
            encoded.is_valid(),
            as_binary_array(data, offsets[lengths_to_offsets(counts)]),
            None,
        )
        prefix = b" " if self._adds_space else b""
        return [
            None if text is None else text.removeprefix(prefix).decode(errors="replace")
            for text in texts.to_pylist()
        ]


def _sample_batch(
    vocabulary: Broadcast,
    smoothing: float,
    verify: bool,
    texts: pa.Array,
    seeds: pa.Array,
) -> list:
    ids = vocabulary.value.sample(texts, seeds.to_numpy(), smoothing)
    if not verify:
        return [ids]
    decoded = pa.array(vocabulary.value.decode(ids), texts.type)
    return [ids, pc.equal(decoded, texts).fill_null(True)]


def _decode_batch(vocabulary: Broadcast, encoded: pa.ListArray) -> list:
    return [vocabulary.value.decode(encoded)]


class SentencePieceCodec:
    """Encodes and decodes columns with the SentencePiece model at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._vocabulary = broadcast_model(spark, PieceVocabulary(path))

    def encode(
        self,
        documents: DataFrame,
        key: str = "doc_id",
        seed: int = 0,
        smoothing: float = SMOOTHING,
        verify: bool = False,
    ) -> DataFrame:
        """Replace ``text`` with ``ids``, a segmentation sampled from ``key`` and ``seed``.

        Use a different seed for each epoch. Null text yields null and empty text an empty array.
        Rows with the same key and text get the same ids, even if the key is null. Other columns
        are preserved. With ``verify``, the ids are decoded immediately and ``is_lossless`` reports
        whether the round trip reproduced the text.
        """
        inputs = [F.col("text"), F.xxhash64(key, F.lit(seed))]
        sample_fn = partial(_sample_batch, self._vocabulary, smoothing, verify)
        schema = "ids array<int>, is_lossless boolean" if verify else "ids array<int>"
        return with_arrow_columns(
            documents, inputs, sample_fn, schema, ["text"], LATTICE_BATCH_BYTES
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add or replace ``text`` with the exact text that ``ids`` were sampled from.

        Null input yields null. Control, null and unknown ids are skipped, and invalid UTF-8 bytes
        are replaced with U+FFFD.
        """
        decode_fn = partial(_decode_batch, self._vocabulary)
        inputs, schema = [F.col("ids")], "text string"
        return with_arrow_columns(
            encoded, inputs, decode_fn, schema, max_bytes=LATTICE_BATCH_BYTES
        )
