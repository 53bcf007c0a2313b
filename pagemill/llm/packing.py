"""Pack document pieces into sequences with non-negative least squares histogram packing.

Based on Krell et al. (2021). A pattern is up to three lengths that fill a sequence exactly. Least
squares fits a repeat count for each pattern so that together they match the length histogram. The
counts are rounded, and the remaining pieces are packed with best-fit decreasing.

Planning uses only the histogram, so its cost does not depend on the number of pieces. Spark then
assigns row numbers within each length, and a piece's row number determines its place in the plan.
"""

from bisect import bisect_left, insort
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.llm.tokens import MAX_SEQUENCE_TOKENS
from pagemill.operators.running import (
    bucket_by_hash,
    add_running_aggregates,
    sum_preceding,
)
from pagemill.scratch import frees_scratch, materialize

# Pattern counts are rounded to nearest, down, and further down; the plan with the fewest sequences
# is used. Rounding down leaves more residual pieces, but also more short ones to fill gaps with.
ROUNDING_SHIFTS = (0.5, 0.01, -0.5, -1.5)

_EPSILON = 1e-9


class SequenceLayout(NamedTuple):
    """A layout shared by ``n_sequences`` sequences, given as ``runs`` of (length, piece count)."""

    free: int
    n_sequences: int
    runs: tuple[tuple[int, int], ...]


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that fill a sequence. 0 means no piece."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(is_present)
    patterns = [np.empty((0, 3), np.int64)]
    for longest in lengths[3 * lengths >= capacity]:
        rest = capacity - longest
        second = lengths[(lengths <= min(longest, rest)) & (2 * lengths >= rest)]
        second = second[is_present[rest - second]]
        patterns.append(
            np.column_stack([np.full(len(second), longest), second, rest - second])
        )
    return np.concatenate(patterns)


class _ActiveSet:
    """The active patterns and their inverse Gram matrix, maintained by rank-one updates."""

    def __init__(self, patterns: np.ndarray, n_lengths: int):
        self._patterns = patterns
        self._n_lengths = n_lengths
        self._inverse = np.zeros((min(n_lengths, len(patterns) + 1),) * 2)
        self.members = np.empty(0, np.int64)

    def solve(self, target: np.ndarray) -> np.ndarray:
        """Return the active patterns' least squares counts for ``target``. They may be negative."""
        n = len(self.members)
        return self._inverse[:n, :n] @ target[self._patterns[self.members]].sum(axis=1)

    def histogram(self, members: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            self._patterns[members].ravel(), repeats.repeat(3), self._n_lengths
        )
        counts[0] = 0
        return counts

    def add(self, pattern: int) -> bool:
        """Add a pattern, or return False if it is a linear combination of the active patterns."""
        n = len(self.members)
        column = self.histogram(np.array([pattern]), np.ones(1))
        coefficients = self.solve(column)
        squared_error = np.square(
            column - self.histogram(self.members, coefficients)
        ).sum()
        if squared_error < _EPSILON:
            return False
        update_vector = np.append(coefficients, -1)
        self._inverse[n, : n + 1] = self._inverse[: n + 1, n] = 0
        self._update(update_vector, 1 / squared_error)
        self.members = np.append(self.members, pattern)
        return True

    def remove(self, index: int) -> None:
        """Remove the active pattern at ``index`` and move the last one into its position."""
        last = len(self.members) - 1
        inverse = self._inverse
        self._update(inverse[index, : last + 1].copy(), -1 / inverse[index, index])
        inverse[index, : last + 1] = inverse[last, : last + 1]
        inverse[: last + 1, index] = inverse[: last + 1, last]
        self.members[index] = self.members[last]
        self.members = self.members[:last]

    def _update(self, vector: np.ndarray, factor: float) -> None:
        rows = np.flatnonzero(np.abs(vector) > 1e-14)
        self._inverse[rows, : len(vector)] += np.outer(factor * vector[rows], vector)


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative counts of ``patterns`` that minimise the squared error to ``histogram``.

    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are lengths,
    so little is lost by rounding, and stops when no pattern gains at least 0.1 pieces.
    """
    target = np.append(0.0, histogram[1:])
    active = _ActiveSet(patterns, len(target))
    repeats = np.empty(0)
    first, second, third = np.ascontiguousarray(patterns.T)
    prev_error = np.inf
    while len(patterns):
        residual = target - active.histogram(active.members, repeats)
        gains = residual[first] + residual[second] + residual[third]
        gains[active.members] = 0
        error, best = residual @ residual, gains.argmax()
        if gains[best] < 0.1 or error >= prev_error or not active.add(best):
            break
        prev_error, repeats = error, np.append(repeats, 0)
        while ((solution := active.solve(target)) < 0).any():
            # Step towards the unconstrained solution until a count is zero, then drop that pattern.
            negative = np.flatnonzero(solution < 0)
            steps = repeats[negative] / (repeats[negative] - solution[negative])
            repeats = np.maximum(repeats + steps.min() * (solution - repeats), 0)
            active.remove(index := negative[steps.argmin()])
            repeats[index] = repeats[-1]
            repeats = repeats[:-1]
        repeats = solution
    return np.bincount(active.members, repeats, len(patterns))


def _pack_residuals(histogram: np.ndarray) -> list[SequenceLayout]:
    """Pack pieces with best-fit decreasing, processing sequences with the same layout in bulk."""
    capacity = len(histogram) - 1
    by_free = attrgetter("free")
    layouts = [SequenceLayout(capacity, int(histogram[1:].sum()), ())]
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            best_fit = layouts.pop(bisect_left(layouts, length, key=by_free))
            per_sequence = min(best_fit.free // length, remaining)
            n_filled = min(best_fit.n_sequences, remaining // per_sequence)
            remaining -= n_filled * per_sequence
            runs = (*best_fit.runs, (length, per_sequence))
            insort(
                layouts,
                SequenceLayout(best_fit.free - per_sequence * length, n_filled, runs),
                key=by_free,
            )
            if n_unchanged := best_fit.n_sequences - n_filled:
                insort(layouts, best_fit._replace(n_sequences=n_unchanged), key=by_free)
    return [layout for layout in layouts if layout.runs]


def _build_layouts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> list[SequenceLayout]:
    """Apply each pattern up to its integer count in ``repeats``, then pack the remaining pieces."""
    remaining, layouts = histogram.copy(), []
    # If rounding requires more pieces than are available, patterns with long pieces take priority.
    for index in np.flatnonzero(repeats)[::-1]:
        lengths, per_sequence = np.unique(
            np.trim_zeros(patterns[index]), return_counts=True
        )
        if n_sequences := int(
            min(repeats[index], *(remaining[lengths] // per_sequence))
        ):
            remaining[lengths] -= n_sequences * per_sequence
            runs = tuple(zip(lengths.tolist(), per_sequence.tolist()))[::-1]
            layouts.append(SequenceLayout(0, n_sequences, runs))
    return layouts + _pack_residuals(remaining)


def plan_layouts(histogram: np.ndarray) -> list[SequenceLayout]:
    """Plan layouts for ``histogram[n]`` pieces of each length n. The last index is the capacity."""
    patterns = enumerate_exact_patterns(histogram)
    repeats = fit_pattern_counts(patterns, histogram)
    rounded = (
        np.maximum(repeats + shift, 0).astype(np.int64) for shift in ROUNDING_SHIFTS
    )
    plans = (_build_layouts(patterns, counts, histogram) for counts in rounded)
    return min(plans, key=lambda plan: sum(layout.n_sequences for layout in plan))


def _places(layouts: list[SequenceLayout], capacity: int) -> pa.Table:
    """Build a lookup table that maps pieces to sequences and offsets, with one row per run.

    Each row covers the pieces of ``length`` with row numbers in ``[first, stop)``. There are at
    most three layouts per length, regardless of the number of pieces.
    """
    rows = []
    n_placed = [0] * (capacity + 1)
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.runs:
            first = n_placed[length]
            n_placed[length] += per_sequence * layout.n_sequences
            rows.append(
                (length, first, n_placed[length], per_sequence, sequence_id, offset)
            )
            offset += per_sequence * length
        sequence_id += layout.n_sequences
    columns = ["length", "first", "stop", "each", "first_sequence", "first_offset"]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)


@frees_scratch
def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Both start at 0, have no gaps and replace existing columns of the same name. Other columns are
    preserved and shuffled once. Duplicate rows are packed separately; apart from which duplicate
    goes where, the result does not depend on the order or partitioning of the input.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)")
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )
    placements = pieces.sparkSession.createDataFrame(
        _places(plan_layouts(histogram), capacity)
    )

    rows = pieces.selectExpr(
        "length", "xxhash64(doc_id, piece) AS draw", "struct(*) AS row"
    )
    buckets = bucket_by_hash("draw", int(histogram.max()))
    numbered = add_running_aggregates(
        rows, ["length"], ["draw"], buckets, number=sum_preceding("1")
    )
    placed = numbered.join(F.broadcast(placements), "length").filter(
        "first <= number AND number < stop"
    )
    return placed.selectExpr(
        "row.*",
        "first_sequence + (number - first) div each AS sequence_id",
        "first_offset + (number - first) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
