"""Distributed feature binning and histogram aggregation.

Bin edges are computed from all rows, without sampling. Each task counts its own values, and merging
the counts is order-independent. Low-cardinality features keep every distinct value, however rare.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from furrow.ml import trees

BINS = 256

# Resolution of the value counts relative to the final bins.
INTERVALS_PER_BIN = 64


class ValueCounts(NamedTuple):
    """Sorted value intervals for each feature, with their minimum, maximum and row count.

    Values are encoded as order-preserving integers. If a feature has more than ``limit`` distinct
    values, just enough low-order bits are ignored to leave at most ``limit`` intervals.
    """

    features: list[np.ndarray]
    limit: int

    @classmethod
    def of(cls, values: np.ndarray, max_bins: int) -> Self:
        """Count float32 values at the resolution needed for ``max_bins`` bins."""
        distinct = (
            np.unique(_flip_float_bits(feature.view(np.int32)), return_counts=True)
            for feature in values
        )
        exact_counts = [np.array([keys, keys, counts]) for keys, counts in distinct]
        return cls.total([cls(exact_counts, max_bins * INTERVALS_PER_BIN)])

    @classmethod
    def total(cls, partials: Sequence[Self]) -> Self:
        """Merge partial value counts."""
        by_feature = zip(*(partial.features for partial in partials))
        limit = partials[0].limit
        return cls(
            [
                _coarsen_intervals(np.hstack(intervals), limit)
                for intervals in by_feature
            ],
            limit,
        )

    def edges(self) -> np.ndarray:
        """Return the upper edges of approximately equal-frequency bins, concatenated by feature.

        The last edge of each feature is infinity.
        """
        return np.concatenate(
            [
                _compute_edges(intervals, self.limit // INTERVALS_PER_BIN)
                for intervals in self.features
            ]
        )


def _flip_float_bits(bits: np.ndarray) -> np.ndarray:
    """Convert float bit patterns to order-preserving integers, or vice versa."""
    return bits ^ (bits >> 31 & 0x7FFFFFFF)


def _coarsen_intervals(intervals: np.ndarray, limit: int) -> np.ndarray:
    def xor_bit_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.frexp((left ^ right) & 0xFFFFFFFF)[1]

    lows, highs, counts = intervals[:, np.argsort(intervals[0], kind="stable")]
    gap_bits = xor_bit_length(lows[1:], lows[:-1])
    min_shift = np.sort(gap_bits)[-limit] if len(gap_bits) >= limit else 0
    starts = np.flatnonzero(
        np.append(True, gap_bits > max(min_shift, xor_bit_length(lows, highs).max()))
    )
    merged = (
        lows[starts],
        np.maximum.reduceat(highs, starts),
        np.add.reduceat(counts, starts),
    )
    return np.array(merged)


def _compute_edges(intervals: np.ndarray, max_bins: int) -> np.ndarray:
    lows, highs = _flip_float_bits(intervals[:2].astype(np.int32)).view(np.float32)
    edges = trees.midpoint_threshold(highs[:-1], lows[1:])
    cum_counts = np.cumsum(intervals[2])
    if len(edges) >= max_bins:
        edges = edges[
            np.unique(
                cum_counts[:-1] * (max_bins - 1) // cum_counts[-1], return_index=True
            )[1]
        ]
    return np.append(edges, np.float32(np.inf))


class Tally(NamedTuple):
    """A sparse histogram: the non-empty (node, bin) cells and their summed statistics."""

    cells: np.ndarray
    sums: np.ndarray

    @classmethod
    def of_table(cls, histogram: np.ndarray) -> Self:
        """Build a sparse histogram from a dense (statistic, node, bin) array."""
        cells = np.flatnonzero(histogram[0] > 0)
        return cls(cells, histogram.reshape(len(histogram), -1).take(cells, axis=1))

    @classmethod
    def total(cls, partials: Sequence[Self]) -> Self:
        """Merge partial histograms."""
        size = 1 + max(partial.cells.max(initial=0) for partial in partials)
        return cls.of_table(cls.table(partials, 1, size))

    @classmethod
    def unpacked(cls, packed: tuple) -> Self:
        """Deserialize a histogram from the output of ``packed()``."""
        bitmap, weights, targets = packed
        cells = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        return cls(cells, np.vstack([weights, targets]))

    def packed(self) -> tuple:
        """Serialize the histogram to plain arrays that take less than half the space."""
        occupied = np.zeros(1 + self.cells.max(initial=0), bool)
        weights = self.sums[0]
        occupied[self.cells] = True
        downcast_weights = weights.astype(
            np.min_scalar_type(-1 - weights.max(initial=0))
        )
        return np.packbits(occupied), downcast_weights, self.sums[1:]

    @staticmethod
    def table(partials: Sequence["Tally"], n_nodes: int, n_bins: int) -> np.ndarray:
        """Merge partial histograms into a dense (statistic, node, bin) array."""
        histogram = np.zeros((len(partials[0].sums), n_nodes * n_bins), np.int64)
        for partial in partials:
            for total, sums in zip(histogram, partial.sums):
                np.add.at(total, partial.cells, sums)
        return histogram.reshape(-1, n_nodes, n_bins)


class Bins:
    """Bins built from ``ValueCounts.edges``, indexed globally across all features."""

    def __init__(self, edges: np.ndarray):
        self.edges = edges
        self._bounds = np.append(0, np.flatnonzero(edges == np.inf) + 1)

    def __len__(self) -> int:
        return len(self.edges)

    def of(self, values: np.ndarray) -> np.ndarray:
        """Map each value to its per-feature bin index, which usually fits in one byte."""
        spans = zip(self._bounds, self._bounds[1:], values)
        indices = [
            np.searchsorted(self.edges[start:end], feature)
            for start, end, feature in spans
        ]
        return np.array(indices, np.min_scalar_type(np.diff(self._bounds).max() - 1))

    def within_features(self, nodes: np.ndarray) -> np.ndarray:
        """Copy tree nodes, converting their splits from global to per-feature bin indices."""
        converted = nodes.copy()
        converted["cut"] -= self._bounds[nodes["feature"]]
        return converted

    def tally(
        self, slots: np.ndarray, n_nodes: int, binned: np.ndarray, stats: np.ndarray
    ) -> Tally:
        """Build a histogram for ``n_nodes`` nodes, skipping rows with a negative slot."""
        histogram = np.zeros((len(stats), n_nodes * len(self)), np.int64)
        self.add(histogram, slots, binned, stats)
        return Tally.of_table(histogram)

    def add(
        self, histogram: np.ndarray, slots: np.ndarray, binned: np.ndarray, stats
    ) -> None:
        """Accumulate row statistics in place into a dense (statistic, node * bin) histogram."""
        if slots.min(initial=0) < 0:
            active_rows = np.flatnonzero(slots >= 0)
            slots, stats = slots.take(active_rows), [
                stat.take(active_rows) for stat in stats
            ]
            binned = (feature[active_rows] for feature in binned)
        node_offsets = slots * len(self)
        for feature_offset, feature in zip(self._bounds, binned):
            cells = node_offsets + feature
            for total, stat in zip(histogram, stats):
                np.add.at(total[feature_offset:], cells, stat)

    def best_cuts(
        self, histogram: Tally, rule: trees.SplitRule, depth: int
    ) -> trees.BestSplits:
        """Find each node's best split and the bin to split after.

        If empty bins separate the two sides, the middle one is used.
        """
        n_nodes = histogram.cells[-1] // len(self) + 1
        n_features = len(self._bounds) - 1
        upper_bounds = np.arange(n_nodes)[:, None] * len(self) + self._bounds[1:]
        run_ends = np.searchsorted(histogram.cells, upper_bounds.ravel()) - 1
        run_ids = np.arange(n_nodes * n_features).reshape(n_nodes, n_features).T
        best = trees.best_cuts(
            np.cumsum(histogram.sums, axis=1), run_ends, run_ids, rule, depth
        )
        midpoint = (
            histogram.cells[best.cell]
            + histogram.cells.take(best.cell + 1, mode="clip")
        ) // 2
        return best._replace(cell=midpoint % len(self))


def node_slots(selected_nodes: np.ndarray, n_nodes: int) -> np.ndarray:
    """Map each node to its index in ``selected_nodes``, or -1 if it is not selected."""
    slots = np.full(n_nodes, -1)
    slots[selected_nodes] = np.arange(len(selected_nodes))
    return slots
