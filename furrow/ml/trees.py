"""Array-backed decision trees: split search, level-wise growth and traversal.

A row's *statistics* are its weight followed by its weighted targets. They are integers, so their
sums, and therefore the tree, do not depend on how the rows are partitioned. With one target per
class, minimising squared error is equivalent to minimising Gini impurity.

Throughout, ``values`` has shape (feature, row), and ``node_ids`` holds each row's current node.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Maximum depth used when no limit is set. It allows a billion leaves.
FULL_DEPTH = 30

# Sentinels for the left child index: a final leaf, and a node that may still be split.
LEAF, OPEN = -1, -2

# The sums of a subtree's statistics must be exact at double precision.
MAX_SUBTREE_ROWS = 1 << 20

# Features are searched in batches of about this many values so the working set fits in cache.
VALUES_PER_STEP = 1 << 15


def resolve_max_depth(max_depth: int | None) -> int:
    """Validate and return the maximum depth. None means unlimited and resolves to FULL_DEPTH."""
    if max_depth is not None and not 1 <= max_depth <= FULL_DEPTH:
        raise ValueError(
            f"max_depth must be None or between 1 and {FULL_DEPTH}, not {max_depth}."
        )
    return max_depth or FULL_DEPTH


@dataclass(frozen=True)
class SplitRule:
    """Stopping criteria and split scoring. ``draw`` seeds tie-breaking between features."""

    max_depth: int = FULL_DEPTH
    min_split: int = 2
    penalty: float = 0.0
    draw: tuple[int, ...] = ()

    def allows(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes whose depth and row count allow a split."""
        return (nodes["depth"] < self.max_depth) & (nodes["rows"] >= self.min_split)

    def score(self, sums: Sequence[np.ndarray]) -> np.ndarray:
        """Return the squared error reduction from fitting a leaf value to rows with these sums."""
        first, *others = (np.square(target_sum, dtype=float) for target_sum in sums[1:])
        return sum(others, first) / (sums[0] + self.penalty)


class BestSplits(NamedTuple):
    """Each node's sums and best split, located after ``cell``. The score is -1 if none exists."""

    total: np.ndarray
    left: np.ndarray
    feature: np.ndarray
    cell: np.ndarray
    score: np.ndarray


def node_dtype(n_targets: int) -> np.dtype:
    """Return the node dtype. Rows with ``feature`` <= ``cut`` go to ``left``, else ``left + 1``."""
    fields = [("left", "i4"), ("feature", "i2"), ("depth", "i2"), ("cut", "f4")]
    return np.dtype(
        [*fields, ("rows", "f4"), ("gain", "f4"), ("value", "f4", (n_targets,))]
    )


def init_tree(n_targets: int, depth: int = 0, n_roots: int = 1) -> np.ndarray:
    """Create a node array containing only open roots, one per tree."""
    nodes = np.zeros(n_roots, node_dtype(n_targets))
    nodes["left"], nodes["depth"] = OPEN, depth
    return nodes


def find_leaves(
    nodes: np.ndarray, values: np.ndarray, rule: SplitRule | None = None, root: int = 0
) -> np.ndarray:
    """Return each row's leaf index, treating the tree as pruned by ``rule`` if given."""
    is_split = (nodes["left"] >= 0) & (rule.allows(nodes) if rule else True)
    # Leaves point to themselves, so rows that reach one stay there.
    left = np.where(is_split, nodes["left"], np.arange(len(nodes)))
    thresholds = np.where(is_split, nodes["cut"], np.inf)
    offset = nodes["feature"] * np.intp(values.shape[1])
    node_ids = np.full(values.shape[1], root)
    rows = np.arange(values.shape[1])
    while is_split.take(node_ids).any():
        node_ids = left.take(node_ids) + (
            values.take(offset.take(node_ids) + rows) > thresholds.take(node_ids)
        )
    return node_ids


def midpoint_threshold(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the float32 midpoint, or ``lower`` if the midpoint rounds up to ``upper``."""
    midpoint = ((lower.astype(float) + upper) / 2).astype(np.float32)
    return np.where(midpoint < upper, midpoint, lower)


def run_ends(sorted_values: np.ndarray) -> np.ndarray:
    """Return the last index of each run of equal values."""
    is_last = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_last[:-1])
    return np.flatnonzero(is_last)


def best_cuts(
    cumsums: np.ndarray, ends: np.ndarray, runs: np.ndarray, rule: SplitRule, depth: int
) -> BestSplits:
    """Find each node's best split from cumulative sums of the statistics over non-empty bins.

    The bins of one feature in one node form a run, sorted by value. Run ``r`` ends at bin
    ``ends[r]``, and ``runs[feature, node]`` gives the run index.
    """
    starts = np.append(0, ends[:-1] + 1)
    sizes = ends + 1 - starts
    after = cumsums.take(ends, axis=1)
    before = cumsums.take(starts - 1, axis=1)
    before[:, 0] = 0
    left = cumsums - before.repeat(sizes, axis=1)
    right = after.repeat(sizes, axis=1) - cumsums
    right[0, ends] = 1
    scores = rule.score(left) + rule.score(right)
    scores[ends] = -1

    run_max = np.maximum.reduceat(scores, starts)
    feature_order = np.random.default_rng([*rule.draw, depth]).permutation(len(runs))
    best_feature = feature_order[run_max.take(runs[feature_order]).argmax(axis=0)]
    best_run = runs[best_feature, np.arange(runs.shape[1])]
    max_bins = np.flatnonzero(scores == run_max.repeat(sizes))
    best_bin = max_bins[np.searchsorted(max_bins, starts[best_run])]
    total = after[:, best_run] - before[:, best_run]
    return BestSplits(
        total, left[:, best_bin], best_feature, best_bin, run_max[best_run]
    )


def apply_splits(
    nodes: np.ndarray,
    frontier: np.ndarray,
    best: BestSplits,
    thresholds: np.ndarray,
    should_split: np.ndarray,
    rule: SplitRule,
) -> np.ndarray:
    """Return a new tree with ``frontier`` nodes split where ``should_split``, or made leaves."""
    split_idx = np.flatnonzero(should_split & (best.total[0] >= rule.min_split))
    child_sums = np.stack([best.left, best.total - best.left], axis=-1)[:, split_idx]
    expanded = np.zeros(len(nodes) + 2 * len(split_idx), nodes.dtype)
    expanded.view(np.uint8)[: nodes.nbytes] = nodes.view(np.uint8)
    children = slice(len(nodes), None)
    parents = frontier[split_idx]
    for index, sums in (
        (frontier, best.total),
        (children, child_sums.reshape(len(child_sums), -1)),
    ):
        expanded["rows"][index] = sums[0]
        expanded["value"][index] = np.rint(sums[1:] / (sums[0] + rule.penalty)).T
    expanded["depth"][children] = nodes["depth"][-1] + 1
    expanded["left"][children] = np.where(rule.allows(expanded[children]), OPEN, LEAF)
    expanded["left"][frontier] = LEAF
    expanded["left"][parents] = np.arange(len(nodes), len(expanded), 2)
    gain = np.maximum(best.score - rule.score(best.total), 0)
    for name, field_values in (
        ("feature", best.feature),
        ("cut", thresholds),
        ("gain", gain),
    ):
        expanded[name][parents] = field_values[split_idx]
    return expanded


def label_ranges(slots: np.ndarray, labels: np.ndarray, n_slots: int) -> np.ndarray:
    """Return the maximum label and the negated minimum label for each slot."""
    ranges = np.full((2, n_slots), np.iinfo(np.int64).min)
    np.maximum.at(ranges[0], slots, labels)
    np.maximum.at(ranges[1], slots, -labels)
    return ranges


def grow_subtree(
    root: np.ndarray,
    values: np.ndarray,
    stats: np.ndarray,
    labels: np.ndarray,
    rule: SplitRule,
) -> np.ndarray:
    """Grow a subtree by exact split search from a root whose rows are all local to this task.

    Subject to ``rule``, nodes split until they are pure or their rows have identical features. A
    node takes its best split even at zero gain, since a deeper split may still improve the fit.
    """
    rows = _PresortedRows(values, stats, mixed=(labels != labels[0]).any())
    level = root
    frontier = np.zeros(1, np.intp)
    total = stats.sum(axis=1, keepdims=True)
    closed_levels, offset = [], 0
    while len(frontier):
        best = rows.best_cuts(total, rule, int(level["depth"][0]))
        should_split = (best.score >= 0) & (total[0] >= rule.min_split)
        sorted_rows = rows.lined_up(best.feature)
        bounds = (
            values[best.feature, sorted_rows.take(best.cell + n, mode="clip")]
            for n in (0, 1)
        )
        order = np.argsort(frontier, kind="stable")
        sorted_best = BestSplits(*(field.take(order, axis=-1) for field in best))
        expanded = apply_splits(
            level,
            frontier[order],
            sorted_best,
            midpoint_threshold(*bounds)[order],
            should_split[order],
            rule,
        )

        # Find each child's row range and whether it is impure. Left children come first.
        starts = np.array([rows.starts, best.cell + 1])
        ends = np.array([best.cell, rows.ends])
        label_changes = np.cumsum(np.diff(labels.take(sorted_rows), prepend=0) != 0)
        is_impure = label_changes.take(ends) > label_changes.take(starts, mode="clip")
        children = expanded["left"][frontier] + np.arange(2)[:, None]
        expanded["left"][children[should_split & ~is_impure]] = LEAF
        is_open = should_split & (expanded["left"].take(children, mode="clip") == OPEN)
        rows.divide(sorted_rows, ends + 1 - starts, is_open)
        frontier = children[is_open] - len(level)
        total = np.hstack([best.left, total - best.left]).compress(
            is_open.ravel(), axis=1
        )
        closed = expanded[: len(level)]
        level = expanded[len(level) :]
        closed["left"] += offset * (closed["left"] >= 0)
        closed_levels.append(closed.view(np.uint8))
        offset += len(closed)
    return np.concatenate([*closed_levels, level.view(np.uint8)]).view(root.dtype)


class _PresortedRows:
    """Row indices of a level's open nodes, grouped by node and sorted by each feature.

    Rows are sorted only once, because partitioning them into child nodes is stable.
    """

    def __init__(self, values: np.ndarray, stats: np.ndarray, mixed: bool):
        self._values = values
        self._order = np.argsort(values, axis=1)
        self._pairs = _paired(stats)
        self._varies = np.full(len(values), mixed)
        self._lay_out(np.array([values.shape[1]]))

    def best_cuts(self, total: np.ndarray, rule: SplitRule, depth: int) -> BestSplits:
        """Find each node's best split given its sums. ``cell`` indexes into the sorted rows."""
        n_nodes = len(self.starts)
        n_rows = len(self._node)
        default_features = np.full(n_nodes, self._any_ordered)
        total_pairs = _paired(total)
        best = BestSplits(
            total,
            np.zeros_like(total),
            default_features,
            self.ends.copy(),
            np.full(n_nodes, -1.0),
        )
        feature_order = np.random.default_rng([*rule.draw, depth]).permutation(
            len(self._values)
        )
        node_ids = np.tile(self._node, min(self._step, len(feature_order)))
        for features, rows in self._steps(feature_order):
            sorted_values = self._values.take(
                rows + features[:, None] * self._values.shape[1]
            )
            is_boundary = np.empty(rows.shape, bool)
            np.not_equal(
                sorted_values[:, 1:], sorted_values[:, :-1], out=is_boundary[:, :-1]
            )
            is_boundary[:, self.ends] = False
            self._varies[features] = is_boundary.any(axis=1)
            candidates = np.flatnonzero(is_boundary)
            nodes, left, right = node_ids.take(candidates), [], []
            for pair, sums in zip(self._pairs, total_pairs):
                running = pair.take(rows)
                running[:, self.ends] -= sums
                left_pair = np.cumsum(running, out=running.ravel()).take(candidates)
                right_pair = sums.take(nodes) - left_pair
                left += left_pair.real, left_pair.imag
                right += right_pair.real, right_pair.imag
            left, right = left[: len(total)], right[: len(total)]
            scores = rule.score(left) + rule.score(right)
            previous_best = best.score.copy()
            np.maximum.at(best.score, nodes, scores)
            improved = np.flatnonzero(best.score > previous_best)
            max_idx = np.flatnonzero(scores == best.score.take(nodes))
            best_idx = np.full(n_nodes, len(candidates))
            np.minimum.at(best_idx, nodes.take(max_idx), max_idx)
            best_idx = best_idx.take(improved)
            feature_idx, best.cell[improved] = np.divmod(
                candidates.take(best_idx), n_rows
            )
            best.feature[improved] = features.take(feature_idx)
            best.left[:, improved] = [sums[best_idx] for sums in left]
        return best

    def lined_up(self, features: np.ndarray) -> np.ndarray:
        """Return each node's row indices, sorted by that node's entry in ``features``."""
        offsets = (features * self._order.shape[1]).take(self._node)
        return self._order.take(offsets + np.arange(len(offsets)))

    def divide(
        self, sorted_rows: np.ndarray, sizes: np.ndarray, is_open: np.ndarray
    ) -> None:
        """Partition rows into open children, left first. Sizes and mask are (side, parent)."""
        sides = np.where(is_open, np.int8([[0], [1]]), np.int8(-1))
        side_by_row = np.empty(self._values.shape[1], np.int8)
        side_by_row[sorted_rows] = sides.T.repeat(sizes.T.ravel())
        for features, rows in self._steps(np.arange(len(self._values))):
            batch_sides = side_by_row.take(rows).ravel()
            start = 0
            for side in (0, 1):
                child_rows = rows.compress(batch_sides == side).reshape(
                    len(features), -1
                )
                self._order[features, start : start + child_rows.shape[1]] = child_rows
                start += child_rows.shape[1]
        self._lay_out(sizes[is_open])

    def _lay_out(self, sizes: np.ndarray) -> None:
        self.ends = np.cumsum(sizes) - 1
        self.starts, self._node = self.ends + 1 - sizes, np.arange(len(sizes)).repeat(
            sizes
        )
        self._step = max(VALUES_PER_STEP // max(len(self._node), 1), 1)
        # Sort order is only maintained for non-constant features.
        self._any_ordered = self._varies.argmax()

    def _steps(self, features: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the features that vary within any node, with their sorted rows."""
        varying = features[self._varies[features]]
        for start in range(0, len(varying), self._step):
            batch = varying[start : start + self._step]
            yield batch, self._order[batch, : len(self._node)]


def _paired(stats: np.ndarray) -> np.ndarray:
    """Pack pairs of statistics into complex numbers to halve the number of summation passes."""
    pairs = stats[::2].astype(complex)
    pairs.imag[: len(stats) // 2] = stats[1::2]
    return pairs


def attach_subtrees(
    nodes: np.ndarray, subtrees: Mapping[int, np.ndarray]
) -> np.ndarray:
    """Return a merged tree with the given open nodes replaced by their subtrees."""
    merged = np.concatenate([nodes, *subtrees.values()])
    offset = len(nodes)
    for node, subtree in subtrees.items():
        merged["left"][offset : offset + len(subtree)] += offset * (
            subtree["left"] >= 0
        )
        merged[node], offset = merged[offset], offset + len(subtree)
    return merged


def extract_tree(nodes: np.ndarray, root: int) -> np.ndarray:
    """Copy the tree at ``root`` out of a shared node array and reindex its children."""
    levels = [np.array([root])]
    while len(parents := levels[-1][nodes["left"][levels[-1]] >= 0]):
        levels.append(np.append(nodes["left"][parents], nodes["left"][parents] + 1))
    indices = np.sort(np.concatenate(levels))
    tree = nodes[indices]
    tree["left"] = np.where(
        tree["left"] >= 0, np.searchsorted(indices, tree["left"]), tree["left"]
    )
    return tree


def encode_node_paths(nodes: np.ndarray) -> np.ndarray:
    """Encode each node's path from the root as bits: a leading 1, then 0 for left, 1 for right."""
    paths = np.ones(len(nodes), np.int64)
    level = np.zeros(1, np.intp)
    while len(level := level[nodes["left"][level] >= 0]):
        left = nodes["left"][level]
        paths[left], paths[left + 1] = 2 * paths[level], 2 * paths[level] + 1
        level = np.append(left, left + 1)
    return paths


def serialize_tree(nodes: np.ndarray, strictest_rule: SplitRule) -> bytes:
    """Compress a tree, keeping only what prediction needs when pruned up to ``strictest_rule``."""
    stripped = nodes.copy()
    stripped["value"][(nodes["left"] >= 0) & strictest_rule.allows(nodes)] = 0
    stripped["rows"], stripped["gain"] = (
        np.minimum(nodes["rows"], strictest_rule.min_split),
        0,
    )
    # Children are stored in parent order, so a has-children flag is enough to rebuild the indices.
    stripped["left"] = np.minimum(nodes["left"], 0)
    shuffled_bytes = stripped.view(np.uint8).reshape(len(nodes), -1).T.tobytes()
    return pa.compress(shuffled_bytes, "zstd", asbytes=True)


def deserialize_tree(payload: bytes, size: int, n_targets: int) -> np.ndarray:
    """Restore the nodes written by ``serialize_tree``. ``size`` is the uncompressed byte count."""
    dtype = node_dtype(n_targets)
    shuffled_bytes = pa.decompress(payload, size, "zstd")
    node_bytes = (
        np.frombuffer(shuffled_bytes, np.uint8).reshape(dtype.itemsize, -1).T.flatten()
    )
    nodes = node_bytes.view(dtype)
    parents = np.flatnonzero(nodes["left"] == 0)
    nodes["left"][parents] = 1 + 2 * np.arange(len(parents))
    return nodes
