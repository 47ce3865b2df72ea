"""A k-d tree of bounding boxes with batched query traversal.

It partitions points both across and within tasks, so queries are only compared with nearby points.
"""

from collections.abc import Iterator
from itertools import chain
from typing import Self

import numpy as np

from furrow.operators.batches import indices_by_label
from furrow.operators.distances import Metric

LEAF = -1
QUERIES_PER_BLOCK = 512


class BoxTree:
    """A k-d tree that splits at the mean of the highest-variance axis, scaled by ``units``.

    Splitting stops when a node has at most ``leaf_size`` points or all its points are identical.
    """

    def __init__(
        self, points: np.ndarray, leaf_size: int, units: np.ndarray | float = 1.0
    ):
        self.members: dict[int, np.ndarray] = {}
        pending, nodes = {0: np.arange(len(points))}, []
        while pending:
            node = len(nodes)
            rows = pending.pop(node)
            node_points = points[rows]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            axis, threshold, left = 0, 0.0, LEAF
            if len(rows) <= leaf_size or not (low < high).any():
                self.members[node] = rows
            else:
                axis = np.where(
                    low < high, node_points.var(axis=0) / units / units, -1
                ).argmax()
                threshold = np.clip(
                    node_points[:, axis].mean(),
                    low[axis],
                    np.nextafter(high[axis], -np.inf),
                )
                left = node + len(pending) + 1
                is_right = node_points[:, axis] > threshold
                pending[left], pending[left + 1] = rows[~is_right], rows[is_right]
            nodes.append((axis, threshold, left, low, high))
        self.axis, self.cut, self.left, self.low, self.high = map(np.array, zip(*nodes))

    @classmethod
    def restored(cls, state: dict) -> Self:
        """Restore a tree from its ``vars()`` state."""
        tree = cls.__new__(cls)
        vars(tree).update(state)
        return tree

    def rescaled(self, origin: np.ndarray, units: np.ndarray) -> Self:
        """Return the tree for ``(points - origin) / units``.

        Rounding is monotonic, so the bounding boxes stay exact.
        """
        bounds = {name: (vars(self)[name] - origin) / units for name in ("low", "high")}
        thresholds = (self.cut - origin[self.axis]) / units[self.axis]
        return self.restored(
            vars(self) | bounds | {"cut": thresholds, "members": dict(self.members)}
        )

    def enclose(self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Refit the bounding boxes to the full dataset after building the tree from a sample."""
        self.low[leaves], self.high[leaves] = low, high
        for node in np.flatnonzero(self.left != LEAF)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            self.low[node] = self.low[children].min(axis=0)
            self.high[node] = self.high[children].max(axis=0)

    def home(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each query falls in."""
        nodes = np.zeros(len(queries), np.int64)
        while len(rows := np.flatnonzero(self.left[nodes] != LEAF)):
            current = nodes[rows]
            nodes[rows] = self.left[current] + (
                queries[rows, self.axis[current]] > self.cut[current]
            )
        return nodes

    def costs(self, queries: np.ndarray, power: int, node: int = 0) -> np.ndarray:
        """Return each query's distance to the node's bounding box, raised to ``power``."""
        deltas = queries - np.clip(queries, self.low[node], self.high[node])
        return np.einsum("ij,ij->i", deltas, deltas if power == 2 else np.sign(deltas))

    def away(
        self,
        queries: np.ndarray,
        query_leaves: np.ndarray,
        radius: np.ndarray,
        power: int,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the queries from other leaves that are within ``radius`` of its box.

        The caller may shrink ``radius`` in place between iterations.
        """
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, rows = stack.pop()
            in_range = (
                self.costs(queries.take(rows, axis=0), power, node) <= radius[rows]
            )
            if self.left[node] == LEAF:
                yield node, rows[in_range & (query_leaves[rows] != node)]
            elif len(rows := rows[in_range]):
                stack += [(self.left[node] + 1, rows), (self.left[node], rows)]


class PointIndex:
    """A k-nearest-neighbour index over one task's points. Ties are broken by lowest point index.

    Every point has a tag, and each query can exclude the points with one given tag.
    """

    def __init__(
        self,
        points: np.ndarray,
        tags: np.ndarray,
        metric: Metric,
        k: int,
        tree: BoxTree | None = None,
    ):
        self.points = points
        self.tags = tags
        self.metric = metric
        self.k = k
        self.embedded = metric.embed(points)
        self.tree = tree or BoxTree(self.embedded, metric.leaf_size)
        for leaf, rows in self.tree.members.items():
            if (self.tree.low[leaf] == self.tree.high[leaf]).all():
                first_k_per_tag = [
                    indices[:k] for _, indices in indices_by_label(tags[rows])
                ]
                self.tree.members[leaf] = rows[np.concatenate(first_k_per_tag)]

    def rescaled(self, origin: np.ndarray, units: np.ndarray) -> "PointIndex":
        """Return the index for ``(points - origin) / units``."""
        tree = self.tree.rescaled(origin, units)
        return PointIndex(
            (self.points - origin) / units, self.tags, self.metric, self.k, tree
        )

    def search(
        self,
        queries: np.ndarray,
        excluded_tags: np.ndarray | int,
        eps: float = 0.0,
        radius: np.ndarray | float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-query neighbour counts, then neighbour indices and distances, nearest first.

        Points whose cost exceeds a query's ``radius`` may be omitted.
        """
        excluded_tags = np.broadcast_to(excluded_tags, len(queries))
        with np.errstate(over="ignore", invalid="ignore"):
            query, point = self._candidates(
                self.metric.embed(queries), excluded_tags, eps, radius
            )
            distance = self.metric.exact(queries[query], self.points[point])
        order = np.lexsort((point, distance, query))
        counts = np.bincount(query, minlength=len(queries))
        top_k = order[indices_within_runs(counts) < self.k]
        return np.minimum(counts, self.k), point[top_k], distance[top_k]

    def _candidates(
        self,
        queries: np.ndarray,
        excluded_tags: np.ndarray,
        eps: float,
        radius: np.ndarray | float,
    ) -> tuple[np.ndarray, ...]:
        """Return the (query, point) index pairs that remain after pruning by estimated cost."""
        tree, metric, k = self.tree, self.metric, self.k
        radius = np.full(len(queries), radius)
        prune_radius = metric.relaxed(radius, eps)
        best_costs = np.tile(radius[:, None], k)
        query_leaves = tree.home(queries)
        nearby_leaves = tree.away(queries, query_leaves, prune_radius, metric.power)
        candidates = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
        for leaf, query_rows in chain(indices_by_label(query_leaves), nearby_leaves):
            if not len(query_rows):
                continue
            members = tree.members[leaf]
            box = (tree.low[leaf], tree.high[leaf])
            leaf_points = self.embedded.take(members, axis=0)
            leaf_queries = queries.take(query_rows, axis=0)
            query_rows = query_rows[
                metric.may_reach(
                    leaf_queries, leaf_points, *box, radius.take(query_rows)
                )
            ]
            for start in range(0, len(query_rows), QUERIES_PER_BLOCK):
                rows = query_rows[start : start + QUERIES_PER_BLOCK]
                estimate = metric.estimate(
                    queries.take(rows, axis=0), leaf_points, *box
                )
                query, point, cost = estimate.pairs_within(radius[rows])
                allowed = self.tags[members][point] != excluded_tags[rows][query]
                query = query[allowed]
                point = point[allowed]
                cost = cost[allowed]
                query, error = rows[query], estimate.error[query]
                updated = _merge_k_smallest(best_costs, query, cost + error)
                radius[updated] = best_costs[updated, -1]
                prune_radius[updated] = metric.relaxed(radius[updated], eps)
                in_range = ~(cost - error > radius[query])
                candidates.append(
                    (
                        query[in_range],
                        members[point[in_range]],
                        (cost - error)[in_range],
                    )
                )
        query, point, lower_bound = map(np.concatenate, zip(*candidates))
        in_range = ~(lower_bound > radius[query])
        return query[in_range], point[in_range]


def indices_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _merge_k_smallest(
    smallest: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Merge ``values`` into each row's k smallest in place and return the affected rows.

    ``values`` must be sorted by row. The largest retained value ends up in the last column.
    """
    updated, counts = np.unique(rows, return_counts=True)
    k = smallest.shape[1]
    merged = np.full((len(updated), k + counts.max(initial=0)), np.inf)
    merged[:, :k] = smallest[updated]
    merged[
        np.repeat(np.arange(len(updated)), counts), k + indices_within_runs(counts)
    ] = values
    smallest[updated] = np.partition(merged, k - 1, axis=1)[:, :k]
    return updated
