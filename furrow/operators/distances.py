"""Vectorised distance metrics for nearest-neighbour search within a task.

Each metric has a fast estimate with bounded error to prune most pairs, and an exact formula to
rank the rest. Estimates are expressed as cost: the distance raised to the metric's ``power``.
"""

from typing import NamedTuple

import numpy as np

INT16_MAX = np.iinfo(np.int16).max

# Conservative bound on the relative rounding error of a sum over the axes.
FLOAT64_TOLERANCE = 1e-12

# The equivalent bound for each term of a single-precision sum.
FLOAT32_TOLERANCE = 2.0**-22

# Queries per prefilter batch, sized so their product with a leaf's points fits in cache.
SCREENED_QUERIES = 256


class CostEstimate(NamedTuple):
    """The cost from query i to point j is ``offset[i] + unit * block[i, j]`` +/- ``error[i]``."""

    block: np.ndarray
    offset: np.ndarray
    unit: float
    error: np.ndarray

    def pairs_within(
        self, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, point and estimated cost of each pair that may be within ``radius``."""
        limit = (radius + self.error - self.offset) / self.unit
        if self.block.dtype == np.int16:
            limit = np.fmax(np.fmin(limit, INT16_MAX), -INT16_MAX).astype(np.int16)
        # Most queries have no match, and checking the row minimum rules them out much more cheaply.
        candidate_queries = np.flatnonzero(~(self.block.min(axis=1) > limit))
        block = self.block.take(candidate_queries, axis=0)
        hits = np.flatnonzero(~(block > limit[candidate_queries, None]))
        rows, points = np.divmod(hits, block.shape[1])
        queries = candidate_queries.take(rows)
        return queries, points, self.offset[queries] + self.unit * block.ravel()[hits]


class Metric:
    """Base class for distance metrics whose cost is additive over the axes of an embedding."""

    power = 2
    leaf_size = 512
    embedding_error = 0.0

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors to coordinates in which bounding boxes give valid distance bounds."""
        return vectors

    def cost(self, distance: np.ndarray) -> np.ndarray:
        """Return an upper bound on the cost of ``distance``, allowing for rounding error."""
        return distance**self.power * (1 + FLOAT64_TOLERANCE) + self.embedding_error

    def relaxed(self, cost: np.ndarray, eps: float) -> np.ndarray:
        """Return the cost after dividing the corresponding distance by ``1 + eps``."""
        return cost / (1 + eps) ** self.power

    def exact(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute the exact row-wise distances between queries and points."""
        raise NotImplementedError

    def may_reach(
        self, queries: np.ndarray, points: np.ndarray, low, high, radius
    ) -> np.ndarray:
        """Return a cheap prefilter mask. False guarantees no point is within the query's radius."""
        return np.ones(len(queries), bool)

    def estimate(
        self, queries: np.ndarray, points: np.ndarray, low, high
    ) -> CostEstimate:
        """Estimate costs from embedded queries to embedded points in the box ``[low, high]``."""
        raise NotImplementedError


class Euclidean(Metric):
    """Euclidean (L2) distance, estimated with a single matrix multiplication."""

    def exact(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.sqrt(sum(np.square(queries - points).T))

    def may_reach(
        self, queries: np.ndarray, points: np.ndarray, low, high, radius
    ) -> np.ndarray:
        # After scaling to the bounding box, float32 only overflows for extremely distant queries.
        centre = (low + high) / 2
        scale = (high - low).max()
        if not 1e-100 < scale < 1e100 or np.isinf(radius).all():
            return np.ones(len(queries), bool)
        queries = (queries - centre) * (1 / scale)
        points = (points - centre) * (1 / scale)
        query_norms = np.einsum("ij,ij->i", queries, queries)
        point_norms = np.einsum("ij,ij->i", points, points)
        left = np.ones((len(queries), len(low) + 1), np.float32)
        left[:, :-1] = queries
        right = np.vstack([-2 * points.T, point_norms], dtype=np.float32)
        batches = np.split(left, range(SCREENED_QUERIES, len(left), SCREENED_QUERIES))
        min_cost = query_norms + np.concatenate(
            [(batch @ right).min(axis=1) for batch in batches]
        )
        error = FLOAT32_TOLERANCE * (len(low) + 4) * (query_norms + point_norms.max())
        return ~((min_cost - error) * scale**2 > radius) | (query_norms > 1e60)

    def estimate(
        self, queries: np.ndarray, points: np.ndarray, low, high
    ) -> CostEstimate:
        centre = (low + high) / 2
        queries = queries - centre
        points = points - centre
        query_norms = np.einsum("ij,ij->i", queries, queries)
        point_norms = np.einsum("ij,ij->i", points, points)
        block = queries @ (-2 * points.T)
        block += point_norms
        error = (
            FLOAT64_TOLERANCE * (query_norms + point_norms.max()) + self.embedding_error
        )
        return CostEstimate(block, query_norms, 1.0, error)


class Manhattan(Metric):
    """Manhattan (L1) distance, estimated by 16-bit quantisation over the points' bounding box."""

    power = 1

    def exact(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return sum(np.abs(queries - points).T)

    def estimate(
        self, queries: np.ndarray, points: np.ndarray, low, high
    ) -> CostEstimate:
        # A shortest L1 path to any point in a box passes through the query's projection onto it.
        projected = np.clip(queries, low, high)
        box_distance = np.abs(queries - projected).sum(axis=1)
        scale = max((high - low).sum() / (INT16_MAX // 2), np.finfo(float).tiny)
        grid_queries = ((projected - low) / scale).T.astype(np.int16, order="C")
        grid_points = ((points - low) / scale).T.astype(np.int16, order="C")
        # Using |a - b| = a + b - 2 min(a, b) saves one pass per axis.
        block = np.tile(grid_points.sum(axis=0, dtype=np.int16), (len(queries), 1))
        overlap = np.empty_like(block)
        for query_axis, point_axis in zip(2 * grid_queries, 2 * grid_points):
            block -= np.minimum(query_axis[:, None], point_axis, out=overlap)
        error = scale * (len(low) + 1) + FLOAT64_TOLERANCE * box_distance
        return CostEstimate(
            block, box_distance + scale * grid_queries.sum(axis=0), scale, error
        )


class GreatCircle(Euclidean):
    """Unit-sphere chord distance for latitude and longitude in degrees, monotonic in arc length."""

    leaf_size = 128
    embedding_error = 1e-14
    # Skip the prefilter: most geographic queries in range of a leaf's box also match a point in it.
    may_reach = Metric.may_reach

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        latitude, longitude = np.radians(vectors).T
        cos_lat = np.cos(latitude)
        sin_lat = np.sin(latitude)
        return np.column_stack(
            [cos_lat * np.cos(longitude), cos_lat * np.sin(longitude), sin_lat]
        )

    def exact(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        # Take differences in degrees so that symmetric locations get exactly equal distances.
        deltas = np.abs(queries - points)
        hav_lat, hav_lon = (
            np.sin(np.radians(np.minimum(deltas, 360 - deltas)) / 2).T ** 2
        )
        cos_lats = [
            np.sin(np.radians(90 - np.abs(coords[:, 0])))
            for coords in (queries, points)
        ]
        return 2 * np.sqrt(hav_lat + cos_lats[0] * cos_lats[1] * hav_lon)

    def relaxed(self, cost: np.ndarray, eps: float) -> np.ndarray:
        half_arc = np.arcsin(np.minimum(np.sqrt(cost) / 2, 1))
        return np.where(
            np.isfinite(cost), self.cost(2 * np.sin(half_arc / (1 + eps))), cost
        )


METRICS = {
    "euclidean": Euclidean(),
    "manhattan": Manhattan(),
    "great_circle": GreatCircle(),
}
