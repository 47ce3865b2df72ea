"""Locality-sensitive hashing of unit vectors using the E8 lattice."""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from furrow.llm.arrays import normalize_rows


def _shortest_vectors() -> np.ndarray:
    basis = np.eye(8)
    integer_vectors = [
        sign_i * basis[i] + sign_j * basis[j]
        for i, j in combinations(range(8), 2)
        for sign_i, sign_j in product((1, -1), repeat=2)
    ]
    half_int_vectors = [
        signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0
    ]
    return np.vstack([integer_vectors, half_int_vectors])


# The 240 offsets from an E8 lattice point to the points with adjacent Voronoi cells.
NEIGHBOUR_STEPS = _shortest_vectors()


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row (Conway and Sloane, 1982)."""
    integer = _nearest_d8(points)
    half_integer = _nearest_d8(points - 0.5) + 0.5
    use_integer = np.square(points - integer).sum(axis=1) <= np.square(
        points - half_integer
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer, half_integer)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    worst_axis = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, worst_axis] += np.where(
        errors[np.arange(len(odd_rows)), worst_axis] > 0, 1, -1
    )
    return rounded


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    """Round to fixed point so dot products are exact and identical across batches and machines."""
    return np.rint(values * 2.0**bits) / 2.0**bits


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH tables that each project a unit vector onto ``blocks`` copies of E8.

    ``cell_width`` is the lattice scale in standard deviations of a projection. Each vector probes
    its own cell and the nearest neighbouring cells, ``probes`` in total. More blocks or narrower
    cells reduce false positives; more tables or probes improve recall.
    The defaults match 99% of pairs with cosine similarity 0.93, and 1 in 100,000 random pairs.
    """

    tables: int = 16
    blocks: int = 3
    probes: int = 6
    cell_width: float = 2.2
    seed: int = 42

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the 64-bit keys of the cells each vector probes in a table, its own cell first."""
        rng = np.random.default_rng([self.seed, table])
        n_axes = 8 * self.blocks
        multipliers = rng.integers(-(2**63), 2**63, (self.blocks, 8)) | 1
        shift = _quantize(rng.uniform(0, 2, n_axes), 16)
        projection = _quantize(
            _random_projection(rng, vectors.shape[1], n_axes) / self.cell_width, 12
        )
        points = (_quantize(normalize_rows(vectors), 20) @ projection + shift).reshape(
            -1, 8
        )
        nearest = nearest_e8(points)
        base_keys = (2 * nearest).astype(np.int64).reshape(
            -1, n_axes
        ) @ multipliers.reshape(-1, 1)
        # The key is linear in the lattice point, so each neighbour offset adds a constant delta.
        key_deltas = (multipliers @ (2 * NEIGHBOUR_STEPS.T).astype(np.int64)).ravel()
        probe_costs = ((nearest - points) @ NEIGHBOUR_STEPS.T).reshape(
            -1, len(key_deltas)
        )
        probe_costs += np.arange(len(key_deltas)) * 2.0**-46
        probe_indices = np.argpartition(probe_costs, self.probes - 1, axis=1)[
            :, : self.probes - 1
        ]
        return np.hstack([base_keys, base_keys + key_deltas[probe_indices]])


def _random_projection(
    rng: np.random.Generator, input_dim: int, n_axes: int
) -> np.ndarray:
    """Return a random orthogonal projection that gives random unit vectors variance 1 per axis."""
    size = max(input_dim, n_axes)
    basis, _ = np.linalg.qr(rng.standard_normal((size, n_axes)))
    return basis[:input_dim] * np.sqrt(size)
