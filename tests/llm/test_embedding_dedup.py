"""Tests for lattice hashing and embedding deduplication against a brute-force reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from furrow.llm import queries
from furrow.llm.arrays import normalize_rows
from furrow.llm.embedding_dedup import find_embedding_duplicates
from furrow.llm.lattice import NEIGHBOUR_STEPS, LatticeHash, nearest_e8
from furrow.operators.frames import create_local_df
from tests.llm.support import reference_components
from tests.support import assert_same_rows, collect_sorted_rows

COLUMNS = "vec_id bigint, embedding array<double>, label int"


def random_vectors_at_cosine(rng, vectors, cosines):
    """Return a random unit vector at the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def run_embedding_groups(spark, vectors, labels, **kwargs):
    df = create_local_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels), COLUMNS
    )
    return collect_sorted_rows(find_embedding_duplicates(df, within="label", **kwargs))


def expected_groups(adjacency):
    np.fill_diagonal(adjacency, False)
    groups = reference_components(len(adjacency), np.argwhere(adjacency).tolist())
    return [
        (n, int(adjacency[n].sum()), min(group), n == min(group))
        for n, group in enumerate(groups)
    ]


def test_nearest_e8_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8(points)
    assert len(np.unique(NEIGHBOUR_STEPS, axis=0)) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ NEIGHBOUR_STEPS.T <= 1).all()


def test_high_recall_and_no_false_positives_at_threshold(spark):
    rng = np.random.default_rng(1)
    centres = normalize_rows(rng.standard_normal((1000, 64)))
    neighbours = random_vectors_at_cosine(
        rng, centres, np.repeat([0.930001, 0.929999], 500)
    )
    degrees = np.array(
        [
            row[1]
            for row in run_embedding_groups(
                spark, np.vstack([centres, neighbours]), [0] * 2000
            )
        ]
    )
    assert degrees[:500].mean() > 0.97 and degrees.max() == 1
    assert not degrees[500:1000].any()


@pytest.mark.parametrize(("width", "tile_rows"), [(64, 512), (64, 16), (6, 512)])
def test_matching_candidate_pairs_are_counted_exactly_once(spark, width, tile_rows):
    rng = np.random.default_rng(2)
    hasher = LatticeHash()
    centres = np.repeat(
        normalize_rows(rng.standard_normal((41, width))), [200, *[5] * 40], axis=0
    )
    vectors = random_vectors_at_cosine(
        rng, centres, rng.uniform(0.94, 1, 400)
    ) * rng.uniform(1, 9, (400, 1))
    vectors[:120:3], labels = vectors[0], np.arange(400) % 9 // 8
    cells = np.array([hasher.cells(vectors, table) for table in range(hasher.tables)])
    is_candidate = (cells[:, :, None, :] == cells[:, None, :, :1]).any(axis=(0, 3))
    is_similar = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    is_match = is_similar & (is_candidate | is_candidate.T)
    assert is_match.sum() > 0.99 * is_similar.sum()
    assert run_embedding_groups(
        spark, vectors, labels.tolist(), tile_rows=tile_rows
    ) == expected_groups(is_match)


def test_edge_case_rows(spark):
    nan = float("nan")
    inf = float("inf")
    base_vector = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 3.0],
        [1.0, nan, 3.0],
        [inf, 2.0, 3.0],
    ] * 2
    rows = [
        (20 + n, vector, 0)
        for n, vector in enumerate([*invalid_vectors, [*base_vector, 0.0]])
    ]
    rows += [(40, base_vector, None), (41, base_vector, None), (42, base_vector, 1)]
    duplicates = [(3, base_vector), (3, base_vector), (None, base_vector)]
    duplicates += [(5, [1e300, 2e300, 3e300]), (9, [1e-300, 2e-300, 3e-300])]
    df = create_local_df(spark, rows + [(*row, 0) for row in duplicates], COLUMNS)
    df = df.withColumns({name: lit(1) for name in ("node", "vector", "digest", "kept")})
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (k, 4, 3, k == 3) for k, _ in duplicates
    ]
    assert_same_rows(find_embedding_duplicates(df, within="label"), expected)
    assert find_embedding_duplicates(df.limit(0)).isEmpty()


def test_job_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = normalize_rows(np.array(table["embedding"].to_pylist()))
    labels = table["label"].to_numpy()
    is_similar = (vectors @ vectors.T >= 0.93) & (labels == labels[:, None])
    assert collect_sorted_rows(
        queries.embedding_duplicates(spark, small_dir)
    ) == expected_groups(is_similar)
