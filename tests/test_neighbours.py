"""Tests for broadcast and cell-partitioned nearest-neighbour joins against brute force."""

import tracemalloc

import numpy as np
import pytest
from furrow.operators import neighbours
from furrow.operators.distances import METRICS, CostEstimate
from furrow.operators.frames import create_local_df
from furrow.operators.neighbours import NeighbourSearch, with_nearest_site
from tests.support import assert_same_rows, collect_sorted_rows

JOIN_STRATEGIES = {"broadcast": {}, "cells": {"broadcast_bytes": 0, "cell_rows": 64}}
POINTS_SCHEMA = "group int, id bigint, label int, vector array<double>"


def brute_force_distances(metric, query, points):
    if metric == "great_circle":
        (lat, lon), (lats, lons) = np.radians(query), np.radians(points).T
        lon_term = np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
        return 2 * np.sqrt(np.sin((lats - lat) / 2) ** 2 + lon_term)
    return np.linalg.norm(points - query, ord=2 if metric == "euclidean" else 1, axis=1)


def make_edge_case_vectors(rng, metric, count):
    """Generate random vectors, a third of them identical, with many exact ties for non-geographic metrics."""
    if metric == "great_circle":
        vectors = rng.uniform([-90, -180], [90, 180], (count, 2))
    else:
        vectors = rng.integers(0, 6, (count, 4)) * np.array([1, 1, 0.5, 64])
        vectors[1] = 1e6
    vectors[::3] = 2.0
    return vectors


@pytest.mark.parametrize("route", JOIN_STRATEGIES)
@pytest.mark.parametrize(
    ("metric", "elsewhere"),
    [
        ("euclidean", False),
        ("manhattan", False),
        ("great_circle", False),
        ("manhattan", True),
    ],
)
def test_join_matches_brute_force(spark, metric, elsewhere, route):
    rng, k = np.random.default_rng(3), 5
    vectors = make_edge_case_vectors(rng, metric, 900)
    queries = make_edge_case_vectors(rng, metric, 200)
    ids = rng.permutation(900) + 2**40
    groups = np.append([2, 2], rng.integers(0, 2, 898))
    points_df = create_local_df(
        spark, zip(groups, ids, ids % 3, vectors.tolist()), POINTS_SCHEMA
    )
    rows = [(n, n % 4, vector) for n, vector in enumerate(queries.tolist())] + [
        (200, 0, None)
    ]
    queries_df = create_local_df(spark, rows, "n int, fold int, spot array<double>")

    search = NeighbourSearch(k, metric, elsewhere=elsewhere, **JOIN_STRATEGIES[route])
    actual = search.join(queries_df, points_df, "spot", "fold").collect()
    assert sorted(row.n for row in actual) == list(range(201))
    for row in actual:
        is_candidate = (groups == row.fold) != elsewhere
        if not is_candidate.any() or row.spot is None:
            assert row.neighbours is None
            continue
        expected = sorted(
            zip(
                brute_force_distances(metric, row.spot, vectors[is_candidate]),
                ids[is_candidate],
            )
        )[:k]
        assert [neighbour[1:] for neighbour in row.neighbours] == [
            (i, i % 3) for _, i in expected
        ]
        assert [neighbour.distance for neighbour in row.neighbours] == pytest.approx(
            [d for d, _ in expected]
        )


@pytest.mark.parametrize("route", JOIN_STRATEGIES)
def test_approximate_search_distances_are_within_tolerance(spark, route):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(4000, 3))
    queries = rng.normal(size=(200, 3))
    points_df = create_local_df(
        spark, [(0, n, 0, v) for n, v in enumerate(vectors.tolist())], POINTS_SCHEMA
    )
    queries_df = create_local_df(
        spark, zip(queries.tolist() + vectors[:20].tolist()), "spot array<double>"
    )
    search = NeighbourSearch(3, slack=0.5, **JOIN_STRATEGIES[route])
    for query, matches in search.join(queries_df, points_df, "spot").collect():
        exact_distances = np.sort(brute_force_distances("euclidean", query, vectors))[
            :3
        ]
        assert (
            [neighbour.distance for neighbour in matches]
            <= 1.5 * exact_distances + 1e-12
        ).all()


def test_oversized_cell_is_split(spark, monkeypatch):
    original_cogroup = neighbours.cogroup_in_lanes
    max_cell_sizes = []

    def spy_cogroup(probe_df, build_df, keys, *args, **kwargs):
        max_cell_sizes.append(
            build_df.groupBy(*keys).count().groupBy().max("count").first()[0]
        )
        return original_cogroup(probe_df, build_df, keys, *args, **kwargs)

    monkeypatch.setattr(neighbours, "cogroup_in_lanes", spy_cogroup)
    monkeypatch.setattr(neighbours, "MAX_OUTLINE_ROWS", 1)
    vectors = np.random.default_rng(5).normal(size=(1000, 3)).tolist()
    points_df = create_local_df(
        spark, [(0, n, 0, vector) for n, vector in enumerate(vectors)], POINTS_SCHEMA
    )
    searches = [NeighbourSearch(3, **options) for options in JOIN_STRATEGIES.values()]
    joined_dfs = [search.join(points_df, points_df, "vector") for search in searches]
    assert_same_rows(
        *(df.selectExpr("id", "neighbours.id AS near") for df in joined_dfs)
    )
    assert max(max_cell_sizes) < 3 * 64


@pytest.mark.parametrize(("width", "paired"), [(2, False), (10, True)])
def test_queries_are_replicated_only_when_probing_few_cells(
    spark, monkeypatch, width, paired
):
    original_cogroup = neighbours.cogroup_in_lanes
    probe_counts = []
    max_cell_sizes = []

    def spy_cogroup(probe_df, build_df, *args, **kwargs):
        probe_counts.append(probe_df.groupBy().sum("rows").first()[0])
        max_cell_sizes.append(build_df.groupBy().max("rows").first()[0])
        return original_cogroup(probe_df, build_df, *args, **kwargs)

    monkeypatch.setattr(neighbours, "cogroup_in_lanes", spy_cogroup)
    if paired:
        monkeypatch.setattr(neighbours, "MAX_OUTLINE_ROWS", 4)
    vectors = np.random.default_rng(6).normal(size=(1000, width))
    points_df = create_local_df(
        spark, [(0, n, 0, v) for n, v in enumerate(vectors.tolist())], POINTS_SCHEMA
    )
    joined_df = NeighbourSearch(3, **JOIN_STRATEGIES["cells"]).join(
        points_df, points_df, "vector"
    )
    expected_ids = [
        brute_force_distances("euclidean", query, vectors).argsort()[:3].tolist()
        for query in vectors
    ]
    assert collect_sorted_rows(
        joined_df.selectExpr("id", "neighbours.id AS near")
    ) == list(enumerate(expected_ids))
    assert sum(probe_counts) == 1000 if paired else 1000 < sum(probe_counts) < 2000
    assert max(max_cell_sizes) < 3 * 64


@pytest.mark.parametrize("route", JOIN_STRATEGIES)
def test_join_preserves_continuous_labels(spark, route):
    rows = [(0, n, n / 7, [float(n * n)]) for n in range(200)]
    points_df = create_local_df(
        spark, rows, POINTS_SCHEMA.replace("label int", "label double")
    )
    joined_df = NeighbourSearch(2, **JOIN_STRATEGIES[route]).join(
        points_df, points_df, "vector"
    )
    expected = [(n, abs(n - 1) / 7) for n in range(200)]
    assert (
        collect_sorted_rows(joined_df.selectExpr("id", "neighbours[1].label AS other"))
        == expected
    )


def find_nearest_sites(spark, locations, sites):
    coords_schema = "latitude double, longitude double"
    nearest_df = with_nearest_site(
        create_local_df(spark, locations, f"place int, {coords_schema}"),
        create_local_df(spark, sites, f"site bigint, {coords_schema}"),
        "site",
        "km",
    )
    return collect_sorted_rows(nearest_df.select("place", "site", "km"))


def test_nearest_site_handles_ties_antimeridian_pole_and_nulls(spark):
    sites = [(9, 0, 1), (3, 0, -1), (5, 0, -179.5), (6, 0, 178)]
    sites += [(8, 89, 0), (7, 89, 120), (1, None, 0)]
    locations = [(0, 0, 0), (1, 0, 179.5), (2, 90, 33), (3, None, 0), (4, 0, 1)]
    km_per_degree = 111.19492664455873
    expected = [
        (0, 3, km_per_degree),
        (1, 5, km_per_degree),
        (2, 7, km_per_degree),
        (3, None, None),
        (4, 9, 0),
    ]
    assert_same_rows(find_nearest_sites(spark, locations, sites), expected)


def test_nearest_site_preserves_rows_when_there_are_no_sites(spark):
    assert find_nearest_sites(spark, [(0, 1, 1)], []) == [(0, None, None)]


def test_pairs_within_limits_memory_by_skipping_queries_without_candidates():
    costs = np.full((500, 4000), 9.0)
    costs[7, 11] = costs[300, 0] = 1.0
    estimate = CostEstimate(costs, np.ones(500), 1.0, np.zeros(500))
    tracemalloc.start()
    try:
        actual = estimate.pairs_within(np.full(500, 2.0))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [array.tolist() for array in actual] == [[7, 300], [11, 0], [2.0, 2.0]]
    assert peak_bytes < costs.size / 4


@pytest.mark.parametrize(("width", "metric"), [(2, "manhattan"), (10, "euclidean")])
def test_cell_search_applies_per_group_scaling(spark, width, metric):
    rng = np.random.default_rng(8)
    groups = np.arange(600) % 3
    vectors = rng.normal(size=(600, width))
    scales = {group: rng.uniform(0.3, 3, (2, width)) for group in range(3)}
    scaled = {
        group: (vectors - offset) / scale for group, (offset, scale) in scales.items()
    }
    points_df = create_local_df(
        spark, zip(groups, range(600), groups, vectors.tolist()), POINTS_SCHEMA
    )
    rows = [(n, group, scaled[group][n].tolist()) for n, group in enumerate(groups)]
    queries_df = create_local_df(spark, rows, "n int, fold int, spot array<double>")
    search = NeighbourSearch(
        3, metric, elsewhere=True, scales=scales, **JOIN_STRATEGIES["cells"]
    )
    joined_df = search.join(queries_df, points_df, "spot", "fold").selectExpr(
        "n", "neighbours.id AS near"
    )
    distances = [
        np.where(groups == g, np.inf, brute_force_distances(metric, v, scaled[g]))
        for _, g, v in rows
    ]
    assert collect_sorted_rows(joined_df) == list(
        enumerate(np.argsort(distances)[:, :3].tolist())
    )


@pytest.mark.parametrize(("origin", "unit"), [(0, 1), (1e9, 1), (0, 1e-60), (0, 1e60)])
def test_prefilter_prunes_distant_queries_and_keeps_boundary_matches(origin, unit):
    rng = np.random.default_rng(9)
    metric = METRICS["euclidean"]
    points, queries = origin + unit * rng.normal(size=(2, 400, 19))
    min_distances = np.array(
        [brute_force_distances("euclidean", query, points).min() for query in queries]
    )
    bounding_box = points.min(axis=0), points.max(axis=0)
    assert metric.may_reach(
        queries, points, *bounding_box, metric.cost(min_distances)
    ).all()
    assert not metric.may_reach(
        queries, points, *bounding_box, metric.cost(0.999 * min_distances)
    ).any()


def test_cell_search_materializes_each_query_once_without_membership_lists(
    spark, monkeypatch
):
    original_materialize = neighbours.materialize
    column_bytes = {}

    def spy_materialize(df):
        materialized_df = original_materialize(df)
        arrow_table = materialized_df.toArrow()
        column_bytes.update(
            {name: arrow_table[name].nbytes for name in materialized_df.columns}
        )
        return materialized_df

    monkeypatch.setattr(neighbours, "materialize", spy_materialize)
    vectors = np.random.default_rng(10).normal(size=(6000, 20))
    points_df = create_local_df(
        spark, [(0, n, 0, v) for n, v in enumerate(vectors.tolist())], POINTS_SCHEMA
    )
    search = NeighbourSearch(2, slack=0.1, broadcast_bytes=0, cell_rows=2500)
    joined_df = search.join(points_df, points_df, "vector").select("id", "vector")
    assert sorted(joined_df.collect()) == list(enumerate(vectors.tolist()))
    assert column_bytes["tree"] < 4 * len(vectors)
    assert (
        column_bytes["settled"] + column_bytes["unsettled"] + column_bytes["visitors"]
        < 1.5 * vectors.nbytes
    )
