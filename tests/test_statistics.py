"""Tests for quantiles, profiling, chart tables, imputation and metrics."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.operators import imputation, profiling
from furrow.operators.frames import create_local_df
from furrow.operators.quantiles import exact_quantiles, with_bands
from tests.support import assert_same_rows, collect_sorted_rows

QUANTILES = {"least": 0.0, "low": 0.333, "middle": 0.5, "high": 0.666, "most": 1.0}


def make_grouped_df(spark, **groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return create_local_df(spark, rows, "g string, x double")


@pytest.mark.parametrize("sortable_rows", [2, 100_000])
def test_quantiles_match_numpy_regardless_of_sort_threshold(spark, sortable_rows):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.standard_cauchy(3000) * 1e100,
        "narrow": 1e9 + rng.random(3000) * 1e-3,
        "tied": np.append(np.zeros(2000), rng.integers(0, 3, 1000)),
        "single": np.array([7.0]),
    }
    df = make_grouped_df(spark, **groups, nulls=[None]).repartition(5)
    actual = collect_sorted_rows(
        exact_quantiles(df, ["g"], "x", QUANTILES, sortable_rows)
    )
    assert [row[0] for row in actual] == sorted(groups)
    for name, n, *quantiles in actual:
        assert n == len(groups[name])
        expected = np.quantile(groups[name], list(QUANTILES.values()))
        assert quantiles == pytest.approx(
            expected, rel=1e-15 if name == "narrow" else 1e-12
        )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(values=st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=30))
def test_quantiles_match_numpy_for_arbitrary_finite_values(spark, values):
    [(_, _, *actual)] = collect_sorted_rows(
        exact_quantiles(make_grouped_df(spark, a=values), ["g"], "x", QUANTILES)
    )
    tolerance = 1e-12 * max(map(abs, values)) + 1e-320
    assert actual == pytest.approx(
        np.quantile(values, list(QUANTILES.values())), abs=tolerance
    )


def test_with_bands_assigns_boundary_values_to_lower_band(spark):
    df = make_grouped_df(spark, a=[1, 2, 4, 8, 16], same=[0.1] * 4, gap=[None])
    thresholds_df = exact_quantiles(df, ["g"], "x", {"low": 0.333, "high": 0.666})
    assert_same_rows(thresholds_df, [("a", 5, 2.664, 6.656), ("same", 4, 0.1, 0.1)])
    banded_df = with_bands(
        df, thresholds_df, ["g"], "x", ["low", "high"], "LMH", "band"
    )
    assert [row[2] for row in collect_sorted_rows(banded_df)] == [
        *"LLMHH",
        None,
        *"LLLL",
    ]


def test_describe_interpolates_quantiles_and_includes_all_null_columns(spark):
    df = create_local_df(
        spark, [(x, None) for x in (1, 2, 4, 8, None)], "x double, y double"
    )
    stddev = np.std([1, 2, 4, 8], ddof=1)
    expected = [("x", 4, 3.75, stddev, 1, 1.75, 3, 5, 8), ("y", 0, *[None] * 7)]
    assert_same_rows(profiling.describe(df, ["x", "y"]), expected)


def test_null_counts_include_nan_but_not_empty_strings(spark):
    df = create_local_df(
        spark, [("", float("nan")), (None, None), ("NaN", 1)], "t string, x double"
    )
    assert collect_sorted_rows(profiling.null_counts(df)) == [("t", 3, 1), ("x", 3, 2)]


def test_value_counts_are_sorted_by_descending_frequency(spark):
    df = create_local_df(spark, zip(["b", "c", "a", "c", None, None, None]), "t string")
    assert profiling.value_counts(df, "t").collect() == [("c", 2), ("a", 1), ("b", 1)]


@pytest.mark.parametrize("distinct", [3, 700, 30_000, 2_000_000])
def test_distinct_estimates_are_within_tolerance_and_ignore_order_and_duplicates(
    spark, distinct
):
    df = spark.range(distinct + 2).selectExpr(
        "int(id < 2) AS g", "if(id < 2, NULL, id) AS x"
    )
    actual = collect_sorted_rows(profiling.estimate_distinct_counts(df, "x", "g"))
    estimate = pytest.approx(distinct, rel=0.025)
    assert actual == [
        (None, distinct + 2, estimate),
        (0, distinct, estimate),
        (1, 2, 0),
    ]
    duplicated_counts_df = profiling.estimate_distinct_counts(
        df.union(df).repartition(3, "x"), "x", "g"
    )
    assert collect_sorted_rows(duplicated_counts_df) == [
        (group, 2 * n_rows, n_distinct) for group, n_rows, n_distinct in actual
    ]


def test_correlations_are_pairwise_and_null_for_constants(spark):
    rows = [
        (1, 2, 0.1, None),
        (2, 1, 0.1, None),
        (3, 0, 0.1, None),
        (9, None, 0.1, None),
    ]
    df = create_local_df(
        spark, rows, "a double, b double, flat double, none double"
    ).repartition(3)
    correlation_df = profiling.correlation_matrix(df, df.columns)
    assert_same_rows(
        correlation_df.filter("column_b = 'a'").drop("column_b"),
        [("a", 4, 1), ("b", 3, -1), ("flat", 4, None), ("none", 0, None)],
    )


def test_mean_imputation_fills_nulls_only_when_mean_exists(spark):
    df = make_grouped_df(spark, a=[10, None, 30], b=[None])
    group_imputed_df = imputation.fill_with_group_mean(df, "x", ["g"])
    assert collect_sorted_rows(group_imputed_df) == [
        ("a", 10),
        ("a", 20),
        ("a", 30),
        ("b", None),
    ]
    assert collect_sorted_rows(imputation.fill_with_mean(df, ["x"]))[-1] == ("b", 20)
    assert collect_sorted_rows(
        imputation.fill_with_mean(df.filter("g = 'b'"), ["x"])
    ) == [("b", None)]


def test_fallback_mean_uses_most_granular_available_level(spark):
    levels = {"town": ["crop", "town"], "state": ["crop", "state"], "nation": ["crop"]}
    quotes = [(1, 1, "SP", 1), (1, 1, "SP", 3), (1, None, "SP", 8)]
    quotes += [(1, 9, None, 12), (1, 2, "SP", None)]
    means = imputation.level_means(
        create_local_df(spark, quotes, "crop int, town int, state string, x double"),
        "x",
        levels,
    )
    lookup_keys = [(1, 1, "SP"), (1, 2, "SP"), (1, 3, "PR"), (1, 4, None), (2, 1, "SP")]
    locations_df = create_local_df(
        spark, lookup_keys, "crop int, town int, state string"
    )
    actual = collect_sorted_rows(
        imputation.with_fallback_mean(locations_df, means, levels, "x", "level")
    )
    expected = [(2, "town"), (4, "state"), (6, "nation"), (12, "state"), (None, "none")]
    assert [row[3:] for row in actual] == expected
