"""Tests that splits and folds have exact sizes, cover all rows and are independent of partitioning."""

from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, count, expr, row_number

from furrow.operators import ranking, splits
from furrow.plans import bands_sql, harvests_sql, holdouts
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture
def rows(spark):
    """Return a DataFrame in which a third of the rows are duplicates and one stratum is null."""
    return spark.range(1001).selectExpr(
        "if(id % 3 = 0, 0, id) AS value",
        "if(id % 3 = 0, 0, nullif(id % 7, 6)) AS stratum",
    )


@pytest.fixture
def keyed(spark):
    return spark.range(503).selectExpr(
        "id * id - 900 AS key", "int(if(id < 3, 9, id % 4)) AS kind"
    )


def test_quotas_use_largest_remainder_method():
    assert sum(splits.allocate_test_quotas([7549], 0.2)) == 1510
    assert splits.allocate_test_quotas([15], 0.2) == [3]
    assert splits.allocate_test_quotas([1, 1, 1, 1, 1, 1], 0.2) == [1, 1, 0, 0, 0, 0]
    assert splits.allocate_test_quotas([2, 9, 4], 0.2) == [0, 2, 1]


@settings(database=None)
@given(st.lists(st.integers(1, 10**12), min_size=1))
def test_quotas_are_exact_and_proportional(sizes):
    quotas = splits.allocate_test_quotas(sizes, 0.2)
    total = sum(sizes)
    assert sum(quotas) == -(-total // 5)
    for quota, size in zip(quotas, sizes, strict=True):
        assert abs(quota * total - sum(quotas) * size) < total


def test_stratified_split_is_exact_complete_and_deterministic(rows):
    split_rows = collect_sorted_rows(splits.stratified_split(rows, "stratum"))
    assert [row[:2] for row in split_rows] == collect_sorted_rows(rows)
    assert len({row_id for *_, row_id in split_rows}) == 1001
    sizes = Counter(row[1] for row in split_rows)
    test_counts = Counter(row[1] for row in split_rows if row[2] == "test")
    assert test_counts.total() == 201
    assert all(
        abs(test_counts[stratum] - 201 * size / 1001) < 1
        for stratum, size in sizes.items()
    )

    assert (
        collect_sorted_rows(splits.stratified_split(rows.repartition(3), "stratum"))
        == split_rows
    )
    reseeded_rows = collect_sorted_rows(
        splits.stratified_split(rows, "stratum", seed=7)
    )
    assert [row[:3] for row in reseeded_rows] != [row[:3] for row in split_rows]
    assert Counter(row[1] for row in reseeded_rows if row[2] == "test") == test_counts


def test_splits_and_folds_handle_more_strata_than_collect_limit(spark):
    df = spark.range(50_000).selectExpr("id", "int(pow(id, 0.87)) AS stratum")
    by_stratum = splits.stratified_split(df, "stratum").groupBy("stratum")
    _, sizes, test_counts = zip(
        *collect_sorted_rows(
            by_stratum.agg(count("*"), expr("count_if(split = 'test')"))
        )
    )
    assert len(sizes) > 12_000 and list(test_counts) == splits.allocate_test_quotas(
        sizes, 0.2
    )
    assignments = collect_sorted_rows(
        splits.shuffled_folds(df, "id", 7, "stratum").drop("id")
    )
    assert (
        len(set(assignments)) == 50_000
        and fold_size_range([fold for _, fold in assignments], 7) == 1
    )


def test_exclusive_cumsum_resets_per_group_and_handles_skew(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 10 = 0, NULL, 'hot') AS g", "id % 7 AS x"
    )
    cumsum_df = ranking.with_exclusive_cumsum(df, "x", "before", ["id"], ["g"])
    actual = dict(cumsum_df.select("id", "before").collect())
    for group in (range(0, 3000, 10), [n for n in range(3000) if n % 10]):
        assert [actual[n] for n in group] == list(
            accumulate((n % 7 for n in group), initial=0)
        )[:-1]


def test_stratified_split_rejects_stratum_below_minimum_size(rows):
    with pytest.raises(ValueError, match="fewer than 2 rows"):
        splits.stratified_split(rows.where("value < 2"), "stratum", min_stratum_rows=2)


def test_duplicates_are_numbered_consecutively_across_chunks(rows):
    numbered_df = ranking.number_duplicates(rows, "copy", chunk=10).where("value = 0")
    assert [row[2] for row in collect_sorted_rows(numbered_df)] == list(range(334))
    assert ranking.with_content_ids(rows, "id").select("id").distinct().count() == 1001


def test_sorted_positions_match_window_row_number(keyed):
    expected_position = row_number().over(Window.partitionBy("kind").orderBy("key")) - 1
    ordering = ranking.BucketedOrdering.sorted(keyed.repartition(5), ["kind"], "key")
    numbered_df = ordering.numbered().select(*keyed.columns, "_position")
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        keyed.withColumn("position", expected_position)
    )


def test_assignments_are_independent_of_cluster_size(rows, keyed, monkeypatch):
    def collect_assignments():
        folds_df = splits.interleaved_folds(keyed, "key", 10, "kind")
        return collect_sorted_rows(folds_df), collect_sorted_rows(
            splits.stratified_split(rows, "stratum")
        )

    expected = collect_assignments()
    monkeypatch.setattr(ranking, "task_slots", lambda spark: 8000)
    assert collect_assignments() == expected


def test_flag_first_marks_positions_below_quota(keyed):
    ordering = ranking.BucketedOrdering.shuffled(keyed, ["kind"], ["key"], 1)
    quota = expr("kind % 9 * 40")
    flagged_df = ordering.flag_first(quota, "first").select("key", "first")
    expected_df = ordering.numbered().select("key", col("_position") < quota)
    assert collect_sorted_rows(flagged_df) == collect_sorted_rows(expected_df)


def fold_size_range(folds, n_folds):
    sizes = [folds.count(fold) for fold in range(n_folds)]
    return max(sizes) - min(sizes)


def test_folds_are_balanced_overall_and_per_stratum(keyed):
    assignments = collect_sorted_rows(splits.shuffled_folds(keyed, "key", 10, "kind"))
    assert fold_size_range([fold for *_, fold in assignments], 10) == 1
    for stratum in (0, 1, 2, 3, 9):
        assert (
            fold_size_range(
                [fold for _, kind, fold in assignments if kind == stratum], 10
            )
            <= 1
        )
    assert (
        collect_sorted_rows(
            splits.shuffled_folds(keyed.repartition(3), "key", 10, "kind")
        )
        == assignments
    )
    assert (
        fold_size_range(
            [
                fold
                for *_, fold in collect_sorted_rows(
                    splits.shuffled_folds(keyed, "key", 5)
                )
            ],
            5,
        )
        == 1
    )


def test_harvest_split_meets_quotas_and_is_uncorrelated_with_yield(spark, messy_dir):
    split_df = holdouts.stratified_split(spark, messy_dir)
    strata_sql = f"""
        SELECT id_municipio, id_cultura, ano, produtividade_kg_ha,
            id_cultura || '_' || classe_desempenho
        FROM ({bands_sql.BANDED_YIELDS})"""
    assert_same_rows(split_df.drop("split"), run_sql(strata_sql, messy_dir))
    split_pdf = split_df.toPandas().assign(tested=lambda pdf: pdf.split == "test")
    by_stratum = split_pdf.groupby("stratum").tested
    assert list(by_stratum.sum()) == splits.allocate_test_quotas(
        by_stratum.size().tolist(), 0.2
    )
    for column in ("produtividade_kg_ha", "ano", "id_municipio"):
        assert abs(split_pdf[column].rank().corr(split_pdf.tested)) < 0.1

    expected = [
        (
            municipality_id,
            len(group),
            group.id_cultura.nunique(),
            (~group.tested).sum(),
            group.tested.sum(),
        )
        for municipality_id, group in split_pdf.groupby("id_municipio")
    ]
    assert_same_rows(
        holdouts.split_leakage_report(spark, messy_dir),
        [(*row, row[-2] > 0 and row[-1] > 0) for row in expected],
    )


def test_grouped_split_assigns_each_municipality_to_one_split(spark, messy_dir):
    split_df = holdouts.municipality_grouped_split(spark, messy_dir)
    assert_same_rows(
        split_df.drop("split"), run_sql(f"FROM {harvests_sql.YIELDS}", messy_dir)
    )
    assignments = collect_sorted_rows(
        split_df.select("id_municipio", "split").distinct()
    )
    assert len(assignments) == len(dict(assignments))
    assert sum(split == "test" for _, split in assignments) == -(-len(assignments) // 5)
    municipalities_df = split_df.select("id_municipio").distinct()
    assert (
        collect_sorted_rows(splits.grouped_split(municipalities_df, "id_municipio"))
        == assignments
    )
