"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from furrow.operators import splits
from furrow.plans import bands, enrichment, features, harvests, votes
from furrow.sources import scratch


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_zoning_risk_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(enrichment.zoning_risk_means(spark, small_dir))
    assert (
        "struct<id_municipio:bigint,id_cultura:bigint,risco_climatico:double>" in plan
    )
    assert "partial_avg" in plan
    assert count_shuffles(plan) == 1


def test_crop_filter_is_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(harvests.read_yields(spark, small_dir).where("id_cultura IN (1, 2)"))
    assert re.search(r"PushedFilters: .*In\(id_cultura, \[1,2\]\)", plan)
    assert "valor_producao_mil_reais" not in plan


def test_yield_filters_are_pushed_down(spark, small_dir, plan_of):
    [pushed_filters] = re.findall(
        "PushedFilters: .*", plan_of(harvests.read_yields(spark, small_dir))
    )
    assert "GreaterThan(area_colhida_ha,0.0)" in pushed_filters
    assert "IsNotNull(qtde_produzida_ton)" in pushed_filters


def test_feature_build_scans_each_fact_table_once_and_stays_distributed(
    spark, small_dir, plan_of, monkeypatch
):
    original_write = scratch.write_parquet
    step_dfs = []

    def spy_write(df, *args):
        step_dfs.append(df)
        original_write(df, *args)

    monkeypatch.setattr(scratch, "write_parquet", spy_write)
    step_dfs.append(features.FeatureBuild.open(spark, small_dir).rows())
    plans = "\n".join(map(plan_of, step_dfs))
    fact_scans = re.findall(r"Location: .*/(fato_\w+)", plans)
    assert len(fact_scans) == len(set(fact_scans)) == 6
    assert len(re.findall(r"PushedFilters: .*In\(id_cultura, \[1,2\]\)", plans)) >= 4
    assert not re.search(
        "EvalPython|Cartesian|NestedLoop|Window|SinglePartition", plans
    )
    assert len(re.findall(r"^\(\d+\) MapInArrow", plans, re.MULTILINE)) == 1


def test_top_yields_applies_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(harvests.top_yields(spark, small_dir))


@pytest.mark.parametrize(
    "job",
    [
        bands.yield_bands,
        votes.majority_vote,
    ],
)
def test_labelling_uses_no_shuffles_or_python_udfs(spark, small_dir, plan_of, job):
    plan = plan_of(job(spark, small_dir))
    assert count_shuffles(plan) == 0
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_reading_split_does_not_shuffle_or_sort(spark, plan_of):
    plan = plan_of(
        splits.stratified_split(spark.range(99).selectExpr("id", "id % 2 AS s"), "s")
    )
    assert count_shuffles(plan) == 0
    assert "Sort" not in plan
