"""Tests for null-safe joins, skewed joins, and joins to small and large aggregates."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from furrow.operators.frames import (
    collect_bounded,
    fingerprint,
    create_local_df,
    materialize_summary,
)
from furrow.operators.joins import (
    HotKeys,
    cogroup_in_lanes,
    join_null_safe,
    join_summary,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def skewed(spark):
    return spark.range(0, 3000, 1, 6).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 50) AS key"
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_local_df(
        spark, [(None, 1), ("SP", 2), ("PR", 3)], "uf string, a int"
    )
    right_df = create_local_df(spark, [(None, 10), ("SP", 20)], "uf string, b int")
    joined_df = join_null_safe(left_df, right_df, ["uf"], "left")
    assert collect_sorted_rows(joined_df) == [
        (None, 1, 10),
        ("PR", 3, None),
        ("SP", 2, 20),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS detail")
    hot_keys = HotKeys.find(skewed, "key", rows=500)
    assert hot_keys.values == [7]
    salted_df = hot_keys.join(skewed, lookup_df, ["key"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_summary_above_inline_limit_is_fully_written_to_storage(skewed):
    summary_df = skewed.groupBy("key").count()
    inlined_df = materialize_summary(summary_df)
    stored_df = materialize_summary(summary_df, inline_rows=10)
    assert (
        collect_sorted_rows(inlined_df)
        == collect_sorted_rows(stored_df)
        == collect_sorted_rows(summary_df)
    )
    assert stored_df.inputFiles() and not inlined_df.inputFiles()


def test_large_summary_is_computed_once(spark, skewed):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    materialize_summary(
        skewed.mapInArrow(count_rows, skewed.schema).groupBy("key").count(),
        inline_rows=10,
    )
    assert rows_processed.value == 3000


@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_handles_null_hot_key(spark, skewed, null_safe):
    facts_df = skewed.selectExpr("nullif(key, 7) AS key", "id")
    lookup_df = facts_df.filter("id < 3")
    hot_keys = HotKeys.find(facts_df, "key", rows=500)
    lookup_df = lookup_df.withColumnRenamed("id", "detail")
    assert hot_keys.values == [None]
    unsalted_df = HotKeys("key", []).join(
        facts_df, lookup_df, ["key"], "left", null_safe
    )
    assert collect_sorted_rows(
        hot_keys.join(facts_df, lookup_df, ["key"], "left", null_safe)
    ) == collect_sorted_rows(unsalted_df)


@pytest.mark.parametrize(("groups", "is_broadcast"), [(10, True), (10_001, False)])
def test_summary_is_broadcast_only_within_row_limit(
    spark, capsys, groups, is_broadcast
):
    df = spark.range(20_002).selectExpr(f"id % {groups} AS key")
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
    joined_df.explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == 20_002


def test_collect_bounded_raises_above_limit(skewed):
    with pytest.raises(ValueError, match="more than 10 keys"):
        collect_bounded(skewed, "keys", limit=10)


def test_cogroup_splits_hot_key_into_bounded_groups(spark, skewed):
    def count_group_rows(probe_table, build_table):
        return pa.table(
            {
                "key": probe_table["key"][:1],
                "probes": [len(probe_table)],
                "held": [len(build_table)],
            }
        )

    build_df = spark.range(20).selectExpr("id % 10 AS key")
    schema = "key bigint, probes bigint, held bigint"
    calls = cogroup_in_lanes(
        skewed,
        build_df,
        ["key"],
        count_group_rows,
        schema,
        load=lit(0.01),
        spread_by="id",
        tasks=4,
    ).collect()
    assert sum(call.probes for call in calls) == skewed.filter("key < 10").count()
    assert max(call.probes for call in calls) < 150
    assert {call.held for call in calls} == {2}


def test_cogroup_salting_uses_only_broadcast_joins(spark, capsys):
    input_dfs = (
        spark.range(10**9).selectExpr("id", "id % 1000 AS key") for _ in range(2)
    )
    options = {"load": lit(1e-5), "spread_by": "id", "tasks": 4}
    cogroup_in_lanes(
        *input_dfs, ["key"], lambda probe_table, _: probe_table, "id bigint", **options
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == plan.count("Join") == 2


def test_fingerprint_ignores_row_order_and_detects_changes(skewed):
    assert fingerprint(skewed) == fingerprint(skewed.repartition(4))
    assert fingerprint(skewed) != fingerprint(
        skewed.withColumn("key", expr("key + int(id = 5)"))
    )
