"""Data skew tests: heavily duplicated rows and hot keys are distributed across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from furrow.llm import mixing, queries, simhash
from furrow.llm.sharding import assign_shards
from furrow.llm.token_files import read_token_files, write_token_files
from furrow.operators.joins import HOT_KEY_ROWS
from tests.support import assert_same_rows

REPEATS, OTHERS = HOT_KEY_ROWS + 10_000, 50
COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def flooded(spark):
    """Yield synthetic documents with one heavily duplicated row, with AQE coalescing disabled."""
    original_setting = spark.conf.get(COALESCE_PARTITIONS_SETTING)
    spark.conf.set(COALESCE_PARTITIONS_SETTING, "false")
    range_df = spark.range(REPEATS + OTHERS, numPartitions=8)
    ids_df = range_df.selectExpr(f"if(id < {OTHERS}, id, NULL) AS n")
    yield ids_df.selectExpr(
        "n AS doc_id", "concat_ws(' ', 'page', n) AS text", "'web' AS source"
    )
    spark.conf.set(COALESCE_PARTITIONS_SETTING, original_setting)


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_apply_mix_emits_all_planned_copies_without_skew(flooded):
    plan_df = queries.plan_default_mix(flooded)
    mixed_df = mixing.apply_mix(flooded, plan_df)
    assert_same_rows(
        mixed_df.groupBy("doc_id").count(), plan_df.groupBy("doc_id").sum("copies")
    )
    assert max_partition_fraction(mixed_df) < 0.4


@pytest.mark.parametrize("named_copy", [False, True])
def test_dedup_keeps_one_row_per_hot_group_and_prefers_non_null_id(
    spark, flooded, named_copy
):
    duplicate_df = spark.range(int(named_copy)).selectExpr("-1L", "'PAGE'", "'web'")
    deduplicated_df = simhash.drop_near_duplicates(flooded.union(duplicate_df)).select(
        "doc_id"
    )
    assert_same_rows(deduplicated_df, zip([*range(OTHERS), -1 if named_copy else None]))


def test_assign_shards_numbers_hot_key_rows_without_skew(flooded):
    positions_df = assign_shards(flooded, 7).selectExpr("slot * 7 + shard AS position")
    stats_df = positions_df.agg(
        count("*"), count_distinct("position"), F.max("position") + 1
    )
    assert set(stats_df.first()) == {REPEATS + OTHERS}
    assert max_partition_fraction(positions_df.filter("position >= 0")) < 0.4


def test_duplicate_rows_are_encoded_without_skew(spark, flooded, tmp_path):
    write_token_files(flooded, f"{tmp_path}/out")
    sizes = [row.n_ids for row in spark.read.parquet(f"{tmp_path}/out/index").collect()]
    assert max(sizes) / sum(sizes) < 0.4
    stored = (
        read_token_files(spark, f"{tmp_path}/out", with_ids=False)
        .toArrow()
        .sort_by("start")
    )
    assert stored["doc_id"].to_pylist() == [None] * REPEATS + list(range(OTHERS))
    lengths = stored["n_tokens"].to_numpy()
    assert (stored["start"].to_numpy() == lengths.cumsum() - lengths).all()
