"""Tests for the Feistel permutation and the shard assignment built on it."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from furrow.llm import queries
from furrow.llm.sharding import ShardLayout, assign_shards, write_shards
from tests.llm.support import make_documents_df
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("rows", [1, 2, 3, 16, 17, 1000, 4097])
def test_layout_is_an_invertible_permutation(rows):
    layout = ShardLayout(rows, 7)
    shards, slots = layout.place(np.arange(rows))
    assert sorted(slots * 7 + shards) == list(range(rows))
    assert layout.row_at(shards, slots).tolist() == list(range(rows))
    with pytest.raises(ValueError):
        layout.place([rows])


def test_shuffle_is_uniform_at_scale_and_depends_on_seed():
    row_numbers = np.arange(10**12, 10**12 + 24_000)
    layout = ShardLayout(3 * 10**12, 24)
    shards, slots = layout.place(row_numbers)
    reseeded_shards, _ = ShardLayout(3 * 10**12, 24, seed=1).place(row_numbers)
    assert (layout.row_at(shards, slots) == row_numbers).all()
    assert (
        abs(np.corrcoef(row_numbers, slots)[0, 1]) < 0.03
        and np.ptp(np.bincount(shards)) < 200
    )
    assert (shards == reseeded_shards).mean() == pytest.approx(1 / 24, abs=0.01)


def test_assign_shards_preserves_edge_case_rows_regardless_of_partitioning(odd_docs):
    sharded_df = assign_shards(odd_docs.withColumn("slot", lit("old")), 3)
    assert_same_rows(sharded_df.drop("shard", "slot"), odd_docs)
    assert sorted(row.slot * 3 + row.shard for row in sharded_df.collect()) == list(
        range(13)
    )
    assert_same_rows(assign_shards(odd_docs.repartition(5), 3), sharded_df)
    assert_same_rows(assign_shards(odd_docs, 3, hot_rows=1), sharded_df)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    docs_df = make_documents_df(spark, [(3 * n, str(n)) for n in range(500)])
    assert_same_rows(
        write_shards(docs_df, f"{tmp_path}/out", 2).drop("shard", "slot", "part"),
        docs_df,
    )
    for shard in range(2):
        files = Path(tmp_path, "out").glob(f"shard={shard}/*/*.parquet")
        parts = sorted(files, key=lambda file: int(file.parent.name.split("=")[1]))
        texts = [
            text for part in parts for text in pq.read_table(part)["text"].to_pylist()
        ]
        assert texts == list(
            map(str, ShardLayout(500, 2).row_at(shard, np.arange(250)))
        )


def test_empty_input(no_docs, tmp_path):
    assert write_shards(no_docs, f"{tmp_path}/out", 4).isEmpty()


def test_job_returns_manifest_of_shard_contents(spark, small_dir):
    rows = collect_sorted_rows(
        pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assignments = zip(
        *(
            array.tolist()
            for array in ShardLayout(len(rows), 24).place(range(len(rows)))
        )
    )
    expected = [
        (
            doc_id,
            len(text.encode()) + 8,
            zlib.crc32(text.encode()),
            "rows",
            *assignment,
            None,
        )
        for (doc_id, text), assignment in zip(rows, assignments)
    ]
    assert_same_rows(queries.shuffled_shards(spark, small_dir), expected)
