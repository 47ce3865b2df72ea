"""Deterministic shuffling into balanced shards using a Feistel permutation of global row numbers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct, xxhash64

from furrow.llm.arrays import hash_int64
from furrow.llm.frames import sort_with_salt, unnest_row
from furrow.operators.joins import HOT_KEY_ROWS, HotKeys
from furrow.operators.ranking import with_exclusive_cumsum
from furrow.session import eager_shuffle_cleanup, task_slots
from furrow.sources.scratch import ScratchTable, with_stable_ids

FEISTEL_ROUNDS = 8
MAX_FILE_ROWS = 200_000


@dataclass(frozen=True)
class ShardLayout:
    """An invertible mapping from row numbers to (shard, slot) pairs that needs no lookup table.

    A Feistel network permutes the smallest even number of bits that can hold every row number.
    Out-of-range results are permuted again until they are in range (cycle walking; Black and
    Rogaway, 2002). The shuffled positions are assigned to shards round-robin.
    """

    rows: int
    shards: int
    seed: int = 42

    def place(self, row_numbers: ArrayLike) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot of each row number."""
        slots, shard_ids = np.divmod(
            self._walk(row_numbers, range(FEISTEL_ROUNDS)), self.shards
        )
        return shard_ids.astype(np.int32), slots

    def row_at(self, shard_ids: ArrayLike, slots: ArrayLike) -> np.ndarray:
        """Return the row number at each (shard, slot) pair."""
        positions = np.asarray(slots, np.int64) * self.shards + shard_ids
        return self._walk(positions, range(FEISTEL_ROUNDS)[::-1])

    def _walk(self, indices: ArrayLike, rounds: range) -> np.ndarray:
        values = np.array(indices, np.int64, ndmin=1)
        if ((values < 0) | (values >= self.rows)).any():
            raise ValueError(f"There are only {self.rows} rows.")
        half_bits = max(((self.rows - 1).bit_length() + 1) // 2, 1)
        pending = np.arange(len(values))
        while len(pending):
            left, right = np.divmod(values[pending], 1 << half_bits)
            for round_index in rounds:
                round_hash = hash_int64(
                    right, self.seed * FEISTEL_ROUNDS + round_index
                ) >> (64 - half_bits)
                left, right = right, left ^ round_hash.view(np.int64)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.rows]
        return values


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 42, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add ``shard`` and ``slot``. Shard sizes differ by at most one row, and slots are contiguous.

    Rows are numbered by their numeric ``doc_id``, nulls first, and assigned by ``ShardLayout``, so
    the result is independent of input order and partitioning. Ties on id are broken by a hash of
    the text, and duplicate rows each get a slot. Null, empty and long texts get no special
    handling. Other columns pass through, except that existing ``shard`` and ``slot`` columns are
    replaced. Empty input returns no rows.

    Range partitioning cannot split a hot key. If more than ``hot_rows`` rows share an id, including
    null, all rows first go through a salted sort, which does not affect the result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_df = docs.select(
        "doc_id",
        xxhash64("text").alias("tie"),
        lit(1).alias("one"),
        struct("*").alias("row"),
    )
    sort_cols = ["doc_id", "tie"]
    if HotKeys.find(docs.select("doc_id"), "doc_id", hot_rows).values:
        sorted_df = sort_with_salt(keyed_df, task_slots(docs.sparkSession), *sort_cols)
        keyed_df = with_stable_ids(sorted_df, "rank")
        sort_cols = ["rank"]
    numbered_df = with_exclusive_cumsum(keyed_df, "one", "number", sort_cols)
    assignment = _make_shard_udf(ShardLayout(docs.count(), num_shards, seed))("number")
    assigned_df = numbered_df.withColumn("place", assignment).select("row", "place.*")
    return unnest_row(assigned_df, "shard", "slot")


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, seed: int = 42
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory, and return the written rows.

    Each ``shard=S/part=P`` partition holds one Parquet file of consecutive, sorted slots, so
    reading a shard's parts in numeric order yields its shuffled rows. Large shards are written by
    multiple tasks. Like ``shard`` and ``slot``, ``part`` replaces any existing column of that name.
    """
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark):
        # Materialize first so that a task retry cannot swap the slots of duplicate rows.
        staged = ScratchTable(assign_shards(docs, num_shards, seed), compression="zstd")
        max_shard_rows = max(-(-staged.rows.count() // num_shards), 1)
        num_parts = max(
            -(-max_shard_rows // MAX_FILE_ROWS), -(-task_slots(spark) // num_shards)
        )
        output_df = staged.rows.withColumn(
            "part", expr(f"int(slot div {-(-max_shard_rows // num_parts)})")
        )
        partition_id = (col("part") * num_shards + col("shard")).cast("int")
        partitioned_df = output_df.repartitionById(num_parts * num_shards, partition_id)
        writer = partitioned_df.sortWithinPartitions("shard", "part", "slot").write
        writer.parquet(output_dir, partitionBy=["shard", "part"], compression="zstd")
        staged.drop()
    return spark.read.schema(output_df.schema).parquet(output_dir)


def _make_shard_udf(layout: ShardLayout) -> Callable:
    def assign_slots(row_numbers: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            layout.place(row_numbers.to_numpy()), ["shard", "slot"]
        )

    return arrow_udf(assign_slots, "shard int, slot bigint")
