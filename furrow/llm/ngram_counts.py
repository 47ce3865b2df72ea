"""Compute corpus-wide counts for the n-grams in each block of a corpus.

Each block's sorted, distinct keys and their counts are partitioned by key range, and each range is
shuffled as one compressed row. A task sums the rows of a range and returns totals in each row's key
order, so keys need not be shuffled back. If the number of blocks exceeds the fan-in limit, groups
of blocks are summed first and their subtotals are combined by tree aggregation. This limits skew:
however frequent an n-gram is, a task sees it at most once from each of a bounded number of inputs.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from furrow.llm.arrays import (
    sizes_to_offsets,
    distinct_with_inverse,
    pack,
    pack_ascending,
    unpack,
    unpack_ascending,
)
from furrow.operators.batches import iter_rows
from furrow.session import task_slots

KeyCounter = Callable[[dict], tuple[np.ndarray, np.ndarray]]

KEY_BITS = 63
FAN_IN = 4096

_RANGE_SCHEMA = "block bigint, range bigint, keys binary, counts binary"
_TOTALS_SCHEMA = "block bigint, range bigint, totals binary, n_keys bigint"


def aggregate_corpus_counts(
    blocks: DataFrame, tally: KeyCounter, n_blocks: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Sum the per-block counts from ``tally`` across all blocks.

    ``tally`` maps a row of ``blocks`` to its ascending, distinct 63-bit keys and their counts. The
    result has multiple rows per ``block``; combine them with ``unpack_totals``. The ``n_keys``
    column sums to the number of distinct keys with a positive total.
    """
    return _tree_aggregate(
        blocks.withColumn("range", lit(0)), tally, n_blocks, fan_in, KEY_BITS
    )


def unpack_totals(packed_totals: pa.Table) -> np.ndarray:
    """Unpack one block's totals into a single array in key order."""
    buffers = packed_totals.sort_by("range")["totals"].to_pylist()
    return np.concatenate([unpack(buffer) for buffer in buffers])


def _tree_aggregate(
    blocks: DataFrame, tally: KeyCounter, n_blocks: int, fan_in: int, free_bits: int
) -> DataFrame:
    n_partitions = task_slots(blocks.sparkSession)
    bits = (min(max(n_blocks, n_partitions), fan_in) - 1).bit_length()
    n_groups = -(-n_blocks // fan_in)
    ranges = blocks.mapInArrow(
        partial(_split_by_key_range, tally=tally, bits=bits, free_bits=free_bits),
        _RANGE_SCHEMA,
    )
    ranges = ranges.withColumn("group", pmod(xxhash64("block"), lit(max(n_groups, 1))))

    def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(n_partitions, *keys).groupBy(*keys)

    grouped_ranges = repartition_and_group(ranges, "group", "range")
    if n_groups <= 1:
        return grouped_ranges.applyInArrow(_compute_totals, _TOTALS_SCHEMA)
    subtotals = grouped_ranges.applyInArrow(_compute_subtotals, _RANGE_SCHEMA)
    parent_totals = _tree_aggregate(
        subtotals, _unpacked, n_groups, fan_in, free_bits - bits
    )
    parent_totals = parent_totals.withColumn("parent", shiftright("range", bits))
    return grouped_ranges.cogroup(
        repartition_and_group(parent_totals, "block", "parent")
    ).applyInArrow(_propagate_totals, _TOTALS_SCHEMA)


def _split_by_key_range(
    batches: Iterable[pa.RecordBatch], tally: KeyCounter, bits: int, free_bits: int
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        keys, counts = tally(row)
        range_ids = (row["range"] << bits) + np.arange(1 << bits)
        bounds = np.append(
            np.searchsorted(keys, range_ids << (free_bits - bits)), len(keys)
        )
        non_empty = np.flatnonzero(np.diff(bounds))
        slices = [slice(bounds[index], bounds[index + 1]) for index in non_empty]
        yield pa.record_batch(
            {
                "block": np.full(len(non_empty), row["block"]),
                "range": range_ids[non_empty],
                "keys": [pack_ascending(keys[key_slice]) for key_slice in slices],
                "counts": [pack(counts[key_slice]) for key_slice in slices],
            }
        )


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return unpack_ascending(row["keys"]), unpack(row["counts"])


class _MergedCounts:
    """Counts for one key range, summed across input blocks."""

    def __init__(self, rows: pa.Table):
        keys, counts = zip(*map(_unpacked, rows.select(["keys", "counts"]).to_pylist()))
        self._senders = rows.select(["block", "range"])
        self._cuts = sizes_to_offsets([len(block_keys) for block_keys in keys])[1:-1]
        self.keys, self._places = distinct_with_inverse(np.concatenate(keys))
        self.counts = np.bincount(self._places, np.concatenate(counts)).astype(np.int64)

    def answers(self, totals: np.ndarray, n_keys: int) -> pa.Table:
        """Return the ``totals`` for each block's keys. Only the first row carries ``n_keys``."""
        buffers = [
            pack(block_totals)
            for block_totals in np.split(totals[self._places], self._cuts)
        ]
        n_keys_column = n_keys * (np.arange(len(buffers)) == 0)
        return self._senders.append_column("totals", [buffers]).append_column(
            "n_keys", [n_keys_column]
        )


def _compute_totals(rows: pa.Table) -> pa.Table:
    merged = _MergedCounts(rows)
    return merged.answers(merged.counts, np.count_nonzero(merged.counts))


def _compute_subtotals(rows: pa.Table) -> pa.Table:
    merged = _MergedCounts(rows)
    group_key = {"block": rows["group"][:1], "range": rows["range"][:1]}
    return pa.table(
        group_key
        | {"keys": [pack_ascending(merged.keys)], "counts": [pack(merged.counts)]}
    )


def _propagate_totals(rows: pa.Table, above: pa.Table) -> pa.Table:
    return _MergedCounts(rows).answers(
        unpack_totals(above), above["n_keys"].to_numpy().sum()
    )
