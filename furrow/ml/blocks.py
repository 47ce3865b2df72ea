"""Training rows for tree models, packed into blocks of float32 features and integer labels."""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate, chain, starmap
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from furrow.functions.sql_text import group_literal
from furrow.ml.binning import ValueCounts
from furrow.ml.learner import GroupSummary, TrainingSet
from furrow.operators.batches import iter_rows, indices_by_label, to_matrix
from furrow.operators.merging import tree_merge, sorted_parts
from furrow.session import task_slots

BLOCK_ROWS = 65_536
SHARD_ROWS = 16 * BLOCK_ROWS
HELD_BYTES = 256 << 20


class Units(NamedTuple):
    """Label quantization parameters: ``label = origin + step * units`` for integer ``units``."""

    origin: float
    step: float

    @classmethod
    def of(cls, group: GroupSummary) -> "Units":
        """Choose a step of 2^-32 of the label range, or coarser if sums would overflow int64."""
        bits = min(32, 60 - group.rows.bit_length())
        return cls(group.mean, (group.high - group.low or 1) / 2**bits)


def record_dtype(n_features: int) -> np.dtype:
    """Return the structured dtype of one record in a block."""
    return np.dtype([("key", "i8"), ("label", "i8"), ("values", "f4", (n_features,))])


def records_to_features(records: np.ndarray) -> np.ndarray:
    """Extract a contiguous (feature, row) matrix from records."""
    return np.ascontiguousarray(records["values"].T)


def vectors_to_features(vectors: np.ndarray) -> np.ndarray:
    """Convert vectors to a float32 (feature, row) matrix.

    The reduced precision removes rounding differences caused by upstream summation order.
    """
    float32_max = np.finfo(np.float32).max
    # Adding zero normalizes -0.0 to 0.0.
    return np.clip(vectors.T, -float32_max, float32_max).astype(
        np.float32, order="C"
    ) + np.float32(0)


def to_blocks(
    rows: DataFrame, label_units: Mapping[int, Units] | None = None
) -> DataFrame:
    """Pack ``key``, ``label`` and ``vector`` into single-group blocks without a shuffle."""

    def to_records(batch: pa.RecordBatch, group: int) -> np.ndarray:
        (origin, step), vectors = (
            label_units[group] if label_units else (0, 1)
        ), to_matrix(batch["vector"])
        records = np.zeros(len(batch), record_dtype(vectors.shape[1]))
        records["key"] = batch["key"].to_numpy()
        records["label"] = np.rint((batch["label"].to_numpy() - origin) / step)
        records["values"] = vectors_to_features(vectors).T
        return records

    def build_block(group: int, buffer: list[np.ndarray]) -> pa.RecordBatch:
        columns = [np.int32([group]), [sum(map(len, buffer))], [b"".join(buffer)]]
        return pa.record_batch(columns, ["group", "rows", "records"])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        for batch in batches:
            for group, indices in indices_by_label(batch["group"].to_numpy()):
                buffers[group].append(to_records(batch.take(indices), group))
                if sum(map(len, buffers[group])) >= BLOCK_ROWS:
                    yield build_block(group, buffers.pop(group))
        yield from starmap(build_block, buffers.items())

    return rows.mapInArrow(pack_partition, "group int, rows bigint, records binary")


def shard_by_group(train: TrainingSet) -> tuple[DataFrame, int]:
    """Repartition rows into single-group shards and return them with the partition count.

    Each group gets at least two partitions, and enough to keep all cores busy.
    """
    min_shards = max(
        math.ceil(task_slots(train.rows.sparkSession) / max(len(train.groups), 1)), 2
    )
    shard_counts = {
        group: max(math.ceil(summary.rows / SHARD_ROWS), min_shards)
        for group, summary in train.groups.items()
    }
    shard_offsets = dict(
        zip(shard_counts, accumulate(shard_counts.values(), initial=0))
    )
    count_sql, offset_sql = (
        group_literal(by_group, "bigint", "group")
        for by_group in (shard_counts, shard_offsets)
    )
    n_partitions = max(sum(shard_counts.values()), 1)
    shard_sql = f"int({offset_sql} + pmod(xxhash64(key), {count_sql}))"
    return train.rows.repartitionById(n_partitions, expr(shard_sql)), n_partitions


def aggregate_blocks_by_key(
    blocks: DataFrame,
    keys: Sequence[str],
    map_fn: Callable[[dict], Iterator[tuple[tuple[int, ...], Any]]],
    combine_fn: Callable[[list], Any],
    tasks: int,
) -> GroupedData:
    """Apply ``map_fn`` to each block and group the partial aggregates by integer ``keys``.

    Partial aggregates are plain tuples or lists of arrays. ``combine_fn`` merges them map-side in
    each of roughly ``tasks`` tasks, and then in a tree reduction.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keyed_partials = chain.from_iterable(map(map_fn, iter_rows(batches)))
        for key, partial in _combine_by_key(keyed_partials, combine_fn):
            yield pa.record_batch([*zip(key), [partial]], [*keys, "part"])

    def merge_partials(partials: list[bytes]) -> bytes:
        return pickle.dumps(combine_fn(list(map(pickle.loads, partials))))

    schema = ", ".join([*(f"{name} bigint" for name in keys), "part binary"])
    merged_df = tree_merge(
        blocks.mapInArrow(aggregate_partition, schema), keys, tasks, merge_partials
    )
    return merged_df.repartition(task_slots(blocks.sparkSession), *keys).groupBy(*keys)


def unpack_partial_aggregates(rows: pa.Table) -> list:
    """Deserialize the unmerged partial aggregates in one ``aggregate_blocks_by_key`` group."""
    return list(map(pickle.loads, sorted_parts(rows)))


def compute_bin_edges(
    blocks: DataFrame, keys: Sequence[str], n_features: int, max_bins: int, tasks: int
) -> DataFrame:
    """Compute serialized bin ``edges`` for each value of ``keys``, using all of its rows.

    Each feature gets at most ``max_bins`` bins.
    """
    if max_bins < 2:
        raise ValueError("A feature needs at least two bins.")

    def count_values(block: dict) -> Iterator[tuple[tuple, tuple]]:
        values = records_to_features(
            np.frombuffer(block["records"], record_dtype(n_features))
        )
        yield tuple(block[name] for name in keys), tuple(
            ValueCounts.of(values, max_bins)
        )

    def merge_counts(partials: list[tuple]) -> tuple:
        return tuple(ValueCounts.total(list(starmap(ValueCounts, partials))))

    def finalize_edges(rows: pa.Table) -> pa.Table:
        edge_bytes = (
            ValueCounts(*merge_counts(unpack_partial_aggregates(rows)))
            .edges()
            .tobytes()
        )
        return rows.select(keys)[:1].append_column("edges", [[edge_bytes]])

    schema = ", ".join([*(f"{name} bigint" for name in keys), "edges binary"])
    return aggregate_blocks_by_key(
        blocks, keys, count_values, merge_counts, tasks
    ).applyInArrow(finalize_edges, schema)


def _combine_by_key(
    keyed_partials: Iterator[tuple[tuple, Any]], combine_fn: Callable
) -> Iterator[tuple]:
    """Combine partial aggregates by key and yield the pickled results.

    The buffer is flushed when it exceeds ``HELD_BYTES``, so a key may be yielded more than once.
    """
    totals, buffered_bytes = {}, 0
    for key, partial in keyed_partials:
        previous = totals.get(key, b"")
        totals[key] = pickle.dumps(
            combine_fn([pickle.loads(previous), partial]) if previous else partial
        )
        buffered_bytes += len(totals[key]) - len(previous)
        if buffered_bytes > HELD_BYTES:
            yield from totals.items()
            totals, buffered_bytes = {}, 0
    yield from totals.items()
