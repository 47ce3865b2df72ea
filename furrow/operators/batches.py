"""Passing Arrow batches to NumPy and back inside a task, without touching rows one by one."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

# Given a group number and that group's vectors, one value per vector; None for an unknown group.
VectorFunction = Callable[[int, np.ndarray], pa.Array | None]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as one row each."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an ARRAY<DOUBLE> column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float64).ravel())


def to_records(pieces: pa.Array | pa.ChunkedArray, record: np.dtype) -> np.ndarray:
    """All records packed in a BINARY column."""
    return np.frombuffer(b"".join(pieces.to_pylist()), record)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows one at a time, for tables in which a row packs a whole block of data."""
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()


def indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct label with the positions at which it occurs."""
    order = np.argsort(labels, kind="stable")
    distinct, starts = _find_runs(labels[order])
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def _find_runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] - 1))
    return ordered[starts], starts


def vectors_by_group(
    batch: pa.RecordBatch | pa.Table, vector_col: str, group_col: str | None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each group's number, row positions and vectors. Rows without a vector are passed over."""
    present = np.flatnonzero(
        pc.is_valid(batch[vector_col]).to_numpy(zero_copy_only=False)
    )
    groups = (
        batch[group_col].take(present).to_numpy()
        if group_col
        else np.zeros_like(present)
    )
    for group, positions in indices_by_label(groups):
        rows = present[positions]
        yield group, rows, to_matrix(batch[vector_col].take(rows))


def with_vector_result(
    df: DataFrame,
    function: VectorFunction,
    vector_col: str,
    group_col: str | None,
    output: str,
    output_type: str = "array<double>",
) -> DataFrame:
    """Add what ``function`` computes from each row's vector, or null. Needs no shuffle."""
    field = StructField(output, DataType.fromDDL(output_type))
    arrow_type = to_arrow_type(field.dataType)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [pa.nulls(1, arrow_type)]
            source = np.zeros(len(batch), np.int64)
            for group, rows, vectors in vectors_by_group(batch, vector_col, group_col):
                values = function(group, vectors)
                if values is not None:
                    source[rows] = sum(map(len, results)) + np.arange(len(rows))
                    results.append(values.cast(arrow_type))
            yield batch.append_column(output, pa.concat_arrays(results).take(source))

    return df.mapInArrow(extend, StructType([*df.schema, field]))
