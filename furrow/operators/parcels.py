"""Serialize batches of rows into compressed payloads (parcels), far smaller than separate rows."""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from furrow.operators.batches import indices_by_label, to_matrix

REBATCH_BYTES = 32 << 20


def serialize_rows(table: pa.Table) -> bytes:
    """Serialize a table as a compressed Arrow stream, encoding vectors separately by dimension."""
    sink, matrices = pa.BufferOutputStream(), {}
    for col_index, field in enumerate(table.schema):
        if _is_matrix(table[col_index]):
            matrices[col_index] = _packed(to_matrix(table[col_index]))
            table = table.set_column(
                col_index, field, _to_list_array(np.empty((len(table), 0)), field)
            )
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return pickle.dumps((sink.getvalue().to_pybytes(), matrices))


def from_parcels(*parcels: bytes) -> pa.Table:
    """Deserialize and concatenate one or more payloads with the same schema."""
    return pa.concat_tables(map(_deserialize_rows, parcels)).combine_chunks()


def serialize_by_label(
    labels: np.ndarray, table: pa.Table, label_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield one record per label: ``label_col``, row count (``rows``) and payload (``parcel``)."""
    for label, indices in indices_by_label(labels):
        payload = serialize_rows(table.take(indices))
        yield pa.record_batch(
            {label_col: [label], "rows": [len(indices)], "parcel": [payload]}
        )


def rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce batches into tables of bounded size, large enough to split into many payloads."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= REBATCH_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _deserialize_rows(parcel: bytes) -> pa.Table:
    stream, matrices = pickle.loads(parcel)
    table = pa.ipc.open_stream(stream).read_all()
    for col_index, encoded in matrices.items():
        field = table.field(col_index)
        table = table.set_column(
            col_index, field, _to_list_array(_unpacked(*encoded, len(table)), field)
        )
    return table


def _is_matrix(column: pa.ChunkedArray) -> bool:
    """Return whether a column holds non-empty, equal-length arrays of doubles with no nulls."""
    if not pa.types.is_list(column.type) or column.type.value_type != pa.float64():
        return False
    lengths = pc.list_value_length(column).unique().to_pylist()
    return (
        len(lengths) == 1
        and bool(lengths[0])
        and not pc.list_flatten(column).null_count
    )


def _to_list_array(matrix: np.ndarray, field: pa.Field) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), field.type)


def _packed(matrix: np.ndarray) -> tuple[list[int], bytes, bytes]:
    """Dictionary-encode each dimension by bit pattern, returning dictionary sizes, values and codes.

    Scaled features use all eight bytes of a double, but keep their original cardinality.
    """
    encoded_dims = [
        pa.array(dim).dictionary_encode() for dim in matrix.view(np.int64).T.copy()
    ]
    values = np.concatenate([dim.dictionary.to_numpy() for dim in encoded_dims])
    codes = np.concatenate([dim.indices.to_numpy() for dim in encoded_dims])
    return (
        [len(dim.dictionary) for dim in encoded_dims],
        _compress(values),
        _compress(codes),
    )


def _unpacked(
    sizes: list[int], values: bytes, codes: bytes, num_rows: int
) -> np.ndarray:
    indices = (
        _decompress(codes, np.int32, len(sizes) * num_rows).reshape(-1, num_rows).T
    )
    return _decompress(values, np.float64, sum(sizes)).take(
        indices + np.cumsum([0, *sizes[:-1]])
    )


def _compress(values: np.ndarray) -> bytes:
    byte_planes = values.view(np.uint8).reshape(len(values), -1).T.tobytes()
    return pa.compress(byte_planes, "zstd", asbytes=True)


def _decompress(compressed: bytes, dtype: type, count: int) -> np.ndarray:
    byte_planes = pa.decompress(compressed, count * np.dtype(dtype).itemsize, "zstd")
    return (
        np.stack(np.frombuffer(byte_planes, np.uint8).reshape(-1, count), axis=1)
        .ravel()
        .view(dtype)
    )
