"""Small NumPy helpers for the work inside tasks."""

import numpy as np
import pyarrow as pa
import zstandard


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes begin, followed by where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces of these sizes, the number of its piece."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative 64-bit keys in ascending order, and the position that each came from."""
    position_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    # Sorting keys that carry their position is several times faster than an indirect sort.
    tagged = keys << position_bits
    tagged |= np.arange(len(keys))
    tagged.sort()
    return tagged >> position_bits, tagged & ((1 << position_bits) - 1)


def distinct_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct non-negative keys in ascending order, and each key's place among them."""
    ordered, order = sort_with_indices(keys)
    heads = run_start_mask(ordered)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(heads) - 1
    return ordered.compress(heads), inverse


def hash_int64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Unsigned 64-bit hashes of 64-bit integers, one to one for each seed."""
    # The constants of the SplitMix64 generator.
    mixed = values.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to length one; a row of zeros stays as it is."""
    lengths = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(lengths > 0, lengths, 1)[:, None]


def build_list_array(owners: np.ndarray, values: pa.Array, rows: int) -> pa.Array:
    """A column of ``rows`` lists, from values that are sorted by the row that owns them."""
    offsets = np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers: a byte for their width, then their byte planes as zstd."""
    width = max(-(-int(values.max(initial=0)).bit_length() // 8), 1)
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """The integers that ``pack`` was given."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = planes[-1].astype(np.int64)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values


def pack_ascending(values: np.ndarray) -> bytes:
    """Compress ascending integers by their gaps."""
    return pack(np.diff(values, prepend=0))


def unpack_ascending(packed: bytes) -> np.ndarray:
    """The integers that ``pack_ascending`` was given."""
    return np.cumsum(unpack(packed))
