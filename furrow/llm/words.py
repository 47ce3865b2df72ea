"""Vectorized word tokenization over UTF-8 encoded text."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from furrow.llm.arrays import sizes_to_offsets, run_start_mask

SPACE = ord(" ")
WHITESPACE = b"\t\n\v\f\r "
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def make_translation_table(separators: bytes, lower: bool = True) -> bytes:
    """Build a byte table that maps ``separators`` to spaces and optionally lowercases ASCII."""
    letters = string.ascii_uppercase.encode() if lower else b""
    return bytes.maketrans(
        separators + letters, b" " * len(separators) + letters.lower()
    )


SPACED_WORDS = make_translation_table(WHITESPACE)
CASED_WORDS = make_translation_table(WHITESPACE, lower=False)
ALPHANUMERIC_WORDS = make_translation_table(NOT_ALPHANUMERIC)
ALPHABETIC_WORDS = make_translation_table(NOT_ALPHANUMERIC + string.digits.encode())


def chunks(texts: pa.Array, max_bytes: int, max_rows: int = 1 << 16) -> Iterator[slice]:
    """Return slices that divide ``texts`` into evenly sized chunks of whole texts.

    Each chunk has at most ``max_rows`` rows and, excluding its last text, ``max_bytes`` bytes.
    """
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = sizes_to_offsets(np.maximum(lengths, -(-max_bytes // max_rows)))
    n_chunks = -(-offsets[-1] // max_bytes)
    starts = np.flatnonzero(
        run_start_mask(offsets[:-1] * n_chunks // max(offsets[-1], 1))
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def concat_texts(texts: pa.Array, suffix: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate texts, appending ``suffix`` to each, and return the bytes and offsets.

    Nulls are treated as empty strings.
    """
    empty, separator = (pa.scalar(value, pa.large_binary()) for value in (b"", suffix))
    joined = pc.binary_join_element_wise(
        texts.cast(empty.type).fill_null(empty), empty, separator
    )
    _, offsets_buffer, data = joined.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def slice_by_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, stored as offsets into a shared byte buffer.

    Text ``t`` starts at byte ``origins[t]`` of ``data`` and spans word indices ``bounds[t]`` to
    ``bounds[t + 1]`` (exclusive). Word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Self:
        """Tokenize texts using a table from ``make_translation_table``. Nulls yield no words."""
        data, text_offsets = concat_texts(texts, b" ")
        data = data.translate(translation_table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their token IDs and the batch vocabulary."""
        words = slice_by_offsets(
            self.data.translate(None, b" "), sizes_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the concatenated words, each followed by a single space, and their offsets."""
        byte_values = np.frombuffer(self.data, np.uint8)
        keep_mask = byte_values != SPACE
        keep_mask[self.ends] = True
        return byte_values[keep_mask].tobytes(), sizes_to_offsets(
            self.ends - self.starts + 1
        )
