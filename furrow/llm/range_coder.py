"""An adaptive context-mixing range coder for blocks of token ids.

The probability of the next id mixes three predictions: the id frequencies seen so far in the block
(order 0), and the ids that last followed the previous id (order 1) and the previous two (order 2).
Mixing weights are learned online, separately for each confidence level. Every block starts from a
fresh model, so it can be decoded independently and many blocks can be coded in parallel, one per
lane of a NumPy array. Only integer arithmetic is used.

Block layout (little-endian): a header with the id count, the CRC-32 of the ids as 32-bit integers,
and the alphabet size in bytes (32 bits each); the alphabet, which is the distinct ids serialized by
``pack_ascending``; and the encoded payload of 32-bit words.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import zstandard

from furrow.llm.arrays import (
    sizes_to_offsets,
    pack_ascending,
    run_start_mask,
    unpack_ascending,
)

HEADER_FORMAT = "<III"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
MAX_BLOCK_IDS = 1 << 13

# The range is renormalized by one word whenever it falls below this, so it stays under 2**62.
MIN_RANGE = 1 << 30
WORD_BITS = 32

CONTEXT_BITS = 12
LANES_PER_COPY = 16

# The model is updated at these positions: frequently at first, then at a fixed interval.
MODEL_UPDATE_POSITIONS = frozenset(
    [16, 32, 64, 128, 256, *range(512, MAX_BLOCK_IDS, 512)]
)

# Fixed-point weight of one observation, and the maximum ratio of a spike to the order-0 total.
CREDIT, MAX_ODDS = 256, 64


class CorruptBlockError(ValueError):
    """Raised when a block cannot be parsed or its decoded ids fail checksum validation."""


class _ContextModel:
    """Per-block context models, advanced in lockstep. Two-row arrays hold order 1 and order 2.

    A symbol is an id's index in its block's alphabet. Its frequency is its count plus a boost
    (*spike*) from each order that predicts it. A prediction packs the symbol that last followed the
    context into the high bits and its run length, capped at three, into the low two bits as a
    confidence. Spikes are learned by expectation-maximisation for each state, defined by the two
    confidences and whether the orders agree.
    """

    def __init__(self, alphabet_sizes: np.ndarray, history: np.ndarray):
        num_lanes = len(alphabet_sizes)
        self._history = history
        self._counted = 0
        self._sizes = alphabet_sizes
        self._first = sizes_to_offsets(alphabet_sizes)[:-1]
        num_symbols = alphabet_sizes.sum()
        self._counts = np.ones(num_symbols, np.int32)
        self._predictions = np.zeros(
            num_symbols + (num_lanes << CONTEXT_BITS), np.uint16
        )
        self._hashed_from = num_symbols + (np.arange(num_lanes) << CONTEXT_BITS)
        self._contexts = np.array([self._first, self._hashed_from])
        self._previous = np.zeros(num_lanes, np.uint16)
        self._strides = (alphabet_sizes | 1).astype(np.uint16)
        # Each state's prior has four pseudo-counts for order 0 and a few for confident orders.
        confidences = np.arange(32) >> np.array([[0], [2]]) & 3
        self._credit = np.tile(CREDIT * confidences**3 // 3, num_lanes)
        self._uses = 4 * CREDIT + self._credit.sum(axis=0)
        self._states_from = 32 * np.arange(num_lanes)
        self._update(0)

    def predict(self, position: int) -> np.ndarray:
        """Look up the predictions for a position, and return each lane's total frequency."""
        if position in MODEL_UPDATE_POSITIONS:
            self._update(position)
        entries = self._predictions.take(self._contexts)
        predicted, confidence = self._guesses, self._confidence = (
            entries >> 2,
            entries & 3,
        )
        agreement_bit = (predicted[0] == predicted[1]) * np.uint16(16)
        self._states = self._states_from + (
            confidence[0] + (confidence[1] << 2) + agreement_bit
        )
        self._spikes = self._spike_table.take(self._states, axis=1)
        return self._totals + self._spikes[0] + self._spikes[1]

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbol whose cumulative frequency interval contains each lane's target."""
        if self._by_count is None:
            self._by_count = self._all_symbols.repeat(self._counts)
        spike_offsets = targets - (
            self._intervals.take(self._guesses + self._first) >> 16
        )
        swapped = self._guesses[1] < self._guesses[0]
        spike_offsets[0] -= self._spikes[1] * swapped
        spike_offsets[1] -= self._spikes[0] * ~swapped
        spike_mass = np.minimum(np.maximum(spike_offsets, 0), self._spikes)
        # A target exceeds its lane's total only if the block is finished or corrupt.
        base_targets = np.minimum(
            (targets - spike_mass[0] - spike_mass[1]).view(np.uint32), self._last
        )
        return self._by_count.take(base_targets + self._origins)

    def accept(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's interval, and update the model."""
        hits = self._guesses == symbols
        indices = self._first + symbols
        hit_spikes = self._spikes * hits
        lower_spikes = self._spikes * (self._guesses < symbols)
        intervals = self._intervals.take(indices)
        starts = (intervals >> 16) + lower_spikes[0] + lower_spikes[1]
        widths = (intervals & 0xFFFF) + hit_spikes[0] + hit_spikes[1]
        np.add.at(self._uses, self._states, CREDIT)
        for credit, responsibility in zip(self._credit, hit_spikes * CREDIT // widths):
            np.add.at(credit, self._states, responsibility.astype(np.int64))
        entries = (symbols << 2 | 1) + np.minimum(self._confidence, 2) * hits
        self._predictions[self._contexts.ravel()] = entries.ravel()
        self._contexts[0] = indices
        self._contexts[1] = self._hashed_from + (
            self._previous + symbols & (1 << CONTEXT_BITS) - 1
        )
        self._previous = symbols * self._strides
        return starts, widths

    @cached_property
    def _all_symbols(self) -> np.ndarray:
        return np.concatenate(
            [np.arange(size, dtype=np.uint16) for size in self._sizes]
        )

    def _update(self, position: int) -> None:
        for lanes in _lane_groups(len(self._first), 128):
            recent_symbols = (
                self._history[self._counted : position, lanes] + self._first[lanes]
            )
            np.add.at(self._counts, recent_symbols.ravel(), np.int32(1))
        totals = self._sizes + position
        # Subtract each lane's total at its boundary to reset the cumulative sum for the next lane.
        intervals = np.append(np.int32(0), self._counts[:-1])
        intervals[self._first[1:]] -= totals[:-1]
        np.cumsum(intervals, out=intervals)
        intervals <<= 16
        intervals |= self._counts
        self._intervals, self._origins = intervals, sizes_to_offsets(totals)[:-1]
        self._totals, self._last = totals.astype(np.int32), (totals - 1).astype(
            np.uint32
        )
        self._counted, self._by_count = position, None
        order0_weight = self._uses - self._credit.sum(axis=0)
        scale = totals.repeat(32)
        spikes = np.minimum(self._credit * scale // order0_weight, MAX_ODDS * scale)
        self._spike_table = np.maximum(spikes, 1).astype(np.int32)


def _lane_groups(num_lanes: int, group_size: int = LANES_PER_COPY) -> list[slice]:
    """Split lanes into slices small enough to fit in the CPU cache."""
    return [
        slice(start, start + group_size) for start in range(0, num_lanes, group_size)
    ]


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Compress non-empty blocks of ids. Each block is encoded independently."""
    max_length = max(map(len, blocks))
    if max_length > MAX_BLOCK_IDS:
        raise ValueError(f"A block holds at most {MAX_BLOCK_IDS} ids.")
    id_to_symbol = np.empty(max(int(ids.max()) for ids in blocks) + 1, np.uint16)
    history = np.empty((max_length, len(blocks)), np.uint16)
    alphabets = []
    for lanes in _lane_groups(len(blocks)):
        rows = np.zeros((len(blocks[lanes]), max_length), np.uint16)
        for ids, symbols in zip(blocks[lanes], rows):
            sorted_ids = np.sort(ids.astype(np.int32))
            alphabets.append(sorted_ids.compress(run_start_mask(sorted_ids)))
            id_to_symbol.put(
                alphabets[-1], np.arange(len(alphabets[-1]), dtype=np.uint16)
            )
            symbols[: len(ids)] = id_to_symbol.take(ids)
        history[:, lanes] = rows.T
    lengths = np.array([len(ids) for ids in blocks])
    payloads = _encode_lanes(
        _ContextModel(np.array([len(alphabet) for alphabet in alphabets]), history),
        history,
        lengths,
    )
    return [
        struct.pack(HEADER_FORMAT, len(ids), checksum(ids), len(alphabet))
        + alphabet
        + words.tobytes()
        for ids, alphabet, words in zip(
            blocks, map(pack_ascending, alphabets), payloads
        )
    ]


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode the output of ``encode_blocks``. Raises ``CorruptBlockError`` on a corrupt block."""
    try:
        lengths, checksums, alphabets, payloads = zip(*map(_parse_block, blocks))
    except (struct.error, zstandard.ZstdError, IndexError, ValueError) as error:
        raise CorruptBlockError("The header of a block cannot be read.") from error
    history = np.zeros((max(lengths), len(blocks)), np.uint16)
    decoded = []
    _decode_lanes(
        _ContextModel(np.array([len(alphabet) for alphabet in alphabets]), history),
        history,
        payloads,
    )
    for lanes in _lane_groups(len(blocks)):
        rows = zip(alphabets[lanes], history[:, lanes].copy().T, lengths[lanes])
        decoded += [
            ids.astype(np.uint32).take(symbols[:length])
            for ids, symbols, length in rows
        ]
    if tuple(map(checksum, decoded)) != checksums:
        raise CorruptBlockError("The checksum of a block does not match its ids.")
    return decoded


def _parse_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    length, expected_checksum, alphabet_bytes = struct.unpack_from(HEADER_FORMAT, block)
    if not 0 < length <= MAX_BLOCK_IDS:
        raise ValueError(length)
    alphabet = unpack_ascending(block[HEADER_BYTES:][:alphabet_bytes])
    words = np.frombuffer(block, "<u4", offset=HEADER_BYTES + alphabet_bytes)
    return length, expected_checksum, alphabet, words


def _encode_lanes(
    model: _ContextModel, history: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Encode each lane. Interval starts are summed per word, and carries propagated at the end."""
    num_lanes = len(lengths)
    min_length = lengths.min()
    ranges = np.full(num_lanes, MIN_RANGE)
    lows = np.zeros(num_lanes, np.int64)
    cursors = np.arange(num_lanes)
    sums = np.zeros((len(history) + 1) * num_lanes, np.int64)
    for position, symbols in enumerate(history):
        scales = ranges // model.predict(position)
        starts, widths = model.accept(symbols)
        starts, widths = scales * starts, scales * widths
        if position >= min_length:
            (finished,) = (position >= lengths).nonzero()
            starts[finished], widths[finished] = 0, ranges[finished]
        lows, ranges = lows + starts, widths
        (renorm_lanes,) = (ranges < MIN_RANGE).nonzero()
        indices = cursors[renorm_lanes]
        sums[indices], cursors[renorm_lanes], lows[renorm_lanes] = (
            lows[renorm_lanes],
            indices + num_lanes,
            0,
        )
        ranges[renorm_lanes] <<= WORD_BITS
    sums[cursors], sizes = lows, cursors // num_lanes + 1
    words = sums.reshape(-1, num_lanes)[: sizes.max()]
    for current, previous in pairwise(words[::-1]):
        previous += current >> WORD_BITS
    return (lane_words[:size] for lane_words, size in zip(words.astype("<u4").T, sizes))


def _decode_lanes(
    model: _ContextModel, history: np.ndarray, payloads: Sequence[np.ndarray]
) -> None:
    """Decode each lane's symbols into ``history`` in place."""
    stream = np.concatenate(payloads)
    cursors = sizes_to_offsets([len(words) for words in payloads])[:-1]
    ranges = np.full(len(payloads), MIN_RANGE)
    codes = stream.take(cursors, mode="clip").astype(np.int64)
    for position in range(len(history)):
        scales = ranges // model.predict(position)
        history[position] = symbols = model.symbols_at(
            (codes // scales).astype(np.int32)
        )
        starts, widths = model.accept(symbols)
        codes = codes - scales * starts
        ranges = scales * widths
        (renorm_lanes,) = (ranges < MIN_RANGE).nonzero()
        cursors[renorm_lanes] = next_cursors = cursors[renorm_lanes] + 1
        codes[renorm_lanes] = codes[renorm_lanes] << WORD_BITS | stream.take(
            next_cursors, mode="clip"
        )
        ranges[renorm_lanes] <<= WORD_BITS
