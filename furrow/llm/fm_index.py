"""An FM-index over an integer sequence (Ferragina and Manzini, 2000), with batched queries."""

import numpy as np

from furrow.llm.arrays import sizes_to_offsets, run_start_mask, sort_with_indices

SAMPLE_STEP = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied.
    """
    size = len(symbols)
    ranks = symbols.astype(np.int64)
    rank_bits = max(size, int(ranks.max())).bit_length()
    order = np.empty(size, np.int64)
    rows = np.arange(size)
    tied = np.arange(size)
    prefix_len = 1
    while len(tied):
        next_ranks = ranks.take(tied + prefix_len, mode="clip")
        keys, sort_indices = sort_with_indices(ranks[tied] << rank_bits | next_ranks)
        order[rows] = tied = tied[sort_indices]
        run_starts = run_start_mask(keys)
        ranks[tied] = np.maximum.accumulate(rows * run_starts)
        still_tied = np.flatnonzero(~(run_starts & np.append(run_starts[1:], True)))
        rows = rows[still_tied]
        tied = tied[still_tied]
        prefix_len = 2 * prefix_len
    return order


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 32 + 1, "<u4")
        self._words.view(np.uint8)[: (len(bits) + 7) // 8] = np.packbits(
            bits, bitorder="little"
        )
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self._words[positions >> 5] >> (positions & 31) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 5
        lower_bits = self._words[word_indices] & ((1 << (positions & 31)) - 1)
        return self._before[word_indices] + np.bitwise_count(lower_bits)


class WaveletTree:
    """A wavelet tree with one bit vector per level, lowest bit first (a wavelet matrix)."""

    def __init__(self, symbols: np.ndarray):
        self.largest = int(symbols.max())
        symbols = symbols.astype(np.min_scalar_type(self.largest))
        self._levels = []
        for bit in range(self.largest.bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's count before its position, plus the count of all smaller symbols.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for bit, level in enumerate(self._levels):
            bit_values = level.at(positions) if symbols is None else symbols >> bit & 1
            ones_before = level.rank(positions)
            positions = np.where(
                bit_values, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, symbols.dtype.type(0))
        suffixes = suffix_array(text)
        is_sampled = suffixes & (SAMPLE_STEP - 1) == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each pattern.

        ``patterns`` has one pattern per row, right-padded with -1. A 0 represents a symbol that
        does not occur in the text.
        """
        bounds = np.tile([[0], [self._size]], len(patterns))
        has_unknown = ((patterns == 0) | (patterns > self._transform.largest)).any(
            axis=1
        )
        bounds[1, has_unknown] = 0
        candidates = np.flatnonzero(~has_unknown)
        for symbols in patterns.T[::-1]:
            active = candidates[symbols[candidates] > 0]
            if len(active):
                bounds[:, active] = self._transform.sorted_rank(
                    bounds[:, active], symbols[active]
                )
                candidates = candidates[bounds[0, candidates] < bounds[1, candidates]]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            found = self._sampled.at(rows) == 1
            positions[pending[found]] = (
                self._samples[self._sampled.rank(rows[found])] + steps
            )
            pending, steps = pending[~found], steps + 1
            rows = self._transform.sorted_rank(rows[~found])
        return positions
