"""Per-shard FM-index (Ferragina and Manzini, 2000) with vectorized phrase search."""

import numpy as np

from matchledger.llm.arrays import lengths_to_offsets
from matchledger.llm.suffix_arrays import build_by_prefix_doubling


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.before = lengths_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self.before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, with each level's nodes concatenated.

    All 0-children precede all 1-children (the wavelet matrix layout), so descending a level takes
    one rank query and needs no pointers.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            bits = symbols & (1 << shift) != 0
            self.levels.append((shift, RankBitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self.levels:
            bits = level.at(positions)
            symbols = 2 * symbols + bits
            positions = _child_positions(level, bits, positions)
        return symbols

    def rank(self, symbols: np.ndarray, *positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position, one row per ``positions`` array."""
        bounds = np.array([np.zeros(len(symbols), np.int64), *positions])
        for shift, level in self.levels:
            bounds = _child_positions(level, symbols >> shift & 1, bounds)
        return bounds[1:] - bounds[0]


def _child_positions(
    level: RankBitVector, bits: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    ranks = level.rank(positions)
    return np.where(bits, level.zeros + ranks, positions - ranks)


class FmIndex:
    """An index of positive symbols: their Burrows-Wheeler transform and a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        terminated = np.pad(symbols, (0, 1))
        suffix_array = build_by_prefix_doubling(terminated)
        self.first_rows = lengths_to_offsets(np.bincount(terminated))
        self.preceding = WaveletTree(terminated[suffix_array - 1])
        is_sampled = suffix_array % sample_every == 0
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        Each phrase is a span of ``symbols``, where 0 represents a symbol absent from the shard.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self.first_rows[-1])
        cumulative_absent = lengths_to_offsets(symbols == 0)
        high[cumulative_absent[starts + lengths] > cumulative_absent[starts]] = 0
        remaining = lengths.copy()
        while len(active := np.flatnonzero((remaining > 0) & (low < high))):
            remaining[active] -= 1
            symbol = symbols[starts[active] + remaining[active]]
            ranks = self.preceding.rank(symbol, low[active], high[active])
            low[active], high[active] = self.first_rows[symbol] + ranks
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's position in the shard by LF-mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self.sampled.at(rows)
            positions[active[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = rows[~is_sampled]
            symbol = self.preceding.at(rows)
            rows = self.first_rows[symbol] + self.preceding.rank(symbol, rows)[0]
            steps += 1
        return positions
