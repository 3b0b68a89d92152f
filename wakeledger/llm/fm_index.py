"""FM-index for a single shard. All operations are vectorized over positions or queries.

Matching statistics follow Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal
Exact Matches on Compressed Full-Text Indexes" (2010).
"""

import numpy as np

from wakeledger.llm.words import lengths_to_offsets


class BitVector:
    """Packed bit vector with a cumulative popcount per 64-bit block for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        self._ones = lengths_to_offsets(np.bitwise_count(self._blocks))

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        block = positions >> 6
        mask = ~(-1 << (positions & 63))
        return self._ones[block] + np.bitwise_count(
            self._blocks[block] & mask.view(np.uint64)
        )


class WaveletTree:
    """Wavelet tree for rank queries, using about as many bits as the sequence's entropy.

    Each node splits its symbol range at the frequency-weighted median, so frequent symbols have
    shallow leaves. Every symbol from 0 to the maximum must occur, and there must be at least two.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = lengths_to_offsets(np.bincount(sequence))
        self._levels = []
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        while len(low):
            sizes = self.smaller[high] - self.smaller[low]
            median = np.searchsorted(self.smaller, self.smaller[low] + sizes // 2)
            split = np.clip(median, low + 1, high - 1)
            is_right = sequence >= np.repeat(split, sizes)
            bits = BitVector(is_right)
            starts = lengths_to_offsets(sizes)[:-1]

            # The next level lists all left children, then all right children, excluding leaves.
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            children = np.where(is_internal, np.cumsum(is_internal) - 1, -1)
            self._levels.append(
                (bits, starts, bits.ones_before(starts), split, children)
            )
            in_next_level = np.repeat(
                is_internal, self.smaller[high] - self.smaller[low]
            )
            sequence = np.concatenate([sequence[~is_right], sequence[is_right]])[
                in_next_level
            ]
            low, high = low[is_internal], high[is_internal]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each of ``positions[:, i]``."""
        ranks = np.empty_like(positions)
        pending = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        for bits, starts, ones_at_start, split, children in self._levels:
            is_right = symbols >= split[node]
            ones = bits.ones_before(starts[node] + positions) - ones_at_start[node]
            positions = np.where(is_right, ones, positions - ones)
            node = children[node + is_right * len(split)]
            done = np.flatnonzero(node < 0)
            active = np.flatnonzero(node >= 0)
            if len(done):
                ranks[:, pending[done]] = positions.take(done, axis=1)
                pending = pending[active]
                node = node[active]
                symbols = symbols[active]
                positions = positions.take(active, axis=1)
            if not len(active):
                break
        return ranks


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and its longest common prefix (LCP) array.

    Each 0 is treated as a unique sequence terminator, so the number of rounds depends only on the
    longest sequence.
    """
    n, is_end = len(text), text == 0
    rank = np.where(is_end, np.cumsum(is_end), text + is_end.sum()).astype(np.int32) - 1
    levels = []
    while not levels or rank.max() < n - 1:
        prefix_len = 1 << len(levels)
        levels.append(rank)
        pairs = rank.astype(np.int64) * n
        pairs[:-prefix_len] += rank[prefix_len:]
        order = np.argsort(pairs)
        rank = np.empty(n, np.int32)
        rank[order] = lengths_to_offsets(np.diff(pairs[order]) != 0)

    lcp = np.zeros(n - 1, np.int32)
    for level, rank in reversed(list(enumerate(levels))):
        lcp += (rank[order[:-1] + lcp] == rank[order[1:] + lcp]) * np.int32(1 << level)
    return order, lcp


def _nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Return the index of each element's nearest smaller value in ``direction``.

    The first and last values must be the smallest, as they act as sentinels.
    """
    nearest = np.arange(len(values), dtype=np.int32) + direction
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest


class FMIndex:
    """A full-text index of sequences over the symbols 1, 2, ..., each of which must occur.

    Stores the Burrows-Wheeler transform as a wavelet tree, plus the LCP array used to shorten
    matches. Neither the text nor the suffix array is stored.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        text = np.insert(symbols, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._common = np.pad(lcp, 1, constant_values=-1)
        self._wider = np.stack(
            [_nearest_smaller(self._common, direction) for direction in (-1, 1)]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest indexed match starting at each position of each query.

        A match for query ``q`` must occur at least ``min_counts[q]`` times. Backward search runs on
        all queries in lockstep. Each step extends a match by one symbol or, failing that, shortens
        it to the next length with a wider suffix array interval.
        """
        statistics = np.zeros(len(symbols), np.int32)
        starts, pos = offsets[:-1], offsets[1:] - 1
        match_len = np.zeros(len(pos), np.int32)
        intervals = np.repeat([[0], [self._size]], len(pos), axis=1)
        while len(active := np.flatnonzero(pos >= starts)):
            starts = starts[active]
            pos = pos[active]
            match_len = match_len[active]
            min_counts = min_counts[active]
            intervals = intervals.take(active, axis=1)
            symbol = symbols[pos]
            extended = self._transform.smaller[symbol] + self._transform.rank(
                symbol, intervals
            )
            found = extended[1] - extended[0] >= min_counts
            shortened = ~found & (match_len > 0)
            boundary = np.where(
                self._common[intervals[0]] >= self._common[intervals[1]],
                intervals[0],
                intervals[1],
            )
            intervals = np.where(
                found,
                extended,
                np.where(shortened, self._wider[:, boundary], intervals),
            )
            match_len = np.where(shortened, self._common[boundary], match_len + found)
            statistics[pos] = match_len
            pos = pos - ~shortened
        return statistics
