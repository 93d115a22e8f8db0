"""An FM-index (Ferragina and Manzini, 2000) over one shard of symbols, with batched search."""

import numpy as np

from holdfast.llm.arrays import lengths_to_offsets, find_runs, sort_with_indices

SUFFIX_SAMPLE_INTERVAL = 16


class BitVector:
    """A packed bit vector with a cumulative popcount per machine word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words))

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self.ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & low_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, starting from the least significant bit.

    Each level partitions the symbols by one bit, zeros left and ones right, so the leaves are in
    sorted order. Descending by rank maps a position to the number of smaller symbols plus the
    number of equal symbols before that position.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for bit in range((alphabet - 1).bit_length()):
            is_set = symbols & (1 << bit) != 0
            zeros = np.compress(~is_set, symbols)
            ones = np.compress(is_set, symbols)
            self.levels.append((BitVector(is_set), len(zeros)))
            symbols = np.concatenate([zeros, ones])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to its leaf position for a symbol, by default the one stored there."""
        for bit, (level, n_zeros) in enumerate(self.levels):
            is_set = (
                level.bits(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            n_ones = level.rank(positions)
            positions = np.where(is_set, n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of symbols from 1 to ``alphabet - 1``, in a wavelet tree.

    A row is an index into the sorted suffixes. The suffix array is sampled: only entries that are
    a multiple of ``SUFFIX_SAMPLE_INTERVAL`` are stored.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        terminated = np.append(symbols, 0).astype(np.min_scalar_type(alphabet))
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self.n_rows = len(terminated)
        self.transform = WaveletTree(terminated[suffix_array - 1], alphabet)
        self.sampled_rows = BitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each pattern in ``symbols``.

        Runs backward search on all patterns at once. A pattern leaves the active set as soon as
        its row range is empty.
        """
        row_ranges = np.tile([[0], [self.n_rows]], len(starts))
        active = np.flatnonzero(lengths)
        remaining = lengths.copy()
        while len(active):
            remaining[active] -= 1
            symbol = symbols[starts[active] + remaining[active]]
            row_ranges[:, active] = lo, hi = self.transform.sorted_rank(
                row_ranges[:, active], symbol
            )
            active = active[(hi > lo) & (remaining[active] > 0)]
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix start position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), dtype=np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self.sampled_rows.bits(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled_rows.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.sorted_rank(rows[~is_sampled])
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``symbols`` must end with a unique 0 sentinel.

    The first pass sorts by as many symbols as fit in one key. Each later pass doubles the prefix
    length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(max((63 - size.bit_length()) // symbol_bits, 1), size)
    keys = symbols.astype(np.int64)
    for step in range(1, prefix_length):
        keys <<= symbol_bits
        keys[:-step] |= symbols[step:]
    suffix_array, ranks = np.empty((2, size), dtype=np.int64)
    rows = tied = np.arange(size)
    while len(rows):
        keys, order = sort_with_indices(keys)
        suffix_array[rows] = tied = tied[order]
        starts, counts = find_runs(keys)
        ranks[tied] = group_ranks = np.repeat(rows[starts], counts)
        unresolved = np.flatnonzero(np.repeat(counts > 1, counts))
        rows, tied = rows[unresolved], tied[unresolved]
        keys = group_ranks[unresolved] * size + ranks[tied + prefix_length]
        prefix_length *= 2
    return suffix_array
