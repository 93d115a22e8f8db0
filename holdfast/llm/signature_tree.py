"""Signature tree for a set similarity self-join within one tile.

Each leaf stores one set as a bitmap. Each internal node stores the bitwise OR of its descendants'
bitmaps and the range of their set sizes. The bits shared by two nodes bound the overlap of any pair
of sets drawn from the two subtrees, so a single check can prune all of those pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from holdfast.llm.arrays import lengths_to_offsets, segment_ids, reduce_segments

BITS_PER_TOKEN = 8
MAX_LEAF_BITS = 2**26
_PAIR_BATCH_SIZE = 1024


class SignatureTree:
    """Array-backed binary tree rooted at node 1, where ``n`` has children ``2n`` and ``2n + 1``.

    Set ``i`` has ``sizes[i]`` elements. Its slice of ``tokens``, starting at ``offsets[i]``, must
    include every element it shares with another set.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        _, token_ids, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = frequencies[token_ids] > 1
        set_idx = segment_ids(np.diff(offsets))[is_shared]
        n_tokens = np.bincount(set_idx, minlength=len(sizes))
        self.tokens = np.cumsum(frequencies > 1)[token_ids[is_shared]] - 1
        self.offsets = lengths_to_offsets(n_tokens)
        # Sets with the same minimum token tend to be similar, so grouping them tightens the bounds.
        self.leaves = np.lexsort(
            (sizes, reduce_segments(np.minimum, self.tokens, self.offsets))
        )
        self.first_leaf = 1 << (len(sizes) - 1).bit_length()

        vocab_size = np.count_nonzero(frequencies > 1)
        n_bits = min(
            vocab_size, BITS_PER_TOKEN * n_tokens.max(), MAX_LEAF_BITS // len(sizes)
        )
        n_words = n_bits // 64 + 1
        self.bit_per_token = 64 * n_words >= vocab_size
        word, bit = np.divmod(self.tokens % (64 * n_words), 64)
        bitmaps = np.zeros((len(sizes), n_words), dtype=np.uint64)
        np.bitwise_or.at(
            bitmaps.ravel(), set_idx * n_words + word, (1 << bit).view(np.uint64)
        )

        self.bitmaps = self._upwards(bitmaps, np.bitwise_or)
        self.hidden = self._upwards(n_tokens - _popcount(bitmaps), np.maximum)
        self.smallest = self._upwards(sizes, np.minimum)
        self.largest = self._upwards(sizes, np.maximum)
        self.member = self._upwards(np.arange(len(sizes)), np.minimum)
        self.skip_within(np.arange(len(sizes)))

    def skip_within(self, groups: np.ndarray) -> None:
        """Skip pairs within the same group, including in any traversal already in progress."""
        self.group = self._upwards(
            groups, lambda left, right: np.where(left == right, left, -1)
        )

    def similar_pairs(self, threshold: Fraction) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (left set, right set, overlap) batches for pairs meeting the Jaccard threshold."""
        stack = [(self.first_leaf, np.array([[1], [1]]))]
        while stack:
            leaves_per_node, pairs = stack.pop()
            left_group, right_group = self.group[pairs]
            pairs = pairs[:, (left_group != right_group) | (left_group < 0)]
            overlap = self._most_overlap(pairs)
            is_candidate = self._reaches(threshold, pairs, overlap)
            pairs, overlap = pairs[:, is_candidate], overlap[is_candidate]
            if leaves_per_node > 1:
                child_pairs = self._children(pairs, leaves_per_node // 2)
                batch_starts = range(0, child_pairs.shape[1], _PAIR_BATCH_SIZE)
                stack += [
                    (leaves_per_node // 2, child_pairs[:, i : i + _PAIR_BATCH_SIZE])
                    for i in batch_starts
                ]
            elif len(overlap):
                if not self.bit_per_token:
                    overlap = np.array(
                        [self._overlap(*pair) for pair in self.member[pairs].T]
                    )
                is_similar = self._reaches(threshold, pairs, overlap)
                yield *self.member[pairs[:, is_similar]], overlap[is_similar]

    def _upwards(self, values: np.ndarray, combine) -> np.ndarray:
        """Aggregate values bottom-up. Padding repeats the last leaf, so it changes no aggregate."""
        level = values[self.leaves.take(np.arange(self.first_leaf), mode="clip")]
        levels = [level]
        while len(level) > 1:
            levels.append(level := combine(level[::2], level[1::2]))
        return np.concatenate([level, *reversed(levels)])

    def _children(self, pairs: np.ndarray, leaves_per_node: int) -> np.ndarray:
        """Return child node pairs, excluding symmetric duplicates and padding-only nodes."""
        child_pairs = (
            2 * pairs[:, :, None] + np.array([[[0, 0, 1, 1]], [[0, 1, 0, 1]]])
        ).reshape(2, -1)
        in_use = child_pairs[1] * leaves_per_node - self.first_leaf < len(self.leaves)
        return child_pairs[:, (child_pairs[0] <= child_pairs[1]) & in_use]

    def _most_overlap(self, pairs: np.ndarray) -> np.ndarray:
        """Return an upper bound on overlap: shared bits plus tokens lost to bit collisions."""
        shared_bits = _popcount(self.bitmaps[pairs[0]] & self.bitmaps[pairs[1]])
        return np.minimum(
            shared_bits + self.hidden[pairs].min(axis=0),
            self.largest[pairs].min(axis=0),
        )

    def _reaches(
        self, threshold: Fraction, pairs: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        union = self.smallest[pairs].sum(axis=0) - overlap
        return (overlap > 0) & (
            threshold.denominator * overlap >= threshold.numerator * union
        )

    def _overlap(self, *set_indices: int) -> int:
        left, right = (
            self.tokens[self.offsets[i] : self.offsets[i + 1]] for i in set_indices
        )
        return len(np.intersect1d(left, right, assume_unique=True))


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
