"""Re-Pair compression (Larsson and Moffat, 2000) of one shard of token ids.

Frequent pairs of adjacent symbols are replaced by new symbols until none remain. Each pass
replaces every occurrence whose pair is more frequent than the two pairs that overlap it, so a few
dozen vectorized passes do the work of thousands of individual replacements.
"""

from dataclasses import dataclass

import numpy as np

from holdfast.llm.arrays import mix64, lengths_to_offsets, find_runs, sort_with_indices

# Storing a rule takes three integers, so replacing a less frequent pair saves no space.
MIN_PAIR_COUNT = 4


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``first_rule`` are token ids. Symbol ``first_rule + r``
    expands to ``lefts[r]`` followed by ``rights[r]``, for a total of ``lengths[r]`` tokens.
    """

    first_rule: int
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, expanding only overlapping symbols."""
        symbol_lengths = np.concatenate(
            [np.ones(self.first_rule, dtype=np.int64), self.lengths]
        )
        offsets = lengths_to_offsets(symbol_lengths.take(self.sequence))
        start, stop, _ = slice(start, stop).indices(offsets[-1])
        token_ids = np.empty(max(stop - start, 0), dtype=np.uint32)
        is_full_range = len(token_ids) == offsets[-1]
        symbol_slice = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, stop)
        )
        symbols = self.sequence[symbol_slice]
        offsets = offsets[symbol_slice] - start
        while len(symbols):
            if not is_full_range:
                in_range = (offsets < len(token_ids)) & (
                    offsets + symbol_lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            is_rule = symbols >= self.first_rule
            terminal_idx = np.flatnonzero(~is_rule)
            nonterminal_idx = np.flatnonzero(is_rule)
            token_ids[offsets[terminal_idx]] = symbols[terminal_idx]
            rules = symbols[nonterminal_idx] - self.first_rule
            offsets = offsets[nonterminal_idx]
            lefts = self.lefts.take(rules)
            symbols = np.concatenate([lefts, self.rights.take(rules)])
            offsets = np.concatenate([offsets, offsets + symbol_lengths.take(lefts)])
        return token_ids


def compress(token_ids: np.ndarray) -> Grammar:
    first_rule = int(token_ids.max(initial=0)) + 1
    sequence = token_ids.astype(np.int64)
    symbol_lengths = np.ones(first_rule, dtype=np.int64)
    lefts, rights = [sequence[:0]], [sequence[:0]]
    # An existing pair's count never increases, so only frequent and new pairs are recounted.
    is_candidate = np.ones(len(sequence), dtype=bool)
    while len(positions := np.flatnonzero(is_candidate[:-1])):
        pairs, pair_idx, ranks = _rank_pairs(
            sequence[positions] * len(symbol_lengths) + sequence[1:][positions]
        )
        selected = _select_replacements(positions, ranks)
        is_repeated = np.bincount(pair_idx[selected], minlength=len(pairs)) > 1
        if not is_repeated.any():
            break
        selected = selected[is_repeated[pair_idx[selected]]]
        replaced_positions = positions[selected]
        sequence[replaced_positions] = (
            len(symbol_lengths) - 1 + np.cumsum(is_repeated)
        )[pair_idx[selected]]
        left, right = np.divmod(pairs[is_repeated], len(symbol_lengths))
        lefts.append(left)
        rights.append(right)
        symbol_lengths = np.append(
            symbol_lengths, symbol_lengths[left] + symbol_lengths[right]
        )

        is_candidate[positions] = ranks > 0
        is_candidate[replaced_positions - 1] = True
        keep_mask = np.ones(len(sequence), dtype=bool)
        keep_mask[replaced_positions + 1] = False
        # Boolean indexing is faster for few removals; integer indexing is faster for many.
        indexer = (
            keep_mask
            if 32 * len(replaced_positions) < len(keep_mask)
            else np.flatnonzero(keep_mask)
        )
        sequence = sequence[indexer]
        is_candidate = is_candidate[indexer]
    arrays = (
        np.concatenate(lefts),
        np.concatenate(rights),
        symbol_lengths[first_rule:],
        sequence,
    )
    return Grammar(first_rule, *(array.astype(np.uint32) for array in arrays))


def _rank_pairs(pair_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the frequent pairs, along with the pair index and rank of each occurrence.

    Rank increases with frequency and is 0 for infrequent pairs. Ties are broken by hash, so all
    copies of a long passage are paired the same way and shrink by a third in each pass.
    """
    sorted_keys, order = sort_with_indices(pair_keys)
    starts, counts = find_runs(sorted_keys)
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    pairs = np.append(0, sorted_keys[starts[frequent]])
    ranks = np.append(0, counts[frequent] << 16 | mix64(pairs[1:]).astype(np.uint16))
    run_to_pair = np.zeros(len(counts), dtype=np.int32)
    run_to_pair[frequent] = np.arange(1, len(pairs))
    pair_idx = np.empty(len(order), dtype=np.int32)
    pair_idx[order] = np.repeat(run_to_pair, counts)
    return pairs, pair_idx, ranks.take(pair_idx)


def _select_replacements(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Select non-overlapping pairs to replace, taking every other one in a run of one symbol."""
    priorities = 2 * ranks - (positions & 1)
    is_disjoint = np.diff(positions) > 1
    is_increasing = priorities[1:] > priorities[:-1]
    is_selected = ranks > 0
    is_selected[1:] &= is_disjoint | is_increasing
    is_selected[:-1] &= is_disjoint | ~is_increasing
    return np.flatnonzero(is_selected)
