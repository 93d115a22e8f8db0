"""Training and inference for gradient-boosted trees on binned rows, within a single task.

Cross-validation models differ only in their held-out fold. They are trained together as the
*members* of one ensemble, so each array operation is vectorized across all of them.
"""

import itertools
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

# A feature's bins must fit in the ``Nodes.right_bins`` bitmask.
BINS = 32
LEAF_L2_PENALTY = 1.0
MIN_LEAF_HESSIAN = 1.0
MIN_GAIN = 1e-6
SEED = 1

_VISITS_PER_BATCH = 2**16
_ROWS_AT_ONCE = 2**14
# Minimum row counts, in total and per node, at which pairwise bundle histograms are faster.
_PAIRING_ROWS = 4096
_PAIRING_ROWS_PER_NODE = 400
_PAIRING_BATCH_SIZE = 4
_SPLIT_EVAL_BATCH_SIZE = 64
_LEVELS_PER_BATCH = 5
_WORD_BITS = 64


class BoostingParams(NamedTuple):
    """Hyperparameters of a boosted model."""

    rounds: int
    depth: int
    rate: float
    subsample: float
    min_leaf: int


@dataclass(frozen=True)
class Binning:
    """Bin edges for each numeric feature.

    If the last feature is categorical, ``categories`` lists the codes that get their own bin.
    All other codes share one final bin.
    """

    cuts: list[list[float]]
    categories: list[float]

    @classmethod
    def fit(cls, x: np.ndarray, last_is_category: bool) -> Self:
        cuts = []
        for column in x.T[: x.shape[1] - last_is_category]:
            values, counts = np.unique(column, return_counts=True)
            cut_idx = np.arange(len(values))
            if len(values) > BINS:
                ranks = np.arange(1, BINS) * len(x) / BINS
                cut_idx = np.unique(np.searchsorted(counts.cumsum(), ranks))
            cut_idx = cut_idx[cut_idx < len(values) - 1]
            cuts.append((values[cut_idx] / 2 + values[cut_idx + 1] / 2).tolist())
        codes, counts = np.unique(
            x[:, -1] if last_is_category else [], return_counts=True
        )
        return cls(cuts, codes[np.argsort(-counts, kind="stable")[: BINS - 1]].tolist())

    @property
    def sizes(self) -> list[int]:
        per_feature = [*self.cuts, self.categories] if self.categories else self.cuts
        return [len(values) + 1 for values in per_feature]

    def apply(self, x: np.ndarray) -> np.ndarray:
        bins = np.full(x.shape, len(self.categories), dtype=np.uint8)
        for feature, cuts in enumerate(self.cuts):
            bins[:, feature] = np.searchsorted(cuts, x[:, feature])
        for bin_idx, code in enumerate(self.categories):
            bins[x[:, -1] == code, -1] = bin_idx
        return bins


class Nodes(NamedTuple):
    """Tree nodes stored as parallel arrays.

    ``step`` is the offset to the left child. Rows whose bin is set in ``right_bins`` go to the
    right child, one node further. Both are 0 in a leaf, whose ``value`` is added to the margin.
    """

    feature: np.ndarray
    right_bins: np.ndarray
    step: np.ndarray
    value: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*parts)))

    def leaves(self, bins: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches from each root."""
        node_idx = np.repeat(roots[:, None], len(bins), axis=1)
        row_starts = np.arange(len(bins)) * bins.shape[1]
        while (step := take_unchecked(self.step, node_idx)).any():
            row_bins = take_unchecked(
                bins, row_starts + take_unchecked(self.feature, node_idx)
            )
            node_idx += step + (
                take_unchecked(self.right_bins, node_idx) >> row_bins & 1
            ).view(np.int32)
        return node_idx


class Ensemble(NamedTuple):
    """Priors and trees of all members. A member's trees have their roots at ``starts + member``."""

    priors: np.ndarray
    starts: np.ndarray
    nodes: Nodes

    def probabilities(
        self, bins: np.ndarray, member: int, rounds: Sequence[int]
    ) -> np.ndarray:
        """Return the member's predicted probability for every row after each of ``rounds``."""
        roots = self.starts[: max(rounds)] + member
        stages = np.array(rounds) - 1
        blocks = np.array_split(bins, len(bins) * len(roots) // _VISITS_PER_BATCH + 1)
        updates = (
            self.nodes.value[self.nodes.leaves(block, roots)] for block in blocks
        )
        margins = np.concatenate(
            [update.cumsum(axis=0)[stages] for update in updates], axis=1
        )
        return _sigmoid(self.priors[member] + margins)

    def leaf_sums(
        self, bins: np.ndarray, labels: np.ndarray, train_mask: np.ndarray, rate: float
    ) -> np.ndarray:
        """Replay boosting on these rows with fixed splits, summing gradient and Hessian by leaf."""
        sums = np.zeros((2, len(self.nodes.value)))
        margins = np.repeat(self.priors[:, None], len(bins), axis=1)
        for start, round_sums in zip(
            self.starts, np.split(sums, self.starts[1:], axis=1)
        ):
            leaves = (
                self.nodes.leaves(bins, start + np.arange(len(self.priors))) - start
            )
            for total, derivatives in zip(
                round_sums, _gradients_and_hessians(margins, labels)
            ):
                total += np.bincount(
                    leaves[train_mask], derivatives[train_mask], len(total)
                )
            margins += leaf_values(round_sums, rate)[leaves]
        return sums


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Take values at indices known to be valid, skipping bounds checks for speed."""
    return values.take(indices, axis, mode="wrap")


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    indices = (starts - sizes.cumsum() + sizes).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def leaf_values(sums: np.ndarray, rate: float) -> np.ndarray:
    """Compute a damped Newton step for each leaf."""
    return -rate * sums[0] / (sums[1] + LEAF_L2_PENALTY)


def grow_ensemble(
    binning: Binning,
    bins: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    shape: BoostingParams,
) -> Ensemble:
    """Boost on log loss, starting from the prior. ``train_mask`` selects each member's rows."""
    trees = [
        nodes
        for nodes, _ in _iter_boosting_rounds(binning, bins, labels, train_mask, shape)
    ]
    starts = np.cumsum([0, *(len(nodes.value) for nodes in trees[:-1])])
    return Ensemble(_prior_log_odds(labels, train_mask), starts, Nodes.joined(trees))


def predict_held_out(
    binning: Binning,
    bins: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    shape: BoostingParams,
    rounds: Collection[int],
) -> dict[int, np.ndarray]:
    """Return every member's probabilities for its held-out rows after each of ``rounds``.

    Training is the same as in ``grow_ensemble``. It also assigns held-out rows to leaves, so no
    tree is stored or traversed again.
    """
    held_out_idx = np.flatnonzero(~train_mask)
    priors = _prior_log_odds(labels, train_mask)[held_out_idx // len(bins)]
    update_sums = np.zeros(len(held_out_idx))
    staged = {}
    for round_num, (_, updates) in enumerate(
        _iter_boosting_rounds(binning, bins, labels, train_mask, shape), start=1
    ):
        update_sums += take_unchecked(updates, held_out_idx)
        if round_num in rounds:
            staged[round_num] = _sigmoid(priors + update_sums)
    return staged


def _prior_log_odds(labels: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
    return np.log(
        np.maximum(train_mask @ labels, 0.5)
        / np.maximum(train_mask @ (1 - labels), 0.5)
    )


def _iter_boosting_rounds(
    binning: Binning,
    bins: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    shape: BoostingParams,
) -> Iterator[tuple[Nodes, np.ndarray]]:
    """Yield each round's trees and their margin updates per member and row."""
    grower = _TreeGrower(binning, bins, shape)
    rng = np.random.default_rng(SEED)
    margins = np.repeat(_prior_log_odds(labels, train_mask)[:, None], len(bins), axis=1)
    grad_hess = np.empty(margins.shape, dtype=complex)
    labels = labels.astype(float)
    for _ in range(shape.rounds):
        sample_mask = train_mask & (rng.random(len(bins)) < shape.subsample)
        for member_grad_hess, margin in zip(grad_hess, margins):
            member_grad_hess.real, member_grad_hess.imag = _gradients_and_hessians(
                margin, labels
            )
        nodes, leaves = grower.trees(sample_mask, grad_hess)
        updates = take_unchecked(nodes.value, leaves)
        margins += updates
        yield nodes, updates


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins.clip(-700, 700)))


def _gradients_and_hessians(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probs = _sigmoid(margins)
    return probs - labels, probs * (1 - probs)


def _pack_bitset(mask: np.ndarray) -> np.ndarray:
    """Pack boolean masks into words of ``_WORD_BITS`` bits, with one bit per data row."""
    padded = np.zeros(
        (len(mask), -(-mask.shape[1] // _WORD_BITS) * _WORD_BITS), dtype=bool
    )
    padded[:, : mask.shape[1]] = mask
    return np.packbits(padded, axis=1).view(np.uint64)


def _build_bin_bitsets(bins: np.ndarray, binning: Binning) -> np.ndarray:
    """Build bitsets of the rows above each numeric bin and in each category, then an empty one."""
    comparisons = [np.less] * len(binning.cuts) + [np.equal]
    bitsets = [
        _pack_bitset(compare.outer(np.arange(size, dtype=np.uint8), column.copy()))
        for compare, size, column in zip(comparisons, binning.sizes, bins.T)
    ]
    return np.concatenate([*bitsets, np.zeros_like(bitsets[0][:1])])


class _NodeBitsets(NamedTuple):
    """Sparse bitsets of the rows in each node of a level. ``member`` identifies each node's tree.

    Each row is one bit, so a single operation splits a whole word of rows. A node stores only its
    non-zero words: ``sizes`` entries of ``bits``, beginning at ``starts``. ``places`` gives each
    word's index in ``drawn``, the bitset of sampled rows. ``order`` lists nodes in storage order.
    """

    drawn: np.ndarray
    places: np.ndarray
    bits: np.ndarray
    order: np.ndarray
    member: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_roots(cls, sample_mask: np.ndarray) -> Self:
        bits = _pack_bitset(np.ones_like(sample_mask))
        word_idx = np.arange(bits.size)
        member = np.arange(len(bits))
        sizes = np.full(*bits.shape)
        return cls(
            _pack_bitset(sample_mask),
            word_idx,
            bits.ravel(),
            member,
            member,
            member * sizes,
            sizes,
        )

    def by_word(self, node_values: np.ndarray) -> np.ndarray:
        return node_values[self.order].repeat(self.sizes[self.order])

    def children(self, is_split: np.ndarray, right_bits: np.ndarray) -> Self:
        """Build the next level's bitsets, given the rows routed to right children."""
        child_bits = np.concatenate([self.bits ^ right_bits, right_bits])
        (active_idx,) = (
            ((child_bits != 0).reshape(2, -1) & self.by_word(is_split))
            .ravel()
            .nonzero()
        )
        word_idx = self.places.take(active_idx, mode="wrap")
        bits = take_unchecked(child_bits, active_idx)
        bounds = np.array([self.starts, self.starts + self.sizes])[:, is_split, None]
        starts, ends = active_idx.searchsorted(
            (bounds + [0, len(right_bits)]).reshape(2, -1)
        )
        member = self.member[is_split].repeat(2)
        return _NodeBitsets(
            self.drawn, word_idx, bits, starts.argsort(), member, starts, ends - starts
        )

    def n_drawn(self) -> np.ndarray:
        counts = np.bitwise_count(
            self.bits & take_unchecked(self.drawn, self.places)
        ).astype(np.intp)
        totals = np.zeros_like(self.sizes)
        nonempty = self.order[self.sizes[self.order] > 0]
        totals[nonempty] = np.add.reduceat(counts, self.starts[nonempty])
        return totals

    def drawn_rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return the sampled row indices, grouped by node and ascending within each node."""
        entry_idx = spans(self.starts[nodes], self.sizes[nodes])
        word_idx = take_unchecked(self.places, entry_idx)
        mask_bytes = (
            take_unchecked(self.bits, entry_idx) & take_unchecked(self.drawn, word_idx)
        ).view(np.uint8)
        word_idx -= (self.member[nodes] * self.drawn.shape[1]).repeat(self.sizes[nodes])
        (byte_idx,) = (mask_bytes != 0).nonzero()
        (bit_idx,) = (
            np.unpackbits(take_unchecked(mask_bytes, byte_idx)).view(bool).nonzero()
        )
        return _subword_indices(_subword_indices(word_idx, byte_idx), bit_idx)


def _subword_indices(parent_idx: np.ndarray, local_idx: np.ndarray) -> np.ndarray:
    """Map local subword indices to global ones, where each parent word or byte has eight parts."""
    global_idx = take_unchecked(
        (parent_idx - np.arange(len(parent_idx))) << 3, local_idx >> 3
    )
    global_idx += local_idx
    return global_idx


def _decode_leaf_indices(
    step: np.ndarray, decisions: Sequence[np.ndarray], n_members: int, n_rows: int
) -> np.ndarray:
    """Decode each row's leaf index from one decision bit per level, set if the row went right."""
    lookup = np.arange(n_members)
    node_idx = lookup[:, None]
    for batch in itertools.batched(decisions, _LEVELS_PER_BATCH):
        lookup = np.arange(lookup.max() + 1)
        path_bits = np.zeros((n_members, n_rows), np.uint8)
        for decision in batch:
            offsets = step[lookup, None]
            lookup = (lookup[:, None] + offsets + (offsets > 0) * [0, 1]).ravel()
            path_bits += path_bits
            path_bits += np.unpackbits(decision.view(np.uint8), axis=1, count=n_rows)
        node_idx = take_unchecked(lookup, (node_idx << len(batch)) + path_bits)
    return node_idx if decisions else node_idx.repeat(n_rows, axis=1)


def _bundle_features(
    bins: np.ndarray, sizes: Sequence[int]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Pack features into an even number of *bundles*, each with at most ``BINS`` values.

    Features with few bins share a bundle. Also returns, for each bin of each feature, its indices
    among the values of all bundles.
    """
    bundles = np.zeros((len(bins), len(sizes) + 1), np.uint16)
    bundle_sizes = [1] * len(sizes)
    bin_indices = []
    for column, size in zip(bins.T, sizes):
        bundle = next(
            bundle
            for bundle, n_values in enumerate(bundle_sizes)
            if n_values * size <= BINS
        )
        bundles[:, bundle] += column * bundle_sizes[bundle]
        decoded_bins = np.arange(BINS) // bundle_sizes[bundle] % size
        bin_indices += [
            bundle * BINS + np.flatnonzero(decoded_bins == i) for i in range(size)
        ]
        bundle_sizes[bundle] *= size
    return (
        bundles[:, : np.concatenate(bin_indices).max() // (2 * BINS) * 2 + 2],
        bin_indices,
    )


class _TreeGrower:
    """Grows trees level by level from per-node histograms with one *cell* per (feature, bin)."""

    def __init__(self, binning: Binning, bins: np.ndarray, shape: BoostingParams):
        self.shape = shape
        self.edges = np.cumsum([0, *binning.sizes])
        self.cells = (bins + self.edges[:-1]).astype(np.min_scalar_type(self.edges[-1]))
        self.feature_of = np.repeat(
            np.arange(bins.shape[1], dtype=np.int32), binning.sizes
        )
        self.amounts, self.first_category = (
            len(binning.cuts),
            self.edges[len(binning.cuts)],
        )
        self.marks = _build_bin_bitsets(bins, binning)
        bundles, bin_indices = _bundle_features(bins, binning.sizes)
        self.pairs = bundles[:, ::2] * BINS + bundles[:, 1::2]
        self.lane_places = np.concatenate(bin_indices)
        self.cell_starts = np.cumsum([0, *map(len, bin_indices[:-1])])
        # A row's Hessian is at most 1/4, so the Hessian minimum may make row counts unnecessary.
        self.counts_rows = shape.min_leaf > 4 * MIN_LEAF_HESSIAN
        self.least = np.array(
            [MIN_LEAF_HESSIAN, shape.min_leaf][: 1 + self.counts_rows]
        )[:, None]

    def trees(
        self, sample_mask: np.ndarray, grad_hess: np.ndarray
    ) -> tuple[Nodes, np.ndarray]:
        """Grow one tree per member on its sampled rows; return the nodes and every row's leaf.

        ``grad_hess`` holds gradients in its real part and Hessians in its imaginary part, so one
        pass sums both.
        """
        level = _NodeBitsets.of_roots(sample_mask)
        active = np.arange(len(sample_mask))
        sums = self._sums(level, active, level.n_drawn(), grad_hess)
        totals = sums[..., : self.edges[1]].sum(axis=2)
        levels, decisions = [self._leaves(totals)], []
        while True:
            nodes, totals = levels[-1], totals[:, active]
            feature, right_bins, left = self._level_splits(sums, totals)
            nodes.feature[active], nodes.right_bins[active] = feature, right_bins
            if not len(split := np.flatnonzero(right_bins)):
                break
            nodes.step[active[split]] = (
                len(nodes.step) + 2 * np.arange(len(split)) - active[split]
            )
            totals = np.stack([left, totals - left], axis=2)[:, split].reshape(
                len(sums), -1
            )
            right_bits = self._going_right(level, nodes)
            decision = np.zeros_like(level.drawn)
            np.add.at(decision.ravel(), level.places, right_bits)
            levels.append(self._leaves(totals))
            decisions.append(decision)
            active = np.flatnonzero((totals[1:] - self.least >= self.least).all(axis=0))
            if len(decisions) == self.shape.depth or not len(active):
                break
            level = level.children(nodes.step > 0, right_bits)
            sums = self._child_sums(level, active, sums, split[active // 2], grad_hess)
        nodes = Nodes.joined(levels)
        return nodes, _decode_leaf_indices(nodes.step, decisions, *sample_mask.shape)

    def _leaves(self, totals: np.ndarray) -> Nodes:
        zeros = (
            np.zeros(totals.shape[1], dtype)
            for dtype in (np.int32, np.uint32, np.int32)
        )
        return Nodes(*zeros, leaf_values(totals, self.shape.rate))

    def _going_right(self, level: _NodeBitsets, nodes: Nodes) -> np.ndarray:
        """Return the bits of the level's rows that are routed to a right child."""
        is_numeric_split = (nodes.feature < self.amounts) & (nodes.step > 0)
        last_left = (
            self.edges[nodes.feature] + BINS - 1 - np.bitwise_count(nodes.right_bins)
        )
        cell = np.where(is_numeric_split, last_left, self.edges[-1])
        word_idx = level.by_word((cell - level.member) * self.marks.shape[1])
        word_idx += level.places
        right_bits = take_unchecked(self.marks, word_idx)
        if len(categorical_nodes := np.flatnonzero(nodes.feature >= self.amounts)):
            sizes = level.sizes[categorical_nodes]
            bitsets = self.marks[self.first_category : -1]
            entry_idx = spans(level.starts[categorical_nodes], sizes)
            goes_right = (
                nodes.right_bins[categorical_nodes] >> np.arange(len(bitsets))[:, None]
                & 1
                == 1
            )
            category_bits = bitsets.take(level.places[entry_idx], axis=1, mode="wrap")
            right_bits[entry_idx] = (
                category_bits * goes_right.repeat(sizes, axis=1)
            ).sum(axis=0)
        right_bits &= level.bits
        return right_bits

    def _child_sums(
        self,
        level: _NodeBitsets,
        active: np.ndarray,
        parent_sums: np.ndarray,
        parents: np.ndarray,
        grad_hess: np.ndarray,
    ) -> np.ndarray:
        """Build the smaller child's histogram and derive its sibling's by histogram subtraction."""
        sizes, left = level.n_drawn(), active & ~1
        smaller = left + (sizes[left + 1] < sizes[left])
        is_new_pair = np.concatenate([[True], left[1:] > left[:-1]])
        smaller_sums = self._sums(
            level, smaller[is_new_pair], sizes[smaller[is_new_pair]], grad_hess
        )
        sibling_sums = take_unchecked(parent_sums, parents[is_new_pair], axis=1)
        sibling_sums -= smaller_sums
        slots = is_new_pair.cumsum() - 1 + (smaller != active) * sibling_sums.shape[1]
        return take_unchecked(
            np.concatenate([smaller_sums, sibling_sums], axis=1), slots, axis=1
        )

    def _sums(
        self,
        level: _NodeBitsets,
        nodes: np.ndarray,
        sizes: np.ndarray,
        grad_hess: np.ndarray,
    ) -> np.ndarray:
        """Build per-node histograms of gradients, Hessians and, if needed, sampled row counts."""
        is_large = sizes >= _PAIRING_ROWS_PER_NODE
        is_large &= sizes @ is_large >= _PAIRING_ROWS
        sums = np.empty((2 + self.counts_rows, len(nodes), self.edges[-1]))
        for selected, aggregate, batch_size in (
            (np.flatnonzero(is_large), self._sums_by_pairs, _PAIRING_BATCH_SIZE),
            (np.flatnonzero(~is_large), self._sums_by_cells, len(nodes)),
        ):
            for start in range(0, len(selected), batch_size):
                batch = selected[start : start + batch_size]
                row = level.drawn_rows(nodes[batch])
                slot = np.arange(len(batch)).repeat(sizes[batch])
                flat_idx = (level.member[nodes[batch]] * grad_hess.shape[1]).repeat(
                    sizes[batch]
                )
                flat_idx += row
                sums[:, batch] = aggregate(
                    len(batch), slot, row, take_unchecked(grad_hess, flat_idx)
                )
        return sums

    def _sums_by_cells(
        self, count: int, node: np.ndarray, row: np.ndarray, grad_hess: np.ndarray
    ) -> np.ndarray:
        hist = np.zeros(count * self.edges[-1], dtype=complex)
        cell_idx = take_unchecked(self.cells, row, axis=0).T.astype(np.intp, order="C")
        cell_idx += node * self.edges[-1]
        for feature_cells in cell_idx:
            np.add.at(hist, feature_cells, grad_hess)
        row_counts = (
            [np.bincount(cell_idx.ravel(), minlength=len(hist))]
            if self.counts_rows
            else []
        )
        return np.array([hist.real, hist.imag, *row_counts]).reshape(
            -1, count, self.edges[-1]
        )

    def _sums_by_pairs(
        self, count: int, node: np.ndarray, row: np.ndarray, grad_hess: np.ndarray
    ) -> np.ndarray:
        """Compute the same sums in fewer passes by marginalizing a 2D histogram per bundle pair."""
        dtypes = [complex, np.intp][: 1 + self.counts_rows]
        hists = [
            np.zeros((self.pairs.shape[1], count * BINS**2), dtype) for dtype in dtypes
        ]
        for start in range(0, len(row), _ROWS_AT_ONCE):
            batch = slice(start, start + _ROWS_AT_ONCE)
            node_start = node[batch] * BINS**2
            for pair_idx, pair in enumerate(
                take_unchecked(self.pairs, row[batch], axis=0).T
            ):
                flat_idx = node_start + pair
                for hist, weights in zip(hists, (grad_hess[batch], 1)):
                    np.add.at(hist[pair_idx], flat_idx, weights)
        sums, *row_counts = (
            self._by_cell(hist.reshape(-1, count, BINS, BINS)) for hist in hists
        )
        return np.array([sums.real, sums.imag, *row_counts])

    def _by_cell(self, hists: np.ndarray) -> np.ndarray:
        marginals = np.stack(
            [np.einsum(spec, hists) for spec in ("pnab->npa", "pnab->npb")], axis=2
        )
        bundle_sums = take_unchecked(
            marginals.reshape(len(marginals), -1), self.lane_places, axis=1
        )
        return np.add.reduceat(bundle_sums, self.cell_starts, axis=1)

    def _level_splits(self, sums: np.ndarray, totals: np.ndarray) -> list[np.ndarray]:
        """Run ``_best_splits`` over a level in batches of nodes to limit memory use."""
        starts = range(0, totals.shape[1], _SPLIT_EVAL_BATCH_SIZE)
        batches = [slice(start, start + _SPLIT_EVAL_BATCH_SIZE) for start in starts]
        splits = [
            self._best_splits(sums[:, batch], totals[:, batch]) for batch in batches
        ]
        return [np.concatenate(parts, axis=-1) for parts in zip(*splits)]

    def _best_splits(
        self, sums: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's split feature, right-bin bitmask (0 for a leaf) and left child sums.

        Categories are sorted by their Newton step, so the best subset is also a threshold split.
        """
        ordered = sums.copy()
        categories = sums[..., self.first_category :]
        order = leaf_values(categories, 1).argsort(axis=1, kind="stable")
        nodes = np.arange(len(order))
        ordered[..., self.first_category :] = categories[:, nodes[:, None], order]
        ordered[..., self.edges[1:-1]] -= totals[..., None]
        left = ordered.cumsum(axis=2)
        right = np.subtract(totals[..., None], left, out=ordered)
        is_valid = (np.minimum(left[1:], right[1:]) >= self.least[..., None]).all(
            axis=0
        )
        scores = _structure_score(left)
        scores += _structure_score(right)
        scores *= is_valid
        best = scores.argmax(axis=1)

        feature = self.feature_of[best]
        last_left = best - self.edges[feature]
        right_categories = (
            (np.arange(order.shape[1]) > last_left[:, None]) << order
        ).sum(axis=1)
        right_bins = np.where(
            best < self.first_category, -2 << last_left, right_categories
        )
        right_bins *= scores[nodes, best] - _structure_score(totals) > MIN_GAIN
        return feature, right_bins.astype(np.uint32), left[:, nodes, best]


def _structure_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] * sums[0] / (sums[1] + LEAF_L2_PENALTY)
