"""Task-local classification tree routines: class histograms, split finding and traversal.

Rows are encoded as *codes*, with ``2 * bin + label`` for each feature. Every random draw is a hash
of the tree and the row or node, so trees are deterministic regardless of how work is partitioned.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple, Self

import numpy as np

from holdfast.learning.trees import BINS, SEED, take_unchecked, spans

# A row goes to ``child``, or to ``child + 1`` if its bin exceeds the threshold ``cut``. A leaf
# points to itself, and ``share`` is its churn rate.
NODE_DTYPE = np.dtype(
    [("feature", "<i4"), ("cut", "u1"), ("child", "<i4"), ("share", "<f8")]
)

_NUM_FEATURE_SUBSETS = 2**14
_POISSON_CDF_THRESHOLDS = np.cumsum(
    [2**64 / math.e / math.factorial(n) for n in range(12)]
).astype("u8")
_LEVELS_PER_BATCH = 4
_ROWS_AT_ONCE = 2**15
_SPLIT_EVAL_BATCH_SIZE = 128
_SCORING_BATCH_SIZE = 2**14


def _gini(stayed: np.ndarray, left: np.ndarray) -> np.ndarray:
    return 1 - stayed * stayed - left * left


def _entropy(*shares: np.ndarray) -> np.ndarray:
    return -sum(p * (np.log(p + (p == 0)) / math.log(2)) for p in shares)


IMPURITIES = {"gini": _gini, "entropy": _entropy}


class ForestParams(NamedTuple):
    """Forest hyperparameters. Unless ``bagged`` is set, each tree uses all rows and features."""

    trees: int
    criterion: str
    min_leaf: int
    depth: int
    bagged: bool

    def weights(self, tree: int, lots: np.ndarray) -> np.ndarray:
        """Return how many times each row appears in the tree's bootstrap sample."""
        if not self.bagged:
            return np.ones(len(lots))
        draws = _splitmix64(
            lots.view(np.uint64) ^ _splitmix64(np.array([tree + SEED], np.uint64))
        )
        return (
            (draws > _POISSON_CDF_THRESHOLDS[:, None])
            .sum(axis=0, dtype=np.uint8)
            .astype(float)
        )

    def features(
        self, tree: np.ndarray, heap_idx: np.ndarray, width: int
    ) -> np.ndarray:
        """Return the candidate split features, with one column per node."""
        if not self.bagged:
            return np.broadcast_to(np.arange(width)[:, None], (width, len(tree)))
        subset_idx = (
            _splitmix64((tree << 32 | heap_idx).view(np.uint64)) % _NUM_FEATURE_SUBSETS
        )
        return _sample_feature_subsets(width).take(subset_idx.view(np.int64), axis=1)


class Subtree(NamedTuple):
    """A node and its descendants.

    ``place`` is the node's heap index: the root is 1, and node n has children 2n and 2n + 1.
    ``path`` holds the feature, threshold and side (1 for right) of each split from the root.
    """

    tree: int
    size: int
    place: int = 1
    path: tuple[tuple[int, int, int], ...] = ()

    def child(self, feature: int, threshold: int, side: int, size: int) -> Self:
        return Subtree(
            self.tree,
            size,
            2 * self.place + side,
            (*self.path, (feature, threshold, side)),
        )

    def rows(
        self, shape: ForestParams, codes: np.ndarray, lots: np.ndarray
    ) -> list[np.ndarray]:
        """Return the indices and weights of the in-bag rows that reach this subtree."""
        rows = find_rows_on_path(self.path, codes)
        weights = shape.weights(self.tree, lots[rows])
        in_bag_idx = np.flatnonzero(weights > 0)
        return [rows[in_bag_idx], weights[in_bag_idx]]


class _RowGroups(NamedTuple):
    """Group IDs and sizes, with row indices and weights concatenated in group order."""

    numbers: np.ndarray
    sizes: np.ndarray
    row: np.ndarray
    weight: np.ndarray


def find_rows_on_path(path: Sequence[Sequence[int]], codes: np.ndarray) -> np.ndarray:
    on_path = np.ones(len(codes), dtype=bool)
    for feature, threshold, side in path:
        on_path &= (codes[:, feature] > 2 * threshold + 1) == bool(side)
    return np.flatnonzero(on_path)


def class_counts(
    codes: np.ndarray,
    row: np.ndarray,
    weight: np.ndarray,
    sizes: Sequence[int],
    tried: np.ndarray,
) -> np.ndarray:
    """Sum weights by node, candidate feature, bin and label. Rows must be ordered by node."""
    counts = np.empty((len(sizes), len(tried), BINS, 2))
    flat_codes = codes.ravel("F")
    node_offsets = (np.arange(len(sizes)) * 2 * BINS).repeat(sizes)
    for feature_counts, column_offsets in zip(
        counts.swapaxes(0, 1), tried * len(codes)
    ):
        flat_idx = column_offsets.repeat(sizes)
        flat_idx += row
        np.add(node_offsets, take_unchecked(flat_codes, flat_idx), out=flat_idx)
        feature_counts[:] = np.bincount(flat_idx, weight, feature_counts.size).reshape(
            feature_counts.shape
        )
    return counts


def find_best_splits(
    counts: np.ndarray, criterion: str, query_nodes: np.ndarray, min_leaf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the best split for each of ``query_nodes``.

    Return the positions in ``query_nodes`` with positive gain, along with each split's candidate
    feature index, threshold and child class counts. A node may be listed several times, each with
    its own ``min_leaf``. Only non-empty bins are evaluated. Ties go to the first feature and the
    lowest threshold.
    """
    retained, churned = counts.reshape(-1, 2).T
    bin_idx = np.flatnonzero(retained + churned > 0)
    histogram_idx = bin_idx // BINS
    totals = np.einsum("nbc->cn", counts[:, 0])
    node, histogram_totals = histogram_idx // counts.shape[1], totals.repeat(
        counts.shape[1], axis=1
    )
    left_counts = np.array([retained[bin_idx], churned[bin_idx]]).cumsum(axis=1)
    right_counts = (
        take_unchecked(histogram_totals.cumsum(axis=1), histogram_idx, axis=1)
        - left_counts
    )
    left_counts = take_unchecked(totals, node, axis=1) - right_counts
    min_child_size = np.minimum(np.add(*left_counts), np.add(*right_counts))
    valid_idx = np.flatnonzero(min_child_size >= min_leaf.min())
    bin_idx, node, left_counts, right_counts = (
        take_unchecked(array, valid_idx, axis=-1)
        for array in (bin_idx, node, left_counts, right_counts)
    )

    impurity = IMPURITIES[criterion]
    sizes = np.maximum(sum(totals), 1)
    gain = take_unchecked(impurity(*totals / sizes), node)
    sizes = take_unchecked(sizes, node)
    for side_counts in (left_counts, right_counts):
        size = side_counts[0] + side_counts[1]
        gain -= size / sizes * impurity(*side_counts / size)
    gains, leaf_sizes = np.zeros((2, len(counts), counts.shape[1] * BINS))
    gains.ravel()[bin_idx], leaf_sizes.ravel()[bin_idx] = gain, take_unchecked(
        min_child_size, valid_idx
    )
    gains = take_unchecked(gains, query_nodes, axis=0)
    gains *= take_unchecked(leaf_sizes, query_nodes, axis=0) >= min_leaf[:, None]
    best_splits = gains.argmax(axis=1)
    split_idx = np.flatnonzero(gains[np.arange(len(query_nodes)), best_splits] > 0)
    best_idx = bin_idx.searchsorted(
        (query_nodes * gains.shape[1] + best_splits)[split_idx]
    )
    child_counts = np.stack(
        [left_counts[:, best_idx], right_counts[:, best_idx]], axis=2
    )
    return split_idx, *np.divmod(best_splits[split_idx], BINS), child_counts


def grow_subtrees(
    branches: Sequence[Subtree],
    shape: ForestParams,
    codes: np.ndarray,
    lots: np.ndarray,
    min_leaf_sizes: Sequence[int] | None = None,
) -> Iterator[tuple[np.ndarray, int]]:
    """Grow the subtrees together level by level, yielding each one's nodes and maximum depth.

    ``min_leaf_sizes`` sets the minimum leaf size per subtree, and a subtree may be repeated with
    different sizes. While those variants choose the same splits, their nodes share one *group* of
    rows, whose histogram is computed only once.
    """
    codes, min_leaf = np.asfortranarray(codes), np.full(
        len(branches), min_leaf_sizes or shape.min_leaf
    )
    group_by_subtree = {subtree: i for i, subtree in enumerate(dict.fromkeys(branches))}
    samples = [subtree.rows(shape, codes, lots) for subtree in group_by_subtree]
    row, weight = map(np.concatenate, zip(*samples))
    tree, heap_idx = np.array(
        [(subtree.tree, subtree.place) for subtree in group_by_subtree]
    ).T
    sizes = np.array([len(rows) for rows, _ in samples])
    group_class_idx = (2 * np.arange(len(sizes))).repeat(sizes) + (
        take_unchecked(codes[:, 0], row) & 1
    )
    totals = np.bincount(group_class_idx, weight, 2 * len(sizes)).reshape(-1, 2).T
    subtree_idx = np.arange(len(branches))
    group = np.array([group_by_subtree[subtree] for subtree in branches])
    can_split = _is_splittable(totals[:, group], heap_idx[group], min_leaf, shape.depth)
    active_groups = np.unique(group[can_split])
    active_idx = spans((sizes.cumsum() - sizes)[active_groups], sizes[active_groups])
    groups = _RowGroups(
        active_groups,
        sizes[active_groups],
        take_unchecked(row, active_idx),
        take_unchecked(weight, active_idx),
    )
    levels, level_offset = [], 0
    while len(subtree_idx):
        nodes = np.zeros(len(subtree_idx), NODE_DTYPE)
        nodes["cut"], nodes["child"] = BINS, level_offset + np.arange(len(subtree_idx))
        nodes["share"] = (totals[1] / np.maximum(sum(totals), 1))[group]
        levels.append((nodes, subtree_idx, heap_idx[group]))
        level_offset += len(subtree_idx)
        if not can_split.any():
            break

        group_pos = np.empty(len(heap_idx), dtype=np.intp)
        group_pos[groups.numbers] = np.arange(len(groups.numbers))
        active_nodes = np.flatnonzero(can_split)[
            group_pos[group[can_split]].argsort(kind="stable")
        ]
        query_groups = group_pos[group[active_nodes]]
        tree = tree[groups.numbers]
        heap_idx = heap_idx[groups.numbers]
        candidate_features = shape.features(tree, heap_idx, codes.shape[1])
        node_min_leaf = min_leaf[subtree_idx[active_nodes]]
        split_idx, feature_slot, threshold, child_counts = _find_level_splits(
            codes,
            groups,
            candidate_features,
            shape.criterion,
            query_groups,
            node_min_leaf,
        )

        parents = active_nodes[split_idx]
        parent_groups = query_groups[split_idx]
        feature = candidate_features[feature_slot, parent_groups]
        nodes["feature"][parents], nodes["cut"][parents] = feature, threshold
        nodes["child"][parents] = level_offset + 2 * np.arange(len(parents))
        _, unique_idx, inverse_idx = np.unique(
            (parent_groups * len(candidate_features) + feature_slot) * BINS + threshold,
            return_index=True,
            return_inverse=True,
        )
        subtree_idx = subtree_idx[parents].repeat(2)
        group = (2 * inverse_idx[:, None] + [0, 1]).ravel()
        parent_groups = parent_groups[unique_idx]
        totals = child_counts[:, unique_idx].reshape(2, -1)
        tree = tree[parent_groups].repeat(2)
        heap_idx = (2 * heap_idx[parent_groups, None] + [0, 1]).ravel()

        can_split = _is_splittable(
            totals[:, group], heap_idx[group], min_leaf[subtree_idx], shape.depth
        )
        if can_split.any():
            is_child_active = (
                np.bincount(group[can_split], minlength=len(heap_idx)).reshape(-1, 2)
                > 0
            )
            groups = _partition_rows(
                codes,
                groups,
                parent_groups,
                feature[unique_idx],
                threshold[unique_idx],
                is_child_active,
            )

    nodes, subtree_idx, heap_idx = map(np.concatenate, zip(*levels))
    keep_mask = _prune(nodes, [len(level) for level, _, _ in levels])
    local_idx = np.empty(len(nodes), dtype=np.int32)
    for node_idx in np.split(
        subtree_idx.argsort(kind="stable"), np.bincount(subtree_idx).cumsum()[:-1]
    ):
        node_idx = node_idx[keep_mask[node_idx]]
        local_idx[node_idx] = np.arange(len(node_idx))
        subtree_nodes = nodes.take(node_idx)
        subtree_nodes["child"] = local_idx[subtree_nodes["child"]]
        yield subtree_nodes, int(heap_idx[node_idx[-1]]).bit_length() - 1


def predict_leaf_probabilities(
    nodes: np.ndarray, codes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the churn probability of the leaf that each row reaches."""
    node_arrays = _links(nodes)
    is_internal = nodes["cut"] < BINS
    leaves = np.zeros(len(rows), dtype=np.intp)
    for active_idx in np.array_split(
        np.arange(len(rows)), len(rows) // _SCORING_BATCH_SIZE + 1
    ):
        node, row_offsets = (
            np.zeros_like(active_idx),
            take_unchecked(rows, active_idx) * codes.shape[1],
        )
        while len(active_idx):
            for _ in range(_LEVELS_PER_BATCH):
                node = _descend_one_level(codes, row_offsets, node, *node_arrays)
            leaves[active_idx] = node
            internal_idx = np.flatnonzero(take_unchecked(is_internal, node))
            active_idx, node, row_offsets = (
                take_unchecked(array, internal_idx)
                for array in (active_idx, node, row_offsets)
            )
    return nodes["share"][leaves]


def _is_splittable(
    totals: np.ndarray, heap_idx: np.ndarray, min_leaf: np.ndarray, depth: int
) -> np.ndarray:
    """Return whether each node is worth splitting within the leaf size and depth limits.

    Each class needs enough rows to be predicted by a leaf, or all descendants would be pruned.
    """
    retained, churned = totals
    can_predict_both = (2 * retained >= min_leaf) & (2 * churned > min_leaf)
    return (
        can_predict_both & (retained + churned >= 2 * min_leaf) & (heap_idx < 2**depth)
    )


def _find_level_splits(
    codes: np.ndarray,
    groups: _RowGroups,
    tried: np.ndarray,
    criterion: str,
    query_groups: np.ndarray,
    min_leaf: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Run ``find_best_splits`` for one tree level, batching groups to limit histogram memory."""
    _, sizes, row, weight = groups
    offsets = np.append(0, sizes.cumsum())
    batch_ids = (sizes + 2 * BINS).cumsum() // _ROWS_AT_ONCE
    results, counts, n_evaluated = [], [], 0
    for start, end in itertools.pairwise(
        [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(sizes)]
    ):
        batch = slice(start, end)
        row_slice = slice(offsets[start], offsets[end])
        counts.append(
            class_counts(
                codes, row[row_slice], weight[row_slice], sizes[batch], tried[:, batch]
            )
        )
        if end - n_evaluated >= _SPLIT_EVAL_BATCH_SIZE or end == len(sizes):
            batch = slice(*query_groups.searchsorted([n_evaluated, end]))
            split_idx, *split_info = find_best_splits(
                np.concatenate(counts),
                criterion,
                query_groups[batch] - n_evaluated,
                min_leaf[batch],
            )
            results.append((batch.start + split_idx, *split_info))
            counts, n_evaluated = [], end
    return tuple(map(np.hstack, zip(*results)))


def _partition_rows(
    codes: np.ndarray,
    groups: _RowGroups,
    parent_groups: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    is_child_active: np.ndarray,
) -> _RowGroups:
    """Partition rows into child groups, keeping only the active children.

    Split n divides the group at ``parent_groups[n]`` into groups 2n and 2n + 1.
    """
    _, sizes, row, weight = groups
    is_extra_split = np.diff(parent_groups, prepend=-1) == 0
    split_idx = np.full(len(sizes), -1)
    split_idx[parent_groups[~is_extra_split]] = np.flatnonzero(~is_extra_split)
    # If a group has multiple splits, duplicate its rows for each additional split.
    if len(repeated_groups := parent_groups[is_extra_split]):
        copy_idx = spans(
            (sizes.cumsum() - sizes)[repeated_groups], sizes[repeated_groups]
        )
        row, weight = (
            np.append(array, take_unchecked(array, copy_idx)) for array in (row, weight)
        )
        split_idx = np.append(split_idx, np.flatnonzero(is_extra_split))
        sizes = np.append(sizes, sizes[repeated_groups])
    flat_idx = (feature[split_idx] * len(codes)).repeat(sizes)
    flat_idx += row
    goes_right = take_unchecked(codes.ravel("F"), flat_idx) > (
        2 * threshold[split_idx] + 1
    ).astype(np.uint8).repeat(sizes)
    keep_mask = (is_child_active[split_idx].T & (split_idx >= 0)).ravel()
    group_ids = np.append(2 * split_idx, 2 * split_idx + 1)
    sizes = np.append(sizes, sizes)
    active_idx = np.flatnonzero(
        np.append(~goes_right, goes_right) & keep_mask.repeat(sizes)
    )
    sizes = np.diff(active_idx.searchsorted(sizes.cumsum()[keep_mask]), prepend=0)
    row, weight = (array.take(active_idx, mode="wrap") for array in (row, weight))
    return _RowGroups(group_ids[keep_mask], sizes, row, weight)


def _prune(nodes: np.ndarray, level_sizes: Sequence[int]) -> np.ndarray:
    """Collapse subtrees that predict a single class in place; return a mask of remaining nodes."""
    keep_mask = np.ones(len(nodes), dtype=bool)
    for level in reversed(np.split(np.arange(len(nodes)), np.cumsum(level_sizes)[:-1])):
        internal_idx = level[nodes["cut"][level] < BINS]
        children = nodes["child"][internal_idx] + np.array([[0], [1]])
        can_prune = np.equal(*nodes["share"][children] > 0.5) & (
            nodes["cut"][children] == BINS
        ).all(0)
        (
            nodes["cut"][internal_idx[can_prune]],
            nodes["child"][internal_idx[can_prune]],
        ) = (BINS, internal_idx[can_prune])
        keep_mask[children[:, can_prune]] = False
    return keep_mask


def _links(nodes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each node's split feature, highest code routed left, and left child index."""
    return (
        nodes["feature"].astype(np.intp),
        2 * nodes["cut"] + 1,
        nodes["child"].astype(np.intp),
    )


def _descend_one_level(
    codes: np.ndarray, row_offsets: np.ndarray, node: np.ndarray, *node_arrays
) -> np.ndarray:
    feature, max_left_code, child = (
        take_unchecked(array, node) for array in node_arrays
    )
    feature += row_offsets
    child += take_unchecked(codes, feature) > max_left_code
    return child


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each value."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@cache
def _sample_feature_subsets(width: int) -> np.ndarray:
    permutations = (
        np.random.default_rng(SEED)
        .random((width, _NUM_FEATURE_SUBSETS))
        .argsort(axis=0)
    )
    return permutations[: math.ceil(math.sqrt(width))].copy()
