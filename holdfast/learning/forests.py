"""Decision trees and random forests, trained on all rows and stored as a DataFrame of subtrees.

A fully grown tree has about one node per five rows, so a forest does not fit in driver memory, and
running one job per level is mostly overhead. Spark therefore aggregates class counts only for nodes
with too many rows for a single task. The rows of each smaller node are shuffled to one task, which
grows the entire subtree. Scoring pairs each block of rows with each bundle of subtrees (a tile) and
sums the resulting votes.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from holdfast.learning import branches
from holdfast.learning.branches import NODE_DTYPE, Subtree, ForestParams
from holdfast.learning.trees import BINS, Binning
from holdfast.shipping import ship_package
from holdfast.sources.scratch import checkpoint

# As in MLlib, this sample is used only to compute bin thresholds.
BINNING_SAMPLE_ROWS = 10_000
ROWS_PER_BRANCH = 500_000
# A visit is one row processed by one tree.
VISITS_PER_TASK = 4_000_000
VISITS_PER_PASS_TASK = 1_000_000
VISITS_PER_TILE = 20_000_000
ROWS_PER_TILE = 1_000_000
NODES_PER_TILE = 4_000_000
# Each train-and-score task gets its own copy of the rows, amortised over at least this many trees.
TREES_PER_REPLICA = 64

_VISITS_PER_BATCH = 2**18
# Votes are fixed-point integers so that totals do not depend on summation order.
_VOTE_SCALE = 2**42
_SUBTREE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "path": pa.list_(pa.list_(pa.int32())),
        "depth": pa.int32(),
        "n_leaves": pa.int64(),
        "nodes": pa.binary(),
    }
)

Batches = Iterator[pa.RecordBatch]


class BinnedRows(NamedTuple):
    """Reusable training data: ``blocks`` of packed bin ``codes`` and row hashes (``lots``)."""

    binning: Binning
    blocks: DataFrame
    n_rows: int

    @classmethod
    def of(cls, vectors: DataFrame) -> Self:
        ship_package()
        train_df = vectors.select(
            vector_to_array("features").alias("x"), "label", "lot"
        )
        sample = (
            train_df.orderBy("lot")
            .limit(BINNING_SAMPLE_ROWS)
            .toArrow()["x"]
            .combine_chunks()
        )
        binning = Binning(
            [_compute_bin_thresholds(column) for column in _to_matrix(sample).T], []
        )

        def pack_partition(batches: Batches) -> Batches:
            for batch in batches:
                codes = 2 * binning.apply(_to_matrix(batch["x"]))
                codes += batch["label"].to_numpy().astype(np.uint8)[:, None]
                yield pa.record_batch(_pack_block(codes, batch["lot"].to_numpy()))

        blocks = checkpoint(
            train_df.mapInArrow(pack_partition, "codes binary, lots binary")
        )
        return cls(binning, blocks, vectors.count())

    def for_pass(self, trees: int) -> DataFrame:
        """Coalesce the blocks to suit the workload of one pass for the given number of trees."""
        return self.blocks.coalesce(
            max(1, math.ceil(self.n_rows * trees / VISITS_PER_PASS_TASK))
        )


@dataclass(eq=False)
class ForestModel(Model):
    """A fitted decision tree or forest with the same accessors as MLlib's tree models."""

    binning: Binning
    shape: ForestParams
    branches: DataFrame
    numNodes: int
    depth: int

    def __post_init__(self) -> None:
        super().__init__()

    @property
    def trees(self) -> range:
        """The tree IDs in the ``tree`` column of ``branches``."""
        return range(self.shape.trees)

    @property
    def getNumTrees(self) -> int:
        return self.shape.trees

    def getMaxDepth(self) -> int:
        return self.shape.depth

    def getImpurity(self) -> str:
        return self.shape.criterion

    def first(self, trees: int) -> Self:
        """Return a forest of the first ``trees`` trees, equivalent to refitting with that count."""
        if trees == self.shape.trees:
            return self
        subtrees_df = self.branches.filter(F.col("tree") < trees)
        shape = self.shape._replace(trees=trees)
        return replace(
            self,
            shape=shape,
            branches=subtrees_df,
            **_compute_tree_stats(subtrees_df, trees),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.score_coded(with_bin_codes(dataset, self.binning), dataset.count())

    def score_coded(self, binned_df: DataFrame, n_rows: int) -> DataFrame:
        """Score the output of ``with_bin_codes``, replacing ``_codes`` with ``probability``."""
        votes_df = self._votes(binned_df.select("_codes"), n_rows)
        churn_prob = F.col("_votes") / (_VOTE_SCALE * self.shape.trees)
        return (
            binned_df.join(votes_df.hint("merge"), "_codes", "left")
            .withColumn(
                "probability", array_to_vector(F.array(1 - churn_prob, churn_prob))
            )
            .drop("_codes", "_votes")
        )

    def _votes(self, rows: DataFrame, n_rows: int) -> DataFrame:
        """Sum ``_votes`` across all trees for each distinct value of ``_codes``."""
        n_blocks = max(1, math.ceil(n_rows / ROWS_PER_TILE))
        visits_per_block = n_rows * self.shape.trees / n_blocks
        n_bundles = math.ceil(
            max(self.numNodes / NODES_PER_TILE, visits_per_block / VISITS_PER_TILE)
        )

        def replicate_to_tiles(
            df: DataFrame, first_tile: Column, n_tiles: int, step: int
        ) -> GroupedData:
            tile_ids = F.sequence(
                first_tile, first_tile + (n_tiles - 1) * step, F.lit(step)
            )
            replicated_df = df.withColumn("tile", F.explode(tile_ids))
            return replicated_df.repartitionById(n_blocks * n_bundles, "tile").groupBy(
                "tile"
            )

        block_id = F.pmod(F.hash("_codes"), n_blocks)
        bundle_id = (F.col("tree") + F.pmod(F.hash("path"), n_bundles)) % n_bundles
        return (
            replicate_to_tiles(rows, block_id * n_bundles, n_bundles, 1)
            .cogroup(replicate_to_tiles(self.branches, bundle_id, n_blocks, n_bundles))
            .applyInArrow(_compute_votes, "_codes binary, _votes bigint")
            .groupBy("_codes")
            .agg(F.sum("_votes").alias("_votes"))
        )


def with_bin_codes(vectors: DataFrame, binning: Binning) -> DataFrame:
    """Add a ``_codes`` column of binned features that any forest with this binning can score."""
    ship_package()

    def encode(features: pa.Array) -> pa.Array:
        codes = 2 * binning.apply(_to_matrix(features))
        return pa.array(codes.view(f"V{codes.shape[1]}").ravel().tolist(), pa.binary())

    return vectors.withColumn(
        "_codes", F.arrow_udf(encode, "binary")(vector_to_array("features"))
    )


def fit_forest(rows: BinnedRows, shape: ForestParams) -> ForestModel:
    """Fit a forest, splitting large nodes by distributed aggregation and the rest within tasks."""
    pending, small_nodes, splits = (
        [Subtree(tree, rows.n_rows) for tree in range(shape.trees)],
        [],
        [],
    )
    while pending:
        small_nodes += [node for node in pending if node.size <= ROWS_PER_BRANCH]
        large_nodes = [node for node in pending if node.size > ROWS_PER_BRANCH]
        level_splits = (
            list(_split_large_nodes(rows, shape, large_nodes)) if large_nodes else []
        )
        pending, splits = [
            child for split in level_splits for child in split.children
        ], splits + level_splits
    subtrees_df = checkpoint(_grow_small_subtrees(rows, shape, small_nodes))
    if splits:
        subtrees_df = _prune_large_nodes(subtrees_df, splits)
    return ForestModel(
        rows.binning,
        shape,
        subtrees_df,
        **_compute_tree_stats(subtrees_df, shape.trees),
    )


def score_forests(
    rows: BinnedRows, shapes: Sequence[ForestParams], binned_df: DataFrame
) -> DataFrame:
    """Train one forest per parameter set and score the output of ``with_bin_codes`` with each.

    The result has a ``probability`` for each row and ``forest``, an index into ``shapes``.

    Forests that differ only in tree count and minimum leaf size sample the same rows and features.
    Each task grows all variants of a few trees together and emits only their votes. It holds both
    the training and scoring data in memory, so neither should exceed ``ROWS_PER_BRANCH`` rows.
    """
    forest_groups = defaultdict(list)
    for forest_id, shape in enumerate(shapes):
        forest_groups[shape._replace(trees=0, min_leaf=0)].append(forest_id)
    roots = [Subtree(tree, rows.n_rows) for tree in range(max(shapes).trees)]
    visits_per_task = max(VISITS_PER_TASK, TREES_PER_REPLICA * rows.n_rows)
    # The lowest tree IDs have the most variants, so schedule their tasks first.
    tasks = sorted(
        (root_batch, [i for i in forest_ids if shapes[i].trees > root_batch[0].tree])
        for forest_ids in forest_groups.values()
        for root_batch in _batch_subtrees(
            roots[: max(shapes[i].trees for i in forest_ids)], visits_per_task
        )
    )

    def train_and_score(blocks: pa.Table, scoring_table: pa.Table) -> pa.Table:
        (root_batch, forest_ids), distinct_codes = (
            tasks[blocks["task"][0].as_py()],
            scoring_table["_codes"].unique(),
        )
        scoring_codes = np.frombuffer(
            b"".join(distinct_codes.to_pylist()), np.uint8
        ).reshape(-1, n_features)
        train_data = _unpack_blocks(blocks.to_pylist(), n_features)
        votes = _compute_variant_votes(
            root_batch, [shapes[i] for i in forest_ids], *train_data, scoring_codes
        )
        return pa.concat_tables(
            pa.table(
                {
                    "forest": np.full(len(scoring_codes), forest_id),
                    "_codes": distinct_codes,
                    "_votes": totals,
                }
            )
            for forest_id, totals in zip(forest_ids, votes)
        )

    def replicate_to_tasks(df: DataFrame) -> GroupedData:
        replicated_df = df.withColumn(
            "task", F.explode(F.sequence(F.lit(0), F.lit(len(tasks) - 1)))
        )
        return replicated_df.repartitionById(len(tasks), "task").groupBy("task")

    n_features = len(rows.binning.cuts)
    votes_df = (
        replicate_to_tasks(rows.for_pass(len(tasks)))
        .cogroup(replicate_to_tasks(binned_df.select("_codes")))
        .applyInArrow(train_and_score, "forest bigint, _codes binary, _votes bigint")
        .groupBy("forest", "_codes")
        .agg(F.sum("_votes").alias("_votes"))
    )
    max_votes = F.lit([_VOTE_SCALE * shape.trees for shape in shapes])[F.col("forest")]
    return (
        binned_df.join(votes_df.hint("merge"), "_codes")
        .withColumn("probability", F.col("_votes") / max_votes)
        .drop("_codes", "_votes")
    )


def _compute_variant_votes(
    roots: Sequence[Subtree],
    shapes: Sequence[ForestParams],
    codes: np.ndarray,
    lots: np.ndarray,
    scoring_codes: np.ndarray,
) -> np.ndarray:
    """Grow each forest variant's trees among ``roots`` and sum their votes for ``scoring_codes``."""
    votes = np.zeros((len(shapes), len(scoring_codes)), dtype=np.int64)
    row_indices = np.arange(len(scoring_codes))
    column_major = np.asfortranarray(codes)
    for root_batch in _batch_subtrees(roots, _VISITS_PER_BATCH):
        forests_by_variant = defaultdict(list)
        for root, (forest_id, shape) in itertools.product(
            root_batch, enumerate(shapes)
        ):
            if root.tree < shape.trees:
                forests_by_variant[root, shape.min_leaf].append(forest_id)
        variant_roots, min_leaf_sizes = zip(*forests_by_variant)
        fitted_trees = branches.grow_subtrees(
            variant_roots, shapes[0], column_major, lots, min_leaf_sizes
        )
        for forest_ids, (nodes, _) in zip(
            forests_by_variant.values(), fitted_trees, strict=True
        ):
            votes[forest_ids] += _to_fixed_point_votes(
                branches.predict_leaf_probabilities(nodes, scoring_codes, row_indices)
            )
    return votes


def _to_fixed_point_votes(probs: np.ndarray) -> np.ndarray:
    return np.rint(probs * _VOTE_SCALE).astype(np.int64)


def _compute_tree_stats(subtrees_df: DataFrame, trees: int) -> dict[str, int]:
    n_leaves, depth = subtrees_df.agg(F.sum("n_leaves"), F.max("depth")).first()
    return {"numNodes": 2 * n_leaves - trees, "depth": depth}


class _NodeSplit(NamedTuple):
    """A large node with its churn rate and its children, if it was split."""

    node: Subtree
    share: float
    children: list[Subtree]


def _split_large_nodes(
    rows: BinnedRows, shape: ForestParams, nodes: Sequence[Subtree]
) -> Iterator[_NodeSplit]:
    """Find the best split for every node in a single pass over the data."""
    tree_ids, node_positions = np.array([(node.tree, node.place) for node in nodes]).T
    candidate_features = shape.features(
        tree_ids, node_positions, len(rows.binning.cuts)
    )

    def count_classes(batches: Batches) -> Batches:
        for codes, lots in _iter_unpacked_batches(batches):
            column_major = np.asfortranarray(codes)
            for node_index, node in enumerate(nodes):
                row_indices, weights = node.rows(shape, column_major, lots)
                node_features = candidate_features[:, [node_index]]
                counts = branches.class_counts(
                    column_major,
                    row_indices,
                    weights,
                    [len(row_indices)],
                    node_features,
                )
                yield pa.record_batch(
                    {"node": [node_index], "counts": [counts.ravel()]}
                )

    schema = "node bigint, counts array<double>"
    partial_counts_df = rows.for_pass(shape.trees).mapInArrow(count_classes, schema)
    sum_expr = vector_to_array(Summarizer.sum(array_to_vector("counts"))).alias(
        "counts"
    )
    totals = (
        partial_counts_df.groupBy("node")
        .agg(sum_expr)
        .toArrow()
        .sort_by("node")["counts"]
    )
    node_indices = np.array([0])
    min_leaf = np.array([shape.min_leaf])
    for node, features, node_totals in zip(
        nodes, candidate_features.T, totals, strict=True
    ):
        counts, children = node_totals.values.to_numpy().reshape(1, -1, BINS, 2), []
        found, feature_index, threshold, child_counts = branches.find_best_splits(
            counts, shape.criterion, node_indices, min_leaf
        )
        if len(found) and len(node.path) < shape.depth:
            for side, size in enumerate(child_counts.sum(axis=(0, 1))):
                children.append(
                    node.child(
                        int(features[feature_index[0]]),
                        int(threshold[0]),
                        side,
                        int(size),
                    )
                )
        n_retained, n_churned = counts[0, 0].sum(axis=0)
        yield _NodeSplit(node, n_churned / max(n_retained + n_churned, 1), children)


def _prune_large_nodes(
    subtrees_df: DataFrame, splits: Sequence[_NodeSplit]
) -> DataFrame:
    """Collapse each large node into a leaf if it has no children or its leaves predict one class."""
    is_leaf = F.col("n_leaves") == 1
    leaf_probs = {
        (row.tree, tuple(map(tuple, row.path))): np.frombuffer(row.nodes, NODE_DTYPE)[
            "share"
        ][0]
        for row in subtrees_df.filter(is_leaf).collect()
    }
    for node, churn_prob, children in reversed(splits):
        child_keys = [(child.tree, child.path) for child in children]
        if (
            all(key in leaf_probs for key in child_keys)
            and len({leaf_probs[key] > 0.5 for key in child_keys}) < 2
        ):
            for key in child_keys:
                del leaf_probs[key]
            leaf_probs[node.tree, node.path] = churn_prob
    if not leaf_probs:
        return subtrees_df
    leaf_records = [
        _build_subtree_record(
            tree, path, np.array([(0, BINS, 0, churn_prob)], NODE_DTYPE), len(path)
        )
        for (tree, path), churn_prob in leaf_probs.items()
    ]
    leaves_df = subtrees_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(leaf_records, _SUBTREE_SCHEMA)
    )
    return subtrees_df.filter(~is_leaf).unionByName(leaves_df)


def _grow_small_subtrees(
    rows: BinnedRows, shape: ForestParams, subtrees: Sequence[Subtree]
) -> DataFrame:
    """Shuffle each subtree's rows to one task, grow it there and return one record per subtree."""
    # Roots share the same rows, so a task can handle more of them than of other subtrees.
    are_roots = rows.n_rows <= ROWS_PER_BRANCH
    tasks = list(
        _batch_subtrees(
            sorted(subtrees), VISITS_PER_TASK if are_roots else ROWS_PER_BRANCH
        )
    )

    def route_rows_to_tasks(batches: Batches) -> Batches:
        for codes, lots in _iter_unpacked_batches(batches):
            column_major = np.asfortranarray(codes)
            for task_id, task in enumerate(tasks):
                row_mask = np.full(len(lots), are_roots)
                for subtree in () if are_roots else task:
                    row_mask[subtree.rows(shape, column_major, lots)[0]] = True
                packed = _pack_block(
                    codes.compress(row_mask, axis=0), lots.compress(row_mask)
                )
                yield pa.record_batch(
                    {"task": pa.array([task_id], pa.int32()), **packed}
                )

    def grow_task_subtrees(blocks: pa.Table) -> pa.Table:
        codes, lots = _unpack_blocks(blocks.to_pylist(), n_features)
        records = [
            _build_subtree_record(subtree.tree, subtree.path, *fitted)
            for batch in _batch_subtrees(
                tasks[blocks["task"][0].as_py()], _VISITS_PER_BATCH
            )
            for subtree, fitted in zip(
                batch, branches.grow_subtrees(batch, shape, codes, lots), strict=True
            )
        ]
        return pa.Table.from_pylist(records, _SUBTREE_SCHEMA)

    n_features = len(rows.binning.cuts)
    schema = (
        "tree int, path array<array<int>>, depth int, n_leaves bigint, nodes binary"
    )
    routed_df = rows.for_pass(shape.trees).mapInArrow(
        route_rows_to_tasks, "task int, codes binary, lots binary"
    )
    by_task = routed_df.repartitionById(max(len(tasks), 1), "task").groupBy("task")
    return by_task.applyInArrow(grow_task_subtrees, schema)


def _compute_votes(rows: pa.Table, bundle: pa.Table) -> pa.Table:
    distinct_codes = rows["_codes"].unique()
    votes = np.zeros(len(distinct_codes), dtype=np.int64)
    if len(distinct_codes):
        codes = np.frombuffer(b"".join(distinct_codes.to_pylist()), np.uint8).reshape(
            len(distinct_codes), -1
        )
        column_major = np.asfortranarray(codes)
        for path, nodes in zip(bundle["path"].to_pylist(), bundle["nodes"]):
            row_indices = branches.find_rows_on_path(path, column_major)
            probs = branches.predict_leaf_probabilities(
                np.frombuffer(nodes.as_buffer(), NODE_DTYPE), codes, row_indices
            )
            votes[row_indices] += _to_fixed_point_votes(probs)
    return pa.table({"_codes": distinct_codes, "_votes": votes})


def _compute_bin_thresholds(column: np.ndarray) -> list[float]:
    """Return the midpoints between distinct values that best approximate equal-frequency bins."""
    values, counts = np.unique(column, return_counts=True)
    bin_ends = np.arange(min(len(values), BINS) - 1)
    if len(values) > BINS:
        midranks = (counts.cumsum() - counts / 2)[1:]
        nearest = np.searchsorted(
            midranks, (bin_ends + 1) * len(column) / BINS, side="right"
        )
        bin_ends = bin_ends + np.maximum.accumulate(nearest - bin_ends)
        bin_ends = bin_ends[bin_ends < len(values) - 1]
    return (values[bin_ends] / 2 + values[bin_ends + 1] / 2).tolist()


def _batch_subtrees(nodes: Iterable[Subtree], max_rows: int) -> Iterator[list[Subtree]]:
    """Batch consecutive subtrees up to ``max_rows`` in total. Larger ones get their own batch."""
    batch, batch_rows = [], 0
    for node in nodes:
        if batch and batch_rows + node.size > max_rows:
            yield batch
            batch, batch_rows = [], 0
        batch.append(node)
        batch_rows += node.size
    if batch:
        yield batch


def _build_subtree_record(
    tree: int, path: Sequence[Sequence[int]], nodes: np.ndarray, depth: int
) -> dict:
    values = tree, path, depth, (len(nodes) + 1) // 2, nodes.tobytes()
    return dict(zip(_SUBTREE_SCHEMA.names, values))


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _pack_block(codes: np.ndarray, lots: np.ndarray) -> dict[str, list[bytes]]:
    return {"codes": [codes.tobytes()], "lots": [lots.tobytes()]}


def _unpack_blocks(
    blocks: Sequence[dict], width: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    codes, lots = (
        b"".join(block[name] for block in blocks) for name in ("codes", "lots")
    )
    lots = np.frombuffer(lots, np.int64)
    return np.frombuffer(codes, np.uint8).reshape(len(lots), width), lots


def _iter_unpacked_batches(
    batches: Batches, blocks_per_batch: int = 8
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    blocks = (block for batch in batches for block in batch.to_pylist())
    return map(_unpack_blocks, itertools.batched(blocks, blocks_per_batch))
