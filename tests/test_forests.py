"""Test decision trees and random forests on Spark, using synthetic data with a known signal."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from holdfast.learning import branches, families, forests
from holdfast.learning.model_store import ModelStore
from holdfast.learning.models import (
    FeaturePipeline,
    TrainingSet,
    extract_churn_probability,
)
from holdfast.sources.workspace import Workspace


def make_synthetic_training_set(spark, n_rows):
    a, b, c, noise = (F.pmod(F.xxhash64("id", F.lit(salt)), 50) for salt in range(4))
    vectors_df = spark.range(n_rows, numPartitions=2).select(
        (a + b + noise > 80).cast("int").alias("label"),
        array_to_vector(F.array(a, b, c).cast("array<double>")).alias("features"),
        (F.col("id") % 2).cast("int").alias("fold"),
        F.xxhash64("id").alias("lot"),
    )
    fold_label_counts = vectors_df.groupBy("fold", "label").count().collect()
    sizes = {(fold, label): n for fold, label, n in fold_label_counts}
    return TrainingSet(
        FeaturePipeline((), ("a", "b", "c"), "onehot"), vectors_df, sizes
    )


@pytest.fixture(scope="module")
def training(spark):
    return make_synthetic_training_set(spark, 600)


@pytest.fixture(scope="module")
def forest(training):
    return training.fit(families.RANDOM_FOREST, {"trees": 3})


def chances(model, training):
    scored_df = model.classifier.transform(training.vectors)
    return sorted(scored_df.select("lot", extract_churn_probability()).collect())


def test_deep_forest_runs_no_more_spark_jobs_than_stumps(spark, training, forest):
    def count_jobs(depth):
        sc = spark.sparkContext
        job_group = f"forest of depth {depth}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        training.fit(families.RANDOM_FOREST, {"trees": 3, "depth": depth})
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert forest.classifier.depth > 8
    assert 0 < count_jobs(30) <= count_jobs(1)


def test_tiled_scoring_counts_each_tree_once_per_row(training, forest, monkeypatch):
    single_tile_scores = chances(forest, training)
    monkeypatch.setattr(forests, "ROWS_PER_TILE", 250)
    monkeypatch.setattr(forests, "NODES_PER_TILE", forest.classifier.numNodes // 2)
    assert (
        chances(forest, training) == single_tile_scores
        and len(single_tile_scores) == 600
    )
    assert forest.classifier.transform(training.fold(7)).collect() == []


def test_decision_tree_predictions_match_mllib(training):
    tree = training.fit(families.DECISION_TREE, without_fold=0).classifier
    mllib_tree = DecisionTreeClassifier(maxDepth=30).fit(training.fold(1))
    actual_df = tree.transform(training.vectors).select(
        "lot", extract_churn_probability()
    )
    expected_df = mllib_tree.transform(training.vectors).select(
        "lot", extract_churn_probability()
    )
    assert dict(actual_df.collect()) == pytest.approx(
        dict(expected_df.collect()), abs=1e-12
    )
    assert tree.branches.count() == 1


def test_forest_is_saved_as_table_and_loaded_model_survives_overwrite(
    spark, training, forest, work_dir
):
    store = ModelStore(Workspace(spark, work_dir))
    store.save("forest", forest)
    assert store.work.read("models/forest/branches").count() == 3
    loaded = store.load("forest")
    store.save("forest", training.fit(families.DECISION_TREE, {"depth": 1}))
    assert chances(loaded, training) == chances(forest, training)


def test_tree_training_uses_every_row_of_large_dataset(spark):
    large_training = make_synthetic_training_set(spark, 120_000)
    root = large_training.fit(families.DECISION_TREE, {"depth": 0}).classifier
    n_churners = sum(n for (_, label), n in large_training.sizes.items() if label == 1)
    probability = root.transform(large_training.vectors.limit(1)).first().probability[1]
    assert probability == pytest.approx(n_churners / 120_000, abs=1e-12)


def test_forest_is_independent_of_tree_partitioning(training, forest, monkeypatch):
    monkeypatch.setattr(forests, "VISITS_PER_TASK", 1)
    partitioned_forest = training.fit(families.RANDOM_FOREST, {"trees": 3})
    assert partitioned_forest.classifier.branches.rdd.getNumPartitions() == 3
    assert chances(partitioned_forest, training) == chances(forest, training)


@pytest.mark.parametrize(
    "settings", [{}, {"depth": 1}, {"criterion": "entropy", "min_leaf": 120}]
)
def test_distributed_training_matches_single_task_training(
    training, settings, monkeypatch
):
    single_task_forest = training.fit(families.RANDOM_FOREST, {"trees": 2, **settings})
    monkeypatch.setattr(forests, "ROWS_PER_BRANCH", 200)
    distributed_forest = training.fit(families.RANDOM_FOREST, {"trees": 2, **settings})
    assert distributed_forest.classifier.branches.count() > 2
    assert (
        distributed_forest.classifier.numNodes == single_task_forest.classifier.numNodes
    )
    assert chances(distributed_forest, training) == chances(
        single_task_forest, training
    )


def test_skips_class_counts_for_node_whose_leaves_would_all_be_pruned(monkeypatch):
    def fit_node_probabilities(n_churners):
        codes = np.array([[3]] * n_churners + [[2]] * 4 + [[0]] * 60, np.uint8)
        params = branches.ForestParams(1, "gini", 8, 30, bagged=False)
        root = branches.Subtree(0, len(codes))
        row_hashes = np.arange(len(codes))
        return next(branches.grow_subtrees([root], params, codes, row_hashes))[0][
            "share"
        ].tolist()

    assert fit_node_probabilities(5) == [5 / 69, 0, 5 / 9]
    monkeypatch.delattr(branches, "class_counts")
    assert fit_node_probabilities(4) == [4 / 68]


def test_tree_is_independent_of_node_batch_size(monkeypatch):
    rng = np.random.default_rng(2)
    row_hashes = np.arange(2_000)
    codes = 2 * rng.integers(0, 32, (2_000, 5), "u1") + rng.integers(
        0, 2, (2_000, 1), "u1"
    )
    params = branches.ForestParams(1, "entropy", 3, 30, True)
    roots = [branches.Subtree(0, 2_000)]
    ((unbatched_nodes, _),) = branches.grow_subtrees(roots, params, codes, row_hashes)
    monkeypatch.setattr(branches, "_ROWS_AT_ONCE", 300)
    ((batched_nodes, _),) = branches.grow_subtrees(roots, params, codes, row_hashes)
    assert len(unbatched_nodes) > 100 and (batched_nodes == unbatched_nodes).all()


def test_subtree_is_unpacked_once_regardless_of_tile_size(monkeypatch):
    original_links = branches._links
    unpacked_sizes = []

    def spy_links(nodes):
        unpacked_sizes.append(len(nodes))
        return original_links(nodes)

    monkeypatch.setattr(branches, "_links", spy_links)
    codes = 2 * np.indices((32, 32, 32, 3), np.uint8).reshape(4, -1).T
    stump = np.array(
        [(1, 9, 1, 0.5), (0, 32, 1, 0), (0, 32, 2, 1)], branches.NODE_DTYPE
    )
    subtrees = pa.Table.from_pylist(
        [forests._build_subtree_record(0, [(3, 0, 1)], stump, 2)]
    )
    votes = forests._compute_votes(
        pa.table({"_codes": list(map(bytes, codes))}), subtrees
    )["_votes"]
    assert unpacked_sizes == [3]
    assert ((votes.to_numpy() > 0) == ((codes[:, 3] > 0) & (codes[:, 1] > 18))).all()


def test_min_leaf_variants_reuse_class_counts_for_shared_rows(monkeypatch):
    rng = np.random.default_rng(5)
    row_hashes = np.arange(3_000)
    bins = rng.integers(0, 8, (3_000, 6), "u1")
    codes = 2 * bins + (bins.sum(axis=1) + rng.normal(0, 3, 3_000) > 22)[:, None]
    original_class_counts = branches.class_counts
    row_counts = []

    def spy_class_counts(codes, row_ids, *args):
        row_counts.append(len(row_ids))
        return original_class_counts(codes, row_ids, *args)

    monkeypatch.setattr(branches, "class_counts", spy_class_counts)
    params = branches.ForestParams(2, "entropy", 1, 30, True)
    min_leaf_sizes = [1, 5, 40, 2_000] * 2
    roots = [branches.Subtree(tree, 3_000) for tree in (0, 1) for _ in range(4)]
    joint_trees = list(
        branches.grow_subtrees(roots, params, codes, row_hashes, min_leaf_sizes)
    )
    joint_row_count = sum(row_counts)
    row_counts.clear()
    for root, min_leaf, (nodes, depth) in zip(
        roots, min_leaf_sizes, joint_trees, strict=True
    ):
        ((ref_nodes, ref_depth),) = branches.grow_subtrees(
            [root], params._replace(min_leaf=min_leaf), codes, row_hashes
        )
        actual, expected = (
            branches.predict_leaf_probabilities(subtree, codes, row_hashes)
            for subtree in (nodes, ref_nodes)
        )
        assert (len(nodes), depth) == (len(ref_nodes), ref_depth) and (
            actual == expected
        ).all()
    assert joint_row_count < 0.7 * sum(row_counts)
