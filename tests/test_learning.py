"""Tests for model training and persistence on a small synthetic cohort with a known signal."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from holdfast.learning import boosting, families, trees
from holdfast.learning.boosting import probabilities_by_round
from holdfast.learning.model_store import ModelStore, UnknownModelError
from holdfast.learning.models import TrainingSet, fit_model, training_set
from holdfast.operators.features import FeatureSet
from holdfast.schema import FeatureLayout
from holdfast.sources.workspace import Workspace
from tests import brute_force
from tests.support import assert_rows

LAYOUT = FeatureLayout(
    numeric=("price", "paid", "discount", "plays"), codes=("cancel", "constant")
)
FAST_PARAMS = {"rounds": 6, "trees": 10}


def get_fast_params(family):
    return {name: FAST_PARAMS[name] for name in FAST_PARAMS if name in family.defaults}


@pytest.fixture(scope="module")
def subscribers(spark):
    """Build a cohort with collinear price, paid and discount, and one unseen validation gender."""
    rng, rows = np.random.default_rng(5), []
    for i in range(500):
        price = float(rng.choice([99, 149, 180]))
        discount = float(rng.integers(0, 30))
        plays = float(rng.exponential(10))
        cancel = int(rng.random() < 0.3)
        gender = "unseen" if i == 499 else ["a", "b", "c", None][i % 4]
        logit = 3 * cancel - 0.2 * plays + 2 * (gender in ("a", "c")) - 1
        is_churn = int(rng.random() < 1 / (1 + np.exp(-logit)))
        values = (
            price,
            price - discount,
            discount,
            None if i % 17 == 0 else plays,
            cancel,
            7,
        )
        split = "train" if i < 350 else "validation"
        rows.append((f"k{i}", split, is_churn, *values, gender))
    schema = """msno string, split string, is_churn int, price double, paid double,
        discount double, plays double, cancel int, constant int, gender string"""
    return spark.createDataFrame(rows, schema).coalesce(2).checkpoint()


@pytest.fixture(scope="module")
def features(subscribers):
    return FeatureSet.encode(subscribers, LAYOUT)


@pytest.fixture(scope="module")
def training(features):
    with training_set(features.standardised(), folds=3) as train_set:
        yield train_set


@pytest.fixture(scope="module")
def many_features(features):
    """Replicate each subscriber 14 times, with slightly different `plays` values."""
    copies_df = features.rows.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(14)))
    )
    overrides = {
        "msno": F.concat_ws("/", "msno", "copy"),
        "plays": F.expr("plays + copy / 3"),
    }
    return replace(features, rows=copies_df.withColumns(overrides))


@pytest.fixture
def fits(monkeypatch):
    """Record the hyperparameters and held-out fold of every `TrainingSet.fit` call."""
    original_fit, calls = TrainingSet.fit, []

    def fit_spy(self, family, settings=None, without_fold=None):
        calls.append((settings, without_fold))
        return original_fit(self, family, settings, without_fold)

    monkeypatch.setattr(TrainingSet, "fit", fit_spy)
    return calls


@pytest.fixture
def collected_bytes(training, monkeypatch):
    """Record the size in bytes of every Arrow table collected to the driver."""
    original_to_arrow = type(training.vectors).toArrow
    sizes = []

    def to_arrow_spy(self):
        table = original_to_arrow(self)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(type(training.vectors), "toArrow", to_arrow_spy)
    return sizes


def to_numpy(vectors_df):
    rows = vectors_df.collect()
    return np.array([row.features.toArray() for row in rows]), np.array(
        [row.label for row in rows]
    )


def chances(model, df):
    return model.score(df).select("msno", "probability")


@pytest.mark.parametrize(
    ("penalty", "c"), [("l2", 1.0), ("l2", 0.01), ("l1", 1.0), ("l1", 0.05)]
)
def test_logistic_fit_minimises_objective(training, penalty, c):
    repartitioned = replace(training, vectors=training.vectors.repartition(4, "fold"))
    model = repartitioned.fit(
        families.LOGISTIC_REGRESSION, {"penalty": penalty, "c": c}
    ).classifier
    x, labels = to_numpy(training.vectors)
    actual = brute_force.logistic_probabilities(
        x, np.append(model.weights, model.intercept)
    )
    optimum = brute_force.fit_logistic_regression(x, labels, penalty, c)
    assert actual == pytest.approx(
        brute_force.logistic_probabilities(x, optimum), abs=1e-8
    )
    reg_term = (
        np.abs(optimum[:-1]).sum()
        if penalty == "l1"
        else optimum[:-1] @ optimum[:-1] / 2
    )
    total_loss = len(x) * brute_force.log_loss(labels, actual)
    assert model.objective == pytest.approx(c * total_loss + reg_term)
    assert model.weights[training.input.terms.index("constant")] == 0


def test_strong_l1_penalty_zeroes_noise_feature_weights(training):
    model = training.fit(
        families.LOGISTIC_REGRESSION, {"penalty": "l1", "c": 0.05}
    ).classifier
    weights = dict(zip(training.input.terms, model.weights))
    assert weights["price"] == weights["paid"] == weights["discount"] == 0
    assert weights["plays"] < 0 < weights["cancel"]


@pytest.mark.parametrize("penalty", ["l2", "l1"])
def test_logistic_fit_converges_on_separable_data_with_outlier(features, penalty):
    plays = F.when(F.col("msno") == "k1", 1e7).otherwise(F.col("plays"))
    df = features.rows.withColumns({"is_churn": F.col("cancel"), "plays": plays})
    scaled = replace(features, rows=df).standardised()
    model = fit_model(
        scaled, families.LOGISTIC_REGRESSION, {"penalty": penalty, "c": 1e4}
    )
    assert model.score(scaled.rows).filter("prediction <> is_churn").count() == 0


@pytest.mark.parametrize("family", families.FAMILIES, ids=lambda family: family.name)
def test_model_learns_signal_and_scores_match_after_reload(
    spark, subscribers, features, work_dir, family
):
    encodings = {"logistic_regression": "scaled", "boosting_categorical": "ordinal"}
    encoded = features.encoded_as(encodings.get(family.name, "onehot"))
    model = fit_model(encoded, family, get_fast_params(family))
    held_out = (
        model.score(encoded.split("validation"))
        .select("is_churn", "probability")
        .collect()
    )
    # A fully grown tree only outputs 0 or 1, so its AUC on noisy labels is far below other models'.
    assert brute_force.roc_auc(*zip(*held_out)) > (
        0.55 if family.name == "decision_tree" else 0.72
    )
    store = ModelStore(Workspace(spark, work_dir))
    store.save("model", model)
    reloaded_df = (
        store.load("model").score_unprepared(subscribers).select("msno", "probability")
    )
    assert_rows(reloaded_df, chances(model, encoded.rows).collect(), tolerance=1e-12)


def test_decision_tree_grows_until_it_fits_training_data(features):
    tree = fit_model(features, families.DECISION_TREE)
    assert (
        tree.score(features.split("train")).filter("prediction <> is_churn").count()
        <= 3
    )


def test_random_forest_is_independent_of_partitioning(features):
    inputs = (features, replace(features, rows=features.rows.repartition(5)))
    forests = [
        fit_model(dataset, families.RANDOM_FOREST, {"trees": 5}) for dataset in inputs
    ]
    assert_rows(
        chances(forests[0], features.rows),
        chances(forests[1], features.rows).collect(),
        0,
    )
    assert len(forests[0].classifier.trees) == 5


def test_gender_code_is_split_as_categorical_feature(features):
    labelled_df = features.rows.withColumn(
        "is_churn", F.col("gender").isin("a", "c").cast("int")
    )
    ordinal = replace(features, rows=labelled_df).encoded_as("ordinal")
    stump = fit_model(ordinal, families.BOOSTING_CATEGORICAL, {"rounds": 1, "depth": 1})
    assert (
        stump.score(ordinal.split("train")).filter("prediction <> is_churn").count()
        == 0
    )


def test_fit_rejects_single_class_training_data(features):
    non_churners = replace(features, rows=features.rows.filter("is_churn = 0"))
    with pytest.raises(ValueError, match="both leavers and stayers"):
        fit_model(non_churners, families.DECISION_TREE)


@pytest.mark.parametrize(
    ("family", "setting"),
    [
        (families.BOOSTING_CATEGORICAL, "reg_alpha"),
        (families.GRADIENT_BOOSTING, "loss"),
        (families.RANDOM_FOREST, "rounds"),
        (families.LOGISTIC_REGRESSION, "solver"),
    ],
)
def test_unsupported_hyperparameter_is_rejected(family, setting):
    with pytest.raises(ValueError, match=f"{family.name} does not support .*{setting}"):
        family.estimator({setting: 1})


def test_staged_predictions_match_models_with_fewer_rounds(training):
    family = families.GRADIENT_BOOSTING
    params = {"subsample": 0.8}
    models = {
        n: training.fit(family, params | {"rounds": n}).classifier for n in (1, 3, 5)
    }
    staged = probabilities_by_round(models[5], training.vectors, models).collect()
    for rounds, model in models.items():
        expected = [
            row.probability[1] for row in model.transform(training.vectors).collect()
        ]
        actual = [row.probability for row in staged if row.round_number == rounds]
        assert actual == pytest.approx(expected, abs=1e-12)


def test_random_forest_is_independent_of_core_count(
    features, many_features, monkeypatch
):
    scores = []
    for cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with training_set(many_features) as train_set:
            assert (
                train_set.n_rows == 4_900
                and train_set.vectors.rdd.getNumPartitions() > 1
            )
            forest = train_set.fit(
                families.RANDOM_FOREST, {"trees": 3, "min_leaf": 400}
            )
        scores.append(sorted(chances(forest, features.rows).collect()))
        assert forest.classifier.getMaxDepth() == families.MAX_TREE_DEPTH
    assert scores[0] == scores[1]


def test_boosting_leaf_values_use_all_rows_when_input_exceeds_max_rows(many_features):
    params = {"rounds": 1, "rate": 0.5, "max_rows": 300}
    with training_set(many_features) as train_set:
        model = train_set.fit(families.GRADIENT_BOOSTING, params).classifier
        x, labels = to_numpy(train_set.vectors)
    nodes = model.ensemble.nodes
    prior = 1 / (1 + np.exp(-model.ensemble.priors[0]))
    (leaves,) = nodes.leaves(model.binning.apply(x), np.array([0]))
    assert len(set(leaves)) > 3
    for leaf in set(leaves):
        leaf_labels = labels[leaves == leaf]
        newton_step = (leaf_labels - prior).sum() / (
            len(leaf_labels) * prior * (1 - prior) + 1
        )
        assert nodes.value[leaf] == pytest.approx(0.5 * newton_step)


def test_boosting_collects_bin_indices_instead_of_raw_values(
    many_features, collected_bytes
):
    with training_set(many_features) as train_set:
        train_set.fit(families.GRADIENT_BOOSTING, {"rounds": 1})
    assert 0 < max(collected_bytes) < 2 * train_set.n_rows * len(train_set.input.terms)


def brute_force_boosting_margins(bins, labels, params):
    """Compute the training margins of Newton boosting using an exhaustive split search."""

    def compute_newton_steps(mask, depth):
        splits = [
            (mask & (x <= cutoff), mask & (x > cutoff))
            for x in bins.T
            for cutoff in range(8)
        ]
        splits = [
            split
            for split in splits
            if all(
                child.sum() >= params.min_leaf and hessian[child].sum() >= 1
                for child in split
            )
        ]
        best_split = max(
            splits, key=lambda split: sum(map(score_node, split)), default=None
        )
        if depth and best_split and sum(map(score_node, best_split)) > score_node(mask):
            return sum(compute_newton_steps(child, depth - 1) for child in best_split)
        return mask * -gradient[mask].sum() / (hessian[mask].sum() + 1)

    def score_node(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    margins = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(params.rounds):
        probs = 1 / (1 + np.exp(-margins))
        gradient, hessian = probs - labels, probs * (1 - probs)
        margins += params.rate * compute_newton_steps(
            np.ones(len(labels), dtype=bool), params.depth
        )
    return margins


def test_ensemble_members_match_reference_boosting_on_their_training_rows():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 8, (400, 3)).astype(float)
    labels = (x[:, 0] * x[:, 1] + rng.normal(0, 8, 400) > 15).astype(int)
    masks = np.arange(400) % 3 != np.array([[0], [1]])
    binning = trees.Binning.fit(x, False)
    params = trees.BoostingParams(4, 3, 0.3, 1.0, 12)
    bins = binning.apply(x)
    ensemble = trees.grow_ensemble(binning, bins, labels, masks, params)
    for member, mask in enumerate(masks):
        expected = 1 / (
            1 + np.exp(-brute_force_boosting_margins(bins[mask], labels[mask], params))
        )
        assert ensemble.probabilities(bins[mask], member, [4])[0] == pytest.approx(
            expected
        )
    refitted = trees.leaf_values(
        ensemble.leaf_sums(bins, labels, masks, params.rate), params.rate
    )
    is_leaf = ensemble.nodes.step == 0
    assert refitted[is_leaf] == pytest.approx(ensemble.nodes.value[is_leaf])


def test_model_store_overwrites_on_save_and_raises_on_unknown_name(
    spark, training, work_dir
):
    store = ModelStore(Workspace(spark, work_dir))
    for depth in (3, 1):
        store.save("tree", training.fit(families.DECISION_TREE, {"depth": depth}))
    assert store.load_all(["tree"])["tree"].classifier.depth == 1
    with pytest.raises(UnknownModelError, match="'shrub'"):
        store.load_all(["tree", "shrub"])


def test_model_store_raises_on_failed_save(spark, training, tmp_path):
    (tmp_path / "models").write_text("a file in the way")
    with pytest.raises(Exception, match="models"):
        ModelStore(Workspace(spark, tmp_path)).save(
            "tree", training.fit(families.DECISION_TREE)
        )
