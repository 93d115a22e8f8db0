"""Train individual models and score held-out subscribers.

``settings`` overrides a model family's default hyperparameters. Every model is trained on
rebalanced data, so its probabilities reflect that class distribution rather than the cohort's.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import scores
from holdfast.functions.subscriber import in_split
from holdfast.learning import families
from holdfast.learning.boosting import probabilities_by_round
from holdfast.learning.families import Family, Hyperparams
from holdfast.learning.model_store import ModelStore
from holdfast.learning.models import ChurnModel, fit_model, training_set
from holdfast.operators.features import FeatureSet
from holdfast.operators.metrics import evaluate
from holdfast.operators.preprocessing import ONEHOT, ORDINAL, SCALED
from holdfast.plans.features import (
    build_cohort_features,
    get_or_create_training_features,
)
from holdfast.plans.totals import build_totals_training_features
from holdfast.schema import KEY, LABEL, SPLIT, TEST, TRAIN, VALIDATION
from holdfast.sources.run_log import Run, RunLog
from holdfast.sources.summaries import summary_table
from holdfast.sources.workspace import Workspace

# Encoding of the February features that each model family expects.
ENCODINGS = {
    families.LOGISTIC_REGRESSION.name: SCALED,
    families.DECISION_TREE.name: ONEHOT,
    families.RANDOM_FOREST.name: ONEHOT,
    families.GRADIENT_BOOSTING.name: ONEHOT,
    families.BOOSTING_DEPTHWISE.name: ONEHOT,
    families.BOOSTING_CATEGORICAL.name: ORDINAL,
}
RECORDED_METRICS = (
    "precision_score",
    "recall_score",
    "f1_score",
    "roc_auc",
    "log_loss",
    "hard_roc_auc",
    "hard_log_loss",
)


def build_family_features(
    spark: SparkSession, data_dir: str, family: Family
) -> FeatureSet:
    """Build rebalanced February features from the exports, encoded for the model family."""
    return (
        build_cohort_features(spark, data_dir)
        .rebalanced()
        .encoded_as(ENCODINGS[family.name])
    )


def get_or_create_family_features(
    workspace: Workspace, data_dir: str, family: Family
) -> FeatureSet:
    """Load or create the workspace's rebalanced features, encoded for the model family."""
    encoding = ENCODINGS[family.name]
    features = get_or_create_training_features(
        workspace, data_dir, ONEHOT if encoding == SCALED else encoding
    )
    return features.encoded_as(encoding)


def labelled_scores(model: ChurnModel, rows: DataFrame) -> DataFrame:
    """Score preprocessed rows and return ``split``, ``label`` and ``probability`` to evaluate."""
    return model.score(rows).select(SPLIT, F.col(LABEL).alias("label"), "probability")


def measure(
    model: ChurnModel, rows: DataFrame, metrics: Sequence[str]
) -> dict[str, Any]:
    """Compute the model's confusion matrix and the requested metrics on preprocessed rows."""
    return evaluate(labelled_scores(model, rows), metrics).first().asDict()


def _held_out_scores(
    features: FeatureSet, family: Family, settings: Hyperparams | None
) -> DataFrame:
    scored_df = fit_model(features, family, settings).score(
        features.split(VALIDATION, TEST)
    )
    return scored_df.select(KEY, SPLIT, LABEL, "probability", "prediction")


def _score_february(
    spark: SparkSession, data_dir: str, family: Family, settings: Hyperparams | None
) -> DataFrame:
    return _held_out_scores(
        build_family_features(spark, data_dir, family), family, settings
    ).drop(SPLIT)


def logistic_regression(
    spark: SparkSession, data_dir: str, *, settings: Hyperparams | None = None
) -> DataFrame:
    """Score the validation subscribers with L2-regularised logistic regression."""
    return _score_february(spark, data_dir, families.LOGISTIC_REGRESSION, settings)


def random_forest(
    spark: SparkSession, data_dir: str, *, settings: Hyperparams | None = None
) -> DataFrame:
    """Score the validation subscribers with a random forest of 100 fully grown trees."""
    return _score_february(spark, data_dir, families.RANDOM_FOREST, settings)


def boosting_depthwise(
    spark: SparkSession, data_dir: str, *, settings: Hyperparams | None = None
) -> DataFrame:
    """Score the validation subscribers with depth-limited boosted trees."""
    return _score_february(spark, data_dir, families.BOOSTING_DEPTHWISE, settings)


def boosting_categorical(
    spark: SparkSession, data_dir: str, *, settings: Hyperparams | None = None
) -> DataFrame:
    """Score the validation subscribers with boosted trees that treat gender as categorical."""
    return _score_february(spark, data_dir, families.BOOSTING_CATEGORICAL, settings)


def decision_tree(
    spark: SparkSession, data_dir: str, *, settings: Hyperparams | None = None
) -> DataFrame:
    """Score the held-out subscribers of the totals table with one fully grown tree."""
    features = build_totals_training_features(spark, data_dir)
    return _held_out_scores(features, families.DECISION_TREE, settings)


def gradient_boosting(
    spark: SparkSession, data_dir: str, *, settings: Hyperparams | None = None
) -> DataFrame:
    """Score the held-out subscribers of the totals table with shallow boosted trees."""
    features = build_totals_training_features(spark, data_dir)
    return _held_out_scores(features, families.GRADIENT_BOOSTING, settings)


def logistic_l1_coefficients(
    spark: SparkSession, data_dir: str, *, c: float = 1.0
) -> DataFrame:
    """Return L1-regularised logistic regression coefficients; a lower ``c`` sets more to zero."""
    family = families.LOGISTIC_REGRESSION
    with training_set(build_family_features(spark, data_dir, family)) as train_set:
        classifier = train_set.fit(family, {"penalty": "l1", "c": c}).classifier
    coefficients = dict(zip(train_set.input.terms, classifier.weights)) | {
        "intercept": classifier.intercept
    }
    records = [
        {"term": term, "coefficient": weight} for term, weight in coefficients.items()
    ]
    return summary_table(
        spark, records, {"term": "string", "coefficient": "double"}
    ).withColumns(
        {
            "is_zero": F.col("coefficient") == 0,
            "objective": F.lit(classifier.objective),
            "n_train": F.lit(train_set.n_rows).cast("bigint"),
        }
    )


def boosting_loss_by_round(
    spark: SparkSession, data_dir: str, *, rounds: int = 100
) -> DataFrame:
    """Compute train and validation log loss per boosting round, to show where gains stop."""
    features = build_family_features(spark, data_dir, families.BOOSTING_DEPTHWISE)
    model = fit_model(features, families.BOOSTING_DEPTHWISE, {"rounds": rounds})
    vectors_df = features.rows.select(
        SPLIT, F.col(LABEL).alias("label"), model.input.vector()
    )
    round_scores_df = probabilities_by_round(
        model.classifier, vectors_df, range(1, rounds + 1)
    )
    splits = (TRAIN, VALIDATION)
    count_exprs = [
        F.sum(F.when(in_split(split), scores.row_count()).otherwise(0)).alias(
            f"n_{split}"
        )
        for split in splits
    ]
    loss_exprs = [
        F.max(F.when(in_split(split), F.col("log_loss"))).alias(f"{split}_log_loss")
        for split in splits
    ]
    split_metrics_df = evaluate(round_scores_df, ["log_loss"], ["round_number", SPLIT])
    return split_metrics_df.groupBy("round_number").agg(*count_exprs, *loss_exprs)


def train_and_record(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    rounds: int = 1000,
    depth: int = 3,
    rate: float = 0.001,
    subsample: float = 1.0,
) -> DataFrame:
    """Fit one boosted model on the stored features and evaluate it on the validation split.

    Hyperparameters and metrics are logged as a new run; the model is saved as ``runs/<run id>``.
    """
    workspace = Workspace(spark, work_dir)
    family = families.BOOSTING_DEPTHWISE
    settings = {"rounds": rounds, "depth": depth, "rate": rate, "subsample": subsample}
    features = get_or_create_family_features(workspace, data_dir, family)
    with training_set(features) as train_set:
        model = train_set.fit(family, settings)
    metrics = measure(model, features.split(VALIDATION), RECORDED_METRICS)
    run = Run(
        f"Single fit: {family.name}",
        settings,
        {m: metrics[m] for m in RECORDED_METRICS},
    )
    ModelStore(workspace).save(f"runs/{run.run_id}", model)
    RunLog(workspace).record(run)
    row_counts = {
        "n_train": train_set.n_rows,
        "n_validation": sum(metrics[name] for name in scores.CONFUSION_COLUMNS),
        "n_churn": metrics["tp"] + metrics["fn"],
    }
    count_columns = dict.fromkeys([*row_counts, *scores.CONFUSION_COLUMNS], "bigint")
    return summary_table(
        spark,
        [row_counts | metrics],
        count_columns | dict.fromkeys(RECORDED_METRICS, "double"),
    )
