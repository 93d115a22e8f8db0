"""Evaluate past training runs from their logged predictions.

All jobs ignore rows without a binary label or a valid probability.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import scores
from holdfast.functions.subscriber import in_split
from holdfast.operators.metrics import (
    estimate_roc_auc,
    evaluate,
    per_class_report,
    sweep_thresholds,
)
from holdfast.operators.sampling import FOLDS
from holdfast.schema import MODEL_RUNS, PAST_SCORES, SPLIT, TRAIN, VALIDATION
from holdfast.sources.exports import read_records
from holdfast.sources.run_log import RunLog
from holdfast.sources.workspace import Workspace

CV_SPLIT = "cv"
RUN_AND_SPLIT = ("run_id", SPLIT)
THRESHOLD_PERCENTS = tuple(range(5, 100, 5))
# Treat means equal to this many decimals as tied; summation order causes floating-point noise.
TIE_DECIMALS = 9


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir, PAST_SCORES).filter(
        scores.is_valid_prediction()
    )


def _evaluate_per_split(spark: SparkSession, data_dir: str, *metrics: str) -> DataFrame:
    return evaluate(_read_valid_scores(spark, data_dir), metrics, RUN_AND_SPLIT)


def _in_cv_fold() -> Column:
    return in_split(CV_SPLIT) & F.isnotnull("fold")


def _metric_for_split(split: str, metric: str) -> Column:
    return F.when(in_split(split), F.col(metric))


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, precision, recall and F1 per run and split."""
    return _evaluate_per_split(
        spark, data_dir, "precision_score", "recall_score", "f1_score"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC per run and split."""
    return _evaluate_per_split(spark, data_dir, "roc_auc").select(
        *RUN_AND_SPLIT,
        scores.churn_count().alias("n_positive"),
        scores.retained_count().alias("n_negative"),
        "roc_auc",
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per run and split without sorting the scores."""
    return estimate_roc_auc(_read_valid_scores(spark, data_dir), RUN_AND_SPLIT)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of the predicted probabilities per run and split."""
    log_loss_df = _evaluate_per_split(spark, data_dir, "log_loss")
    return log_loss_df.select(
        *RUN_AND_SPLIT, scores.row_count().alias("n_rows"), "log_loss"
    )


def hard_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and log loss of 0/1 predictions, to compare with runs that logged only those."""
    metrics = ("hard_roc_auc", "hard_log_loss")
    return _evaluate_per_split(spark, data_dir, *metrics).select(
        *RUN_AND_SPLIT,
        scores.row_count().alias("n_rows"),
        scores.misclassified_count().alias("n_wrong"),
        *metrics,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class metrics, accuracy, and macro and weighted averages per run and split."""
    return per_class_report(_evaluate_per_split(spark, data_dir), RUN_AND_SPLIT)


def threshold_sweep(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute validation metrics per run and threshold, since downsampling shifts the optimum."""
    validation_df = _read_valid_scores(spark, data_dir).filter(in_split(VALIDATION))
    return sweep_thresholds(validation_df, percents, ["run_id"])


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between training and validation F1 for each run."""
    predictions_df = _read_valid_scores(spark, data_dir).filter(
        in_split(TRAIN, VALIDATION)
    )
    gap = F.col("train_f1") - F.col("validation_f1")
    return (
        evaluate(predictions_df, ["f1_score"], RUN_AND_SPLIT)
        .groupBy("run_id")
        .agg(
            F.max(_metric_for_split(TRAIN, "f1_score")).alias("train_f1"),
            F.max(_metric_for_split(VALIDATION, "f1_score")).alias("validation_f1"),
        )
        .dropna()
        .join(read_records(spark, data_dir, MODEL_RUNS), "run_id", "left")
        .select("run_id", "model_name", "train_f1", "validation_f1", gap.alias("gap"))
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate F1, AUC and log loss across each run's cross-validation folds."""
    cv_predictions_df = _read_valid_scores(spark, data_dir).filter(_in_cv_fold())
    return (
        evaluate(
            cv_predictions_df, ["f1_score", "roc_auc", "log_loss"], ["run_id", "fold"]
        )
        .groupBy("run_id")
        .agg(
            F.count("*").cast("int").alias("n_folds"),
            F.avg("f1_score").alias("mean_f1"),
            F.stddev_pop("f1_score").alias("std_f1"),
            F.avg("roc_auc").alias("mean_roc_auc"),
            F.avg("log_loss").alias("mean_log_loss"),
        )
    )


def best_candidate(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Select each model family's best run by mean CV F1, among runs that completed all folds."""
    is_valid_fold = in_split(CV_SPLIT) & F.col("fold").between(0, folds - 1)
    completed_runs_df = (
        evaluate(
            _read_valid_scores(spark, data_dir).filter(is_valid_fold),
            ["f1_score"],
            ["run_id", "fold"],
        )
        .groupBy("run_id")
        .agg(F.count("*").alias("n_folds"), F.avg("f1_score").alias("mean_f1"))
        .filter(F.col("n_folds") == folds)
    )
    negated_f1 = -F.round("mean_f1", TIE_DECIMALS)
    best_run = F.min(
        F.struct(negated_f1.alias("shortfall"), "run_id", "params", "mean_f1")
    )
    return (
        completed_runs_df.join(read_records(spark, data_dir, MODEL_RUNS), "run_id")
        .groupBy("model_name")
        .agg(best_run.alias("best"), F.count("*").alias("n_candidates"))
        .select(
            "model_name", "best.run_id", "best.params", "best.mean_f1", "n_candidates"
        )
    )


def run_results(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each logged run's five standard metrics to the results table and return them."""
    predictions_df = (
        _read_valid_scores(spark, data_dir)
        .filter(_in_cv_fold() | in_split(VALIDATION))
        .withColumn("fold", _metric_for_split(CV_SPLIT, "fold"))
    )
    runs_df = read_records(spark, data_dir, MODEL_RUNS)
    metrics_df = (
        evaluate(
            predictions_df,
            ["f1_score", "roc_auc", "log_loss"],
            [*RUN_AND_SPLIT, "fold"],
        )
        .groupBy("run_id")
        .agg(
            F.avg(_metric_for_split(CV_SPLIT, "f1_score")).alias("mean_cv_f1_score"),
            F.stddev_pop(_metric_for_split(CV_SPLIT, "f1_score")).alias(
                "std_cv_f1_score"
            ),
            F.max(_metric_for_split(VALIDATION, "f1_score")).alias(
                "validation_f1_score"
            ),
            F.max(_metric_for_split(VALIDATION, "roc_auc")).alias("validation_auc_roc"),
            F.max(_metric_for_split(VALIDATION, "log_loss")).alias(
                "validation_log_loss"
            ),
        )
        .unpivot("run_id", None, "metric", "value")
        .filter(F.isnotnull("value"))
    )
    run_log = RunLog(Workspace(spark, work_dir))
    run_log.replace_partitions(metrics_df.join(runs_df, "run_id"))
    return run_log.read().join(runs_df, "run_id", "left_semi")
