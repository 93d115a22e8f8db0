"""Jobs that compare model families on February features with default and tuned hyperparameters."""

import json
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.concurrency import run_concurrently
from holdfast.learning import families
from holdfast.learning.families import Family
from holdfast.learning.models import training_set
from holdfast.learning.search import DRAW_SEED, THREE_METRICS, draw
from holdfast.learning.tuning import Tuned, tune, tune_and_save
from holdfast.operators.features import FeatureSet
from holdfast.operators.sampling import FOLDS
from holdfast.plans.training import measure, get_or_create_family_features
from holdfast.schema import VALIDATION
from holdfast.sources.run_log import Run, RunLog
from holdfast.sources.summaries import summary_table
from holdfast.sources.workspace import Workspace

BASELINE_FAMILIES = (
    families.LOGISTIC_REGRESSION,
    families.BOOSTING_DEPTHWISE,
    families.RANDOM_FOREST,
    families.BOOSTING_CATEGORICAL,
)
TUNED_FAMILIES = (
    families.LOGISTIC_REGRESSION,
    families.BOOSTING_DEPTHWISE,
    families.BOOSTING_CATEGORICAL,
)
TUNING_ITERATIONS = 50
RUN_METRICS = {
    "mean_cv_f1_score": "double",
    "std_cv_f1_score": "double",
    "validation_f1_score": "double",
    "validation_auc_roc": "double",
    "validation_log_loss": "double",
}


def _run_metrics(tuned: Tuned, features: FeatureSet) -> dict[str, Any]:
    """Compute a run's metrics. CV and validation F1 differ, as only the folds are rebalanced."""
    validation_metrics = measure(tuned.model, features.split(VALIDATION), THREE_METRICS)
    return {
        "mean_cv_f1_score": tuned.mean_score,
        "std_cv_f1_score": tuned.search.deviation(tuned.winner),
        "validation_f1_score": validation_metrics["f1_score"],
        "validation_auc_roc": validation_metrics["roc_auc"],
        "validation_log_loss": validation_metrics["log_loss"],
    }


def baseline_comparison(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    folds: int = FOLDS,
    lineup: Sequence[Family] = BASELINE_FAMILIES,
) -> DataFrame:
    """Cross-validate each family with its defaults, refit it and evaluate on the validation set.

    Each family is logged as a run to provide a baseline for later tuning.
    """
    work = Workspace(spark, work_dir)

    def evaluate_family(family: Family, features: FeatureSet) -> dict[str, Any]:
        with training_set(features, folds) as training:
            tuned = tune(training, family, [family.defaults])
        run = Run(
            f"Baseline: {family.name}", family.defaults, _run_metrics(tuned, features)
        )
        RunLog(work).record(run)
        return {
            "model_name": family.name,
            "run_name": run.name,
            "n_train": training.n_rows,
            "n_validation": features.split(VALIDATION).count(),
            **run.metrics,
        }

    jobs = [
        partial(
            evaluate_family,
            family,
            get_or_create_family_features(work, data_dir, family),
        )
        for family in lineup
    ]
    columns = {
        "model_name": "string",
        "run_name": "string",
        "n_train": "bigint",
        "n_validation": "bigint",
    }
    return summary_table(spark, run_concurrently(spark, jobs), columns | RUN_METRICS)


def tuned_model_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    draws: int = TUNING_ITERATIONS,
    seed: int = DRAW_SEED,
    folds: int = FOLDS,
    lineup: Sequence[Family] = TUNED_FAMILIES,
    resumable: bool = False,
) -> DataFrame:
    """Tune each model family by random search and refit the candidate with the best F1.

    The best models are evaluated on the validation set, logged as runs and saved under the family
    name. F1, AUC and log loss for every candidate and fold are stored in ``searches``. A
    ``resumable`` search reuses its completed fits on restart, even if ``draws`` has increased.
    """
    work = Workspace(spark, work_dir)

    def evaluate_family(family: Family, features: FeatureSet) -> dict[str, Any]:
        candidates = draw(family.grid, draws, seed)
        with training_set(features, folds) as training:
            tuned = tune_and_save(
                work, training, family, candidates, THREE_METRICS, resumable
            )
        run = Run(
            f"Grid search: {family.name}", tuned.settings, _run_metrics(tuned, features)
        )
        RunLog(work).record(run)
        return {
            "model_name": family.name,
            "run_name": run.name,
            "n_candidates": len(candidates),
            "best_params": json.dumps(tuned.settings),
            **run.metrics,
        }

    jobs = [
        partial(
            evaluate_family,
            family,
            get_or_create_family_features(work, data_dir, family),
        )
        for family in lineup
    ]
    columns = {
        "model_name": "string",
        "run_name": "string",
        "n_candidates": "int",
        "best_params": "string",
    }
    return summary_table(spark, run_concurrently(spark, jobs), columns | RUN_METRICS)
