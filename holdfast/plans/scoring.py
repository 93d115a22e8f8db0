"""Batch scoring with saved models, and a resumable end-to-end pipeline."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.concurrency import run_concurrently
from holdfast.learning.families import (
    BOOSTING_CATEGORICAL,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    Family,
)
from holdfast.learning.model_store import ModelStore
from holdfast.learning.models import ChurnModel, fit_model
from holdfast.operators.combining import append_named
from holdfast.operators.features import FeatureSet, engineer_features
from holdfast.operators.preprocessing import ONEHOT, SCALED
from holdfast.operators.sampling import split_train_validation
from holdfast.plans import datasets, features
from holdfast.plans.subscribers import build_modelling_table
from holdfast.plans.training import ENCODINGS, build_family_features
from holdfast.schema import KEY, LABEL, MARCH_CUTOFF, MEANS_LAYOUT, SPLIT, VALIDATION
from holdfast.sources.scratch import materialize
from holdfast.sources.workspace import Workspace

COHORT_SCORES = "cohort_scores"
MONTHLY_SCORES = "monthly_scores"

log = logging.getLogger(__name__)


def load_or_train_model(work: Workspace, data_dir: str, family: Family) -> ChurnModel:
    """Load the family's saved model, first fitting and saving one on February data if missing."""
    store = ModelStore(work)
    if not store.has(family.name):
        store.save(
            family.name,
            fit_model(build_family_features(work.spark, data_dir, family), family),
        )
    return store.load(family.name)


def next_month_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cutoff: date = MARCH_CUTOFF,
    model_name: str = BOOSTING_CATEGORICAL.name,
) -> DataFrame:
    """Predict churn probabilities for the next cohort with a saved model trained on February data.

    Nothing is fitted on the new month. The scores are written to the cutoff's partition.
    """
    work = Workspace(spark, work_dir)
    if model_name == BOOSTING_CATEGORICAL.name:
        model = load_or_train_model(work, data_dir, BOOSTING_CATEGORICAL)
    else:
        model = ModelStore(work).load(model_name)
    prepared_df = features.prepare_next_month(work, data_dir, model.input.steps, cutoff)
    scored_df = model.score(prepared_df).select(KEY, LABEL, "probability", "prediction")
    return work.write(f"{MONTHLY_SCORES}/cut_off_date={cutoff}", scored_df)


def get_or_create_monthly_scores(
    work: Workspace, data_dir: str, cutoff: date
) -> DataFrame:
    """Read the cutoff's scores from the workspace, computing them first if missing."""
    partition_path = f"{MONTHLY_SCORES}/cut_off_date={cutoff}"
    if work.has(partition_path):
        return work.read(partition_path)
    return next_month_scoring(work.spark, data_dir, work.folder, cutoff=cutoff)


def model_roundtrip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save and reload two models, rescore unpreprocessed rows, and join to the original scores.

    Matching probabilities show that the saved artifacts are sufficient to score new subscribers.
    """
    store = ModelStore(Workspace(spark, work_dir))
    engineered_df = split_train_validation(
        materialize(engineer_features(build_modelling_table(spark, data_dir)))
    )
    balanced_features = FeatureSet.encode(engineered_df, MEANS_LAYOUT).rebalanced()

    def fit_save_and_score(family: Family) -> DataFrame:
        encoded_features = balanced_features.encoded_as(ENCODINGS[family.name])
        model = fit_model(encoded_features, family)
        store.save(family.name, model)
        scored_df = model.score(encoded_features.split(VALIDATION))
        return scored_df.select(
            KEY, LABEL, F.col("probability").alias("probability_before")
        )

    def rescore(model: ChurnModel) -> DataFrame:
        scored_df = model.score_unprepared(
            engineered_df.filter(F.col(SPLIT) == VALIDATION)
        )
        return scored_df.select(
            KEY, F.col("probability").alias("probability_after"), "prediction"
        )

    model_families = (LOGISTIC_REGRESSION, RANDOM_FOREST)
    original_scores = run_concurrently(
        spark, [partial(fit_save_and_score, family) for family in model_families]
    )
    reloaded_models = store.load_all([family.name for family in model_families])
    # Use a sort-merge join: both sides have a row per subscriber, so neither should be broadcast.
    scores_by_model = {
        name: original_df.hint("merge").join(rescore(reloaded_models[name]), KEY)
        for name, original_df in zip(reloaded_models, original_scores)
    }
    return append_named("model_name", scores_by_model)


class Stage(NamedTuple):
    name: str
    is_finished: Callable[[], bool]
    run: Callable[[], object]


def _fit_on_scaled_table(work: Workspace) -> None:
    model = fit_model(features.scaled_store(work).read(SCALED), LOGISTIC_REGRESSION)
    ModelStore(work).save(LOGISTIC_REGRESSION.name, model)


def _score_whole_cohort(work: Workspace) -> None:
    model = ModelStore(work).load(LOGISTIC_REGRESSION.name)
    *_, scaler = model.input.steps
    cohort_df = scaler.transform(features.encoded_store(work).read(ONEHOT).rows)
    downsampled_df = features.downsampled_store(work).read(ONEHOT).rows
    scored_df = (
        model.score(cohort_df)
        .join(downsampled_df.select(KEY, F.lit(True).alias("used_in_fit")), KEY, "left")
        .fillna({"used_in_fit": False})
        .select(KEY, SPLIT, LABEL, "used_in_fit", "probability", "prediction")
    )
    work.write(COHORT_SCORES, scored_df)


def stages(work: Workspace, data_dir: str) -> list[Stage]:
    """Return the stages from exports to scores. Each reads only persisted upstream outputs."""
    job_args = (work.spark, data_dir, work.folder)
    return [
        Stage(
            "modelling table",
            partial(work.has, *datasets.MODELLING_OUTPUTS),
            partial(datasets.model_dataset, *job_args),
        ),
        Stage(
            "engineered table",
            partial(work.has, datasets.ENGINEERED_TABLE, datasets.NEGATIVE_DISCOUNTS),
            partial(datasets.engineered_dataset, *job_args),
        ),
        Stage(
            "encoded features",
            partial(features.encoded_store(work).has, *features.BOTH_ENCODINGS),
            partial(features.encoded_features, *job_args),
        ),
        Stage(
            "downsampled features",
            partial(features.downsampled_store(work).has, *features.BOTH_ENCODINGS),
            partial(features.downsampled_train, *job_args),
        ),
        Stage(
            "scaled features",
            partial(features.scaled_store(work).has, SCALED),
            partial(features.scaled_training_table, *job_args),
        ),
        Stage(
            "model",
            partial(ModelStore(work).has, LOGISTIC_REGRESSION.name),
            partial(_fit_on_scaled_table, work),
        ),
        Stage(
            "scores",
            partial(work.has, COHORT_SCORES),
            partial(_score_whole_cohort, work),
        ),
    ]


def raw_to_scores_resumable(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run every stage from the raw exports to a saved logistic model and scored subscribers.

    Rerunning with the same ``work_dir`` resumes from the first incomplete stage.
    """
    work = Workspace(spark, work_dir)
    should_run = False
    for stage in stages(work, data_dir):
        should_run = should_run or not stage.is_finished()
        log.info("%s: %s", stage.name, "running" if should_run else "finished earlier")
        if should_run:
            stage.run()
    return work.read(COHORT_SCORES)
