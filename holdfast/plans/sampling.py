"""Deterministic cohort splitting and sampling for training and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import sampling
from holdfast.operators.sampling import (
    FOLDS,
    SEED,
    NEGATIVE_SAMPLE_FRACTION,
    VALIDATION_SHARE,
)
from holdfast.schema import LABELS
from holdfast.sources.exports import read_export


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = VALIDATION_SHARE,
    seed: int = SEED
) -> DataFrame:
    """Hold out an exact fraction of the labelled subscribers for validation."""
    return sampling.split_train_validation(
        read_export(spark, data_dir, LABELS), share, seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign the labelled subscribers to stratified cross-validation folds."""
    return sampling.assign_folds(read_export(spark, data_dir, LABELS), folds, seed)


def approx_downsample(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = NEGATIVE_SAMPLE_FRACTION,
    seed: int = SEED
) -> DataFrame:
    """Keep all churners and a Bernoulli sample of non-churners. The sample size is approximate."""
    return sampling.downsample_bernoulli(
        read_export(spark, data_dir, LABELS), fraction, seed
    )
