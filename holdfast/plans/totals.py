"""The totals variant: features from the second batch's summed usage, with a test split."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.concurrency import run_concurrently
from holdfast.functions.subscriber import has_valid_label, in_split
from holdfast.operators import profiling
from holdfast.operators.combining import append_named
from holdfast.operators.features import FeatureSet, add_discount
from holdfast.operators.preprocessing import GENDER_CODE, GENDER_ONEHOT, GENDER_SCALED
from holdfast.operators.sampling import (
    NEGATIVE_SAMPLE_FRACTION,
    THREE_WAY_SEED,
    THREE_WAY_SHARES,
    holdout,
    split_train_validation_test,
)
from holdfast.plans.datasets import list_negative_discounts
from holdfast.plans.features import report_unseen_genders
from holdfast.plans.subscribers import build_totals_table
from holdfast.schema import (
    KEY,
    NEXT_LABELS,
    NEXT_PAYMENTS,
    NEXT_USER_LOGS,
    SPLIT,
    TEST,
    TOTALS_COLUMNS,
    TOTALS_LAYOUT,
    TRAIN,
)
from holdfast.sources.exports import InputError, read_export, read_raw
from holdfast.sources.scratch import materialize
from holdfast.sources.workspace import Workspace

TOTALS_TABLE = "totals_dataset"
TRAIN_AND_VALIDATION_ROWS = "totals_train_validation"
TEST_ROWS = "totals_test"
TOTALS_VALIDATION_SHARE = 0.15


def model_dataset_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the second cohort's table of latest payment, profile and total usage per subscriber.

    Raises ``InputError`` if the labels contain duplicate keys. Writes the table as CSV, and the
    class distribution and the event tables' key-to-row ratios to ``totals_checks``.
    """
    work = Workspace(spark, work_dir)
    labels_df = read_export(spark, data_dir, NEXT_LABELS)
    if not profiling.key_counts(labels_df).first().is_unique:
        raise InputError(f"{NEXT_LABELS.name} holds a {KEY} more than once")
    key_counts_by_table = {
        table.name: profiling.key_counts(read_raw(spark, data_dir, table))
        for table in (NEXT_PAYMENTS, NEXT_USER_LOGS)
    }
    outputs = {
        TOTALS_TABLE: build_totals_table(spark, data_dir),
        "totals_checks/class_shares": profiling.class_shares(labels_df),
        "totals_checks/key_shares": append_named("table_name", key_counts_by_table),
    }
    run_concurrently(
        spark, [partial(work.write_csv, *output) for output in outputs.items()]
    )
    return get_or_create_totals_table(work, data_dir)


def get_or_create_totals_table(work: Workspace, data_dir: str) -> DataFrame:
    """Read the totals table from the workspace, first building it from the exports if missing."""
    if not work.has(TOTALS_TABLE):
        work.write_csv(TOTALS_TABLE, build_totals_table(work.spark, data_dir))
    return work.read_subscriber_csv(TOTALS_TABLE, TOTALS_COLUMNS)


def totals_three_way_split(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    shares: Sequence[float] = THREE_WAY_SHARES,
    seed: int = THREE_WAY_SEED,
) -> DataFrame:
    """Split the totals table in exact proportions and write the test split separately."""
    work = Workspace(spark, work_dir)
    split_df = split_train_validation_test(
        materialize(get_or_create_totals_table(work, data_dir)), shares, seed
    )
    outputs = {
        TRAIN_AND_VALIDATION_ROWS: split_df.filter(~in_split(TEST)).drop(SPLIT),
        TEST_ROWS: split_df.filter(in_split(TEST)).drop(SPLIT),
    }
    run_concurrently(
        spark, [partial(work.write_csv, *output) for output in outputs.items()]
    )
    return split_df


def _encode(rows: DataFrame) -> FeatureSet:
    """Re-split non-test rows into train and validation, then encode with steps fitted on train.

    The discount is derived first, so that the test rows have it as well.
    """
    labelled_df = add_discount(rows.filter(has_valid_label()))
    holdout_column = holdout(
        labelled_df.filter(~in_split(TEST)), TOTALS_VALIDATION_SHARE
    )
    split_column = F.when(in_split(TEST), TEST).otherwise(holdout_column)
    return FeatureSet.encode(labelled_df.withColumn(SPLIT, split_column), TOTALS_LAYOUT)


def build_totals_features(spark: SparkSession, data_dir: str) -> FeatureSet:
    """Build the encoded totals features directly from the exports."""
    return _encode(
        split_train_validation_test(materialize(build_totals_table(spark, data_dir)))
    )


def totals_encoded_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Derive the discount, impute missing values and encode gender in the stored totals splits.

    If ``strict`` is set, a gender not seen in training fails the job.
    """
    work = Workspace(spark, work_dir)
    if not work.has(TRAIN_AND_VALIDATION_ROWS, TEST_ROWS):
        totals_three_way_split(spark, data_dir, work.folder)
    splits = {
        TRAIN: work.read_subscriber_csv(TRAIN_AND_VALIDATION_ROWS, TOTALS_COLUMNS),
        TEST: work.read_subscriber_csv(TEST_ROWS, TOTALS_COLUMNS),
    }
    totals_df = materialize(append_named(SPLIT, splits))
    list_negative_discounts(work, "totals_negative_discounts", totals_df.drop(SPLIT))
    features = _encode(totals_df)
    report_unseen_genders(work, "totals", features.steps, features.rows, strict)
    return features.table(GENDER_CODE, GENDER_ONEHOT)


def build_totals_training_features(
    spark: SparkSession, data_dir: str, fraction: float = NEGATIVE_SAMPLE_FRACTION
) -> FeatureSet:
    """Build the totals features, fitting the scaler on all training rows before downsampling."""
    return build_totals_features(spark, data_dir).standardised().rebalanced(fraction)


def totals_training_table(
    spark: SparkSession, data_dir: str, *, fraction: float = NEGATIVE_SAMPLE_FRACTION
) -> DataFrame:
    """Standardise the totals features, then downsample non-churners in the training split."""
    return build_totals_training_features(spark, data_dir, fraction).table(
        GENDER_SCALED
    )
