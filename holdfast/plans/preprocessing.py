"""Standalone preprocessing steps, each fitted on one dataset and applied to another."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast import schema
from holdfast.operators.preprocessing import (
    GENDER_CODE,
    GENDER_ONEHOT,
    GenderEncoder,
    Imputer,
    Scaler,
)
from holdfast.plans.datasets import cohort_members
from holdfast.plans.features import report_unseen_genders
from holdfast.plans.subscribers import read_member_profiles
from holdfast.schema import KEY, MEASURES
from holdfast.sources.exports import read_export
from holdfast.sources.workspace import Workspace

PAYMENT_CODES = ("payment_method_id", "payment_plan_days", "is_auto_renew", "is_cancel")


def _impute_and_count(
    rows: DataFrame, imputer: Imputer, key_columns: Sequence[str]
) -> DataFrame:
    counted_df = rows.select(
        *key_columns, *imputer.fill_values, imputer.filled_count().alias("n_filled")
    )
    return imputer.transform(counted_df)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the next log batch with the exact medians of the first batch."""
    imputer = Imputer.fit(
        read_export(spark, data_dir, schema.USER_LOGS), numeric=list(MEASURES)
    )
    return _impute_and_count(
        read_export(spark, data_dir, schema.NEXT_USER_LOGS), imputer, [KEY, "date"]
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in the next payment batch with the first batch's modes."""
    imputer = Imputer.fit(
        read_export(spark, data_dir, schema.PAYMENTS), codes=PAYMENT_CODES
    )
    next_payments_df = read_export(spark, data_dir, schema.NEXT_PAYMENTS)
    return _impute_and_count(next_payments_df, imputer, [KEY, "transaction_date"])


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the next log batch using the first batch's means and standard deviations."""
    scaler = Scaler.fit(read_export(spark, data_dir, schema.USER_LOGS), list(MEASURES))
    return scaler.transform(read_export(spark, data_dir, schema.NEXT_USER_LOGS))


def gender_encoding(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Encode every member's gender using an encoder fitted on the labelled members.

    Unseen categories are reported in ``unseen_genders`` and fail the job if ``strict`` is set.
    """
    encoder = GenderEncoder.fit(cohort_members(spark, data_dir))
    members_df = read_member_profiles(spark, data_dir)
    report_unseen_genders(
        Workspace(spark, work_dir), "members", [encoder], members_df, strict
    )
    return encoder.transform(members_df).select(
        KEY, "gender", GENDER_CODE, GENDER_ONEHOT
    )
