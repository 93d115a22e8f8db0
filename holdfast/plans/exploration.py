"""Exploratory data analysis of the modelling tables: summary statistics for standard charts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schema
from holdfast.concurrency import run_concurrently
from holdfast.functions.subscriber import cleaned_age, absolute_age
from holdfast.operators import profiling
from holdfast.operators.joins import enrich, join_lookup
from holdfast.operators.ordering import preview
from holdfast.operators.payments import latest_payments
from holdfast.plans.datasets import cohort_members, get_or_create_modelling_table
from holdfast.plans.subscribers import (
    read_member_profiles,
    build_modelling_table,
    build_totals_table,
)
from holdfast.plans.totals import get_or_create_totals_table
from holdfast.schema import KEY, LABEL
from holdfast.sources.exports import read_export
from holdfast.sources.scratch import checkpoint
from holdfast.sources.workspace import Workspace

CATEGORICAL_COLUMNS = (*schema.CATEGORY_CODES, "gender")
CONTINUOUS_COLUMNS = (*schema.PRICE_AND_AGE_COLUMNS, *schema.USAGE_MEAN_COLUMNS)
TOTALS_CONTINUOUS_COLUMNS = (*schema.PRICE_AND_AGE_COLUMNS, *schema.USAGE_SUM_COLUMNS)


def profile(
    workspace: Workspace, folder: str, df: DataFrame, continuous_columns: Sequence[str]
) -> DataFrame:
    """Write five profiling reports for a subscriber table and return the missing-values report."""
    df = checkpoint(df)
    profilers = {
        "missing_values": profiling.missing_values,
        "class_shares": profiling.class_shares,
        "incomplete_rows": profiling.incomplete_share,
        "category_counts": partial(
            profiling.category_counts, columns=CATEGORICAL_COLUMNS
        ),
        "box_stats": partial(profiling.box_stats, columns=continuous_columns),
    }

    def write_report(name: str) -> DataFrame:
        return workspace.write(f"{folder}/{name}", profilers[name](df))

    missing_values_df, *_ = run_concurrently(
        workspace.spark, [partial(write_report, name) for name in profilers]
    )
    return missing_values_df


def dataset_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the data type and null rate of each column in the stored modelling table.

    Also writes class balance, incomplete rows, category counts and box plot stats to ``profile``.
    """
    workspace = Workspace(spark, work_dir)
    return profile(
        workspace,
        "profile",
        get_or_create_modelling_table(workspace, data_dir),
        CONTINUOUS_COLUMNS,
    )


def totals_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Profile the stored totals table as in ``dataset_profile``, writing to ``totals_profile``."""
    workspace = Workspace(spark, work_dir)
    return profile(
        workspace,
        "totals_profile",
        get_or_create_totals_table(workspace, data_dir),
        TOTALS_CONTINUOUS_COLUMNS,
    )


def dataset_preview(spark: SparkSession, data_dir: str, *, size: int = 5) -> DataFrame:
    """Return the first ``size`` rows of the modelling table, ordered by key."""
    return preview(build_modelling_table(spark, data_dir), [F.asc(KEY)], size)


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count modelling rows with any missing value, to assess the impact of dropping them."""
    return profiling.incomplete_share(build_modelling_table(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every numeric column of the totals table, with exact quartiles."""
    numeric_columns = [LABEL, *schema.CATEGORY_CODES, *TOTALS_CONTINUOUS_COLUMNS]
    return profiling.describe(
        checkpoint(build_totals_table(spark, data_dir).select(*numeric_columns)),
        numeric_columns,
    )


def age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cohort's raw, absolute and capped ages, to assess the effect of the cap."""
    ages_df = cohort_members(spark, data_dir).select(
        F.col("bd").alias("as_given"),
        absolute_age().alias("unsigned"),
        cleaned_age().alias("capped"),
    )
    return profiling.describe(checkpoint(ages_df), ages_df.columns)


def category_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churned and retained subscribers for each value of the seven categorical columns."""
    subscribers_df = enrich(
        read_export(spark, data_dir, schema.LABELS),
        read_member_profiles(spark, data_dir),
        latest_payments(read_export(spark, data_dir, schema.PAYMENTS)),
    )
    return profiling.category_counts(subscribers_df, CATEGORICAL_COLUMNS)


def box_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles and whiskers for prices, age and usage by churn label."""
    return profiling.box_stats(
        build_modelling_table(spark, data_dir), CONTINUOUS_COLUMNS
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price, age and usage outliers beyond their class's box plot whiskers, for review."""
    df = build_modelling_table(spark, data_dir).select(KEY, LABEL, *CONTINUOUS_COLUMNS)
    return profiling.find_outliers(checkpoint(df), CONTINUOUS_COLUMNS)


def pair_correlations_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric columns by label, to find redundant features."""
    numeric_columns = [*schema.CATEGORY_CODES, *CONTINUOUS_COLUMNS]
    return profiling.pair_correlations(
        build_modelling_table(spark, data_dir), numeric_columns
    )


def approx_usage_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the daily usage measures by churn label over the full log."""
    labels_df = read_export(spark, data_dir, schema.LABELS).filter(F.isnotnull(LABEL))
    logs_df = join_lookup(
        read_export(spark, data_dir, schema.USER_LOGS), labels_df, [KEY], "inner"
    )
    quartiles_df = profiling.estimated_quartiles(logs_df, list(schema.MEASURES))
    return quartiles_df.withColumnRenamed("feature", "measure")
