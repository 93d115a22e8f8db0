"""Subscriber-level tables built directly from the exports for use by downstream jobs.

Every source is reduced to one row per subscriber before joining. This avoids join skew from
hot keys, such as a shared account with a third of all events.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schema
from holdfast.operators.joins import enrich
from holdfast.operators.payments import latest_payments
from holdfast.operators.usage import (
    aggregate_usage_means,
    upsert_days,
    aggregate_usage_sums,
    usage_window,
)
from holdfast.schema import FEBRUARY_CUTOFF, KEY, MARCH_CUTOFF, USAGE_WINDOW_DAYS
from holdfast.sources.exports import read_export, read_logs_between


def read_member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed members table and deduplicate by key. Duplicate rows are exact copies."""
    return read_export(spark, data_dir, schema.MEMBERS).dropDuplicates([KEY])


def join_sources(
    spark: SparkSession, data_dir: str, cutoff: date, window_days: int
) -> DataFrame:
    """Build the modelling table with per-source flags to tell all-null matches from no match."""
    payments_df = latest_payments(read_export(spark, data_dir, schema.PAYMENTS))
    logs_df = read_logs_between(
        spark, data_dir, schema.USER_LOGS, *usage_window(cutoff, window_days)
    )
    return enrich(
        read_export(spark, data_dir, schema.LABELS),
        read_member_profiles(spark, data_dir).withColumn("has_profile", F.lit(True)),
        payments_df.withColumn("has_payment", F.lit(True)),
        aggregate_usage_means(logs_df).withColumn("has_usage", F.lit(True)),
    )


def build_modelling_table(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FEBRUARY_CUTOFF,
    window_days: int = USAGE_WINDOW_DAYS,
) -> DataFrame:
    """Enrich the first cohort with profile, latest payment and mean usage up to the cutoff."""
    return join_sources(spark, data_dir, cutoff, window_days).select(
        *schema.MODELLING_COLUMNS
    )


def build_totals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the second cohort with profiles and second-batch latest payments and usage totals."""
    return enrich(
        read_export(spark, data_dir, schema.NEXT_LABELS),
        latest_payments(read_export(spark, data_dir, schema.NEXT_PAYMENTS)),
        read_member_profiles(spark, data_dir),
        aggregate_usage_sums(read_export(spark, data_dir, schema.NEXT_USER_LOGS)),
    )


def build_next_month_table(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = MARCH_CUTOFF,
    window_days: int = USAGE_WINDOW_DAYS,
) -> DataFrame:
    """Build the second cohort's modelling table from both batches combined."""
    date_range = usage_window(cutoff, window_days)
    first_logs_df, next_logs_df = (
        read_logs_between(spark, data_dir, table, *date_range)
        for table in (schema.USER_LOGS, schema.NEXT_USER_LOGS)
    )
    payments_df = read_export(spark, data_dir, schema.PAYMENTS).unionByName(
        read_export(spark, data_dir, schema.NEXT_PAYMENTS)
    )
    return enrich(
        read_export(spark, data_dir, schema.NEXT_LABELS),
        read_member_profiles(spark, data_dir),
        latest_payments(payments_df),
        aggregate_usage_means(upsert_days(first_logs_df, next_logs_df).distinct()),
    )
