"""Aggregation and data quality jobs for the listening log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.joins import restrict_to_cohort
from holdfast.operators.usage import (
    aggregate_usage_means,
    aggregate_usage_means_by_cutoff,
    find_duplicate_days,
    aggregate_usage_sums,
    usage_window,
)
from holdfast.schema import (
    FEBRUARY_CUTOFF,
    LABELS,
    MARCH_CUTOFF,
    NEXT_USER_LOGS,
    USAGE_WINDOW_DAYS,
    USER_LOGS,
)
from holdfast.sources.exports import read_export, read_logs_between


def usage_means(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = FEBRUARY_CUTOFF,
    window_days: int = USAGE_WINDOW_DAYS,
) -> DataFrame:
    """Compute each labelled subscriber's mean usage over the window ending at the cutoff."""
    logs_df = read_logs_between(
        spark, data_dir, USER_LOGS, *usage_window(cutoff, window_days)
    )
    return restrict_to_cohort(
        aggregate_usage_means(logs_df), read_export(spark, data_dir, LABELS)
    )


def usage_means_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = FEBRUARY_CUTOFF,
    weeks: int = 5,
    window_days: int = USAGE_WINDOW_DAYS,
) -> DataFrame:
    """Compute the usage features as of several weekly cutoffs, reading the log only once."""
    if weeks < 1:
        raise ValueError(f"a backfill needs at least one week, not {weeks}")
    cutoffs = [cutoff - timedelta(weeks=offset) for offset in range(weeks)]
    start_date, _ = usage_window(min(cutoffs), window_days)
    logs_df = read_logs_between(spark, data_dir, USER_LOGS, start_date, cutoff)
    usage_df = aggregate_usage_means_by_cutoff(logs_df, cutoffs, window_days)
    return restrict_to_cohort(usage_df, read_export(spark, data_dir, LABELS))


def monthly_usage_sums(
    spark: SparkSession, data_dir: str, *, cutoff: date = MARCH_CUTOFF
) -> DataFrame:
    """Sum month-to-date usage per subscriber, excluding late-arriving rows from other months."""
    logs_df = read_logs_between(
        spark, data_dir, NEXT_USER_LOGS, cutoff.replace(day=1), cutoff
    )
    return aggregate_usage_sums(logs_df)


def repeated_log_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (subscriber, date) keys in the log, which inflate day counts and totals."""
    return find_duplicate_days(read_export(spark, data_dir, USER_LOGS))
