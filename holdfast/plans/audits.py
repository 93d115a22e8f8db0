"""Data quality checks to run on a delivery before building downstream tables."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.subscriber import AGE_CAP, is_overpaid, absolute_age
from holdfast.operators import profiling
from holdfast.operators.combining import append_named
from holdfast.schema import (
    FEBRUARY_CUTOFF,
    LABELS,
    MEMBERS,
    NEXT_LABELS,
    NEXT_PAYMENTS,
    NEXT_USER_LOGS,
    PAYMENTS,
    USER_LOGS,
    Table,
)
from holdfast.sources.exports import read_export, read_raw

EVENT_TABLES = (PAYMENTS, NEXT_PAYMENTS, USER_LOGS, NEXT_USER_LOGS)
SOURCE_TABLES = (MEMBERS, PAYMENTS, USER_LOGS)


def _run_check_per_table(
    tables: Iterable[Table], check: Callable[[Table], DataFrame]
) -> DataFrame:
    return append_named("table_name", {table.name: check(table) for table in tables})


def raw_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparseable and parseable values in each numeric and date column."""

    def audit_table(table: Table) -> DataFrame:
        columns = {
            name: dtype for name, dtype in table.columns.items() if dtype != "string"
        }
        return profiling.parse_status_counts(read_raw(spark, data_dir, table), columns)

    return _run_check_per_table((LABELS, *SOURCE_TABLES), audit_table)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cohort's label distribution to show class imbalance."""
    return _run_check_per_table(
        (LABELS, NEXT_LABELS),
        lambda table: profiling.class_shares(read_export(spark, data_dir, table)),
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the grain of each export by comparing its distinct subscriber key and row counts."""
    return _run_check_per_table(
        (LABELS, NEXT_LABELS, MEMBERS, *EVENT_TABLES),
        lambda table: profiling.key_counts(read_raw(spark, data_dir, table)),
    )


def approx_key_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subscriber counts in the large event tables without shuffling them."""
    return _run_check_per_table(
        EVENT_TABLES,
        lambda table: profiling.estimated_key_counts(read_raw(spark, data_dir, table)),
    )


def cohort_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's overlap with the labelled cohort and count the subscribers it lacks."""
    sources = {table.name: read_raw(spark, data_dir, table) for table in SOURCE_TABLES}
    return profiling.coverage(read_raw(spark, data_dir, LABELS), sources)


def rule_violation_counts(
    spark: SparkSession, data_dir: str, *, cutoff: date = FEBRUARY_CUTOFF
) -> DataFrame:
    """Count the rows that violate the price, age and cutoff rules downstream stages rely on."""
    violations = {
        PAYMENTS.name: {
            "negative_discount": is_overpaid(),
            "paid_after_cutoff": F.col("transaction_date") > cutoff,
        },
        MEMBERS.name: {
            "negative_age": F.col("bd") < 0,
            "age_over_cap": absolute_age() > AGE_CAP,
            "registered_after_cutoff": F.col("registration_init_time") > cutoff,
        },
        USER_LOGS.name: {"logged_after_cutoff": F.col("date") > cutoff},
    }

    def count_violations(table: Table) -> DataFrame:
        rows = read_export(spark, data_dir, table)
        return profiling.violation_counts(rows, violations[table.name])

    counts = _run_check_per_table(SOURCE_TABLES, count_violations)
    return counts.select("rule", "table_name", "n_rows", "n_checked", "n_violations")
