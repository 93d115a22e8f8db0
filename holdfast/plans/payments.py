"""Jobs for analysing the payment history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.reporting import percent
from holdfast.functions.subscriber import discount_flag
from holdfast.operators.joins import enrich, restrict_to_cohort
from holdfast.operators.ordering import preview, sort_globally
from holdfast.operators.payments import (
    latest_payments,
    latest_payments_as_of,
    newest_first,
    filter_overpaid,
)
from holdfast.schema import FEBRUARY_CUTOFF, LABEL, LABELS, PAYMENTS
from holdfast.sources.exports import read_export
from holdfast.sources.workspace import Workspace


def latest_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest transaction for each labelled subscriber."""
    latest_df = latest_payments(read_export(spark, data_dir, PAYMENTS))
    return restrict_to_cohort(latest_df, read_export(spark, data_dir, LABELS))


def latest_payment_as_of(
    spark: SparkSession, data_dir: str, *, cutoff: date = FEBRUARY_CUTOFF
) -> DataFrame:
    """Return each labelled subscriber's latest payment as of the cutoff.

    ``n_later`` counts payments after the cutoff, which would cause target leakage in a model.
    """
    as_of_df = latest_payments_as_of(read_export(spark, data_dir, PAYMENTS), cutoff)
    return enrich(read_export(spark, data_dir, LABELS).drop(LABEL), as_of_df).fillna(
        {"n_later": 0}
    )


def negative_discount_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that exceed their list price so the price can be corrected."""
    return filter_overpaid(read_export(spark, data_dir, PAYMENTS))


def newest_payments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, size: int = 5
) -> DataFrame:
    """Write all payments globally sorted by descending date and return the first ``size`` rows."""
    sorted_df = sort_globally(read_export(spark, data_dir, PAYMENTS), newest_first())
    stored_df = Workspace(spark, work_dir).write("payments_newest_first", sorted_df)
    return preview(stored_df, newest_first(), size)


def churn_by_payment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate by the latest payment's discount, auto-renewal and cancellation flags."""
    latest_df = latest_payments(read_export(spark, data_dir, PAYMENTS))
    return (
        enrich(read_export(spark, data_dir, LABELS), latest_df)
        .groupBy(discount_flag().alias("is_discount"), "is_auto_renew", "is_cancel")
        .agg(
            F.count("*").alias("n_subscribers"),
            F.count_if(F.col(LABEL) == 1).alias("n_churn"),
        )
        .withColumn("churn_pct", percent("n_churn", "n_subscribers"))
    )
