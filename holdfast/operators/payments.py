"""Aggregate, sort and correct typed payment records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.parsing import finite_or_null
from holdfast.functions.subscriber import is_overpaid, price_discount
from holdfast.operators.joins import join_lookup
from holdfast.schema import KEY, PAYMENT_COLUMNS

_DATE = "transaction_date"
_TIE_BREAKERS = [name for name in PAYMENT_COLUMNS if name != _DATE]


def _payment_struct() -> Column:
    """Build a payment struct that sorts by date, then by the other columns, with nulls first."""
    return F.struct(_DATE, *_TIE_BREAKERS)


def _payment_field_paths(struct_col: str) -> list[str]:
    return [f"{struct_col}.{column}" for column in PAYMENT_COLUMNS]


def latest_payments(payments: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each subscriber's latest payment record, plus any additional named aggregates.

    Using ``max`` instead of a ranking window allows partial aggregation before the shuffle and
    supports streaming. Same-day ties are broken by column values, never by row order.
    """
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        payments.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.max(_payment_struct()).alias("latest"), *extra_aggs)
        .select(KEY, *_payment_field_paths("latest"), *aggregates)
    )


def latest_payments_as_of(payments: DataFrame, cutoff: date) -> DataFrame:
    """Return each subscriber's latest payment as of ``cutoff``; ``n_later`` counts later ones."""
    return (
        payments.groupBy(KEY)
        .agg(
            F.max(F.when(F.col(_DATE) <= cutoff, _payment_struct())).alias("latest"),
            F.count_if(F.col(_DATE) > cutoff).alias("n_later"),
        )
        .select(KEY, *_payment_field_paths("latest"), "n_later")
    )


def get_payment_upserts(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the rows from an incoming batch to upsert into a table of latest payments.

    ``action`` is 'inserted' for a new subscriber and 'updated' for a payment that sorts strictly
    after the stored one. Stale and replayed rows are ignored.
    """
    existing_df = target_df.select(KEY, _payment_struct().alias("known"))
    action = F.when(F.col("known").isNull(), "inserted").when(
        _payment_struct() > F.col("known"), "updated"
    )
    return (
        latest_payments(batch_df)
        .join(existing_df, KEY, "left")
        .select(KEY, *PAYMENT_COLUMNS, action.alias("action"))
        .filter(F.col("action").isNotNull())
    )


def newest_first() -> list[Column]:
    """Return a total ordering of payments: date descending, subscriber, then the other columns."""
    return [
        F.desc_nulls_last(_DATE),
        F.asc_nulls_last(KEY),
        *map(F.desc_nulls_last, _TIE_BREAKERS),
    ]


def filter_overpaid(df: DataFrame) -> DataFrame:
    """Filter to rows with a negative discount and add it as ``price_discount``."""
    return df.filter(is_overpaid()).withColumn("price_discount", price_discount())


def correct_prices(payments: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest list price correction for each subscriber and transaction date.

    ``old_list_price`` preserves the original price and corrections always start from it, so
    the operation is idempotent.
    """
    join_keys = [KEY, _DATE]
    latest_corrections = (
        corrections.filter(finite_or_null(F.col("plan_list_price")).isNotNull())
        .groupBy(*join_keys)
        .agg(
            F.max_by("plan_list_price", "correction_id").alias("entered_price"),
            F.max("correction_id").alias("correction_id"),
        )
    )
    if "old_list_price" not in payments.columns:
        payments = payments.withColumn("old_list_price", F.col("plan_list_price"))
    return (
        join_lookup(
            payments.drop("correction_id"), latest_corrections, join_keys, "left"
        )
        .withColumn("plan_list_price", F.coalesce("entered_price", "old_list_price"))
        .withColumn("price_discount", price_discount())
        .select(
            KEY, *PAYMENT_COLUMNS, "old_list_price", "price_discount", "correction_id"
        )
    )
