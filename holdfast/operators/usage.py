"""Aggregations over the typed listening log. All use partial aggregation before the shuffle."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.parsing import parse_date
from holdfast.operators.joins import join_lookup
from holdfast.schema import KEY, MEASURES, USAGE_SUM_COLUMNS, USAGE_WINDOW_DAYS

SUBSCRIBER_DAY = (KEY, "date")


def usage_window(cutoff: date, days: int = USAGE_WINDOW_DAYS) -> tuple[date, date]:
    """Return the inclusive start and end dates of the ``days``-day window ending on the cutoff."""
    if days < 1:
        raise ValueError(f"a usage window needs at least one day, not {days}")
    return cutoff - timedelta(days=days - 1), cutoff


def has_subscriber_day() -> Column:
    """Check that a log row has a non-null subscriber key and date."""
    return F.col(KEY).isNotNull() & F.col("date").isNotNull()


def lacks_subscriber_day() -> Column:
    """Check whether a raw log row has a null subscriber key or a missing or unparseable date."""
    return F.col(KEY).isNull() | parse_date(F.col("date")).isNull()


def aggregate_usage_means(logs: DataFrame) -> DataFrame:
    """Average each measure per subscriber over the logged rows, not over calendar days.

    ``number_of_days_used`` counts rows with a non-null ``num_25``, so a duplicate day counts twice.
    """
    means = [F.avg(measure).alias(f"avg_{measure}") for measure in MEASURES]
    return logs.groupBy(KEY).agg(*means, F.count("num_25").alias("number_of_days_used"))


def measure_sums(measures: Sequence[str] = tuple(MEASURES)) -> list[Column]:
    """Build a sum expression for each measure, defaulting to 0 if a group has no non-null value."""
    return [
        F.coalesce(F.sum(measure), F.lit(0).cast(USAGE_SUM_COLUMNS[measure])).alias(
            measure
        )
        for measure in measures
    ]


def aggregate_usage_sums(logs: DataFrame) -> DataFrame:
    """Sum each measure per subscriber."""
    return logs.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(*measure_sums())


def aggregate_usage_means_by_cutoff(
    logs: DataFrame, cutoffs: Sequence[date], days: int = USAGE_WINDOW_DAYS
) -> DataFrame:
    """Compute ``aggregate_usage_means`` for the window ending on each ``cut_off_date`` in one pass.

    Days that belong to the same set of windows are pre-aggregated into a few partial sums per
    subscriber. These are exploded to one row per matching window only after the shuffle.
    """
    windows = [usage_window(cutoff, days) for cutoff in sorted(set(cutoffs))]
    n_closed = sum((F.col("date") > end).cast("int") for _, end in windows)
    n_opened = sum((F.col("date") >= start).cast("int") for start, _ in windows)
    partial_sums = logs.groupBy(
        KEY, n_closed.alias("closed"), n_opened.alias("opened")
    ).agg(
        *[F.sum(measure).alias(f"sum_{measure}") for measure in MEASURES],
        *[F.count(measure).alias(f"n_{measure}") for measure in MEASURES],
    )
    matching_cutoffs = F.slice(
        F.lit([end for _, end in windows]),
        F.col("closed") + 1,
        F.col("opened") - F.col("closed"),
    )
    means = [
        F.try_divide(F.sum(f"sum_{measure}"), F.sum(f"n_{measure}")).alias(
            f"avg_{measure}"
        )
        for measure in MEASURES
    ]
    return (
        partial_sums.repartition(KEY)
        .withColumn("cut_off_date", F.explode(matching_cutoffs))
        .groupBy(KEY, "cut_off_date")
        .agg(*means, F.sum("n_num_25").alias("number_of_days_used"))
    )


def find_duplicate_days(logs: DataFrame) -> DataFrame:
    """Find subscriber-days with multiple rows; ``n_versions`` above 1 means the rows conflict."""
    versions = (
        logs.filter(has_subscriber_day()).groupBy(*SUBSCRIBER_DAY, *MEASURES).count()
    )
    return (
        versions.groupBy(*SUBSCRIBER_DAY)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min("total_secs").alias("min_total_secs"),
            F.max("total_secs").alias("max_total_secs"),
        )
        .filter(F.col("n_rows") > 1)
    )


def drop_restated_days(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Drop the rows of ``existing`` whose subscriber-day also appears in ``updates``.

    Deliveries rarely overlap much, so filter ``updates`` to the overlapping dates before the join.
    """
    min_date, max_date = existing.agg(F.min("date"), F.max("date")).first()
    restated_keys = (
        updates.filter(F.col("date").between(min_date, max_date))
        .select(*SUBSCRIBER_DAY)
        .distinct()
    )
    return join_lookup(existing, restated_keys, SUBSCRIBER_DAY, "left_anti")


def upsert_days(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing all rows of each matching subscriber-day."""
    return drop_restated_days(existing, updates).unionByName(updates)
