"""Distributed sorting and running totals that avoid processing a large group in one task.

A window partitioned by group sorts each group in a single task. These helpers split groups into
range buckets instead. The bucket totals, a few rows per group, give each bucket's starting offset,
and the window runs within each bucket.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.sources.scratch import materialize

VALUES_PER_BUCKET = 250_000
MAX_BUCKETS = 20_000


def sum_before(weight: str, window: WindowSpec) -> Column:
    """Sum ``weight`` over the preceding rows in the window, returning 0 for the first row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(weight).over(preceding), F.lit(0))


def _add_window_totals(
    rows: DataFrame, group_cols: Sequence[str], order: str, weight: str
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {"before": sum_before(weight, window), "total": F.sum(weight).over(full_window)}
    )


def running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    bucket: str,
    order: str,
    weight: str,
    bucket_filter: Column | None = None,
) -> DataFrame:
    """Add per-group sums of ``weight``: ``before`` over preceding rows and ``total`` over all rows.

    The ``bucket`` column must have bounded cardinality and be non-decreasing in ``order``.
    ``bucket_filter`` is a predicate on a bucket's ``before``, weight and ``total``. Rows in buckets
    that fail it are dropped before sorting.
    """
    # Wrap the join key in a struct so that null group values match each other.
    join_key = F.struct(*group_cols, bucket).alias("cell")
    bucket_weights = rows.groupBy(*group_cols, bucket).agg(F.sum(weight).alias(weight))
    bucket_offsets = (
        _add_window_totals(bucket_weights, group_cols, bucket, weight)
        .filter(F.lit(True) if bucket_filter is None else bucket_filter)
        .select(join_key, F.col("before").alias("start"), "total")
    )
    within_bucket = sum_before(weight, Window.partitionBy("cell").orderBy(order))
    return (
        rows.select("*", join_key)
        .join(bucket_offsets, "cell")
        .select(
            *rows.columns, (F.col("start") + within_bucket).alias("before"), "total"
        )
    )


def running_totals_by_value(
    counts: DataFrame,
    group_cols: Sequence[str],
    value: str,
    weight: str,
    bucket_filter: Column | None = None,
) -> DataFrame:
    """Compute ``running_totals`` for a checkpointed table with one row per group and ``value``.

    Bucket boundaries are quantiles of the distinct values, so buckets stay balanced on skewed
    data. The boundaries only affect how work is distributed; the totals are exact.
    """
    n_buckets = min(math.ceil(counts.count() / VALUES_PER_BUCKET), MAX_BUCKETS)
    if n_buckets <= 1:
        return _add_window_totals(counts, group_cols, value, weight)
    probabilities = [step / n_buckets for step in range(1, n_buckets)]
    splits = {
        -math.inf,
        *counts.approxQuantile(value, probabilities, 0.25 / n_buckets),
        math.inf,
    }
    bucketed_df = Bucketizer(
        splits=sorted(splits), inputCol=value, outputCol="bucket"
    ).transform(counts)
    return running_totals(
        bucketed_df, group_cols, "bucket", value, weight, bucket_filter
    ).drop("bucket")


def sort_globally(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort within and across partitions.

    Rows with equal sort keys would all land in one range partition. Using the input partition ID
    as the final sort key lets heavily duplicated rows spread across adjacent partitions.
    """
    tagged_df = rows.withColumn("origin", F.spark_partition_id())
    return tagged_df.orderBy(*order, "origin").drop("origin")


def add_row_numbers(rows: DataFrame, order: Sequence[Column]) -> tuple[DataFrame, int]:
    """Return the rows with a 1-based ``position``, and the row count. ``order`` must have no ties.

    Each task numbers its own sorted partition, and only the partition sizes are collected.
    """
    partition_id = F.spark_partition_id()
    local_index = F.monotonically_increasing_id() - F.shiftleft(
        partition_id.cast("bigint"), 33
    )
    sorted_df = materialize(
        rows.orderBy(*order).withColumns(
            {"part": partition_id, "position": local_index + 1}
        )
    )
    sizes = dict(sorted_df.groupBy("part").count().collect())
    ordered_sizes = [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]
    *offsets, total = accumulate(ordered_sizes, initial=0)
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("part")]
    return (
        sorted_df.withColumn("position", offset + F.col("position")).drop("part"),
        total,
    )


def preview(rows: DataFrame, order: Sequence[Column], size: int = 5) -> DataFrame:
    """Return the first ``size`` rows sorted by ``order``, with a 1-based ``position``."""
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(size).select(position.alias("position"), "*")
