"""Exact quantiles for multiple columns at once.

Spark's ``percentile`` collects every distinct value of a group in one buffer. This module instead
counts and buckets the values, then sorts only the buckets that contain a quantile.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.ordering import running_totals_by_value

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def unpivot_features(
    rows: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    kind: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null value: ``id_cols``, ``feature``, ``value``."""
    values = [F.col(name).cast(kind).alias(name) for name in columns]
    return rows.unpivot(list(id_cols), values, "feature", "value").filter(
        F.col("value").isNotNull()
    )


def value_counts(
    rows: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    kind: str = "double",
) -> DataFrame:
    """Count occurrences (``n``) of each non-null ``value`` per ``feature`` and group."""
    unpivoted = unpivot_features(rows, columns, group_by, kind)
    return unpivoted.groupBy("feature", "value", *group_by).agg(F.count("*").alias("n"))


def quantiles(
    counts: DataFrame, probs: Mapping[str, float], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the named quantiles per feature and group from checkpointed ``value_counts``.

    Each quantile is linearly interpolated at position prob * (n - 1) of the sorted values.
    """
    group_keys = ["feature", *group_by]
    n_before = F.col("before")
    value = F.col("value")
    positions = {name: prob * (F.col("total") - 1) for name, prob in probs.items()}
    covers_quantile_rank = reduce(
        operator.or_,
        [
            (n_before <= F.ceil(pos)) & (n_before + F.col("n") > F.floor(pos))
            for pos in positions.values()
        ],
    )

    def interpolate_at(position: Column) -> Column:
        lower = F.max(F.when(n_before <= F.floor(position), value))
        upper = F.max(F.when(n_before <= F.ceil(position), value))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return (
        running_totals_by_value(counts, group_keys, "value", "n", covers_quantile_rank)
        .groupBy(*group_keys)
        .agg(
            *[
                interpolate_at(position).alias(name)
                for name, position in positions.items()
            ]
        )
    )


def modes(counts: DataFrame) -> DataFrame:
    """Compute each feature's ``mode`` from ``value_counts``, taking the smallest value on ties."""
    most_frequent = F.min(F.struct((-F.col("n")).alias("rarity"), "value"))
    return counts.groupBy("feature").agg(most_frequent["value"].alias("mode"))
