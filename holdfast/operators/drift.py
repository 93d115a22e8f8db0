"""Measure feature drift relative to a model's training data."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.combining import append_named
from holdfast.operators.ordering import running_totals_by_value
from holdfast.operators.quantiles import unpivot_features, value_counts
from holdfast.sources.scratch import checkpoint

BINS = 10
# Values this close to a bin edge count as equal to it, so rounding in a mean cannot change its bin.
CUT_TOLERANCE = 1e-7
# Keeps the PSI finite when a bin is empty in one dataset.
MIN_BIN_FRACTION = 1e-4


def compute_psi(
    train_df: DataFrame,
    current_df: DataFrame,
    numeric: Sequence[str],
    codes: Sequence[str],
) -> DataFrame:
    """Compute each feature's population stability index (PSI); null if ``current_df`` is empty.

    Numeric features are binned by training deciles, and each category code is its own bin.
    Missing values must already be imputed.
    """
    edges = _compute_bin_edges(train_df, numeric)
    bin_cols = [
        *(_bin_index(name, edges.get(name, ())).alias(name) for name in numeric),
        *codes,
    ]
    datasets = {"train": train_df, "current": current_df}
    row_counts = {side: df.count() for side, df in datasets.items()}
    combined_df = append_named(
        "side", {side: df.select(bin_cols) for side, df in datasets.items()}
    )
    bin_counts = (
        unpivot_features(combined_df, [*numeric, *codes], ["side"])
        .groupBy("feature", "value")
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in datasets])
    )
    expected, actual = (
        F.greatest(F.col(side) / max(n, 1), F.lit(MIN_BIN_FRACTION))
        for side, n in row_counts.items()
    )
    psi = F.when(
        F.lit(row_counts["current"] > 0),
        F.sum((actual - expected) * F.log(actual / expected)),
    )
    return bin_counts.groupBy("feature").agg(
        *[F.lit(n).cast("bigint").alias(f"n_{side}") for side, n in row_counts.items()],
        F.count("*").alias("n_bins"),
        psi.alias("stability_index"),
    )


def _bin_index(name: str, edges: Sequence[float]) -> Column:
    return sum(
        ((F.col(name) - edge > CUT_TOLERANCE).cast("int") for edge in edges), F.lit(0)
    )


def _compute_bin_edges(df: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """Return the deciles of each column. Only buckets that contain a decile are sorted."""
    ranks = [
        F.expr(f"({step} * total + {BINS - 1}) div {BINS}") for step in range(1, BINS)
    ]
    conditions = [
        rank.between(F.col("before") + 1, F.col("before") + F.col("n"))
        for rank in ranks
    ]
    counts = checkpoint(value_counts(df, columns))
    ranked_df = running_totals_by_value(
        counts, ["feature"], "value", "n", reduce(operator.or_, conditions)
    )
    edges = F.array(
        *[F.max(F.when(condition, F.col("value"))) for condition in conditions]
    )
    return dict(ranked_df.groupBy("feature").agg(edges).collect())
