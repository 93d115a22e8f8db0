"""Classification metrics computed as aggregates over scored rows.

Scored rows have a binary ``label`` and a ``probability``. Metrics are grouped by the ``by``
columns, so any number of runs, splits and folds can be evaluated in the same pass.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions import scores
from holdfast.functions.lanes import partition_salt
from holdfast.functions.reporting import explode_records
from holdfast.operators.ordering import running_totals_by_value, sum_before
from holdfast.sources.scratch import checkpoint

# Number of quantiles that approximate each class per salt. Including the sketch's own rank error,
# the estimated AUC is off by at most 2 * (1 / (2 * 500) + 1 / 2000) = 0.003.
AUC_QUANTILES = 500
AUC_SKETCH_ACCURACY = 2_000


def _roc_auc() -> Column:
    n_pairs = scores.churn_count().cast("double") * scores.retained_count()
    return F.try_divide(F.col("pairs_in_order"), n_pairs)


METRICS: dict[str, Callable[[], Column]] = {
    "precision_score": scores.precision,
    "recall_score": scores.recall,
    "f1_score": scores.f1,
    "accuracy": scores.accuracy,
    "roc_auc": _roc_auc,
    "log_loss": scores.log_loss,
    "hard_roc_auc": scores.hard_roc_auc,
    "hard_log_loss": scores.hard_log_loss,
}
LOSSES = ("log_loss", "hard_log_loss")


def validate_metric_names(names: Sequence[str]) -> None:
    if unknown := [name for name in names if name not in METRICS]:
        raise ValueError(
            f"unknown metric {unknown[0]!r}; choose from {', '.join(METRICS)}"
        )


def evaluate(
    scored_df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts (``tp``, ``fp``, ``tn``, ``fn``) and the given metrics per group.

    All metrics except ``roc_auc`` come from a single aggregation. The exact AUC first counts each
    class per distinct probability, then ranks the probabilities across the cluster.
    """
    validate_metric_names(metrics)
    weighted_df = scored_df.select(*by, "probability", *scores.class_count_columns())
    agg_exprs = [
        *scores.confusion_counts(),
        scores.summed_log_loss().alias("summed_loss"),
    ]
    if "roc_auc" in metrics:
        class_counts = checkpoint(_aggregate_by_probability(weighted_df, by))
        weighted_df = running_totals_by_value(
            class_counts, by, "probability", "stayers"
        )
        agg_exprs.append(_concordant_pairs().alias("pairs_in_order"))
    metric_cols = [METRICS[name]().alias(name) for name in metrics]
    return (
        weighted_df.groupBy(*by)
        .agg(*agg_exprs)
        .select(*by, *scores.CONFUSION_COLUMNS, *metric_cols)
    )


def _class_totals() -> list[Column]:
    return [F.sum("leavers").alias("leavers"), F.sum("stayers").alias("stayers")]


def _aggregate_by_probability(weighted_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return weighted_df.groupBy(*by, "probability").agg(*_class_totals())


def _concordant_pairs() -> Column:
    """Count positive-negative pairs in which the positive scores higher. Ties count as 0.5."""
    return F.sum(F.col("leavers") * (F.col("before") + F.col("stayers") / 2))


def estimate_roc_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the class counts and ``approx_auc``, which is within 0.003 of the exact AUC.

    Only per-class quantile sketches are shuffled. The error bound is on rank, so it holds even
    for tied or tightly clustered probabilities.
    """
    percentiles = ", ".join(
        f"{(step + 0.5) / AUC_QUANTILES}D" for step in range(AUC_QUANTILES)
    )
    sketch = F.percentile_approx(
        "probability", F.expr(f"array({percentiles})"), AUC_SKETCH_ACCURACY
    )
    quantiles_df = (
        scored_df.groupBy(*by, "label", partition_salt())
        .agg(F.count("*").alias("n"), F.explode(sketch).alias("probability"))
        .select(*by, "probability", *scores.class_count_columns(F.col("n")))
    )
    # Each quantile is weighted by its sketch's full row count, so rows count once per quantile.
    positives = F.sum("leavers")
    negatives = F.sum("stayers")
    negatives_below = sum_before(
        "stayers", Window.partitionBy(*by).orderBy("probability")
    )
    return (
        _aggregate_by_probability(quantiles_df, by)
        .withColumn("before", negatives_below)
        .groupBy(*by)
        .agg(
            (positives / AUC_QUANTILES).cast("bigint").alias("n_positive"),
            (negatives / AUC_QUANTILES).cast("bigint").alias("n_negative"),
            F.try_divide(
                _concordant_pairs(), positives.cast("double") * negatives
            ).alias("approx_auc"),
        )
    )


def per_class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class metrics, accuracy and macro/weighted averages from confusion counts."""
    negative = {
        "precision_score": scores.precision("tn", "fn"),
        "recall_score": scores.recall("tn", "fp"),
        "f1_score": scores.f1("tn"),
    }
    positive = scores.positive_class_metrics()
    n_negative = scores.retained_count()
    n_positive = scores.churn_count()
    n_rows = scores.row_count()
    accuracy = {
        **dict.fromkeys(positive, F.lit(None).cast("double")),
        "f1_score": scores.accuracy(),
    }
    macro_avg = {name: (negative[name] + positive[name]) / 2 for name in positive}
    weighted_avg = {
        name: scores.ratio_or_zero(
            negative[name] * n_negative + positive[name] * n_positive, n_rows
        )
        for name in positive
    }
    entries = [
        {"entry": "0", **negative, "support": n_negative},
        {"entry": "1", **positive, "support": n_positive},
        {"entry": "accuracy", **accuracy, "support": n_rows},
        {"entry": "macro avg", **macro_avg, "support": n_rows},
        {"entry": "weighted avg", **weighted_avg, "support": n_rows},
    ]
    return counts.select(*by, explode_records(entries))


def sweep_thresholds(
    scored_df: DataFrame, threshold_pcts: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Compute confusion counts and positive-class metrics for each ``threshold_pct``.

    Rows are pre-aggregated into bands between adjacent thresholds, each represented by its
    maximum probability. Only these band counts are replicated for every threshold.
    """
    band = sum(scores.prediction(pct / 100) for pct in threshold_pcts)
    band_counts = (
        scored_df.select(*by, "probability", *scores.class_count_columns())
        .groupBy(*by, band.alias("band"))
        .agg(*_class_totals(), F.max("probability").alias("probability"))
    )
    return (
        band_counts.withColumn(
            "threshold_pct", F.explode(F.lit(sorted(set(threshold_pcts))))
        )
        .groupBy(*by, "threshold_pct")
        .agg(*scores.confusion_counts(F.col("threshold_pct") / 100))
        .withColumns(scores.positive_class_metrics())
    )
