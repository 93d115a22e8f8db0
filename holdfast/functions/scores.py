"""Column expressions for binary classification metrics.

Row-level expressions read ``label`` and ``probability``. Aggregates read ``probability`` and the
output of ``class_count_columns``. Ratios read the confusion matrix counts ``tp``, ``fp``, ``tn``
and ``fn``. The positive class is 1, a churned subscriber.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLD = 0.5
PROBABILITY_FLOOR = 1e-15
CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")


def is_valid_prediction() -> Column:
    """Return whether a row has a binary label and a probability in [0, 1]. Never null."""
    is_valid = F.col("label").isin(0, 1) & F.col("probability").between(0.0, 1.0)
    return F.coalesce(is_valid, F.lit(False))


def prediction(threshold: float = THRESHOLD) -> Column:
    """Return 1 when the probability is strictly above the threshold, else 0."""
    return (F.col("probability") > threshold).cast("int")


def class_count_columns(n_rows: int | Column = 1) -> list[Column]:
    """Split ``n_rows`` by label into ``leavers`` and ``stayers`` counts for later aggregation."""
    label = F.col("label")
    return [(label * n_rows).alias("leavers"), ((1 - label) * n_rows).alias("stayers")]


def _clipped_neg_log(probability: Column) -> Column:
    """Return the negative log of a probability, clipping the input to keep the result finite."""
    floor = F.lit(PROBABILITY_FLOOR)
    ceiling = F.lit(1.0 - PROBABILITY_FLOOR)
    return -F.log(F.least(F.greatest(probability, floor), ceiling))


def summed_log_loss() -> Column:
    """Return an aggregate expression that sums the log loss over all rows."""
    churn_prob = F.col("probability")
    return F.sum(
        F.col("leavers") * _clipped_neg_log(churn_prob)
        + F.col("stayers") * _clipped_neg_log(1 - churn_prob)
    )


def confusion_counts(threshold: float | Column = THRESHOLD) -> list[Column]:
    """Return aggregate expressions for the four cells of the confusion matrix."""
    predicted_churn = F.col("probability") > threshold
    cells = {
        "tp": F.when(predicted_churn, F.col("leavers")),
        "fp": F.when(predicted_churn, F.col("stayers")),
        "tn": F.when(~predicted_churn, F.col("stayers")),
        "fn": F.when(~predicted_churn, F.col("leavers")),
    }
    return [
        F.coalesce(F.sum(cell), F.lit(0)).alias(name) for name, cell in cells.items()
    ]


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def precision(hits: str = "tp", false_alarms: str = "fp") -> Column:
    return ratio_or_zero(F.col(hits), F.col(hits) + F.col(false_alarms))


def recall(hits: str = "tp", misses: str = "fn") -> Column:
    return ratio_or_zero(F.col(hits), F.col(hits) + F.col(misses))


def f1(hits: str = "tp") -> Column:
    return ratio_or_zero(2 * F.col(hits), 2 * F.col(hits) + misclassified_count())


def accuracy() -> Column:
    return ratio_or_zero(F.col("tp") + F.col("tn"), row_count())


def row_count() -> Column:
    return F.col("tp") + F.col("tn") + misclassified_count()


def churn_count() -> Column:
    return F.col("tp") + F.col("fn")


def retained_count() -> Column:
    return F.col("tn") + F.col("fp")


def misclassified_count() -> Column:
    return F.col("fp") + F.col("fn")


def log_loss() -> Column:
    """Return ``summed_loss`` divided by the row count, or null if there are no rows."""
    return F.try_divide(F.col("summed_loss"), row_count())


def hard_roc_auc() -> Column:
    """Return ROC AUC of the 0/1 predictions (balanced accuracy), or null if a class is absent."""
    sensitivity = F.try_divide(F.col("tp"), churn_count())
    specificity = F.try_divide(F.col("tn"), retained_count())
    return (sensitivity + specificity) / 2


def hard_log_loss() -> Column:
    """Return the log loss using 0/1 predictions in place of probabilities."""
    incorrect_loss = -math.log(PROBABILITY_FLOOR)
    correct_loss = -math.log(1.0 - PROBABILITY_FLOOR)
    total_loss = (
        misclassified_count() * incorrect_loss
        + (F.col("tp") + F.col("tn")) * correct_loss
    )
    return F.try_divide(total_loss, row_count())


def positive_class_metrics() -> dict[str, Column]:
    """Return precision, recall and F1 for the churn class, keyed by column name."""
    return {"precision_score": precision(), "recall_score": recall(), "f1_score": f1()}
