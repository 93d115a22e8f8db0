"""Regularised logistic regression that converges in about ten passes over the data.

Prices and play counts are nearly collinear, so MLlib's L-BFGS takes around two hundred passes and
still leaves errors in the sixth decimal place of the probabilities. With only a few dozen features,
Newton's method is a better trade-off: Spark sums the per-row gradients and Hessians, and each step
solves one small linear system. All fits in a hyperparameter search share the same passes.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 200
# A fit has converged when a step's expected relative improvement in the objective falls below this.
TOLERANCE = 1e-14
# Approximate relative error in the objective caused by floating-point summation order.
SUMMATION_TOLERANCE = 1e-12


class FitKey(NamedTuple):
    """Identifies one fit in a hyperparameter search by its candidate and held-out fold."""

    candidate_id: int
    fold: int


def _predict_probability(weights: Column, intercept: Column) -> Column:
    terms = F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w)
    return 1 / (1 + F.exp(-F.aggregate(terms, intercept, lambda acc, term: acc + term)))


@dataclass(eq=False)
class LogisticModel(Model):
    """A fitted logistic regression model with its weights, intercept and final objective value."""

    weights: list[float]
    intercept: float
    objective: float

    def __post_init__(self) -> None:
        super().__init__()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prob_expr = _predict_probability(F.lit(self.weights), F.lit(self.intercept))
        scored_df = dataset.withColumn("probability", prob_expr)
        churn_prob = F.col("probability")
        return scored_df.withColumn(
            "probability", array_to_vector(F.array(1 - churn_prob, churn_prob))
        )


class NewtonLogisticRegression(Estimator):
    """Minimises ``c`` times the summed log loss plus a penalty on the weights.

    The 'l2' penalty is half the sum of squared weights, and 'l1' is the sum of absolute weights.
    The intercept is not penalised.
    """

    def __init__(self, penalty: str = "l2", c: float = 1.0):
        super().__init__()
        if penalty not in ("l2", "l1"):
            raise ValueError(f"penalty must be 'l2' or 'l1', not {penalty!r}")
        if c <= 0:
            raise ValueError(f"c must be above 0, not {c}")
        self.penalty = penalty
        self.c = c

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        single_fold_df = dataset.withColumn("fold", F.lit(0))
        full_fit_key = FitKey(0, fold=1)
        return next(fit_logistic_models(single_fold_df, {full_fit_key: self}))[
            full_fit_key
        ]


class _OptimizerState:
    """The state of one fit between passes. ``trial`` holds the weights to evaluate next."""

    def __init__(self, estimator: NewtonLogisticRegression, n_weights: int):
        penalty_mask = np.append(np.ones(n_weights - 1), 0.0)
        self.c = estimator.c
        self.l1 = penalty_mask * (estimator.penalty == "l1")
        self.l2 = penalty_mask * (estimator.penalty == "l2")
        self.best = np.zeros(n_weights)
        self.lowest = np.inf
        self.trial = self.best

    def advance(self, loss_terms: np.ndarray) -> LogisticModel | None:
        """Take a Newton step or backtrack, given the ``_aggregate_loss_terms`` result at ``trial``.

        Return the model if the fit has converged, otherwise None.
        """
        weights, l1, l2 = self.trial, self.l1, self.l2
        (loss,), gradient, hessian = np.split(
            self.c * loss_terms, [1, 1 + len(weights)]
        )
        objective = loss + l1 @ np.abs(weights) + l2 @ weights**2 / 2
        if objective > self.lowest * (1 + SUMMATION_TOLERANCE):
            self.trial = (self.best + weights) / 2
            return None
        gradient = gradient + l2 * weights
        hessian = hessian.reshape(len(weights), -1) + np.diag(l2)
        next_weights = _minimise_quadratic(weights, gradient, hessian, l1)
        self.best, self.lowest, self.trial = weights, objective, next_weights
        improvement = l1 @ (np.abs(weights) - np.abs(next_weights)) - gradient @ (
            next_weights - weights
        )
        if abs(improvement) <= TOLERANCE * objective:
            return LogisticModel(
                next_weights[:-1].tolist(), float(next_weights[-1]), float(objective)
            )
        return None


def fit_logistic_models(
    vectors: DataFrame, estimators: Mapping[FitKey, NewtonLogisticRegression]
) -> Iterator[dict[FitKey, LogisticModel]]:
    """Fit multiple models using shared passes over the data, yielding them as they converge."""
    with_intercept = F.array_append(vector_to_array("features"), 1.0)
    train_df = vectors.select(with_intercept.alias("x"), "label", "fold")
    n_weights = len(train_df.first().x)
    active_fits = {
        key: _OptimizerState(estimator, n_weights)
        for key, estimator in estimators.items()
    }
    for _ in range(MAX_PASSES):
        loss_terms = _aggregate_loss_terms(
            train_df, [(state.trial, key.fold) for key, state in active_fits.items()]
        )
        results = {
            key: active_fits[key].advance(terms)
            for key, terms in zip(active_fits, loss_terms, strict=True)
        }
        if converged := {key: model for key, model in results.items() if model}:
            yield converged
        active_fits = {
            key: state for key, state in active_fits.items() if key not in converged
        }
        if not active_fits:
            return
    raise RuntimeError(f"the logistic fit did not converge in {MAX_PASSES} passes")


def held_out_probabilities(
    vectors: DataFrame, models: Mapping[FitKey, LogisticModel]
) -> DataFrame:
    """Compute each row's out-of-fold ``probability`` for every candidate in a single pass."""
    models_json = json.dumps(
        [key._asdict() | asdict(model) for key, model in models.items()]
    )
    model_schema = "candidate_id int, fold int, weights array<double>, intercept double"
    all_models = F.from_json(F.lit(models_json), f"array<struct<{model_schema}>>")
    fold_models = F.filter(all_models, lambda model: model["fold"] == F.col("fold"))
    prob_expr = _predict_probability(F.col("model.weights"), F.col("model.intercept"))
    return vectors.withColumn("model", F.explode(fold_models)).select(
        "model.candidate_id", "fold", "label", prob_expr.alias("probability")
    )


def _aggregate_loss_terms(
    train_df: DataFrame, trials: Sequence[tuple[np.ndarray, int]]
) -> list[np.ndarray]:
    """Sum the loss terms for each (weights, held-out fold) pair over all rows outside that fold.

    Each result concatenates the summed log loss, its gradient and its flattened Hessian.
    """
    n_weights = len(trials[0][0])

    def compute_loss_terms(x, label, train_mask, weights):
        margin = x @ weights
        loss_if_retained = np.logaddexp(0, margin)
        loss_if_churned = np.logaddexp(0, -margin)
        churn_prob = np.exp(-loss_if_churned)
        retention_prob = np.exp(-loss_if_retained)
        loss = train_mask @ np.where(label == 1, loss_if_churned, loss_if_retained)
        gradient = (train_mask * (churn_prob - label)) @ x
        hessian = x.T * (train_mask * churn_prob * retention_prob) @ x
        return np.concatenate([[loss], gradient, hessian.ravel()])

    def sum_partition(batches):
        sums = np.zeros((len(trials), 1 + n_weights + n_weights**2))
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, n_weights)
            label = batch["label"].to_numpy()
            fold = batch["fold"].to_numpy()
            for trial_sums, (weights, held_out_fold) in zip(sums, trials):
                trial_sums += compute_loss_terms(
                    x, label, fold != held_out_fold, weights
                )
        yield pa.record_batch({"trial": range(len(trials)), "sums": list(sums)})

    partial_sums_df = train_df.mapInArrow(
        sum_partition, "trial bigint, sums array<double>"
    )
    totals_df = partial_sums_df.groupBy("trial").agg(
        Summarizer.sum(array_to_vector("sums"))
    )
    return [sums.toArray() for _, sums in sorted(totals_df.collect())]


def _minimise_quadratic(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the minimiser of the objective's quadratic approximation around ``weights``.

    With an L1 term there is no closed-form solution, so ADMM (Boyd et al., 2011) is used. It
    alternates between a linear solve and soft thresholding, which produces exact zeros.
    """
    if not l1.any():
        return weights - np.linalg.solve(hessian, gradient)
    rho = np.sqrt(hessian.diagonal().max())
    inverse = np.linalg.inv(hessian + rho * np.eye(len(weights)))
    threshold = l1 / rho
    solution = weights
    scaled_dual = np.clip(-gradient / rho, -threshold, threshold)
    for _ in range(5_000):
        primal = weights + inverse @ (
            rho * (solution - scaled_dual - weights) - gradient
        )
        previous_solution = solution
        unthresholded = primal + scaled_dual
        scaled_dual = np.clip(unthresholded, -threshold, threshold)
        solution = unthresholded - scaled_dual
        if (
            max(
                np.abs(solution - primal).max(),
                np.abs(solution - previous_solution).max(),
            )
            < 1e-11
        ):
            break
    return solution
