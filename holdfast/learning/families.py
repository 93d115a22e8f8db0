"""Model families with their default hyperparameters, search grids and estimator builders."""

import inspect
import math
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator

from holdfast.learning.branches import IMPURITIES, ForestParams
from holdfast.learning.logistic import NewtonLogisticRegression
from holdfast.learning.trees import BoostingParams

Hyperparams = Mapping[str, Any]
ParamGrid = Mapping[str, Sequence[Any]] | Sequence[Mapping[str, Sequence[Any]]]
"""Candidate values for each hyperparameter, or a list of such grids to search in order."""

MAX_TREE_DEPTH = 30
ALL_ROWS = sys.maxsize
BOOSTING_SAMPLE_ROWS = 250_000


@dataclass(frozen=True)
class Family:
    """A classifier type with its default hyperparameters and search grid.

    ``build`` takes hyperparameters as keyword arguments and returns an MLlib estimator,
    ``ForestParams`` or ``BoostingParams``. Each trains on ``features`` and ``label``, and the
    fitted model adds a ``probability`` column.

    ``max_rows`` caps the number of subscribers used to train trees and can be overridden by a
    hyperparameter of the same name. Subscribers are sampled by key hash; those outside the sample
    are still scored. Families with ``max_rows=None`` do not support this hyperparameter.
    """

    name: str
    build: Callable[..., Estimator | BoostingParams | ForestParams]
    defaults: Hyperparams
    grid: ParamGrid
    max_rows: int | None = None

    def row_limit(self, params: Hyperparams | None = None) -> int | None:
        return {**self.defaults, **(params or {})}.get("max_rows", self.max_rows)

    def estimator(
        self, params: Hyperparams | None = None
    ) -> Estimator | BoostingParams | ForestParams:
        merged_params = {**self.defaults, **(params or {})}
        if self.max_rows:
            merged_params.pop("max_rows", None)
        try:
            inspect.signature(self.build).bind(**merged_params)
        except TypeError as error:
            raise ValueError(
                f"{self.name} does not support these settings: {error}"
            ) from None
        return self.build(**merged_params)


def custom_family(name: str, estimator: Estimator, grid: ParamGrid) -> Family:
    """Wrap a probabilistic MLlib classifier as a family. ``grid`` uses its parameter names."""

    def build(**params: Any) -> Estimator:
        return estimator.copy().setParams(**params)

    return Family(name, build, {}, grid)


def _build_forest_params(
    *, trees: int, criterion: str, min_split: int, min_leaf: int, depth: int
) -> ForestParams:
    """Build forest parameters, approximating ``min_split`` with a minimum leaf size of half that."""
    criterion = criterion.lower()
    min_leaf = max(min_leaf, math.ceil(min_split / 2))
    if criterion not in IMPURITIES:
        raise ValueError(f"criterion must be 'gini' or 'entropy', not {criterion!r}")
    if min(trees, min_leaf) < 1 or depth < 0:
        raise ValueError(
            "a forest needs a tree, a row in each leaf and a depth of 0 or more"
        )
    return ForestParams(
        trees, criterion, min_leaf, min(depth, MAX_TREE_DEPTH), bagged=True
    )


def _build_tree_params(
    *, criterion: str, min_split: int, min_leaf: int, depth: int
) -> ForestParams:
    params = _build_forest_params(
        trees=1,
        criterion=criterion,
        min_split=min_split,
        min_leaf=min_leaf,
        depth=depth,
    )
    return params._replace(bagged=False)


def _build_boosting_params(
    *,
    rounds: int,
    depth: int,
    rate: float,
    subsample: float,
    min_leaf: int = 1,
    leaves: int = 2**MAX_TREE_DEPTH,
) -> BoostingParams:
    """Build boosting parameters. Trees grow level-wise, so ``leaves`` becomes a depth limit."""
    depth = min(depth, math.ceil(math.log2(leaves)), MAX_TREE_DEPTH)
    if min(rounds, depth, rate, subsample, min_leaf) <= 0 or subsample > 1:
        raise ValueError(
            "boosting needs positive settings, two leaves and a subsample up to 1"
        )
    return BoostingParams(rounds, depth, rate, subsample, min_leaf)


_DEFAULT_TREE_PARAMS = {
    "criterion": "gini",
    "min_split": 2,
    "min_leaf": 1,
    "depth": MAX_TREE_DEPTH,
}

# Hyperparameter search grids for each family.
LOGISTIC_GRID = {"penalty": ["l2", "l1"], "c": [1.0, 0.5]}
TREE_GRID = {
    "criterion": ["gini", "entropy"],
    "min_split": [2, 5, 10, 25, 50],
    "min_leaf": [1, 5, 10, 25],
}
FOREST_GRID = {"trees": [100, 250, 500, 1000], **TREE_GRID}
GRADIENT_BOOSTING_GRID = {
    "rate": [0.1, 0.05, 0.01, 0.001],
    "rounds": [100, 200, 500, 1000],
    "subsample": [1.0, 0.8, 0.6, 0.4],
    "depth": [3, 5, 10],
}
DEPTHWISE_GRID = {
    "rounds": [100, 500, 1000],
    "depth": [3, 5, 10],
    "rate": [0.5, 0.1, 0.01, 0.001],
    "subsample": [0.6, 0.8, 1.0],
}
CATEGORICAL_GRID = {
    "rounds": [50, 100, 500, 1000],
    "depth": [3, 5, 10, 50],
    "rate": [0.001, 0.01, 0.1],
    "subsample": [1.0, 0.8],
    "min_leaf": [100, 500, 1000],
    "leaves": [6, 24, 500],
}
REFINED_CATEGORICAL_GRID = {
    "rate": [0.08, 0.09, 0.1],
    "depth": [8, 10, 12],
    "rounds": [50, 60],
    "leaves": [400, 500],
    "min_leaf": [100],
    "subsample": [1.0],
}

LOGISTIC_REGRESSION = Family(
    "logistic_regression",
    NewtonLogisticRegression,
    {"penalty": "l2", "c": 1.0},
    LOGISTIC_GRID,
)
DECISION_TREE = Family(
    "decision_tree", _build_tree_params, _DEFAULT_TREE_PARAMS, TREE_GRID, ALL_ROWS
)
RANDOM_FOREST = Family(
    "random_forest",
    _build_forest_params,
    {"trees": 100, **_DEFAULT_TREE_PARAMS},
    FOREST_GRID,
    ALL_ROWS,
)
GRADIENT_BOOSTING = Family(
    "gradient_boosting",
    _build_boosting_params,
    {"rounds": 100, "depth": 3, "rate": 0.1, "subsample": 1.0},
    GRADIENT_BOOSTING_GRID,
    BOOSTING_SAMPLE_ROWS,
)
BOOSTING_DEPTHWISE = Family(
    "boosting_depthwise",
    _build_boosting_params,
    {"rounds": 100, "depth": 6, "rate": 0.3, "subsample": 1.0},
    DEPTHWISE_GRID,
    BOOSTING_SAMPLE_ROWS,
)
BOOSTING_CATEGORICAL = Family(
    "boosting_categorical",
    _build_boosting_params,
    {
        "rounds": 100,
        "depth": 5,
        "rate": 0.1,
        "subsample": 1.0,
        "min_leaf": 20,
        "leaves": 31,
    },
    CATEGORICAL_GRID,
    BOOSTING_SAMPLE_ROWS,
)

FAMILIES = (
    LOGISTIC_REGRESSION,
    DECISION_TREE,
    RANDOM_FOREST,
    GRADIENT_BOOSTING,
    BOOSTING_DEPTHWISE,
    BOOSTING_CATEGORICAL,
)


def family_named(name: str) -> Family:
    by_name = {family.name: family for family in FAMILIES}
    if name not in by_name:
        raise ValueError(
            f"unknown model family {name!r}; choose from {', '.join(by_name)}"
        )
    return by_name[name]
