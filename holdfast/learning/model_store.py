"""Save and load models by name, including the preprocessing needed to score raw rows."""

import math
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, PipelineModel

from holdfast.concurrency import run_concurrently
from holdfast.learning.boosting import (
    NODE_COLUMNS,
    BoostedModel,
    nodes_to_columns,
    nodes_from_columns,
)
from holdfast.learning.branches import ForestParams
from holdfast.learning.forests import ForestModel
from holdfast.learning.logistic import LogisticModel
from holdfast.learning.models import ChurnModel, FeaturePipeline
from holdfast.learning.trees import Binning, Ensemble
from holdfast.operators.preprocessing import steps_from_json, steps_to_json
from holdfast.sources.scratch import checkpoint
from holdfast.sources.workspace import Workspace

# Parquet is read in batches of thousands of rows, so each file of subtrees must fit in memory.
NODES_PER_FILE = 1_000_000


class UnknownModelError(LookupError):
    """Raised when the named model does not exist or was only partially saved."""


class ModelStore:
    """Persists models in a workspace's ``models`` directory.

    ``<name>/model.json`` stores the imputation values, gender categories and scaling parameters,
    plus the weights for a logistic model. Other classifiers are stored in the same directory: a
    boosted model's ``nodes`` or a forest's ``branches`` as Parquet, or an MLlib classifier in
    Spark's native format.
    """

    def __init__(self, workspace: Workspace):
        self.work = workspace

    def has(self, name: str) -> bool:
        return self._description(name) is not None

    def origin(self, name: str) -> dict[str, Any] | None:
        """Return metadata about the hyperparameter search that selected the model, if any."""
        return (self._description(name) or {}).get("origin")

    def save(
        self, name: str, model: ChurnModel, origin: dict[str, Any] | None = None
    ) -> None:
        """Save the model, overwriting any existing model with the same name."""
        metadata = {
            "columns": model.input.columns,
            "encoding": model.input.encoding,
            "steps": steps_to_json(model.input.steps),
            "origin": origin,
        }
        if isinstance(model.classifier, LogisticModel):
            metadata["logistic"] = asdict(model.classifier)
        else:
            # Clear the metadata first so an interrupted save cannot pair old steps with a new classifier.
            self.work.write_json(f"models/{name}/model.json", None)
            metadata |= self._save_beside(name, model.classifier)
        self.work.write_json(f"models/{name}/model.json", metadata)

    def load(self, name: str) -> ChurnModel:
        metadata = self._description(name)
        if metadata is None:
            raise UnknownModelError(
                f"no model named {name!r} in {self.work.path('models')}"
            )
        if "logistic" in metadata:
            classifier = LogisticModel(**metadata["logistic"])
        elif "boosted" in metadata:
            classifier = self._load_boosted(name, **metadata["boosted"])
        elif "forest" in metadata:
            classifier = self._load_forest(name, **metadata["forest"])
        else:
            (classifier,) = PipelineModel.load(self._classifier_path(name)).stages
        steps = steps_from_json(metadata["steps"])
        return ChurnModel(
            FeaturePipeline(steps, tuple(metadata["columns"]), metadata["encoding"]),
            classifier,
        )

    def load_all(self, names: Sequence[str]) -> dict[str, ChurnModel]:
        models = run_concurrently(
            self.work.spark, [partial(self.load, name) for name in names]
        )
        return dict(zip(names, models))

    def _save_beside(self, name: str, classifier: Model) -> dict[str, Any]:
        """Save a classifier too large for ``model.json`` and return the metadata needed to load it."""
        if isinstance(classifier, ForestModel):
            return {"forest": self._save_forest(name, classifier)}
        if not isinstance(classifier, BoostedModel):
            PipelineModel([classifier]).write().overwrite().save(
                self._classifier_path(name)
            )
            return {}
        priors, starts, nodes = classifier.ensemble
        nodes_table = pa.table(
            {"node": np.arange(len(nodes.value)), **nodes_to_columns(nodes)}
        )
        self.work.write(
            f"models/{name}/nodes",
            self.work.spark.createDataFrame(nodes_table).coalesce(1),
        )
        ensemble_metadata = {"priors": priors.tolist(), "starts": starts.tolist()}
        return {"boosted": {"binning": asdict(classifier.binning), **ensemble_metadata}}

    def _save_forest(self, name: str, forest: ForestModel) -> dict[str, Any]:
        n_files = math.ceil(forest.numNodes / NODES_PER_FILE)
        subtrees_df = forest.branches.repartition(n_files, "tree", "path")
        self.work.write(f"models/{name}/branches", subtrees_df)
        tree_stats = {"numNodes": forest.numNodes, "depth": forest.depth}
        return {
            "binning": asdict(forest.binning),
            "shape": forest.shape._asdict(),
            **tree_stats,
        }

    def _load_forest(
        self, name: str, binning: dict, shape: dict, **tree_stats: int
    ) -> ForestModel:
        """Load a forest, checkpointing its subtrees so it stays valid if the files are overwritten."""
        subtrees_df = checkpoint(self.work.read(f"models/{name}/branches"))
        return ForestModel(
            Binning(**binning), ForestParams(**shape), subtrees_df, **tree_stats
        )

    def _load_boosted(
        self, name: str, binning: dict, priors: list, starts: list
    ) -> BoostedModel:
        nodes_table = self.work.read(f"models/{name}/nodes").toArrow().sort_by("node")
        nodes = nodes_from_columns(
            [nodes_table[column].to_numpy() for column in NODE_COLUMNS]
        )
        return BoostedModel(
            Binning(**binning), Ensemble(np.array(priors), np.array(starts), nodes)
        )

    def _description(self, name: str) -> dict[str, Any] | None:
        return self.work.read_json(f"models/{name}/model.json")

    def _classifier_path(self, name: str) -> str:
        return self.work.path(f"models/{name}/classifier")
