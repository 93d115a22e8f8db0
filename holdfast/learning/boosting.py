"""Gradient-boosted trees that fit and score a full hyperparameter search in a few Spark jobs.

Finding splits on the full dataset takes one job per tree level, or ten thousand jobs for a model
with many rounds. A bounded sample finds the same useful splits; it is the leaf values that benefit
from more data. A single job therefore trains all candidates on the sample, with one task each.

If the dataset is larger than the sample, one shared pass aggregates per-leaf loss statistics over
all rows to refit the leaf values, and a second pass scores each model's held-out rows. Otherwise,
each candidate is trained and scored in the same task, so its trees are never transferred.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.learning.trees import (
    Binning,
    Ensemble,
    Nodes,
    BoostingParams,
    grow_ensemble,
    predict_held_out,
    leaf_values,
)
from holdfast.shipping import ship_package

NO_FOLD = -1
NODES_PER_BATCH = 16_000_000
NODE_COLUMNS = {"feature": "int", "right_bins": "int", "step": "int", "value": "double"}

Batches = Iterator[pa.RecordBatch]
BinnedSample = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Binned features, labels and fold IDs for a set of rows."""


class EnsembleSpec(NamedTuple):
    """An ensemble to fit, with one member per entry in ``folds``, trained on all other folds."""

    shape: BoostingParams
    folds: Sequence[int] = (NO_FOLD,)

    def most_nodes(self, n_rows: int) -> int:
        """Return an upper bound on the node count.

        Each row's Hessian is at most 0.25, so a leaf needs at least four rows.
        """
        max_leaves = min(
            2**self.shape.depth, math.ceil(n_rows / max(self.shape.min_leaf, 4))
        )
        return 2 * max_leaves * self.shape.rounds * len(self.folds)

    def counted(self, row_folds: np.ndarray) -> np.ndarray:
        return np.not_equal.outer(self.folds, row_folds)


@dataclass(eq=False)
class BoostedModel(Model):
    """A single-member ensemble and the feature binning used by its splits."""

    binning: Binning
    ensemble: Ensemble

    def __post_init__(self) -> None:
        super().__init__()

    @property
    def rounds(self) -> int:
        return len(self.ensemble.starts)

    def staged(self, rounds: Sequence[int]) -> Column:
        """Return an array column of churn probabilities after each given boosting round."""
        ship_package()
        binning, ensemble = self.binning, self.ensemble

        def predict_staged(features: pa.Array) -> pa.Array:
            staged_probs = ensemble.probabilities(
                binning.apply(_to_matrix(features)), 0, rounds
            )
            offsets = np.arange(len(features) + 1) * len(rounds)
            return pa.ListArray.from_arrays(offsets, staged_probs.T.ravel())

        return F.arrow_udf(predict_staged, "array<double>")(vector_to_array("features"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset.withColumn("probability", self.staged([self.rounds])[0])
        churn_prob = F.col("probability")
        return scored_df.withColumn(
            "probability", array_to_vector(F.array(1 - churn_prob, churn_prob))
        )


def probabilities_by_round(
    model: BoostedModel, vectors_df: DataFrame, rounds: Iterable[int]
) -> DataFrame:
    """Explode each row by ``round_number``, with the predicted ``probability`` after that round."""
    rounds = list(rounds)
    staged_probs = F.arrays_zip(F.lit(rounds), model.staged(rounds))
    passthrough_cols = vectors_df.drop("features").columns
    return vectors_df.select(
        *passthrough_cols, F.inline(staged_probs).alias("round_number", "probability")
    )


def batch_specs(specs: Sequence[EnsembleSpec], n_rows: int) -> Iterator[slice]:
    """Yield slices of ``specs`` whose combined trees are small enough to send to every task."""
    start, n_nodes = 0, 0
    for spec_idx, spec in enumerate(specs):
        n_nodes += spec.most_nodes(n_rows)
        if n_nodes > NODES_PER_BATCH and spec_idx > start:
            yield slice(start, spec_idx)
            start, n_nodes = spec_idx, spec.most_nodes(n_rows)
    if specs:
        yield slice(start, len(specs))


@dataclass(frozen=True)
class EnsembleFits:
    """Ensemble specs and their binned training sample, fitted lazily with one task per spec."""

    vectors: DataFrame
    binning: Binning
    sample: BinnedSample
    has_all_rows: bool
    plans: Sequence[EnsembleSpec]

    def ensembles(self) -> list[Ensemble]:
        binning, (bins, labels, row_folds), specs = (
            self.binning,
            self.sample,
            self.plans,
        )

        def fit_and_serialize(spec_idx: int) -> Batches:
            train_mask = specs[spec_idx].counted(row_folds)
            params = specs[spec_idx].shape
            priors, starts, nodes = grow_ensemble(
                binning, bins, labels, train_mask, params
            )
            fields = {"priors": priors, "starts": starts, **nodes_to_columns(nodes)}
            yield pa.record_batch({name: [values] for name, values in fields.items()})

        dtypes = {"priors": "double", "starts": "bigint", **NODE_COLUMNS}
        schema = ", ".join(f"{name} array<{dtype}>" for name, dtype in dtypes.items())
        ensembles = []
        for arrays in zip(*self._per_plan(fit_and_serialize, schema).toArrow().columns):
            priors, starts, *nodes = (array.values.to_numpy() for array in arrays)
            ensembles.append(Ensemble(priors, starts, nodes_from_columns(nodes)))
        if self.has_all_rows:
            return ensembles
        return _refit_leaf_values(self.vectors, self.binning, self.plans, ensembles)

    def held_out_probabilities(
        self, candidate_rounds: Sequence[Mapping[int, int]]
    ) -> DataFrame:
        """Return the out-of-fold ``probability`` for each row and candidate.

        ``candidate_rounds`` holds one mapping per spec, from candidate ID to boosting round count.
        """
        binning = self.binning
        sample = self.sample
        specs = self.plans

        def score_held_out(
            spec_idx: int, ensemble: Ensemble, rows: BinnedSample
        ) -> Batches:
            bins, labels, row_folds = rows
            candidate_ids, rounds = zip(*candidate_rounds[spec_idx].items())
            for member, fold in enumerate(specs[spec_idx].folds):
                held_out_idx = np.flatnonzero(row_folds == fold)
                probs = ensemble.probabilities(
                    bins[held_out_idx], member, rounds
                ).ravel()
                row_idx = np.tile(held_out_idx, len(candidate_ids))
                values = [
                    np.repeat(candidate_ids, len(held_out_idx)),
                    row_folds[row_idx],
                    labels[row_idx],
                    probs,
                ]
                yield pa.record_batch(values, column_names)

        def fit_and_score(spec_idx: int) -> Batches:
            (bins, labels, row_folds), spec = sample, specs[spec_idx]
            train_mask = spec.counted(row_folds)
            rounds = set(candidate_rounds[spec_idx].values())
            probs = predict_held_out(
                binning, bins, labels, train_mask, spec.shape, rounds
            )
            _, row_idx = np.nonzero(~train_mask)
            for candidate_id, n_rounds in candidate_rounds[spec_idx].items():
                values = [
                    np.full(len(row_idx), candidate_id),
                    row_folds[row_idx],
                    labels[row_idx],
                    probs[n_rounds],
                ]
                yield pa.record_batch(values, column_names)

        column_names = ["candidate_id", "fold", "label", "probability"]
        schema = "candidate_id bigint, fold int, label int, probability double"
        if self.has_all_rows:
            return self._per_plan(fit_and_score, schema)
        ensembles = self.ensembles()

        def score_partition(batches: Batches) -> Batches:
            for rows in (_binned(binning, batch) for batch in batches):
                for spec_idx, ensemble in enumerate(ensembles):
                    yield from score_held_out(spec_idx, ensemble, rows)

        return _vectors_to_arrays(self.vectors).mapInArrow(score_partition, schema)

    def _per_plan(self, task_fn: Callable[[int], Batches], columns: str) -> DataFrame:
        """Run ``task_fn`` on each spec index in a separate task, with output schema ``columns``."""

        def process_partition(batches: Batches) -> Batches:
            for spec_idx in (
                spec_idx for batch in batches for spec_idx in batch["id"].to_pylist()
            ):
                yield from task_fn(spec_idx)

        n_specs = len(self.plans)
        # With one partition, Spark would skip the shuffle and aggregate metrics in the same task.
        tasks_df = self.vectors.sparkSession.range(
            n_specs, numPartitions=max(n_specs, 2)
        )
        return tasks_df.mapInArrow(process_partition, columns)


def fit_ensembles(
    vectors_df: DataFrame,
    sample_df: DataFrame,
    last_is_categorical: bool,
    specs: Sequence[EnsembleSpec],
) -> EnsembleFits:
    """Prepare lazy fits for all specs. Splits use ``sample_df``, which must be bounded in size."""
    ship_package()
    return EnsembleFits(
        vectors_df,
        *_collect_binned_sample(sample_df, last_is_categorical),
        sample_df is vectors_df,
        specs,
    )


def nodes_to_columns(nodes: Nodes) -> dict[str, np.ndarray]:
    """Convert nodes to the ``NODE_COLUMNS`` types, since Spark has no unsigned integers."""
    return nodes._replace(right_bins=nodes.right_bins.view(np.int32))._asdict()


def nodes_from_columns(columns: Sequence[np.ndarray]) -> Nodes:
    nodes = Nodes(*columns)
    return nodes._replace(right_bins=nodes.right_bins.view(np.uint32))


def _collect_binned_sample(
    sample_df: DataFrame, last_is_categorical: bool
) -> tuple[Binning, BinnedSample]:
    """Collect the sample's fitted binning, binned features, labels and fold IDs.

    Binning runs on an executor, so only one byte per feature value is sent to the driver.
    """

    def bin_and_serialize(table: pa.Table) -> pa.Table:
        (batch,) = table.sort_by("lot").combine_chunks().to_batches()
        binning = Binning.fit(_to_matrix(batch["x"]), last_is_categorical)
        values = [
            json.dumps(asdict(binning)),
            *(array.tobytes() for array in _binned(binning, batch)),
        ]
        return pa.table(
            [[value] for value in values], ["binning", "bins", "labels", "fold"]
        )

    schema = "binning string, bins binary, labels binary, fold binary"
    (serialized,) = (
        _vectors_to_arrays(sample_df)
        .groupBy()
        .applyInArrow(bin_and_serialize, schema)
        .toArrow()
        .to_pylist()
    )
    labels, row_folds = (
        np.frombuffer(serialized[name], np.int32) for name in ("labels", "fold")
    )
    bins = np.frombuffer(serialized["bins"], np.uint8).reshape(len(labels), -1)
    return Binning(**json.loads(serialized["binning"])), (bins, labels, row_folds)


def _refit_leaf_values(
    vectors_df: DataFrame,
    binning: Binning,
    specs: Sequence[EnsembleSpec],
    ensembles: Sequence[Ensemble],
) -> list[Ensemble]:
    """Refit the leaf values on the full dataset.

    Each partition is a random subset of subscribers and runs the boosting rounds with local
    updates, so tasks need no synchronization. Spark then sums the per-leaf statistics.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if binned_batches := [_binned(binning, batch) for batch in batches]:
            bins, labels, row_folds = map(np.concatenate, zip(*binned_batches))
            for spec_idx, (spec, ensemble) in enumerate(zip(specs, ensembles)):
                sums = ensemble.leaf_sums(
                    bins, labels, spec.counted(row_folds), spec.shape.rate
                )
                yield pa.record_batch({"plan": [spec_idx], "sums": [sums.ravel()]})

    partial_sums_df = _vectors_to_arrays(vectors_df).mapInArrow(
        sum_partition, "plan bigint, sums array<double>"
    )
    sum_expr = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    totals = (
        partial_sums_df.groupBy("plan").agg(sum_expr).toArrow().sort_by("plan")["sums"]
    )
    refitted = []
    for spec, ensemble, sums in zip(specs, ensembles, totals, strict=True):
        values = leaf_values(sums.values.to_numpy().reshape(2, -1), spec.shape.rate)
        refitted.append(ensemble._replace(nodes=ensemble.nodes._replace(value=values)))
    return refitted


def _vectors_to_arrays(vectors_df: DataFrame) -> DataFrame:
    label = F.col("label").cast("int")
    fold = F.col("fold").cast("int")
    return vectors_df.select(vector_to_array("features").alias("x"), label, fold, "lot")


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _binned(binning: Binning, batch: pa.RecordBatch) -> BinnedSample:
    return (
        binning.apply(_to_matrix(batch["x"])),
        batch["label"].to_numpy(),
        batch["fold"].to_numpy(),
    )
