"""MLlib training set preparation and churn model fitting."""

import math
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.scores import prediction
from holdfast.learning.boosting import (
    NO_FOLD,
    BoostedModel,
    EnsembleSpec,
    fit_ensembles,
)
from holdfast.learning.branches import ForestParams
from holdfast.learning.families import Family, Hyperparams
from holdfast.learning.forests import BinnedRows, fit_forest, with_bin_codes
from holdfast.learning.trees import BoostingParams
from holdfast.operators.features import FeatureSet
from holdfast.operators.preprocessing import (
    GENDER_CODE,
    GENDER_COLUMNS,
    ORDINAL,
    Step,
    apply_steps,
    get_gender_encoder,
)
from holdfast.operators.sampling import assign_folds
from holdfast.schema import KEY, LABEL, TRAIN
from holdfast.sources.scratch import checkpoint

MIN_ROWS_PER_TASK = 1_000
MAX_ROWS_PER_TASK = 500_000
HELD_OUT_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class FeaturePipeline:
    """The fitted steps, columns and gender encoding used to build a subscriber's feature vector."""

    steps: tuple[Step, ...]
    columns: tuple[str, ...]
    encoding: str

    @property
    def gender_count(self) -> int:
        return len(get_gender_encoder(self.steps).genders)

    @property
    def category_count(self) -> int:
        """Cardinality of the categorical feature, including the unseen code; 0 if there is none."""
        return self.gender_count + 1 if self.encoding == ORDINAL else 0

    @property
    def terms(self) -> list[str]:
        """Feature names in vector order."""
        if self.encoding == ORDINAL:
            return [*self.columns, GENDER_CODE]
        return [
            *self.columns,
            *[f"gender_{index}" for index in range(self.gender_count)],
        ]

    def vector(self) -> Column:
        """Build the ``features`` vector column for preprocessed rows.

        The metadata saves MLlib a scan of the data and makes trees treat the gender code as
        categorical rather than numeric.
        """
        gender = F.col(GENDER_COLUMNS[self.encoding])
        entries = [
            {"idx": index, "name": name} for index, name in enumerate(self.terms)
        ]
        attributes = {"numeric": entries}
        if self.encoding == ORDINAL:
            gender = F.array(gender)
            attributes["nominal"] = [entries.pop() | {"num_vals": self.category_count}]
        values = F.concat(F.array(*self.columns), gender).cast("array<double>")
        metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(self.terms)}}
        return array_to_vector(values).alias("features", metadata=metadata)


def extract_churn_probability() -> Column:
    """Extract the class 1 entry from an MLlib classifier's ``probability`` vector."""
    return vector_to_array(F.col("probability"))[1].alias("probability")


@dataclass(frozen=True)
class ChurnModel:
    """A fitted classifier and its feature pipeline."""

    input: FeaturePipeline
    classifier: Model

    def score(self, prepared_df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` columns to preprocessed rows."""
        classified_df = self.classifier.transform(
            prepared_df.select("*", self.input.vector())
        )
        scored_df = classified_df.select(
            *prepared_df.columns, extract_churn_probability()
        )
        return scored_df.withColumn("prediction", prediction())

    def score_unprepared(self, df: DataFrame) -> DataFrame:
        """Impute, encode and scale rows with the steps fitted in training, then score them."""
        return self.score(apply_steps(df, self.input.steps))


@dataclass(frozen=True)
class TrainingSet:
    """Cached ``label``, ``features``, ``fold`` and ``lot`` (subscriber key hash) columns.

    ``sizes`` maps each (fold, label) to its row count.
    """

    input: FeaturePipeline
    vectors: DataFrame
    sizes: Mapping[tuple[int, int], int]
    _binned: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _held_out: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _binning_locks: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def n_rows(self) -> int:
        return sum(self.sizes.values())

    @property
    def folds(self) -> list[int]:
        """Sorted IDs of the non-empty folds."""
        return sorted({fold for fold, _ in self.sizes})

    def fold(self, fold_id: int) -> DataFrame:
        return self.vectors.filter(F.col("fold") == fold_id)

    def fold_size(self, fold_id: int) -> int:
        return sum(size for (fold, _), size in self.sizes.items() if fold == fold_id)

    @cached_property
    def fingerprint(self) -> list[float]:
        """Row count and feature means, weighted by key hash, for each fold and label."""
        means = Summarizer.mean(F.col("features"), 2 + F.col("lot") / 2.0**63)
        stats_df = self.vectors.groupBy("fold", "label").agg(
            F.count("*"), vector_to_array(means)
        )
        return [
            x
            for *scalars, vector in sorted(stats_df.collect())
            for x in (*scalars, *vector)
        ]

    def matches(self, fingerprint: Sequence[float]) -> bool:
        """Return whether the fingerprint matches, up to rounding error from summation order."""
        actual = self.fingerprint
        return len(actual) == len(fingerprint) and np.allclose(
            actual, fingerprint, 1e-10, 1e-10
        )

    def sample(self, limit: int | None) -> DataFrame:
        """Return the ``limit`` rows with the lowest key hashes, or ``vectors`` if all rows fit."""
        if limit is None or self.n_rows <= limit:
            return self.vectors
        lowest_hashes_df = self.vectors.select("lot").orderBy("lot").limit(limit)
        return self.vectors.filter(
            F.col("lot") <= lowest_hashes_df.agg(F.max("lot")).first()[0]
        )

    def binned(self, limit: int | None, excluded_fold: int) -> BinnedRows:
        """Bin the ``sample`` minus one fold, caching the result for all trees trained on it."""
        key = limit, excluded_fold
        with self._binning_locks.setdefault(key, threading.Lock()):
            if key not in self._binned:
                train_df = self.sample(limit).filter(F.col("fold") != excluded_fold)
                self._binned[key] = BinnedRows.of(train_df)
        return self._binned[key]

    def held_out(self, limit: int | None, fold: int) -> DataFrame:
        """Return the fold's labels and bin codes, cached for all trees trained without it."""
        key = (limit, fold)
        binning = self.binned(limit, fold).binning
        with self._binning_locks[key]:
            if key not in self._held_out:
                binned_df = with_bin_codes(self.fold(fold), binning).select(
                    "label", "_codes"
                )
                n_partitions = math.ceil(self.fold_size(fold) / HELD_OUT_ROWS_PER_TASK)
                self._held_out[key] = checkpoint(binned_df).coalesce(n_partitions)
        return self._held_out[key]

    def check_classes(self, family: Family, without_fold: int | None = None) -> None:
        if {label for fold, label in self.sizes if fold != without_fold} != {0, 1}:
            raise ValueError(
                f"{family.name} needs both leavers and stayers to learn from"
            )

    def fit(
        self,
        family: Family,
        params: Hyperparams | None = None,
        without_fold: int | None = None,
    ) -> ChurnModel:
        """Fit on all folds, or on all but one. ``params`` override the family's defaults."""
        self.check_classes(family, without_fold)
        estimator = family.estimator(params)
        limit = family.row_limit(params)
        excluded_fold = NO_FOLD if without_fold is None else without_fold
        if isinstance(estimator, ForestParams):
            return ChurnModel(
                self.input, fit_forest(self.binned(limit, excluded_fold), estimator)
            )
        sample_df = self.sample(limit)
        if isinstance(estimator, BoostingParams):
            specs = [EnsembleSpec(estimator, [excluded_fold])]
            has_category = self.input.category_count > 0
            fits = fit_ensembles(self.vectors, sample_df, has_category, specs)
            return ChurnModel(self.input, BoostedModel(fits.binning, *fits.ensembles()))
        if estimator.hasParam("maxBins"):
            estimator.setMaxBins(max(estimator.getMaxBins(), self.input.category_count))
        return ChurnModel(
            self.input, estimator.fit(sample_df.filter(F.col("fold") != excluded_fold))
        )


def _task_count(n_rows: int) -> int:
    """Return the tasks per pass. Task count and size grow together until the size reaches its cap.

    MLlib resamples per partition, so the count must not depend on the cluster.
    """
    sqrt_scaled_count = math.sqrt(n_rows / MIN_ROWS_PER_TASK)
    return max(1, math.floor(sqrt_scaled_count), math.ceil(n_rows / MAX_ROWS_PER_TASK))


@contextmanager
def training_set(
    features: FeatureSet, folds: int | None = None
) -> Iterator[TrainingSet]:
    """Prepare and persist the train split for reuse across fits, and unpersist it on exit.

    MLlib resamples by row position, so rows are partitioned and sorted by key, then checkpointed.
    This keeps sampling deterministic across reruns and task retries after executor loss.
    """
    pipeline = FeaturePipeline(
        features.steps, features.layout.columns, features.encoding
    )
    gender_col = GENDER_COLUMNS[features.encoding]
    df = features.split(TRAIN).select(KEY, LABEL, *pipeline.columns, gender_col)
    folds_df = (
        df.withColumn("fold", F.lit(0)) if folds is None else assign_folds(df, folds)
    )
    label_meta = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = F.col(LABEL).alias("label", metadata=label_meta)
    key_hash = F.xxhash64(KEY).alias("lot")
    vectors_df = checkpoint(
        folds_df.repartition(_task_count(df.count()), KEY)
        .sortWithinPartitions(KEY)
        .select(label, pipeline.vector(), "fold", key_hash)
    ).persist()
    try:
        counts = vectors_df.groupBy("fold", "label").count().collect()
        yield TrainingSet(
            pipeline, vectors_df, {(fold, label): n for fold, label, n in counts}
        )
    finally:
        vectors_df.unpersist()


def fit_model(
    features: FeatureSet, family: Family, params: Hyperparams | None = None
) -> ChurnModel:
    """Fit a single model on the train split."""
    with training_set(features) as training:
        return training.fit(family, params)
