"""Build feature tables for the February cohort and the following month's cohort."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.features import FeatureSet, engineer_features
from holdfast.operators.preprocessing import (
    GENDER_CODE,
    GENDER_COLUMNS,
    GENDER_ONEHOT,
    GENDER_SCALED,
    ONEHOT,
    ORDINAL,
    SCALED,
    Step,
    apply_steps,
    get_gender_encoder,
    one_hot_encode_sparse,
)
from holdfast.operators.sampling import (
    NEGATIVE_SAMPLE_FRACTION,
    VALIDATION_SHARE,
    split_train_validation,
)
from holdfast.plans.datasets import (
    load_or_compute_engineered_table,
    get_or_create_engineered_table,
)
from holdfast.plans.subscribers import build_modelling_table, build_next_month_table
from holdfast.schema import (
    KEY,
    LABEL,
    MARCH_CUTOFF,
    MEANS_LAYOUT,
    SPLIT,
    TRAIN,
    VALIDATION,
)
from holdfast.sources.feature_store import FeatureStore
from holdfast.sources.scratch import checkpoint, materialize
from holdfast.sources.workspace import Workspace

BOTH_ENCODINGS = (ORDINAL, ONEHOT)
MAX_GENDERS_IN_MESSAGE = 5

log = logging.getLogger(__name__)


def encoded_store(workspace: Workspace) -> FeatureStore:
    return FeatureStore(workspace, "features", MEANS_LAYOUT)


def downsampled_store(workspace: Workspace) -> FeatureStore:
    return FeatureStore(workspace, "downsampled_features", MEANS_LAYOUT)


def scaled_store(workspace: Workspace) -> FeatureStore:
    return FeatureStore(workspace, "scaled_features", MEANS_LAYOUT)


def split_and_encode(
    engineered_df: DataFrame, validation_share: float = VALIDATION_SHARE
) -> FeatureSet:
    """Hold out validation rows, then impute nulls and encode gender, fitting on training rows."""
    return FeatureSet.encode(
        split_train_validation(materialize(engineered_df), validation_share),
        MEANS_LAYOUT,
    )


def build_cohort_features(spark: SparkSession, data_dir: str) -> FeatureSet:
    """Build the February cohort's encoded features directly from the exports."""
    return split_and_encode(engineer_features(build_modelling_table(spark, data_dir)))


def report_unseen_genders(
    workspace: Workspace,
    name: str,
    steps: Sequence[Step],
    rows: DataFrame,
    strict: bool,
) -> None:
    """Write a report of genders unseen in training; warn if any exist, or raise if ``strict``."""
    report_name = f"unseen_genders/{name}"
    unseen_df = workspace.write(report_name, get_gender_encoder(steps).unseen(rows))
    if most_frequent := unseen_df.orderBy(F.desc("n_rows"), "gender").take(
        MAX_GENDERS_IN_MESSAGE
    ):
        examples = ", ".join(repr(row.gender) for row in most_frequent)
        message = f"genders unseen in training, such as {examples}; see {workspace.path(report_name)}"
        if strict:
            raise ValueError(message)
        log.warning(message)


def encoded_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    validation_share: float = VALIDATION_SHARE,
    strict: bool = False,
) -> DataFrame:
    """Split the engineered table, impute nulls and encode gender, fitting on training rows only.

    Writes the ordinal and one-hot features per split, and the fitted steps, to ``features``.
    With ``strict``, a gender that occurs only in validation raises ``ValueError``.
    """
    workspace = Workspace(spark, work_dir)
    features = split_and_encode(
        get_or_create_engineered_table(workspace, data_dir), validation_share
    )
    report_unseen_genders(workspace, VALIDATION, features.steps, features.rows, strict)
    store = encoded_store(workspace)
    store.write(features, BOTH_ENCODINGS)
    return store.read(ONEHOT).table(GENDER_CODE, GENDER_ONEHOT)


def get_or_create_features(workspace: Workspace, data_dir: str) -> FeatureSet:
    """Return the workspace's encoded features, building them first if they do not exist."""
    store = encoded_store(workspace)
    if not store.has(*BOTH_ENCODINGS):
        store.write(
            split_and_encode(load_or_compute_engineered_table(workspace, data_dir)),
            BOTH_ENCODINGS,
        )
    return store.read(ONEHOT)


def downsampled_train(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    encodings: Sequence[str] = BOTH_ENCODINGS,
    fraction: float = NEGATIVE_SAMPLE_FRACTION,
) -> DataFrame:
    """Downsample the stored training set to all churners and an exact fraction of non-churners.

    Sampling happens once, so all encodings contain the same subscribers.
    """
    if not encodings or not set(encodings) <= set(BOTH_ENCODINGS):
        raise ValueError(
            f"choose encodings from {', '.join(BOTH_ENCODINGS)}, not {encodings!r}"
        )
    workspace = Workspace(spark, work_dir)
    balanced_features = get_or_create_features(workspace, data_dir).rebalanced(fraction)
    train_features = replace(balanced_features, rows=balanced_features.split(TRAIN))
    downsampled_store(workspace).write(train_features, encodings)
    return train_features.table(
        *[GENDER_COLUMNS[encoding] for encoding in encodings]
    ).drop(SPLIT)


def get_or_create_training_features(
    workspace: Workspace, data_dir: str, encoding: str = ONEHOT
) -> FeatureSet:
    """Return the workspace's downsampled training rows together with the full validation split.

    Training rows are resampled if the preprocessing steps have changed since they were sampled.
    """
    source_store = encoded_store(workspace)
    sample_store = downsampled_store(workspace)
    if (
        not sample_store.has(encoding)
        or sample_store.read_steps() != source_store.read_steps()
    ):
        downsampled_train(workspace.spark, data_dir, workspace.folder)
    train_features = sample_store.read(encoding)
    validation_df = source_store.read(encoding).split(VALIDATION)
    return replace(train_features, rows=train_features.rows.unionByName(validation_df))


def scaled_training_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Standardise both splits using statistics from the downsampled training rows.

    Linear models need this table. Its means and standard deviations are saved for later scoring.
    """
    workspace = Workspace(spark, work_dir)
    store = scaled_store(workspace)
    store.write(
        get_or_create_training_features(workspace, data_dir).standardised(), [SCALED]
    )
    return store.read(SCALED).table(GENDER_SCALED)


def prepare_next_month(
    workspace: Workspace,
    data_dir: str,
    steps: Sequence[Step],
    cutoff: date = MARCH_CUTOFF,
    strict: bool = False,
) -> DataFrame:
    """Engineer the next cohort's features as of ``cutoff`` and apply the fitted ``steps``."""
    engineered_df = checkpoint(
        engineer_features(
            build_next_month_table(workspace.spark, data_dir, cutoff), cutoff
        )
    )
    report_unseen_genders(workspace, f"{cutoff}", steps, engineered_df, strict)
    return apply_steps(engineered_df, steps)


def next_month_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cutoff: date = MARCH_CUTOFF,
    strict: bool = False,
) -> DataFrame:
    """Prepare the next cohort for scoring with February's fitted imputer and gender encoder."""
    workspace = Workspace(spark, work_dir)
    store = encoded_store(workspace)
    if not store.read_steps():
        store.write_steps(
            split_and_encode(
                load_or_compute_engineered_table(workspace, data_dir)
            ).steps
        )
    features_df = prepare_next_month(
        workspace, data_dir, store.read_steps(), cutoff, strict
    )
    return features_df.select(
        KEY, LABEL, *MEANS_LAYOUT.columns, GENDER_CODE, GENDER_ONEHOT
    )


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the seven category codes so linear models do not treat them as continuous."""
    features = build_cohort_features(spark, data_dir)
    encoded_df = one_hot_encode_sparse(
        features.table(), features.split(TRAIN), MEANS_LAYOUT.codes
    )
    return encoded_df.select(KEY, SPLIT, "width", "positions")
