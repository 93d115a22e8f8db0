"""Test quantiles, metrics and sketches against NumPy and hand-computed results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.functions import lanes
from holdfast.operators import metrics, ordering, profiling
from holdfast.operators.quantiles import QUARTILES, quantiles, value_counts
from holdfast.plans import audits, evaluation, exploration
from holdfast.plans.shared_sql import LABELS, LOGS
from holdfast.schema import MEASURES
from tests import brute_force
from tests.support import assert_rows, run_sql

SCORE_SCHEMA = "run int, label int, probability double"


@pytest.fixture(scope="module", autouse=True)
def many_buckets():
    """Reduce the bucket size so small inputs exercise the same code path as large ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "VALUES_PER_BUCKET", 5)
        yield


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e9, 1e9) | st.sampled_from([0.0, -0.0, 3.0]),
        min_size=12,
        max_size=80,
    )
)
def test_quartiles_are_exact(spark, values):
    df = spark.createDataFrame([(value,) for value in [None, *values]], "x double")
    actual_df = quantiles(value_counts(df, ["x"]).checkpoint(), QUARTILES).drop(
        "feature"
    )
    assert_rows(
        actual_df, [np.quantile(values, [0.25, 0.5, 0.75]).tolist()], tolerance=1e-6
    )


def test_box_stats_match_hand_computed_values(spark):
    rows = [
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (1, 100),
        (0, 5),
        (0, 6),
        (0, None),
        (None, 9),
    ]
    stats_df = profiling.box_stats(
        spark.createDataFrame(rows, "is_churn int, x int"), ["x"]
    )
    assert_rows(
        stats_df,
        [
            ("x", 1, 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1),
            ("x", 0, 2, 5.25, 5.5, 5.75, 5.0, 6.0, 0),
        ],
    )


def test_metrics_match_hand_computed_values(spark):
    positives = [0.9, 0.7, 0.5, 0.3]
    negatives = [0.7, 0.4, 0.3, 0.2, 0.1, 0.1]
    rows = [(1, 1, score) for score in positives] + [
        (1, 0, score) for score in negatives
    ]
    actual = metrics.evaluate(
        spark.createDataFrame(rows, SCORE_SCHEMA), list(metrics.METRICS)
    ).first()
    assert actual.asDict() == pytest.approx(
        {
            **{"tp": 2, "fp": 1, "tn": 5, "fn": 2},
            **{
                "precision_score": 2 / 3,
                "recall_score": 0.5,
                "f1_score": 4 / 7,
                "accuracy": 0.7,
            },
            **{"roc_auc": 5 / 6, "log_loss": 0.486449},
            **{"hard_roc_auc": 2 / 3, "hard_log_loss": 10.361633},
        },
        abs=1e-6,
    )


def test_single_class_metrics_are_null_or_zero(spark):
    scored_df = spark.createDataFrame([(1, 0, 0.2), (1, 0, 0.5)], SCORE_SCHEMA)
    actual_df = metrics.evaluate(
        scored_df, ["precision_score", "f1_score", "roc_auc", "hard_roc_auc"]
    )
    assert_rows(actual_df, [(0, 0, 2, 0, 0.0, 0.0, None, None)])


def test_unknown_metric_is_rejected(spark):
    with pytest.raises(ValueError, match="unknown metric 'lift'"):
        metrics.evaluate(spark.createDataFrame([], SCORE_SCHEMA), ["lift"])


def test_auc_handles_near_equal_and_tied_scores(spark):
    rng = np.random.default_rng(3)
    labels = (rng.random(3_000) < 0.3).astype(int)
    signal = (rng.random(3_000) + 0.4 * labels) / 1.4
    runs = {
        None: signal,
        1: 0.5 + signal * 1e-12,
        2: signal.round(1),
        3: np.full(3_000, 0.25),
    }
    rows = [
        (run, *pair)
        for run in runs
        for pair in zip(labels.tolist(), runs[run].tolist())
    ]
    scored_df = spark.createDataFrame(rows, SCORE_SCHEMA)
    expected = [
        (run, brute_force.roc_auc(labels, scores)) for run, scores in runs.items()
    ]
    assert_rows(
        metrics.evaluate(scored_df, ["roc_auc"], ["run"]).select("run", "roc_auc"),
        expected,
    )
    estimates_df = metrics.estimate_roc_auc(scored_df, ["run"]).select(
        "run", "approx_auc"
    )
    assert_rows(estimates_df, expected, tolerance=0.003)


def test_approx_auc_is_close_to_exact_auc(spark, awkward_dir):
    exact = evaluation.roc_auc(spark, awkward_dir).collect()
    assert_rows(evaluation.approx_roc_auc(spark, awkward_dir), exact, tolerance=0.003)


def test_approx_key_count_is_accurate_and_ignores_duplicates(spark):
    keys_df = spark.range(300_000, numPartitions=1).select(
        F.col("id").cast("string").alias("msno")
    )
    baseline = profiling.estimated_key_counts(keys_df).first()
    with_duplicates = profiling.estimated_key_counts(
        keys_df.union(keys_df).repartition(5)
    ).first()
    assert (
        baseline.approx_keys
        == with_duplicates.approx_keys
        == pytest.approx(300_000, rel=0.02)
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_approx_key_count_includes_null_and_empty_keys(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = audits.key_uniqueness(spark, data_dir).drop("is_unique").collect()
    expected = [
        row for row in exact if row.table_name.startswith(("payments", "user_logs"))
    ]
    assert_rows(audits.approx_key_ratio(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_approx_quartiles_are_input_values_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = (
        f"SELECT is_churn, {', '.join(MEASURES)} FROM {LOGS} JOIN {LABELS} USING (msno)"
    )
    groups = {}
    for label, *values in run_sql(data_dir, sql)[1]:
        for measure, value in zip(MEASURES, values):
            if None not in (label, value):
                groups.setdefault((measure, label), []).append(value)
    estimates = exploration.approx_usage_quartiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = np.sort(groups[row.measure, row.is_churn])
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.001 * row.n + 1


def test_sketches_stay_within_error_bounds_with_uneven_merge_groups(spark, monkeypatch):
    monkeypatch.setattr(lanes, "MERGE_LANES", 3)
    n_rows = 700_000
    ids_df = spark.range(n_rows, numPartitions=7)
    df = ids_df.select("id", F.lit(1).alias("is_churn"), F.lit(None).alias("absent"))
    (actual,) = profiling.estimated_quartiles(df, ["id", "absent"]).collect()
    assert (actual.n, actual.min_value, actual.max_value) == (n_rows, 0, n_rows - 1)
    exact_quartiles = [quantile * n_rows for quantile in (0.25, 0.5, 0.75)]
    assert [actual.q1, actual.median, actual.q3] == pytest.approx(
        exact_quartiles, abs=0.001 * n_rows
    )

    probability = F.col("id") / n_rows
    label = (F.pmod(F.xxhash64("id"), 1000) < 1000 * probability**3).cast("int")
    scored_df = ids_df.withColumns(
        {"run": F.lit(1), "label": label, "probability": probability}
    )
    exact = metrics.evaluate(scored_df, ["roc_auc"], ["run"]).first()
    expected = (1, exact.tp + exact.fn, exact.tn + exact.fp, exact.roc_auc)
    assert_rows(
        metrics.estimate_roc_auc(scored_df, ["run"]), [expected], tolerance=0.003
    )
