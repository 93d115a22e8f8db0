"""End-to-end tests for the modelling jobs, using smaller forests and grids where possible."""

import json
import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from holdfast.concurrency import run_concurrently
from holdfast.learning.model_store import ModelStore
from holdfast.plans import (
    comparison,
    features_sql,
    scoring,
    totals_sql,
    training,
)
from holdfast.sources.run_log import RunLog
from holdfast.sources.workspace import Workspace
from tests import brute_force
from tests.support import assert_rows, run_sql

FAST_PARAM_GRID = {"rounds": [50, 100], "trees": [5, 10]}
# Maps each job to the reference SQL for its features and its minimum AUC.
TREE_JOBS = {
    training.decision_tree: (totals_sql.ENCODED_TOTALS, 0.55),
    training.gradient_boosting: (totals_sql.ENCODED_TOTALS, 0.7),
    training.random_forest: (features_sql.ENCODED_FEATURES, 0.75),
    training.boosting_depthwise: (features_sql.ENCODED_FEATURES, 0.7),
    training.boosting_categorical: (features_sql.ENCODED_FEATURES, 0.75),
}


def shortened(family):
    """Return the family with fewer trees and a grid over the tree count only, if it has one."""
    grid = {
        name: FAST_PARAM_GRID[name]
        for name in FAST_PARAM_GRID
        if name in family.defaults
    }
    defaults = {
        **family.defaults,
        **{name: values[-1] for name, values in grid.items()},
    }
    return replace(family, defaults=defaults, grid=grid or family.grid)


@pytest.fixture
def work(spark, work_dir):
    return Workspace(spark, work_dir)


def load_scaled_split(data_dir, split):
    """Return the keys, scaled feature matrix and labels of a split, computed with DuckDB."""
    _, rows = run_sql(
        data_dir, f"FROM ({features_sql.SCALED_FEATURES}) WHERE split = '{split}'"
    )
    x = np.array([[*row[3:-1], *row[-1]] for row in rows])
    return [row[0] for row in rows], x, np.array([row[2] for row in rows])


def auc(rows):
    return brute_force.roc_auc(
        [row.is_churn for row in rows], [row.probability for row in rows]
    )


def test_logistic_scores_match_reference_fit(spark, awkward_dir):
    weights = brute_force.fit_logistic_regression(
        *load_scaled_split(awkward_dir, "train")[1:]
    )
    keys, x, labels = load_scaled_split(awkward_dir, "validation")
    probs = brute_force.logistic_probabilities(x, weights).tolist()
    expected = zip(keys, labels.tolist(), probs, [int(prob > 0.5) for prob in probs])
    assert_rows(
        training.logistic_regression(spark, awkward_dir), expected, tolerance=1e-8
    )


def test_l1_coefficients_minimise_reported_objective(spark, small_dir):
    _, x, labels = load_scaled_split(small_dir, "train")

    def objective(weights):
        loss = brute_force.log_loss(
            labels, brute_force.logistic_probabilities(x, weights)
        )
        return len(x) * loss + np.abs(weights[:-1]).sum()

    terms = training.logistic_l1_coefficients(spark, small_dir).collect()
    actual = objective(np.array([row.coefficient for row in terms]))
    assert [terms[i].term for i in (0, 20, -1)] == [
        "plan_list_price",
        "gender_0",
        "intercept",
    ]
    assert (terms[0].objective, terms[0].n_train) == (pytest.approx(actual), len(x))
    assert actual == pytest.approx(
        objective(brute_force.fit_logistic_regression(x, labels, "l1"))
    )
    assert any(row.is_zero for row in terms)


@pytest.fixture(scope="module")
def tree_scores(spark, small_dir):
    """Return each tree job's scores. Jobs run concurrently as one fit leaves most cores idle."""
    results = run_concurrently(
        spark, [partial(job, spark, small_dir) for job in TREE_JOBS]
    )
    return dict(zip(TREE_JOBS, results))


@pytest.mark.parametrize("job", TREE_JOBS)
def test_full_size_tree_jobs_score_all_held_out_rows_and_meet_min_auc(
    tree_scores, small_dir, job
):
    features_query, min_auc = TREE_JOBS[job]
    scored = tree_scores[job].collect()
    _, held_out = run_sql(small_dir, f"FROM ({features_query}) WHERE split <> 'train'")
    expected = [(key, label) for key, _, label, *_ in held_out]
    assert sorted((row.msno, row.is_churn) for row in scored) == sorted(expected)
    assert all(0 <= row.probability <= 1 for row in scored)
    assert all(row.prediction == (row.probability > 0.5) for row in scored)
    assert auc(scored) >= min_auc


def test_recorded_run_matches_per_round_loss(work, small_dir):
    result = training.train_and_record(
        work.spark, small_dir, work.folder, rounds=4, depth=6, rate=0.3
    ).first()
    assert result.tp + result.fp + result.tn + result.fn == result.n_validation == 300
    assert result.recall_score == result.tp / result.n_churn
    recorded = RunLog(work).read().collect()
    assert {row.metric: row.value for row in recorded} == {
        name: result[name] for name in training.RECORDED_METRICS
    }
    assert json.loads(recorded[0].params) == {
        "rounds": 4,
        "depth": 6,
        "rate": 0.3,
        "subsample": 1,
    }
    assert ModelStore(work).load(f"runs/{recorded[0].run_id}").classifier.rounds == 4

    losses = sorted(
        training.boosting_loss_by_round(work.spark, small_dir, rounds=4).collect()
    )
    assert [row[:3] for row in losses] == [
        (n, result.n_train, 300) for n in (1, 2, 3, 4)
    ]
    assert losses[-1].train_log_loss < losses[0].train_log_loss
    assert losses[-1].validation_log_loss == pytest.approx(result.log_loss)


def test_baseline_and_tuned_runs_are_recorded_in_same_run_log(work, small_dir):
    job_args = (work.spark, small_dir, work.folder)
    baselines = comparison.baseline_comparison(
        *job_args, folds=2, lineup=list(map(shortened, comparison.BASELINE_FAMILIES))
    ).collect()
    tuned = comparison.tuned_model_search(
        *job_args, folds=2, lineup=list(map(shortened, comparison.TUNED_FAMILIES))
    ).collect()
    assert [row.n_candidates for row in tuned] == [4, 2, 2]
    runs = baselines + tuned
    assert all(row.validation_auc_roc > 0.75 for row in runs)
    assert_rows(
        RunLog(work).read().select("run_name", "metric", "value"),
        [
            (row.run_name, name, row[name])
            for row in runs
            for name in comparison.RUN_METRICS
        ],
    )
    for row in tuned:
        fold_scores_df = work.read(f"searches/{row.model_name}")
        means = dict(fold_scores_df.groupBy("params").avg("f1_score").collect())
        assert (
            row.mean_cv_f1_score
            == pytest.approx(means[row.best_params])
            == max(means.values())
        )
        assert ModelStore(work).has(row.model_name)


def test_reloaded_models_reproduce_scores_on_unimputed_rows(spark, awkward_dir):
    rows = scoring.model_roundtrip(spark, awkward_dir).collect()
    assert len(rows) == 2 * len(load_scaled_split(awkward_dir, "validation")[0])
    assert (
        max(abs(row.probability_before - row.probability_after) for row in rows)
        <= 1e-12
    )


def test_next_month_scoring_reuses_saved_model_without_training_labels(
    work, small_dir, tmp_path
):
    scored = scoring.next_month_scoring(work.spark, small_dir, work.folder).collect()
    assert sorted(row[:1] for row in scored) == sorted(
        run_sql(small_dir, "SELECT msno FROM churn_labels_v2")[1]
    )
    assert auc(scored) >= 0.75
    scoring_only_dir = tmp_path / "exports"
    scoring_only_dir.mkdir()
    for pattern in ("members.*", "payments*", "user_logs*", "churn_labels_v2.*"):
        for export_path in Path(small_dir).glob(pattern):
            shutil.copy(export_path, scoring_only_dir)
    assert_rows(
        scoring.next_month_scoring(work.spark, str(scoring_only_dir), work.folder),
        scored,
    )


def test_interrupted_run_resumes_from_first_incomplete_stage(work, awkward_dir):
    full_run_rows = scoring.raw_to_scores_resumable(
        work.spark, awkward_dir, work.folder
    ).collect()
    keys, x, labels = load_scaled_split(awkward_dir, "train")
    probs = brute_force.logistic_probabilities(
        x, brute_force.fit_logistic_regression(x, labels)
    )
    train_scores = {
        row.msno: row.probability for row in full_run_rows if row.used_in_fit
    }
    assert train_scores == pytest.approx(dict(zip(keys, probs)), abs=1e-8)
    assert len(full_run_rows) == len(
        run_sql(awkward_dir, features_sql.ENCODED_FEATURES)[1]
    )

    completed_stage_files = set(Path(work.path("features")).rglob("part-*"))
    Path(work.path("downsampled_features/onehot/_SUCCESS")).unlink()
    shutil.rmtree(work.path("downsampled_features/onehot/split=train"))
    resumed_df = scoring.raw_to_scores_resumable(
        work.spark, "/no/exports/here", work.folder
    )
    assert_rows(resumed_df, full_run_rows)
    assert set(Path(work.path("features")).rglob("part-*")) == completed_stage_files


def test_model_roundtrip_joins_scores_without_broadcast(spark, tiny_dir, capsys):
    scoring.model_roundtrip(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
