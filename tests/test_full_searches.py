"""Test the long-running hyperparameter searches with all trials, rounds and folds."""

from holdfast.plans import comparison


def test_search_tunes_three_model_families_with_up_to_fifty_trials(spark, small_dir):
    results = comparison.tuned_model_search(spark, small_dir).collect()
    assert [row.n_candidates for row in results] == [4, 50, 50]
    assert all(row.validation_auc_roc >= 0.8 for row in results)
    assert all(row.mean_cv_f1_score >= 0.55 for row in results[:2])
