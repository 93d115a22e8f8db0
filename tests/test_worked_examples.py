"""Test small synthetic datasets against hand-computed results."""

import math
from datetime import date

import pytest

from holdfast import schema
from holdfast.operators.drift import compute_psi
from holdfast.operators.preprocessing import one_hot_encode_sparse
from holdfast.operators.profiling import pair_correlations
from holdfast.plans import evaluation, payments, usage
from tests.awkward_tables import write_table
from tests.support import assert_rows


def make_payment_row(msno, transaction_date, method="1", price="149"):
    return [msno, method, "30", price, price, "1", transaction_date, "20170401", "0"]


def scores(run_id, split, fold, *pairs):
    return [
        [run_id, "someone", split, fold, label, probability]
        for label, probability in pairs
    ]


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    write_table(data_dir, schema.LABELS, [["ann", "1"], ["bob", "0"], ["cy", "0"]])
    payment_rows = [
        make_payment_row("ann", "20170228", method="9", price="200"),
        make_payment_row("ann", "20170228", method="10", price="99"),
        make_payment_row("ann", "20170228", method="10", price="100"),
        make_payment_row("ann", "20170228", method=None, price="300"),
        make_payment_row("ann", "20170230", method="50"),
        make_payment_row("bob", "20170101"),
        make_payment_row("bob", "20170301", method="2"),
        make_payment_row("stranger", "20170201"),
    ]
    write_table(data_dir, schema.PAYMENTS, payment_rows)
    plays = {
        "20170122": 100,
        "20170123": 1,
        "20170129": 3,
        "20170130": 8,
        "20170228": 20,
    }
    logs = [
        ["ann", day, *[str(count)] * 7]
        for day, count in (plays | {"20170301": 100}).items()
    ]
    write_table(data_dir, schema.USER_LOGS, logs)

    all_correct = [(1, 0.8), (0, 0.2)]
    half_correct = [(1, 0.8), (1, 0.5), (0, 0.8), (0, 0.5)]
    score_rows = [
        *(row for run in (1, 2) for row in scores(run, "cv", 0, *all_correct)),
        *(row for run in (1, 2) for row in scores(run, "cv", 1, *half_correct)),
        *scores(3, "cv", 0, *all_correct),
        *scores(1, "train", None, *all_correct),
        *scores(1, "validation", None, *half_correct, (None, 0.9), (1, -1.0)),
    ]
    write_table(data_dir, schema.PAST_SCORES, score_rows, as_text=False)
    runs = [[run, None, "tree", f"settings {run}"] for run in (1, 2, 3)]
    write_table(data_dir, schema.MODEL_RUNS, runs, as_text=False)
    return str(data_dir)


def test_latest_payment_breaks_same_day_ties_by_column_values(spark, exports):
    latest_df = payments.latest_payment(spark, exports)
    expected = [("ann", 10, 100.0), ("bob", 2, 149.0)]
    assert_rows(
        latest_df.select("msno", "payment_method_id", "plan_list_price"), expected
    )


def test_as_of_payment_includes_cutoff_date_and_excludes_later_dates(spark, exports):
    as_of_df = payments.latest_payment_as_of(spark, exports)
    expected = [
        ("ann", date(2017, 2, 28), 0),
        ("bob", date(2017, 1, 1), 1),
        ("cy", None, 0),
    ]
    assert_rows(as_of_df.select("msno", "transaction_date", "n_later"), expected)


def test_backfill_window_bounds_are_inclusive(spark, exports):
    means_df = usage.usage_means_backfill(spark, exports, weeks=2)
    expected = [(date(2017, 2, 21), 4.0, 3), (date(2017, 2, 28), 14.0, 2)]
    assert_rows(
        means_df.select("cut_off_date", "avg_num_25", "number_of_days_used"), expected
    )


def test_score_equal_to_threshold_is_predicted_negative(spark, exports):
    sweep_df = evaluation.threshold_sweep(spark, exports, percents=[45, 50, 80])
    expected = [(45, 2, 2, 2 / 3), (50, 1, 1, 0.5), (80, 0, 0, 0.0)]
    assert_rows(sweep_df.select("threshold_pct", "tp", "fp", "f1_score"), expected)


def test_cv_summary_uses_population_stddev(spark, exports):
    all_correct_loss = -math.log(0.8)
    mean_loss = (all_correct_loss - math.log(0.8 * 0.5 * 0.2 * 0.5) / 4) / 2
    expected = [(run, 2, 0.75, 0.25, 0.75, mean_loss) for run in (1, 2)]
    assert_rows(
        evaluation.cv_summary(spark, exports),
        [*expected, (3, 1, 1, 0, 1, all_correct_loss)],
    )


def test_best_candidate_picks_earliest_tied_run_and_skips_incomplete_runs(
    spark, exports
):
    best_df = evaluation.best_candidate(spark, exports, folds=2)
    assert_rows(best_df, [("tree", 1, "settings 1", 0.75, 2)])


def test_overfit_gap_requires_train_and_validation_splits(spark, exports):
    assert_rows(evaluation.overfit_gap(spark, exports), [(1, "tree", 1.0, 0.5, 0.5)])


def test_one_hot_indices_follow_sorted_training_categories(spark):
    df = spark.sql("VALUES (10, 1), (9, 1), (30, 0), (11, 0) AS rows(city, cancel)")
    encoded_df = one_hot_encode_sparse(df, df.filter("city <> 11"), ["city", "cancel"])
    expected = [
        (10, 1, 5, [1, 4]),
        (9, 1, 5, [0, 4]),
        (30, 0, 5, [2, 3]),
        (11, 0, 5, [3]),
    ]
    assert_rows(encoded_df, expected)


def test_correlations_use_pairwise_complete_rows(spark):
    df = spark.sql("""
        VALUES (1, 1e9 + 1, 1, 0.1), (1, 1e9 + 2, 3, 0.1), (1, 1e9 + 3, 2, 0.1), (1, NULL, 6, 0.5),
            (NULL, 0, 0, 0) AS rows(is_churn, b, a, c)
    """)
    expected = [
        (1, "a", "b", 3, 0.5),
        (1, "a", "c", 4, (6 / 7) ** 0.5),
        (1, "b", "c", 3, None),
    ]
    assert_rows(pair_correlations(df, ["c", "b", "a"]), expected)


def test_psi_for_shifted_and_unchanged_features(spark):
    train_df = spark.range(20).selectExpr("double(id) AS moved", "int(id % 2) AS same")
    current_df = train_df.withColumn("moved", train_df.moved + 100)
    shifted_psi = 9 * (1e-4 - 0.1) * math.log(1e-4 / 0.1) + 0.9 * math.log(10)
    psi_df = compute_psi(train_df, current_df, ["moved"], ["same"])
    assert_rows(psi_df, [("moved", 20, 20, 10, shifted_psi), ("same", 20, 20, 2, 0.0)])
    empty_input_psi_df = compute_psi(train_df, current_df.limit(0), ["moved"], [])
    assert_rows(empty_input_psi_df, [("moved", 20, 0, 10, None)])
