"""Test how the preparation jobs persist and reuse outputs in their work directory."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from holdfast import schema
from holdfast.plans import (
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    payments,
    payments_sql,
    preprocessing,
    totals,
    usage_sql,
)
from holdfast.plans.shared_sql import PAYMENTS
from holdfast.sources.csv_files import read_csv_inferred
from holdfast.sources.exports import InputError
from holdfast.sources.run_log import Run, RunLog
from holdfast.sources.workspace import Workspace
from tests.awkward_tables import write_table
from tests.support import assert_matches_sql, assert_rows, run_sql, session_settings


@pytest.fixture
def work(spark, work_dir):
    return Workspace(spark, work_dir)


def test_model_dataset_rerun_overwrites_intermediate_tables(
    work, tiny_dir, awkward_dir
):
    datasets.model_dataset(work.spark, tiny_dir, work.folder)
    datasets.model_dataset(work.spark, awkward_dir, work.folder)
    for name, columns, sql in [
        ("cohort_members", schema.PROFILE_COLUMNS, datasets_sql.COHORT_PROFILES),
        ("latest_payments", schema.PAYMENT_COLUMNS, payments_sql.LATEST_PAYMENTS),
        ("usage_summary", schema.USAGE_MEAN_COLUMNS, usage_sql.COHORT_USAGE_MEANS),
    ]:
        stored_df = work.read_subscriber_csv(name, {"msno": "string", **columns})
        assert_matches_sql(stored_df, awkward_dir, sql)


def test_usage_and_tenure_use_same_cutoff(work, tiny_dir):
    job_args = (work.spark, tiny_dir, work.folder)
    cutoff = date(2017, 1, 31)
    engineered = datasets.engineered_dataset(*job_args, cutoff=cutoff).collect()
    usage_df = datasets.model_dataset(work.spark, tiny_dir, cutoff=cutoff)
    assert_rows(
        usage_df.select("msno", "avg_num_100"),
        [(r.msno, r.avg_num_100) for r in engineered],
    )
    assert_rows(datasets.engineered_dataset(*job_args), engineered)
    assert {row.cut_off_date for row in engineered} == {cutoff}
    with pytest.raises(InputError, match="has the cutoff 2017-01-31, not 2017-02-28"):
        datasets.engineered_dataset(*job_args, cutoff=schema.FEBRUARY_CUTOFF)


def test_downstream_jobs_need_only_stored_modelling_table(work, awkward_dir):
    datasets.model_dataset(work.spark, awkward_dir, work.folder)
    job_args = (work.spark, "/no/exports/here", work.folder)

    exploration.dataset_profile(*job_args)
    for name, sql in [
        ("incomplete_rows", exploration_sql.INCOMPLETE_ROW_RATE),
        ("category_counts", exploration_sql.CATEGORY_COUNTS),
        ("box_stats", exploration_sql.BOX_STATISTICS),
    ]:
        assert_matches_sql(work.read(f"profile/{name}"), awkward_dir, sql)
    assert {0, 1} <= {
        row.is_churn for row in work.read("profile/class_shares").collect()
    }

    datasets.engineered_dataset(*job_args)
    overpaid_sql = f"""SELECT *, plan_list_price - actual_amount_paid AS price_discount
        FROM ({datasets_sql.MODELLING_TABLE}) WHERE price_discount < 0"""
    assert_matches_sql(work.read("negative_discounts"), awkward_dir, overpaid_sql)
    n_overpaid = work.read("negative_discounts").count()
    assert work.read_json("negative_discounts.json") == {"n_rows": n_overpaid}

    features.encoded_features(*job_args)
    features.downsampled_train(*job_args)
    for encoding, drop_col in [("ordinal", "gender_onehot"), ("onehot", "gender_code")]:
        validation_sql = f"""SELECT * EXCLUDE (split, {drop_col}) FROM ({features_sql.ENCODED_FEATURES})
            WHERE split = 'validation'"""
        train_sql = f"SELECT * EXCLUDE ({drop_col}) FROM ({features_sql.DOWNSAMPLED_TRAINING_ROWS})"
        validation_df = work.read(f"features/{encoding}/split=validation")
        train_df = work.read(f"downsampled_features/{encoding}/split=train")
        assert_matches_sql(validation_df, awkward_dir, validation_sql)
        assert_matches_sql(train_df, awkward_dir, train_sql)


def test_downsampling_respects_encoding_and_fraction(work, tiny_dir):
    sampled_df = features.downsampled_train(
        work.spark, tiny_dir, work.folder, encodings=["ordinal"], fraction=0.5
    )
    n_negatives = (
        work.read("features/ordinal").filter("split = 'train' AND is_churn = 0").count()
    )
    assert sampled_df.filter("is_churn = 0").count() == n_negatives // 2
    assert work.has("downsampled_features/ordinal") and not work.has(
        "downsampled_features/onehot"
    )


@pytest.mark.parametrize(
    "job",
    [
        preprocessing.gender_encoding,
        features.encoded_features,
        features.next_month_features,
        totals.totals_encoded_features,
    ],
)
def test_strict_mode_rejects_unseen_gender(work, awkward_dir, job):
    with pytest.raises(ValueError, match="unseen in training, such as .*rare gender"):
        job(work.spark, awkward_dir, work.folder, strict=True)
    assert work.spark.read.parquet(work.path("unseen_genders/*")).count() > 0


def test_each_cutoff_is_stored_in_separate_partition(work, tiny_dir):
    march_rows = datasets.next_month_dataset(
        work.spark, tiny_dir, work.folder
    ).collect()
    week_df = datasets.next_month_dataset(
        work.spark, tiny_dir, work.folder, cutoff=date(2017, 3, 7), window_days=7
    )
    week_sql = datasets_sql.NEXT_MONTH_TABLE.replace("03-02", "03-01").replace(
        "03-31", "03-07"
    )
    assert_matches_sql(week_df, tiny_dir, week_sql)
    assert_rows(work.read("monthly_datasets/cut_off_date=2017-03-31"), march_rows)


def test_totals_jobs_store_checks_and_separate_test_split(work, tiny_dir):
    totals.model_dataset_totals(work.spark, tiny_dir, work.folder)
    class_shares_df = read_csv_inferred(
        work.spark, work.path("totals_checks/class_shares")
    )
    assert sum(row.pct for row in class_shares_df.collect()) == pytest.approx(100)
    assert (
        read_csv_inferred(work.spark, work.path("totals_checks/key_shares")).count()
        == 2
    )
    split_df = totals.totals_three_way_split(
        work.spark, "/no/exports/here", work.folder
    )
    for name, operator in [("totals_test", "="), ("totals_train_validation", "<>")]:
        expected = split_df.filter(f"split {operator} 'test'").drop("split").collect()
        assert_rows(work.read_subscriber_csv(name, schema.TOTALS_COLUMNS), expected)


def test_totals_job_rejects_duplicate_label_keys(spark, tiny_dir, tmp_path):
    for name in ("members", "payments_v2", "user_logs_v2"):
        shutil.copy(f"{tiny_dir}/{name}.parquet", tmp_path)
    write_table(tmp_path, schema.NEXT_LABELS, [("ann", "0"), ("ann", "1")])
    with pytest.raises(ValueError, match="msno more than once"):
        totals.model_dataset_totals(spark, str(tmp_path))


def test_payments_are_sorted_within_and_across_files(work, awkward_dir):
    with session_settings(
        work.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        payments.newest_payments(work.spark, awkward_dir, work.folder)
    parts = sorted(Path(work.path("payments_newest_first")).glob("part-*"))
    actual = [
        tuple(row)
        for part in parts
        for row in work.spark.read.parquet(str(part)).collect()
    ]
    tiebreakers = ", ".join(f"{name} DESC" for name in schema.PAYMENT_COLUMNS)
    sorted_sql = f"FROM {PAYMENTS} ORDER BY transaction_date DESC, msno, {tiebreakers}"
    assert len(parts) > 1
    assert actual == run_sql(awkward_dir, sorted_sql)[1]


def test_run_results_is_idempotent_and_keeps_earlier_runs(work, awkward_dir):
    RunLog(work).record(Run("earlier", {}, {"f1": 0.5}))
    evaluation.run_results(work.spark, awkward_dir, work.folder)
    rerun_df = evaluation.run_results(work.spark, awkward_dir, work.folder)
    assert_matches_sql(rerun_df, awkward_dir, evaluation_sql.RUN_METRICS)
    assert RunLog(work).read().count() == rerun_df.count() + 1
