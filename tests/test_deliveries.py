"""Test that merges are idempotent, recover from interruption and preserve unrelated data."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from holdfast import schema
from holdfast.operators.payments import correct_prices
from holdfast.plans import deliveries
from holdfast.sources.exports import read_records
from holdfast.sources.partitioned_table import PartitionedTable
from holdfast.sources.workspace import Workspace
from tests.awkward_tables import write_table
from tests.support import assert_rows

FIRST, SECOND = date(2017, 3, 1), date(2017, 3, 2)


def make_log_row(msno, day, plays):
    return (msno, day, plays, "0", "0", "0", "0", "0", "1.5")


def make_log_delivery(spark, *rows):
    schema_ddl = schema.to_ddl(dict.fromkeys(schema.USER_LOGS.columns, "string"))
    return spark.createDataFrame([make_log_row(*row) for row in rows], schema_ddl)


def read_merged_plays(workspace):
    return (
        deliveries.merged_log_store(workspace)
        .read()
        .select("msno", "date", "num_25", "delivery")
    )


def test_quarantined_rows_keep_their_original_text(spark, work_dir):
    workspace = Workspace(spark, work_dir)
    # The corrupted values are synthetic test data.
    raw_df = spark.createDataFrame(
        [("ann", " 1"), ("bob", ""), ("cy", "yes"), ("", "0")],
        "msno string, is_churn string",
    )
    deliveries.ingest(workspace, raw_df, schema.LABELS)
    deliveries.ingest(workspace, raw_df, schema.LABELS)
    loaded_df = workspace.read("typed_churn_labels/status=loaded").select(
        "msno", "is_churn"
    )
    quarantined_df = workspace.read("typed_churn_labels/status=quarantined").select(
        "text.*", "bad_columns"
    )
    assert_rows(loaded_df, [("ann", 1), ("bob", None)])
    assert_rows(quarantined_df, [("cy", "yes", "is_churn"), ("", "0", "")])


def test_reloading_a_day_overwrites_only_its_partition(spark, tmp_path, work_dir):
    days = ["20170301", "20170302", "20170302", "soon"]
    write_table(
        tmp_path, schema.USER_LOGS, [make_log_row("ann", day, "1") for day in days]
    )
    deliveries.user_logs_daily_store(spark, str(tmp_path), work_dir)
    write_table(tmp_path, schema.USER_LOGS, [make_log_row("bob", "20170302", "1")])
    summary_df = deliveries.user_logs_daily_store(spark, str(tmp_path), work_dir)
    assert_rows(
        summary_df.select("date", "n_rows"), [(FIRST, 1), (SECOND, 1), (None, 1)]
    )


def test_price_correction_is_idempotent(spark, awkward_dir, work_dir):
    deliveries.price_corrections_merge(spark, awkward_dir, work_dir)
    corrected_df = Workspace(spark, work_dir).read("corrected_payments")
    corrections_df = read_records(spark, awkward_dir, schema.PRICE_CORRECTIONS)
    assert corrected_df.filter("correction_id IS NOT NULL").count() > 0
    assert_rows(correct_prices(corrected_df, corrections_df), corrected_df.collect())


@pytest.mark.parametrize(
    ("job", "delivery"),
    [
        (deliveries.latest_payment_upsert, "payments_v2"),
        (deliveries.labels_upsert, "churn_labels_v2"),
    ],
)
def test_upsert_is_idempotent_and_reruns_without_initial_delivery(
    spark, awkward_dir, tmp_path, work_dir, job, delivery
):
    merged_rows = (
        job(spark, awkward_dir, work_dir).drop("action", "previous_is_churn").collect()
    )
    shutil.copy(f"{awkward_dir}/{delivery}.parquet", tmp_path)
    rerun_df = job(spark, str(tmp_path), work_dir).drop("previous_is_churn")
    assert_rows(rerun_df, [(*row, "kept") for row in merged_rows])


def test_out_of_order_log_merge_keeps_latest_delivery_and_preserves_other_partitions(
    spark, work_dir
):
    workspace = Workspace(spark, work_dir)
    initial_rows = [
        ("ann", "20170301", "1"),
        ("ann", "20170302", "2"),
        ("bob", "20170302", "3"),
    ]
    deliveries.merge_logs(workspace, make_log_delivery(spark, *initial_rows), 1)
    original_files = set(Path(work_dir, "merged_logs", "date=2017-03-01").iterdir())
    third_df = make_log_delivery(
        spark, ("ann", "20170302", "9"), (None, "20170302", "4"), ("cy", "?", "5")
    )
    second_df = make_log_delivery(
        spark, ("ann", "20170302", "7"), ("cy", "20170302", "8")
    )
    for delivery_number, delivery_df in [(3, third_df), (2, second_df), (3, third_df)]:
        deliveries.merge_logs(workspace, delivery_df, delivery_number)
    assert_rows(
        read_merged_plays(workspace),
        [
            ("ann", FIRST, 1, 1),
            ("ann", SECOND, 9, 3),
            ("bob", SECOND, 3, 1),
            ("cy", SECOND, 8, 2),
        ],
    )
    assert (
        set(Path(work_dir, "merged_logs", "date=2017-03-01").iterdir())
        == original_files
    )
    quarantined_df = workspace.read("logs_set_aside").select("msno", "date", "delivery")
    assert_rows(quarantined_df, [(None, "20170302", 3), ("cy", "?", 3)])


def test_log_merge_interrupted_before_adding_new_partitions_can_be_retried(
    spark, work_dir, monkeypatch
):
    workspace = Workspace(spark, work_dir)
    first_df = make_log_delivery(
        spark, ("ann", "20170301", "1"), ("bob", "20170301", "3")
    )
    second_df = make_log_delivery(
        spark, ("ann", "20170301", "7"), ("bob", "20170302", "8")
    )
    deliveries.merge_logs(workspace, first_df, 1)
    original_rewrite = PartitionedTable.rewrite_partitions

    def fail_after_rewrite(store, df):
        original_rewrite(store, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "rewrite_partitions", fail_after_rewrite)
        deliveries.merge_logs(workspace, second_df, 2)
    deliveries.merge_logs(workspace, second_df, 2)
    expected = [("ann", FIRST, 7, 2), ("bob", FIRST, 3, 1), ("bob", SECOND, 8, 2)]
    assert_rows(read_merged_plays(workspace), expected)


def test_log_merge_interrupted_during_partition_replacement_loses_no_data(
    spark, work_dir, monkeypatch
):
    workspace = Workspace(spark, work_dir)
    first_df = make_log_delivery(
        spark, ("ann", "20170302", "2"), ("bob", "20170302", "3")
    )
    second_df = make_log_delivery(spark, ("ann", "20170302", "7"))
    deliveries.merge_logs(workspace, first_df, 1)

    def fail_after_partition_delete(store, df):
        shutil.rmtree(Path(store.folder, "date=2017-03-02"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            PartitionedTable, "replace_partitions", fail_after_partition_delete
        )
        deliveries.merge_logs(workspace, second_df, 2)
    deliveries.merge_logs(workspace, second_df, 2)
    assert_rows(
        read_merged_plays(workspace), [("ann", SECOND, 7, 2), ("bob", SECOND, 3, 1)]
    )


def test_log_delivery_is_deduplicated_with_single_shuffle(spark, work_dir, monkeypatch):
    original_write = PartitionedTable._write
    plans = []

    def spy_write(store, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(store, df)

    monkeypatch.setattr(PartitionedTable, "_write", spy_write)
    monkeypatch.setattr("holdfast.sources.partitioned_table.ROWS_PER_TASK", 2)
    workspace = Workspace(spark, work_dir)
    rows = [
        ("ann", "20170301", "1"),
        ("ann", "20170301", "2"),
        ("bob", "20170302", "3"),
    ]
    deliveries.merge_logs(
        workspace, make_log_delivery(spark, *rows, *rows, ("ann", "20170301", "01")), 1
    )
    expected = [("ann", FIRST, 1, 1), ("ann", FIRST, 2, 1), ("bob", SECOND, 3, 1)]
    assert_rows(read_merged_plays(workspace), expected)
    assert [plan.count(" Exchange ") for plan in plans] == [1]
