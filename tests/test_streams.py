from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from holdfast import schema
from holdfast.learning.model_store import ModelStore
from holdfast.operators.features import engineer_features
from holdfast.plans import usage_sql
from holdfast.plans.shared_sql import parse_column
from holdfast.plans.subscribers import build_next_month_table
from holdfast.sources.csv_files import write_csv
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.workspace import Workspace
from holdfast.streaming import feeds, jobs, jobs_sql
from holdfast.streaming.repeats import deduplicate_within_batches
from tests.awkward_tables import write_table
from tests.support import assert_matches_sql, assert_rows, session_settings

STREAMING_JOBS = {
    jobs.stream_usage_means: usage_sql.COHORT_USAGE_MEANS,
    jobs.stream_latest_payment: jobs_sql.LATEST_PAYMENTS_WITH_COUNTS,
    jobs.stream_daily_usage: jobs_sql.DAILY_TOTALS,
    jobs.stream_score_monitor: jobs_sql.VALIDATION_METRICS,
}


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_result_matches_batch_result(spark, small_dir, work_dir, job):
    assert_matches_sql(job(spark, small_dir, work_dir), small_dir, STREAMING_JOBS[job])
    assert len(list(Path(work_dir).rglob("version=*"))) == feeds.DEFAULT_NUM_BATCHES


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_empty_stream_produces_empty_table(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, STREAMING_JOBS[job])


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_dir, work_dir, monkeypatch, job
):
    original_upsert, calls = KeyedTable.upsert, []

    def fail_after_second_upsert(table, changes):
        calls.append(original_upsert(table, changes))
        if len(calls) == 2:
            raise RuntimeError("power cut")

    monkeypatch.setattr(KeyedTable, "upsert", fail_after_second_upsert)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(spark, awkward_dir, work_dir, batches=4)
    assert not spark.streams.active
    assert_matches_sql(
        job(spark, awkward_dir, work_dir, batches=2), awkward_dir, STREAMING_JOBS[job]
    )


def test_late_arriving_files_are_ingested_and_deduplicated(
    spark, awkward_dir, tmp_path, work_dir
):
    logs = pq.read_table(f"{awkward_dir}/user_logs_v2.parquet")
    pq.write_table(logs.slice(600), tmp_path / "user_logs_v2.parquet")
    jobs.stream_daily_usage(spark, str(tmp_path), work_dir)
    pq.write_table(logs.slice(0, 600), f"{work_dir}/inbox/user_logs_v2/late.parquet")
    totals_df = jobs.stream_daily_usage(spark, str(tmp_path), work_dir)
    assert_matches_sql(totals_df, awkward_dir, jobs_sql.DAILY_TOTALS)
    invalid_sql = f"FROM user_logs_v2 WHERE msno IS NULL OR {parse_column('date', 'date')} IS NULL"
    quarantined_df = Workspace(spark, work_dir).read("live_logs_set_aside")
    assert_matches_sql(quarantined_df, awkward_dir, invalid_sql)


def test_signed_zeros_are_deduplicated_and_state_keys_are_digests(
    spark, tmp_path, work_dir
):
    rows = [["ann", "20170301", *"123456", seconds] for seconds in ("0", "-0")]
    write_table(tmp_path, schema.NEXT_USER_LOGS, rows)
    assert (
        jobs.stream_daily_usage(spark, str(tmp_path), work_dir, batches=2)
        .first()
        .n_rows
        == 1
    )
    reader = spark.read.format("statestore").option("operatorId", 1)
    ((key,),) = (
        reader.load(f"{work_dir}/stream_progress/live_daily_usage")
        .select("key")
        .collect()
    )
    assert list(map(len, key)) == [16]


def test_micro_batch_join_does_not_reshuffle_static_table(spark):
    batch_df = spark.range(10).groupBy((F.col("id") % 5).alias("id")).count()
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        feeds.held_by_key(spark.range(1_000), "id") as static_df,
    ):
        plan = (
            batch_df.join(static_df, "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    per_batch_plan = plan.partition("InMemoryRelation")[0]
    assert per_batch_plan.count("Exchange") == per_batch_plan.count("Sort [") == 1


def test_rows_are_deduplicated_locally_before_shuffle(spark):
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "nullif(id % 2, 1) AS x", "'a' AS y"
    )
    assert_rows(deduplicate_within_batches(df), [(0, "a"), (None, "a")] * 3)


def test_csv_directory_is_streamed_in_place(spark, tiny_dir, tmp_path, work_dir):
    payments_df = spark.read.parquet(f"{tiny_dir}/payments.parquet").repartition(3)
    write_csv(payments_df, str(tmp_path / "payments.csv"))
    latest_df = jobs.stream_latest_payment(spark, str(tmp_path), work_dir)
    assert_matches_sql(latest_df, tiny_dir, jobs_sql.LATEST_PAYMENTS_WITH_COUNTS)
    assert not Path(work_dir, "inbox").exists()


def test_csv_stream_supports_processing_time_trigger(spark, tmp_path, work_dir):
    workspace = Workspace(spark, work_dir)
    columns = {"msno": "string", "note": "string"}
    rows = [("ann", 'two\nlines, "quoted"'), ("bob", None)]
    write_csv(
        spark.createDataFrame(rows, schema.to_ddl(columns)), str(tmp_path / "arrivals")
    )
    stream_df = feeds.read_file_stream(
        spark, str(tmp_path / "arrivals"), columns, "csv"
    )
    query = feeds.start_append_stream(
        workspace, "copied", stream_df, interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows(workspace.read("copied"), rows)


def test_streaming_scores_match_batch_scores_without_duplicates(
    spark, awkward_dir, work_dir
):
    jobs.stream_churn_scoring(spark, awkward_dir, work_dir)
    write_table(f"{work_dir}/inbox/churn_labels_v2", schema.NEXT_LABELS, [("ann", "0")])
    streamed_df = jobs.stream_churn_scoring(spark, awkward_dir, work_dir)
    model = ModelStore(Workspace(spark, work_dir)).load("logistic_regression")
    cohort_df = engineer_features(
        build_next_month_table(spark, awkward_dir), schema.MARCH_CUTOFF
    )
    assert_rows(
        streamed_df,
        model.score_unprepared(cohort_df).select(*streamed_df.columns).collect(),
    )
