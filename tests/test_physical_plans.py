"""Tests that physical plans keep the properties needed to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from holdfast.operators import joins, ordering
from holdfast.operators.joins import join_lookup
from holdfast.plans import audits, deliveries, evaluation, sampling, usage
from holdfast.plans.features import build_cohort_features
from holdfast.plans.subscribers import build_modelling_table
from holdfast.sources.workspace import Workspace
from tests.support import assert_rows, get_final_plan, session_settings


@pytest.fixture(autouse=True)
def nothing_is_small_enough_to_broadcast(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_settings(spark, conf):
        yield


def test_modelling_table_scans_and_shuffles_each_export_once(spark, tiny_dir):
    plan = get_final_plan(build_modelling_table(spark, tiny_dir))
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning(msno") == 4
    assert "partial_avg" in plan and "partial_max" in plan
    assert "Python" not in plan


def test_usage_date_filter_is_pushed_down_to_scan(spark, tiny_dir):
    plan = get_final_plan(usage.usage_means(spark, tiny_dir))
    assert "GreaterThanOrEqual(date,20170130), LessThanOrEqual(date,20170228)" in plan


def test_date_filter_prunes_daily_store_partitions(spark, tiny_dir, work_dir):
    deliveries.user_logs_daily_store(spark, tiny_dir, work_dir)
    store = deliveries.daily_log_store(Workspace(spark, work_dir))
    plan = get_final_plan(store.read().filter("date >= '2017-02-27'"))
    assert re.search(r"PartitionFilters: \[[^]]*2017-02-27", plan)


def test_cohort_coverage_reads_only_key_column(spark, tiny_dir):
    plan = get_final_plan(audits.cohort_coverage(spark, tiny_dir))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {"struct<msno:string>"}
    assert "Join" not in plan


def test_splitting_imputation_rebalancing_and_scaling_do_not_shuffle(spark, tiny_dir):
    df = build_cohort_features(spark, tiny_dir).rebalanced().standardised().rows
    assert "Exchange" not in get_final_plan(df)


@pytest.mark.parametrize("job", [sampling.stratified_folds, evaluation.roc_auc])
def test_ranking_windows_are_partitioned_by_bucket(spark, tiny_dir, monkeypatch, job):
    monkeypatch.setattr(ordering, "VALUES_PER_BUCKET", 50)
    plan = get_final_plan(job(spark, tiny_dir))
    partition_cols = re.findall(
        r"windowspecdefinition\((\w+)#\d+, (?:ticket|probability)#", plan
    )
    assert set(partition_cols) == {"cell"}
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_with_large_lookup_avoids_hot_key_skew(spark, monkeypatch, how):
    remainder = F.col("id") % 3
    skewed_key = F.when(remainder == 0, 0).when(remainder == 1, F.col("id"))
    events = spark.range(60_000, numPartitions=8).select(skewed_key.alias("key"), "id")
    lookup = spark.range(0, 60_000, 2).select(
        F.col("id").cast("int").alias("key"), F.lit("found")
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 20_000)
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, no_aqe_conf):
        joined_df = join_lookup(events, lookup, ["key"], how)
        assert max(joined_df.rdd.glom().map(len).collect()) < 6_000
        assert get_final_plan(joined_df).count("Range (") == 1
    assert_rows(joined_df, events.join(lookup, "key", how).collect())


def test_undetected_hot_key_falls_back_to_aqe_skew_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_EVENTS", 10**9)
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    events = spark.range(60_000, numPartitions=8).select(
        skewed_key.alias("key"), F.xxhash64("id")
    )
    lookup = spark.range(60_000).groupBy(F.col("id").alias("key")).count()
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    assert "BroadcastHashJoin" in get_final_plan(
        join_lookup(events, lookup, ["key"], "left")
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 20_000)
    with session_settings(spark, low_threshold_conf):
        assert "skew=true" in get_final_plan(
            join_lookup(events, lookup, ["key"], "left")
        )


def test_global_sort_spreads_duplicate_keys_across_partitions(spark):
    skewed_key = F.least(F.col("id") % 10, F.lit(1))
    df = spark.range(9_000, numPartitions=8).select(skewed_key.alias("x"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partitions = ordering.sort_globally(df, [F.asc("x")]).rdd.glom().collect()
    assert [row.x for partition in partitions for row in partition] == [0] * 900 + [
        1
    ] * 8_100
    assert max(map(len, partitions)) < 3_000
