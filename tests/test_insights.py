"""Test the contact list, probability calibration and permutation feature importance."""

import hashlib
import math

import pytest

from holdfast.plans import insights
from holdfast.sources.workspace import Workspace
from tests.support import assert_rows, session_settings


def test_probability_ties_are_broken_by_key_across_partitions(spark):
    scored_df = spark.range(25).selectExpr(
        "string(100 + id) AS msno",
        "int(id % 12 = 0) AS is_churn",
        "if(id < 23, 0.5D, 1D) AS probability",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        contacts_df = insights.build_contact_list(scored_df)
    ranked_keys = enumerate([123, 124, *range(100, 123)], start=1)
    expected = [
        (str(key), position, math.ceil(10 * position / 25))
        for position, key in ranked_keys
    ]
    assert_rows(contacts_df.select("msno", "position", "decile"), expected)
    top_deciles_df = insights.gains_by_decile(contacts_df).where("decile <= 2")
    expected = [
        (1, 2, 1, 1, 2, 100 / 3, 25 / 6),
        (2, 3, 1, 0.5, 9 / 13, 200 / 3, 10 / 3),
    ]
    assert_rows(top_deciles_df, expected)
    no_churn_df = insights.gains_by_decile(contacts_df.where("is_churn = 0"))
    assert_rows(no_churn_df.select("captured_pct", "lift").distinct(), [(None, None)])


def test_campaign_prioritizes_churners_and_reuses_stored_scores(
    spark, small_dir, work_dir
):
    deciles = sorted(insights.retention_campaign(spark, small_dir, work_dir).collect())
    assert deciles[0].lift >= 2 and deciles[-1].captured_pct == 100
    assert_rows(
        insights.retention_campaign(spark, "/no/exports/here", work_dir), deciles
    )
    numbers = [
        row.number for row in Workspace(spark, work_dir).read("contact_lists").collect()
    ]
    assert sorted(numbers) == list(
        range(1, sum(row.n_subscribers for row in deciles) + 1)
    )


def test_calibration_excludes_null_labels(spark):
    rows = [(1, 1, 1.0), (1, 0, 0.5), (1, None, 0.9), (2, 0, 0.0)]
    contacts_df = spark.createDataFrame(
        rows, "decile int, is_churn int, probability double"
    )
    expected = [(1, 2, 0.6, 0.5, 0.02, 0.125), (2, 1, 0, 0, 0, 0)]
    assert_rows(insights.calibration_by_decile(contacts_df, fraction=0.25), expected)
    assert insights.calibration_by_decile(contacts_df.limit(0)).isEmpty()


def test_downsampling_correction_improves_brier_score(spark, small_dir):
    deciles = insights.probability_calibration(spark, small_dir).toPandas()
    assert sorted(deciles.decile) == list(range(1, 11))
    assert deciles.brier_score.sum() < deciles.uncorrected_brier_score.sum()


def test_permuted_feature_comes_from_next_subscriber_in_hash_order(spark):
    sorted_keys = sorted(
        range(7), key=lambda key: hashlib.md5(f"10:importance:{key}".encode()).digest()
    )
    df = spark.range(7).selectExpr(
        "string(id) AS msno", "0 AS is_churn", "id AS a", "-id AS b"
    )
    expected = [
        (str(key), 0, *values)
        for key, next_key in zip(sorted_keys, sorted_keys[1:] + sorted_keys[:1])
        for values in [(None, key, -key), ("a", next_key, -key), ("b", key, -next_key)]
    ]
    assert_rows(insights.permute_each_feature(df, ["a", "b"], seed=10), expected)


def test_feature_permutation_avoids_broadcast_join(spark, monkeypatch, capsys):
    def explain_plan(df):
        df.explain()
        return df

    monkeypatch.setattr(insights, "materialize", explain_plan)
    df = spark.range(20).selectExpr(
        "string(id) msno", "int(id % 2) is_churn", "id / 2 plays"
    )
    assert insights.permute_each_feature(df, ["plays"], 1).count() == 40
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
