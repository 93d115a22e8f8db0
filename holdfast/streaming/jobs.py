"""Streaming jobs that update tables incrementally and resume from checkpoints after a restart.

Each job processes its export, then any files added to it. With an ``interval`` it keeps running;
without one it terminates after processing the available data and returns the output table.
No job sets a watermark, because late rows must always be included.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schema
from holdfast.functions import scores
from holdfast.functions.subscriber import in_split
from holdfast.learning.families import LOGISTIC_REGRESSION
from holdfast.operators.joins import restrict_to_cohort
from holdfast.operators.payments import latest_payments
from holdfast.operators.usage import (
    has_subscriber_day,
    lacks_subscriber_day,
    aggregate_usage_means,
    measure_sums,
    usage_window,
)
from holdfast.plans.features import prepare_next_month
from holdfast.plans.scoring import load_or_train_model
from holdfast.schema import (
    FEBRUARY_CUTOFF,
    KEY,
    MARCH_CUTOFF,
    USAGE_WINDOW_DAYS,
    VALIDATION,
)
from holdfast.sources.exports import (
    read_export,
    cast_to_schema,
    filter_and_cast_logs,
    cast_records,
)
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.workspace import Workspace
from holdfast.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    start_append_stream,
    read_export_stream,
    held_by_key,
    start_upsert_stream,
    await_streams,
)
from holdfast.streaming.repeats import deduplicate_stream


def _read_keyed_table(workspace: Workspace, name: str, key: str) -> DataFrame:
    return KeyedTable(workspace.spark, workspace.path(name), [key]).read()


def stream_usage_means(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cutoff: date = FEBRUARY_CUTOFF,
    window_days: int = USAGE_WINDOW_DAYS,
    batches: int = DEFAULT_NUM_BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Update each labelled subscriber's usage features as log files arrive.

    The state store holds one row of sums and counts per subscriber.
    """
    workspace = Workspace(spark, work_dir)
    start_date, end_date = usage_window(cutoff, window_days)
    raw_logs = read_export_stream(workspace, data_dir, schema.USER_LOGS, batches)
    usage = aggregate_usage_means(
        filter_and_cast_logs(raw_logs, schema.USER_LOGS, start_date, end_date)
    )
    name = f"live_usage/{start_date}_to_{end_date}"
    with held_by_key(
        read_export(spark, data_dir, schema.LABELS).select(KEY), KEY
    ) as cohort:
        filter_to_cohort = partial(restrict_to_cohort, cohort=cohort)
        await_streams(
            start_upsert_stream(workspace, name, usage, KEY, interval, filter_to_cohort)
        )
    return _read_keyed_table(workspace, name, KEY)


def stream_latest_payment(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each subscriber's latest payment and payment count, regardless of arrival order."""
    workspace = Workspace(spark, work_dir)
    payments = cast_to_schema(
        read_export_stream(workspace, data_dir, schema.PAYMENTS, batches),
        schema.PAYMENTS,
    )
    latest = latest_payments(payments, n_payments=F.count("*"))
    await_streams(
        start_upsert_stream(workspace, "live_payments", latest, KEY, interval)
    )
    return _read_keyed_table(workspace, "live_payments", KEY)


def stream_daily_usage(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily listening totals from deduplicated logs.

    Rows missing a key or date are quarantined in ``live_logs_set_aside``.
    """
    workspace = Workspace(spark, work_dir)
    raw_logs = read_export_stream(workspace, data_dir, schema.NEXT_USER_LOGS, batches)
    logs = deduplicate_stream(
        cast_to_schema(raw_logs, schema.NEXT_USER_LOGS).filter(has_subscriber_day())
    )
    daily_totals = logs.groupBy("date").agg(
        F.count("*").alias("n_rows"), *measure_sums()
    )
    await_streams(
        start_upsert_stream(
            workspace, "live_daily_usage", daily_totals, "date", interval
        ),
        start_append_stream(
            workspace,
            "live_logs_set_aside",
            raw_logs.filter(lacks_subscriber_day()),
            interval,
        ),
    )
    return _read_keyed_table(workspace, "live_daily_usage", "date")


def stream_score_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Update each run's validation F1 and log loss as its scores arrive."""
    workspace = Workspace(spark, work_dir)
    raw_scores = read_export_stream(workspace, data_dir, schema.PAST_SCORES, batches)
    counts = (
        cast_records(raw_scores, schema.PAST_SCORES)
        .filter(in_split(VALIDATION))
        .withColumn("label", F.when(scores.is_valid_prediction(), F.col("label")))
        .select("run_id", "label", "probability", *scores.class_count_columns())
        .groupBy("run_id")
        .agg(
            F.count_if(F.isnull("label")).alias("n_unusable"),
            *scores.confusion_counts(),
            scores.summed_log_loss().alias("summed_loss"),
        )
    )
    metrics = counts.withColumns(
        {"f1_score": scores.f1(), "log_loss": scores.log_loss()}
    )
    await_streams(
        start_upsert_stream(
            workspace, "live_metrics", metrics.drop("summed_loss"), "run_id", interval
        )
    )
    return _read_keyed_table(workspace, "live_metrics", "run_id")


def stream_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cutoff: date = MARCH_CUTOFF,
    batches: int = DEFAULT_NUM_BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Score subscribers with the saved logistic regression model as they come up for renewal.

    The stream contains only subscriber keys. Features are computed and stored before the query
    starts, and keys without features are not scored.
    """
    workspace = Workspace(spark, work_dir)
    model = load_or_train_model(workspace, data_dir, LOGISTIC_REGRESSION)
    features_table = f"renewal_features/cut_off_date={cutoff}"
    if not workspace.has(features_table):
        prepared_features = prepare_next_month(
            workspace, data_dir, model.input.steps, cutoff
        )
        workspace.write(features_table, prepared_features.drop(schema.LABEL))
    renewal_keys = (
        read_export_stream(workspace, data_dir, schema.NEXT_LABELS, batches)
        .select(KEY)
        .dropDuplicates()
    )
    name = f"renewal_scores/{cutoff}"
    with held_by_key(workspace.read(features_table), KEY) as features:
        predictions = model.score(renewal_keys.join(features, KEY)).select(
            KEY, "probability", "prediction"
        )
        await_streams(start_append_stream(workspace, name, predictions, interval))
    return spark.read.schema(predictions.schema).parquet(workspace.path(name))
