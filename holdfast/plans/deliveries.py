"""Ingestion jobs: load exports into stored tables and merge in later deliveries."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schema
from holdfast.concurrency import run_concurrently
from holdfast.functions.parsing import is_missing, parse
from holdfast.operators.combining import append_named
from holdfast.operators.payments import (
    correct_prices,
    latest_payments,
    get_payment_upserts,
)
from holdfast.operators.profiling import column_ranges
from holdfast.operators.usage import (
    has_subscriber_day,
    lacks_subscriber_day,
    measure_sums,
    upsert_days,
    drop_restated_days,
)
from holdfast.plans.datasets import MODELLING_TABLE, get_or_create_modelling_table
from holdfast.schema import KEY, LABEL, Table
from holdfast.sources.csv_files import (
    MALFORMED_COLUMN,
    read_csv_inferred,
    read_csv_text,
)
from holdfast.sources.exports import (
    locate,
    read_export,
    read_raw,
    read_records,
    cast_to_schema,
)
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.partitioned_table import PartitionedTable
from holdfast.sources.scratch import checkpoint, materialize
from holdfast.sources.workspace import Workspace


def members_csv_roundtrip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the members table to CSV and read it back as strings, preserving values exactly."""
    workspace = Workspace(spark, work_dir)
    workspace.write_csv(
        "exports/members.csv", read_raw(spark, data_dir, schema.MEMBERS)
    )
    return read_csv_text(spark, workspace.path("exports/members.csv"))


def ingest(workspace: Workspace, raw_df: DataFrame, table: Table) -> DataFrame:
    """Parse raw string columns and quarantine rows with a null key or unparseable values.

    A single pass writes valid rows to ``typed_<table>/status=loaded`` and the rest to
    ``typed_<table>/status=quarantined``, where ``text`` holds the raw record. Returns all rows,
    typed, with their ``bad_columns`` and ``status``. Records flagged as malformed are quarantined
    in full, with the malformed-record column listed in ``bad_columns``.
    """
    parsed_df = raw_df.select(
        *[
            parse(F.col(name), dtype).alias(name)
            for name, dtype in table.columns.items()
        ],
        F.struct("*").alias("text"),
    )
    parse_errors = [
        F.when(F.isnull(name) & ~is_missing(F.col("text")[name]), name)
        for name in table.columns
    ]
    if MALFORMED_COLUMN in raw_df.columns:
        parse_errors.append(
            F.when(F.col("text")[MALFORMED_COLUMN].isNotNull(), MALFORMED_COLUMN)
        )
    is_invalid = F.isnull(KEY) | (F.col("bad_columns") != "")
    validated_df = parsed_df.withColumn(
        "bad_columns", F.concat_ws(",", *parse_errors)
    ).withColumns(
        {
            "status": F.when(is_invalid, "quarantined").otherwise("loaded"),
            "text": F.when(is_invalid, F.col("text")),
        }
    )
    return workspace.write(
        f"typed_{table.name}", validated_df, partition_by=["status"]
    ).drop("text")


def payments_typed_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the payment export into a typed table and quarantine invalid rows."""
    raw_df = read_raw(spark, data_dir, schema.PAYMENTS, mark_misshapen=True)
    return ingest(Workspace(spark, work_dir), raw_df, schema.PAYMENTS)


def csv_inferred_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the second delivery's CSV exports and the modelling table with schema inference.

    Only date columns are declared. Writes the typed tables to ``inferred`` and reports each
    column's type, null count, min and max, so a single invalid value surfaces as a 'string' type.
    """
    workspace, inputs = Workspace(spark, work_dir), {}
    for table in (
        schema.NEXT_LABELS,
        schema.MEMBERS,
        schema.NEXT_PAYMENTS,
        schema.NEXT_USER_LOGS,
    ):
        inputs[table.name] = (
            locate(spark, data_dir, table, ["csv"]),
            table.columns,
            "yyyyMMdd",
        )
    get_or_create_modelling_table(workspace, data_dir)
    inputs[MODELLING_TABLE] = (
        workspace.path(MODELLING_TABLE),
        schema.MODELLING_COLUMNS,
        "yyyy-MM-dd",
    )

    def load_and_profile(name: str) -> DataFrame:
        path, columns, date_format = inputs[name]
        date_formats = {
            column: date_format for column, dtype in columns.items() if dtype == "date"
        }
        return column_ranges(
            workspace.write(
                f"inferred/{name}", read_csv_inferred(spark, path, date_formats)
            )
        )

    reports = run_concurrently(
        spark, [partial(load_and_profile, name) for name in inputs]
    )
    return append_named("table_name", dict(zip(inputs, reports)))


def daily_log_store(workspace: Workspace) -> PartitionedTable:
    """Return the typed user log table, partitioned by date."""
    return PartitionedTable(
        workspace.spark, workspace.path("logs_by_day"), schema.USER_LOGS.columns, "date"
    )


def user_logs_daily_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the typed logs by date to allow partition pruning, and summarise each stored day.

    Only partitions present in the export are overwritten.
    """
    store = daily_log_store(Workspace(spark, work_dir))
    store.replace_partitions(read_export(spark, data_dir, schema.USER_LOGS))
    return (
        store.read()
        .groupBy("date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(KEY).alias("n_subscribers"),
            *measure_sums(["num_100", "total_secs"]),
        )
    )


def price_corrections_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply manual list price corrections, write the payments and return prices and discounts."""
    corrected_df = correct_prices(
        read_export(spark, data_dir, schema.PAYMENTS),
        read_records(spark, data_dir, schema.PRICE_CORRECTIONS),
    )
    stored_df = Workspace(spark, work_dir).write("corrected_payments", corrected_df)
    price_columns = [
        "actual_amount_paid",
        "old_list_price",
        "plan_list_price",
        "price_discount",
    ]
    return stored_df.select(KEY, "transaction_date", *price_columns, "correction_id")


def merge_payments(table: KeyedTable, delivery: DataFrame) -> DataFrame:
    """Upsert typed payments into the latest-payments table; return it with each row's action."""
    upserts_df = checkpoint(get_payment_upserts(table.read(), delivery))
    table.upsert(upserts_df.drop("action"))
    return (
        table.read()
        .join(upserts_df.select(KEY, "action"), KEY, "left")
        .fillna({"action": "kept"})
    )


def latest_payment_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the next delivery into the latest payments; older rows never overwrite newer ones.

    The first delivery is read only if the table does not exist yet.
    """
    table = KeyedTable(
        spark, Workspace(spark, work_dir).path("current_payments"), [KEY]
    )
    if not table.exists():
        table.upsert(latest_payments(read_export(spark, data_dir, schema.PAYMENTS)))
    return merge_payments(table, read_export(spark, data_dir, schema.NEXT_PAYMENTS))


def merge_labels(table: KeyedTable, delivery: DataFrame) -> DataFrame:
    """Upsert typed labels into a table; return it with each row's previous label and action."""
    existing_df = table.read().select(
        KEY, F.col(LABEL).alias("previous_is_churn"), F.lit(True).alias("was_stored")
    )
    is_delivered = F.col("is_delivered").isNotNull()
    action = (
        F.when(F.isnull("was_stored"), "inserted")
        .when(is_delivered & ~F.equal_null(LABEL, "previous_is_churn"), "updated")
        .otherwise("kept")
    )
    label = F.when(is_delivered, F.col(LABEL)).otherwise(F.col("previous_is_churn"))
    merged_df = checkpoint(
        existing_df.join(
            delivery.withColumn("is_delivered", F.lit(True)), KEY, "full"
        ).select(KEY, label.alias(LABEL), "previous_is_churn", action.alias("action"))
    )
    table.upsert(merged_df.filter(F.col("action") != "kept").select(KEY, LABEL))
    return merged_df


def labels_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the next month's labels and report which subscribers' churn status changed."""
    table = KeyedTable(spark, Workspace(spark, work_dir).path("current_labels"), [KEY])
    if not table.exists():
        table.upsert(read_export(spark, data_dir, schema.LABELS))
    return merge_labels(table, read_export(spark, data_dir, schema.NEXT_LABELS))


def merged_log_store(workspace: Workspace) -> PartitionedTable:
    """Return the user log table merged across deliveries, partitioned by date."""
    columns = {**schema.USER_LOGS.columns, "delivery": "int"}
    return PartitionedTable(
        workspace.spark, workspace.path("merged_logs"), columns, "date"
    )


def merge_logs(workspace: Workspace, raw_df: DataFrame, delivery: int) -> None:
    """Merge a numbered delivery of raw logs, rewriting only the affected date partitions.

    The highest delivery number takes precedence per subscriber and date, so merges are idempotent
    and order-independent. Rows missing a key or date are written unparsed to ``logs_set_aside``.
    """
    store = merged_log_store(workspace)
    store.finish_rewrite()
    quarantined_df = raw_df.filter(lacks_subscriber_day())
    valid_df = cast_to_schema(raw_df, schema.USER_LOGS).filter(has_subscriber_day())
    delivery_df = valid_df.withColumn("delivery", F.lit(delivery))
    write_tasks = [
        partial(workspace.write, f"logs_set_aside/delivery={delivery}", quarantined_df),
        partial(_store_delivery, store, delivery_df, delivery),
    ]
    run_concurrently(workspace.spark, write_tasks)


def _collect_distinct_dates(logs_df: DataFrame) -> list[date]:
    """Collect distinct dates for partition pruning. One value per day keeps the list small."""
    return [row.date for row in logs_df.select("date").distinct().collect()]


def _store_delivery(store: PartitionedTable, rows: DataFrame, delivery: int) -> None:
    """Write deduplicated rows. Only dates that overlap with another delivery need a merge."""
    row_counts = dict(sorted(rows.groupBy("date").count().collect()))
    delivery_col = F.col("delivery")
    if not store.exists():
        store.replace_with_distinct(rows, row_counts)
        return
    other_deliveries_df = store.read().filter(
        F.col("date").isin(list(row_counts)) & (delivery_col != delivery)
    )
    shared_days = _collect_distinct_dates(other_deliveries_df)
    is_shared = F.col("date").isin(shared_days)
    existing_df = other_deliveries_df.filter(is_shared)
    incoming_df = materialize(rows.filter(is_shared).distinct())
    merged_df = drop_restated_days(
        existing_df.filter(delivery_col < delivery), incoming_df
    ).unionByName(upsert_days(incoming_df, existing_df.filter(delivery_col > delivery)))
    store.rewrite_partitions(merged_df)
    store.replace_with_distinct(
        rows, {day: row_counts[day] for day in row_counts if day not in shared_days}
    )


def user_logs_late_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the log deliveries, inserting late-arriving days and replacing restated ones."""
    workspace = Workspace(spark, work_dir)
    for delivery, table in enumerate(
        (schema.USER_LOGS, schema.NEXT_USER_LOGS), start=1
    ):
        merge_logs(workspace, read_raw(spark, data_dir, table), delivery)
    return merged_log_store(workspace).read()
