"""Streaming file sources, and sinks that upsert or append to workspace tables."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from holdfast.schema import Columns, Table, to_ddl
from holdfast.session import get_shuffle_partitions
from holdfast.sources import files
from holdfast.sources.csv_files import detect_csv_options
from holdfast.sources.exports import locate, read_raw
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.workspace import Workspace

DEFAULT_NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def read_file_stream(
    spark: SparkSession,
    directory: str,
    columns: Columns,
    file_format: str = "parquet",
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a directory of Parquet or CSV files as a stream with an explicit schema."""
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if file_format == "csv":
        reader = reader.options(
            **detect_csv_options(spark, directory), multiLine=True, enforceSchema=False
        )
    return reader.format(file_format).load(directory)


def read_export_stream(
    workspace: Workspace,
    data_dir: str,
    table: Table,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream an export's existing rows in about ``num_batches`` micro-batches, then any new files.

    A directory export is monitored in place. A single-file export is first split into Parquet
    files in the workspace's ``inbox/<table>``, where new files are then expected to arrive.
    """
    spark = workspace.spark
    source_path = locate(spark, data_dir, table)
    export_df = read_raw(spark, data_dir, table)
    file_format = source_path.rpartition(".")[2]
    if not files.is_folder(spark, source_path):
        source_path = workspace.path(f"inbox/{table.name}")
        file_format = "parquet"
        if not files.is_finished(spark, source_path):
            rows_per_file = math.ceil(export_df.count() / num_batches)
            export_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                source_path, "overwrite"
            )
        export_df = spark.read.schema(export_df.schema).parquet(source_path)
    files_per_batch = min(
        max(len(export_df.inputFiles()) // num_batches, 1), MAX_FILES_PER_BATCH
    )
    return read_file_stream(
        spark, source_path, dict(export_df.dtypes), file_format, files_per_batch
    )


@contextmanager
def held_by_key(table: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache a static table, partitioned and sorted by the join key, until the context exits.

    A stream-static join then only needs to shuffle each new micro-batch.
    """
    num_partitions = get_shuffle_partitions(table.sparkSession)
    cached_df = (
        table.repartition(num_partitions, key).sortWithinPartitions(key).persist()
    )
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def _start_query(
    writer: DataStreamWriter,
    workspace: Workspace,
    table_name: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = workspace.path(f"stream_progress/{table_name}")
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def start_upsert_stream(
    workspace: Workspace,
    table_name: str,
    aggregated_df: DataFrame,
    key: str,
    interval: str | None = None,
    filter_updates: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregation into the workspace table ``table_name``.

    Each micro-batch upserts the full new value of every changed key, so replaying a batch after a
    restart is idempotent. ``filter_updates`` selects the rows to upsert. Without a trigger
    ``interval``, such as '1 minute', the query processes the available files and terminates.
    """
    table = KeyedTable(workspace.spark, workspace.path(table_name), [key])
    writer = aggregated_df.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(filter_updates(batch_df))
    )
    return _start_query(writer.outputMode("update"), workspace, table_name, interval)


def start_append_stream(
    workspace: Workspace,
    table_name: str,
    stream_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each row to the workspace table ``table_name`` exactly once."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", workspace.path(table_name)
    )
    return _start_query(writer, workspace, table_name, interval)


def await_streams(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
