"""Tables partitioned by day, cutoff or run, and updated with dynamic partition overwrite."""

import itertools
import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.schema import Columns, to_ddl
from holdfast.sources import files
from holdfast.sources.scratch import new_scratch_path

ROWS_PER_TASK = 250_000


class PartitionedTable:
    """A Parquet table partitioned by one column; filters on that column prune partitions."""

    def __init__(
        self, spark: SparkSession, table_dir: str, columns: Columns, partition_col: str
    ):
        self.spark = spark
        self.folder = table_dir
        self.columns = columns
        self.partition = partition_col
        self._pending_note = f"{table_dir}/_pending.json"

    def exists(self) -> bool:
        return files.exists(self.spark, self.folder)

    def read(self) -> DataFrame:
        return self._read(self.folder)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave all others untouched.

        Rebalancing writes a small partition as one file and spreads a large one over many tasks.
        """
        self._write(df.select(*self.columns).hint("rebalance", self.partition))

    def replace_with_distinct(
        self, df: DataFrame, row_counts: Mapping[Any, int]
    ) -> None:
        """Overwrite the partitions listed in ``row_counts`` with deduplicated rows.

        ``row_counts`` maps each partition value to its input row count. Partitions get consecutive
        offset ranges, which are split into tasks small enough to avoid spilling. Duplicates hash to
        the same offset, so a single shuffle both deduplicates and keeps the file count low.
        """
        n_tasks = max(1, math.ceil(sum(row_counts.values()) / ROWS_PER_TASK))
        start_offsets = itertools.accumulate(row_counts.values(), initial=0)
        schema = f"_value {self.columns[self.partition]}, _size bigint, _start bigint"
        ranges_df = self.spark.createDataFrame(
            list(zip(row_counts, row_counts.values(), start_offsets)), schema
        )
        row_offset = F.col("_start") + F.pmod(F.xxhash64(*self.columns), F.col("_size"))
        repartitioned_df = (
            df.join(F.broadcast(ranges_df), F.equal_null(self.partition, "_value"))
            .select(
                *self.columns, (row_offset / ROWS_PER_TASK).cast("int").alias("_task")
            )
            .repartitionById(n_tasks, "_task")
        )
        self._write(repartitioned_df.distinct().drop("_task"))

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from this same table.

        Spark replaces partition directories one at a time, so an interruption could lose the only
        copy of some rows. The rows are staged first so that ``finish_rewrite`` can retry.
        """
        staging_path = new_scratch_path(self.spark)
        df.write.parquet(staging_path)
        files.write_json(self.spark, self._pending_note, {"staged": staging_path})
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete a pending or interrupted rewrite, if there is one."""
        if pending := files.read_json(self.spark, self._pending_note):
            self.replace_partitions(self._read(pending["staged"]))
            files.write_json(self.spark, self._pending_note, None)

    def _write(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.partition).parquet(self.folder)

    def _read(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self.columns))
            .parquet(path)
            .select(*self.columns)
        )
