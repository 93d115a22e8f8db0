"""Working directory where jobs store named tables for downstream jobs and users."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.schema import KEY, Columns
from holdfast.sources import files
from holdfast.sources.csv_files import read_csv_typed, write_csv
from holdfast.sources.scratch import new_scratch_path


class Workspace:
    """Named outputs under one root directory, by default a new one on shared storage.

    Writing to an existing name overwrites that output and leaves the others untouched.
    """

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self.spark = spark
        self.folder = str(root_dir).rstrip("/") if root_dir else new_scratch_path(spark)

    def path(self, name: str) -> str:
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(f"{name!r} does not name something inside the work folder")
        return f"{self.folder}/{name}"

    def has(self, *names: str) -> bool:
        """Return whether all the named tables have been committed."""
        return all(files.is_finished(self.spark, self.path(name)) for name in names)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        write_csv(df, self.path(name))

    def read_subscriber_csv(self, name: str, columns: Columns) -> DataFrame:
        """Read a stored subscriber CSV with the given schema.

        Subscriber tables have no null keys, so a key read as null is restored to the empty string.
        """
        return read_csv_typed(self.spark, self.path(name), columns).fillna({KEY: ""})

    def write_json(self, name: str, document: Any) -> None:
        files.write_json(self.spark, self.path(name), document)

    def read_json(self, name: str) -> Any:
        return files.read_json(self.spark, self.path(name))
