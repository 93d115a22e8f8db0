"""Merge-on-read Parquet upserts: each adds a version, and reads take the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources import files
from holdfast.sources.scratch import checkpoint

VERSIONS_PER_SNAPSHOT = 16


class KeyedTable:
    """A versioned, single-writer table with one row per key.

    An upsert writes only the changed rows and becomes visible once committed, so an interrupted
    upsert leaves the table unchanged. Periodically, a version is written as a full snapshot,
    which keeps reads cheap and makes all earlier versions safe to expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        keys: Sequence[str],
        versions_per_snapshot: int = VERSIONS_PER_SNAPSHOT,
    ):
        self.spark = spark
        self.folder = table_dir
        self.keys = list(keys)
        self.versions_per_snapshot = versions_per_snapshot

    def exists(self) -> bool:
        return self._next_version() > 0

    def read(self) -> DataFrame:
        """Return the latest row per key. Later upserts do not affect the returned DataFrame."""
        latest_version = self._next_version() - 1
        if latest_version < 0:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        snapshot_version = latest_version - latest_version % self.versions_per_snapshot
        if snapshot_version == latest_version:
            return self.spark.read.parquet(self._path(latest_version))
        paths = [
            self._path(version)
            for version in range(snapshot_version, latest_version + 1)
        ]
        history_df = self.spark.read.option("basePath", self.folder).parquet(*paths)
        value_columns = [
            name for name in history_df.columns if name not in (*self.keys, "version")
        ]
        latest_df = history_df.groupBy(*self.keys).agg(
            F.max_by(F.struct(*value_columns), "version").alias("current")
        )
        return latest_df.select(*self.keys, "current.*")

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows idempotently. ``updates_df`` must have unique keys."""
        version = self._next_version()
        if version > 0 and version % self.versions_per_snapshot == 0:
            updates_df = checkpoint(updates_df)
            updates_df = (
                self.read()
                .join(updates_df, self.keys, "left_anti")
                .unionByName(updates_df)
            )
        updates_df.write.mode("overwrite").parquet(self._path(version))

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def _next_version(self) -> int:
        names = files.list_names(self.spark, self.folder)
        versions = [
            int(name.partition("=")[2]) for name in names if name.startswith("version=")
        ]
        for version in sorted(versions, reverse=True):
            if files.is_finished(self.spark, self._path(version)):
                return version + 1
        return 0
