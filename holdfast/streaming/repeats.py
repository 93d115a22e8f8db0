"""Deduplication of streaming DataFrames."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGEST_BYTES = 16


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle or streaming state."""

    def deduplicate_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows across all micro-batches, storing a digest of each row as state.

    Unlike a batch query, a streaming query shuffles every duplicate to the task that holds the
    row's state. Rows are deduplicated locally first, so a heavily repeated row does not overload
    that task. Streaming also treats -0.0 and 0.0 as distinct; adding zero normalizes them.
    """
    normalized_doubles = {
        name: F.col(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"
    }
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).substr(1, DIGEST_BYTES)
    locally_deduplicated = deduplicate_within_batches(
        df.withColumns(normalized_doubles)
    )
    return (
        locally_deduplicated.withColumn("digest", digest)
        .dropDuplicates(["digest"])
        .drop("digest")
    )
