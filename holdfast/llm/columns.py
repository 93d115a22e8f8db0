"""Helpers for running NumPy code over a text column in size-limited blocks of whole documents."""

import math
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from holdfast.llm.arrays import batch_by_size
from holdfast.shipping import ship_package

BLOCK_BYTES = 2**20


def iter_text_blocks(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices covering at most ``max_bytes`` of text. A longer text gets its own block.

    Workers are reused across tasks, so unused Arrow memory is released after each block.
    """
    for block in batch_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    ):
        yield block
        pa.default_memory_pool().release_unused()


def make_block_udf(
    compute: Callable[..., Mapping[str, Any]],
    schema_ddl: str,
    max_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF mapping a text column and any extra columns to a ``schema_ddl`` struct.

    ``compute`` receives one block of each column as an Arrow array and returns the output values
    keyed by field name.
    """
    ship_package()
    return_type = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(return_type))

    def compute_block(columns: list[pa.Array]) -> pa.Array:
        values = compute(*columns)
        arrays = [pa.array(values[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def apply(*columns: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(columns[0], max_bytes)
        return pa.concat_arrays(
            [compute_block([col[block] for col in columns]) for block in blocks]
        )

    return F.arrow_udf(apply, return_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names.

    Expanding with a generator makes Spark evaluate the struct once, regardless of later filters.
    """
    fields = F.inline(F.array(struct))
    passthrough_cols = df.drop(*df.select(fields).columns).columns
    return df.select(
        *[F.col(f"`{name.replace('`', '``')}`") for name in passthrough_cols], fields
    )


def apply_text_step(
    documents: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a step that drops rows or rewrites ``text``, keeping other columns in struct ``rest``."""
    result_df = step(
        documents.select(F.struct("*").dropFields("text").alias("rest"), "text")
    )
    columns = {name: F.col("rest")[name] for name in documents.columns} | {
        "text": F.col("text")
    }
    return result_df.select([column.alias(name) for name, column in columns.items()])


def estimate_partition_count(documents: DataFrame, target_bytes: int) -> int:
    """Return the number of partitions (at least one) needed to hold about ``target_bytes`` each."""
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 32
    (total_bytes,) = documents.agg(F.sum(row_bytes)).first()
    return max(math.ceil((total_bytes or 0) / target_bytes), 1)
