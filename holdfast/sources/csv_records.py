"""Reassemble records from large CSV files with multiline quoted values.

Spark reads such a file in one task, because record boundaries depend on parsing from the start.
However, a line continues a record if and only if the preceding lines contain an odd number of
quotes, and each file split can count its quotes independently.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.ordering import sum_before
from holdfast.sources.scratch import materialize

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def is_complete_record(line: Column) -> Column:
    return ~line.contains('"') | line.rlike(_COMPLETE_RECORD_PATTERN)


def assemble_records(lines_df: DataFrame, line_sep: str) -> DataFrame | None:
    """Assemble lines from Spark's text reader into a ``record`` column, excluding headers.

    Return None if the headers differ or a stray quote makes quote counting unreliable.
    """
    parity_df = materialize(_with_quote_parity(lines_df))
    line = F.col("line")
    n_odd_before = F.col("before")
    parity = F.col("odd")
    open_quote, close_quote = (
        F.repeat(F.lit('"'), (n % 2).cast("int"))
        for n in (n_odd_before, n_odd_before + parity)
    )
    is_well_formed, n_headers = parity_df.agg(
        F.bool_and(is_complete_record(F.concat(open_quote, line, close_quote)))
        & F.every("all_closed"),
        F.count_distinct(F.when(F.col("is_header"), line)),
    ).first()
    if not is_well_formed or n_headers != 1:
        return None
    is_single_line = (n_odd_before % 2 == 0) & (parity == 0)
    sorted_lines = F.array_sort(F.collect_list(F.struct("block", "number", line)))[
        "line"
    ]
    multiline_df = (
        parity_df.filter(~is_single_line)
        .groupBy("file", F.shiftright(n_odd_before, 1))
        .agg(
            F.array_join(sorted_lines, line_sep).alias("line"),
            F.max("is_header").alias("is_header"),
        )
    )
    records_df = parity_df.filter(is_single_line).unionByName(
        multiline_df, allowMissingColumns=True
    )
    return records_df.filter(~F.col("is_header") & (line != "")).select(
        line.alias("record")
    )


def _with_quote_parity(lines_df: DataFrame) -> DataFrame:
    """Add each line's quote parity (``odd``) and count of prior odd-parity lines (``before``)."""
    parity_df = lines_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
        (F.regexp_count("value", F.lit('"')) % 2).alias("odd"),
    )
    file_window = Window.partitionBy("file")
    block_counts_df = parity_df.groupBy("file", "block").agg(F.sum("odd").alias("odd"))
    block_offsets_df = block_counts_df.select(
        "file",
        "block",
        sum_before("odd", file_window.orderBy("block")).alias("start"),
        (F.sum("odd").over(file_window) % 2 == 0).alias("all_closed"),
    )
    block_window = Window.partitionBy("file", "block").orderBy("number")
    numbered_df = parity_df.withColumn("number", F.monotonically_increasing_id())
    return numbered_df.join(block_offsets_df, ["file", "block"]).withColumns(
        {
            "before": F.col("start") + sum_before("odd", block_window),
            "is_header": (F.col("block") == 0)
            & (F.row_number().over(block_window) == 1),
        }
    )
