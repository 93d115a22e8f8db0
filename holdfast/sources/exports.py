"""Read Parquet or CSV input tables from a data directory."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.parsing import format_compact_date, finite_or_null, parse
from holdfast.schema import KEY, Table
from holdfast.sources import files
from holdfast.sources.csv_files import MALFORMED_COLUMN, read_csv_text


class InputError(ValueError):
    """Raised when an input is missing or does not have the structure the job expects."""


def require_columns(df: DataFrame, names: Iterable[str], source: str) -> DataFrame:
    """Select the named columns, or raise ``InputError`` listing those missing from ``source``."""
    required, available = list(names), set(df.columns)
    if missing := [name for name in required if name not in available]:
        raise InputError(f"{source} lacks the column(s) {', '.join(missing)}")
    return df.select(*required)


def locate(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    formats: Sequence[str] = ("parquet", "csv"),
) -> str:
    """Return the path of the table's file or directory."""
    stems = filter(None, (table.name, table.alias))
    candidates = [f"{stem}.{suffix}" for stem in stems for suffix in formats]
    for name in candidates:
        if files.exists(spark, f"{data_dir}/{name}"):
            return f"{data_dir}/{name}"
    raise InputError(f"{data_dir} holds none of {', '.join(candidates)}")


def read_raw(
    spark: SparkSession, data_dir: str, table: Table, *, mark_misshapen: bool = False
) -> DataFrame:
    """Read the table's declared columns without casting them.

    ``mark_misshapen`` adds a corrupt-record column for CSV rows with too many or too few fields.
    """
    path = locate(spark, data_dir, table)
    if not path.endswith(".csv"):
        return require_columns(spark.read.parquet(path), table.columns, path)
    raw_df = read_csv_text(spark, path, mark_misshapen=mark_misshapen)
    return require_columns(
        raw_df, [*table.columns, *[MALFORMED_COLUMN] * mark_misshapen], path
    )


def cast_to_schema(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast an export's columns to the table schema; unparseable values become null.

    The subscriber key is opaque and never altered. Columns already of the target type are not cast.
    """
    source_types = dict(raw_df.dtypes)
    return raw_df.withColumns(
        {
            name: _cast_column(F.col(name), source_types[name], target_type)
            for name, target_type in table.columns.items()
            if name != KEY
        }
    )


def _cast_column(value: Column, source_type: str, target_type: str) -> Column:
    if source_type == "string":
        return parse(value, target_type)
    if source_type == target_type:
        return finite_or_null(value) if target_type == "double" else value
    return parse(value.cast("string"), target_type)


def read_export(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a text export and cast its columns to the table schema."""
    return cast_to_schema(read_raw(spark, data_dir, table), table)


def filter_and_cast_logs(
    raw_df: DataFrame, table: Table, start: date, end: date
) -> DataFrame:
    """Filter a listening log to dates ``start`` to ``end``, inclusive, and cast its columns.

    A filter on the parsed date cannot be pushed down, and parses once per bound. Compact date
    strings sort chronologically, so a string range predicate lets Parquet skip other weeks. An
    ``isin`` check against the valid date strings then drops malformed dates.
    """
    if dict(raw_df.dtypes)["date"] != "string":
        return cast_to_schema(raw_df, table).filter(F.col("date").between(start, end))
    days = [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
    raw_date = F.col("date")
    in_range = raw_date.between(format_compact_date(start), format_compact_date(end))
    return cast_to_schema(
        raw_df.filter(
            in_range & raw_date.isin([format_compact_date(day) for day in days])
        ),
        table,
    )


def read_logs_between(
    spark: SparkSession, data_dir: str, table: Table, start: date, end: date
) -> DataFrame:
    """Read listening log rows dated ``start`` to ``end``, inclusive."""
    return filter_and_cast_logs(read_raw(spark, data_dir, table), table, start, end)


def cast_records(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast a machine-generated table, such as scores from earlier runs, to its declared schema."""
    return raw_df.select(
        *[F.col(name).cast(dtype) for name, dtype in table.columns.items()]
    )


def read_records(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return cast_records(read_raw(spark, data_dir, table), table)
