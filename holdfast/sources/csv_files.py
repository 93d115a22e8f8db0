"""Read and write CSV files with headers, round-tripping arbitrary text values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.parsing import DATE_FORMATS, parse
from holdfast.schema import Columns, to_ddl
from holdfast.sources import files
from holdfast.sources.csv_records import is_complete_record, assemble_records

# RFC 4180 quoting. By default Spark escapes with backslashes and trims values on write. On read,
# it auto-detects the line separator and normalises line breaks within values to match.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null markers written by other tools.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")
MALFORMED_COLUMN = "misshapen_record"
MOST_BYTES_PER_TASK = 256 * 2**20


def write_csv(rows: DataFrame, path: str) -> None:
    """Write one file per partition, overwriting existing output. Dates use ISO format."""
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def detect_csv_options(spark: SparkSession, path: str) -> dict[str, object]:
    """Return read options for external files, detecting the line separator from the header."""
    header = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if header and header.value.endswith("\r") else "\n"
    return CSV_OPTIONS | {"lineSep": line_sep}


def read_csv_text(
    spark: SparkSession, path: str, *, mark_misshapen: bool = False
) -> DataFrame:
    """Read a file or directory as string columns named by the header. Empty strings become null.

    Mismatched headers across files raise an error instead of being silently misread. With
    ``mark_misshapen``, a corrupt-record column holds any record with too many or too few fields.

    Files are split across tasks by line. If a distributed scan finds a multiline quoted value,
    each file is read by a single task. If any file is too large for that, the records are first
    reassembled from their lines instead.
    """
    dialect = detect_csv_options(spark, path)
    lines_df = spark.read.text(path, lineSep=dialect["lineSep"])
    is_multiline = not lines_df.filter(~is_complete_record(F.col("value"))).isEmpty()
    reader = spark.read.options(**dialect, multiLine=is_multiline, enforceSchema=False)
    column_names = [*reader.csv(path).columns, *[MALFORMED_COLUMN] * mark_misshapen]
    schema = to_ddl(dict.fromkeys(column_names, "string"))
    needs_reassembly = (
        is_multiline
        and files.get_max_file_size_bytes(spark, path) > MOST_BYTES_PER_TASK
    )
    if needs_reassembly and (
        records_df := assemble_records(lines_df, dialect["lineSep"])
    ):
        options = dialect | {
            "header": False,
            "columnNameOfCorruptRecord": MALFORMED_COLUMN,
        }
        return records_df.select(
            F.inline(F.array(F.from_csv("record", schema, options)))
        )
    return reader.csv(path, schema, columnNameOfCorruptRecord=MALFORMED_COLUMN)


def read_csv_inferred(
    spark: SparkSession, path: str, dates: Mapping[str, str] | None = None
) -> DataFrame:
    """Read like ``read_csv_text``, inferring the narrowest type that fits each column's values.

    The type is 'bigint', 'double' or 'string'; all-null columns become 'double'. Dates are not
    inferred: ``dates`` maps date columns to their formats. Spark's schema inference is avoided
    because it treats strings such as ``1d`` as numbers.
    """
    raw_df, dates = read_csv_text(spark, path), dates or {}
    values = {
        name: F.when(~raw_df[name].isin(*NULL_VALUES), raw_df[name])
        for name in raw_df.columns
    }
    dtypes = raw_df.select([_infer_type(value) for value in values.values()]).first()
    typed_cols = {
        name: parse(value, dtype)
        for (name, value), dtype in zip(values.items(), dtypes)
    }
    return raw_df.withColumns(
        typed_cols | {name: DATE_FORMATS[dates[name]](raw_df[name]) for name in dates}
    )


def _infer_type(value: Column) -> Column:
    def all_parse_as(dtype: str) -> Column:
        return F.count(parse(value, dtype)) == F.count(value)

    is_integer = all_parse_as("bigint") & (F.count(value) > 0)
    return (
        F.when(is_integer, "bigint")
        .when(all_parse_as("double"), "double")
        .otherwise("string")
    )


def read_csv_typed(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read ``write_csv`` output, failing if a header or value does not match the schema."""
    reader = spark.read.schema(to_ddl(columns)).options(**CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
