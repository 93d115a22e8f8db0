"""Column expressions for reshaping aggregates into report rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator_col: str, denominator_col: str) -> Column:
    """Return the ratio of two columns as a percentage, or null if the denominator is zero."""
    return F.try_divide(100.0 * F.col(numerator_col), F.col(denominator_col))


def alias_columns(values: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal with its mapping key."""
    return [F.lit(value).alias(name) for name, value in values.items()]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record; all records must have the same fields."""
    return F.inline(F.array(*[F.struct(*alias_columns(record)) for record in records]))
