"""Preprocessing steps that are fitted on training data and then applied to any dataset.

A fitted step holds a few constants and is serialized as plain JSON. Applying it is a projection,
so it also supports streaming. MLlib's stages are not equivalent: its median is approximate and
its scaler divides by the sample standard deviation.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.concurrency import run_concurrently
from holdfast.functions.subscriber import gender_or_default
from holdfast.operators.joins import join_lookup
from holdfast.operators.ordering import running_totals_by_value
from holdfast.operators.quantiles import modes, quantiles, value_counts
from holdfast.sources.scratch import checkpoint

# The three gender encodings and their output columns.
ORDINAL = "ordinal"
ONEHOT = "onehot"
SCALED = "scaled"
GENDER_CODE = "gender_code"
GENDER_ONEHOT = "gender_onehot"
GENDER_SCALED = "gender_scaled"
GENDER_COLUMNS = {ORDINAL: GENDER_CODE, ONEHOT: GENDER_ONEHOT, SCALED: GENDER_SCALED}


def _learn_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    if not columns:
        return {}
    medians_df = quantiles(checkpoint(value_counts(rows, columns)), {"median": 0.5})
    return dict.fromkeys(columns) | dict(medians_df.collect())


def _learn_modes(rows: DataFrame, columns: Sequence[str]) -> dict[str, int | None]:
    if not columns:
        return {}
    return dict.fromkeys(columns) | dict(
        modes(value_counts(rows, columns, kind="int")).collect()
    )


@dataclass(frozen=True)
class Imputer:
    """Imputes numeric columns with their exact median and categorical columns with their mode.

    A column with no values in the training data has the fill value None and keeps its nulls.
    """

    medians: dict[str, float | None]
    modes: dict[str, int | None]

    @classmethod
    def fit(
        cls, rows: DataFrame, numeric: Sequence[str] = (), codes: Sequence[str] = ()
    ) -> Self:
        fit_tasks = [
            partial(_learn_medians, rows, numeric),
            partial(_learn_modes, rows, codes),
        ]
        return cls(*run_concurrently(rows.sparkSession, fit_tasks))

    @property
    def fill_values(self) -> dict[str, float | None]:
        return self.medians | self.modes

    def filled_count(self) -> Column:
        """Count the nulls in each input row that ``transform`` would impute."""
        imputable_cols = [
            name for name, value in self.fill_values.items() if value is not None
        ]
        return sum((F.isnull(name).cast("int") for name in imputable_cols), F.lit(0))

    def transform(self, rows: DataFrame) -> DataFrame:
        cast_df = rows.withColumns(
            {name: F.col(name).cast("double") for name in self.medians}
        )
        fill_values = {
            name: value for name, value in self.fill_values.items() if value is not None
        }
        return cast_df.fillna(fill_values) if fill_values else cast_df


@dataclass(frozen=True)
class GenderEncoder:
    """Encodes gender as an index into the k fitted categories and as a one-hot vector.

    An unseen gender gets index k and an all-zero vector.
    """

    genders: list[str]

    @classmethod
    def fit(cls, rows: DataFrame) -> Self:
        """Collect all distinct genders. No limit is needed, as each encoded row is just as long."""
        distinct_rows = (
            rows.select(gender_or_default().alias("gender")).distinct().collect()
        )
        return cls(sorted(row.gender for row in distinct_rows))

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the genders not seen during fitting, with their row counts in ``n_rows``."""
        unseen_df = rows.filter(self._code() == len(self.genders))
        return unseen_df.groupBy(gender_or_default().alias("gender")).agg(
            F.count("*").alias("n_rows")
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        indexed_df = rows.withColumns(
            {"gender": gender_or_default(), GENDER_CODE: self._code()}
        )
        width = len(self.genders)
        one_hot = F.array_insert(
            F.array_repeat(F.lit(0), width), F.col(GENDER_CODE) + 1, 1
        )
        return indexed_df.withColumn(GENDER_ONEHOT, F.slice(one_hot, 1, width))

    def _code(self) -> Column:
        categories = F.from_json(F.lit(json.dumps(self.genders)), "array<string>")
        position = F.array_position(categories, gender_or_default())
        return (
            F.when(position > 0, position - 1).otherwise(len(self.genders)).cast("int")
        )


@dataclass(frozen=True)
class Scaler:
    """Mean-centres columns and divides by the population standard deviation, or by 1 if constant.

    ``means`` and ``deviations`` are ordered like ``columns``. Any remaining entries apply to the
    one-hot gender indicators, which are scaled into ``gender_scaled``.
    """

    columns: list[str]
    means: list[float | None]
    deviations: list[float | None]

    @classmethod
    def fit(
        cls, rows: DataFrame, columns: Sequence[str], n_indicators: int = 0
    ) -> Self:
        """Fit on ``columns`` and ``n_indicators`` gender indicators in a single aggregation."""
        exprs = [f"double(`{name}`)" for name in columns]
        exprs += [f"double({GENDER_ONEHOT}[{index}])" for index in range(n_indicators)]
        agg_exprs = [
            f"array(min({x}), max({x}), avg({x}), stddev_pop({x}))" for x in exprs
        ]
        # Summation introduces floating-point error, so detect constant columns with min == max.
        stats = [
            (low, 1.0) if low is not None and low == high else (mean, stddev)
            for low, high, mean, stddev in rows.selectExpr(*agg_exprs).first()
        ]
        return cls(list(columns), *map(list, zip(*stats)))

    def transform(self, rows: DataFrame) -> DataFrame:
        scaled_cols = {
            name: (F.col(name).cast("double") - F.lit(mean)) / F.lit(stddev)
            for name, mean, stddev in zip(self.columns, self.means, self.deviations)
        }
        indicator_offset = len(self.columns)
        if len(self.means) > indicator_offset:
            means = F.lit(self.means[indicator_offset:])
            stddevs = F.lit(self.deviations[indicator_offset:])
            scaled_cols[GENDER_SCALED] = F.transform(
                GENDER_ONEHOT, lambda x, i: (x - means[i]) / stddevs[i]
            )
        return rows.withColumns(scaled_cols)


Step = Imputer | GenderEncoder | Scaler

_STEP_TYPES = {
    step_type.__name__: step_type for step_type in (Imputer, GenderEncoder, Scaler)
}


def apply_steps(rows: DataFrame, steps: Iterable[Step]) -> DataFrame:
    for step in steps:
        rows = step.transform(rows)
    return rows


def get_gender_encoder(steps: Iterable[Step]) -> GenderEncoder:
    return next(step for step in steps if isinstance(step, GenderEncoder))


def steps_to_json(steps: Iterable[Step]) -> list[dict[str, Any]]:
    return [{"step": type(step).__name__, "learned": asdict(step)} for step in steps]


def steps_from_json(documents: Iterable[dict[str, Any]]) -> tuple[Step, ...]:
    return tuple(_STEP_TYPES[doc["step"]](**doc["learned"]) for doc in documents)


def one_hot_encode_sparse(
    rows: DataFrame, train_df: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """One-hot encode categorical columns sparsely, adding ``width`` and the nonzero ``positions``.

    Each column gets one indicator per value in ``train_df``, in ascending order; unseen values set
    none. The vocabulary is joined as a lookup table, so there is no limit on cardinality.
    """
    distinct_df = checkpoint(value_counts(train_df, codes).withColumn("n", F.lit(1)))
    vocabulary = checkpoint(
        running_totals_by_value(distinct_df, ["feature"], "value", "n")
    )
    cardinalities = dict(vocabulary.groupBy("feature").count().collect())
    encoded_df, width = rows, 0
    for name in codes:
        lookup_df = vocabulary.filter(F.col("feature") == name).select(
            F.col("value").cast("int").alias(name),
            (F.col("before") + width).cast("int").alias(f"{name}_position"),
        )
        encoded_df = join_lookup(encoded_df, lookup_df, [name], "left")
        width += cardinalities.get(name, 0)
    positions = F.array_compact(F.array(*[f"{name}_position" for name in codes]))
    return encoded_df.select(
        *rows.columns, F.lit(width).alias("width"), positions.alias("positions")
    )
