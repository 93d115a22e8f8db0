"""Subscriber feature engineering, imputation, encoding, class rebalancing and scaling."""

from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.concurrency import run_concurrently
from holdfast.functions import subscriber
from holdfast.functions.subscriber import in_split
from holdfast.operators.preprocessing import (
    ONEHOT,
    SCALED,
    GenderEncoder,
    Imputer,
    Scaler,
    Step,
    apply_steps,
    get_gender_encoder,
)
from holdfast.operators.sampling import NEGATIVE_SAMPLE_FRACTION, downsampling_condition
from holdfast.schema import FEBRUARY_CUTOFF, KEY, LABEL, SPLIT, TRAIN, FeatureLayout


def add_discount(df: DataFrame) -> DataFrame:
    """Repair the list price and derive a non-negative ``price_discount``."""
    repaired_df = df.withColumn("plan_list_price", subscriber.repaired_list_price())
    return repaired_df.withColumn("price_discount", subscriber.price_discount())


def engineer_features(df: DataFrame, cutoff: date = FEBRUARY_CUTOFF) -> DataFrame:
    """Add the discount and tenure features and clean the age. Idempotent."""
    return add_discount(df).withColumns(
        {
            "bd": subscriber.cleaned_age(),
            "is_discount": subscriber.discount_flag(),
            "cut_off_date": F.lit(cutoff),
            "num_days_as_member": subscriber.tenure_days(cutoff),
        }
    )


@dataclass(frozen=True)
class FeatureSet:
    """Feature rows for all splits, together with the fitted steps that produced them.

    Steps are fitted on the train split only. Each is a projection or a filter, so chaining them
    never causes a shuffle. ``encoding`` selects the gender encoding passed to the model.
    """

    rows: DataFrame
    layout: FeatureLayout
    steps: tuple[Step, ...]
    encoding: str = ONEHOT

    @classmethod
    def encode(cls, df: DataFrame, layout: FeatureLayout) -> Self:
        """Impute missing values and encode gender. Splits must already be assigned."""
        train_df = df.filter(in_split(TRAIN))
        fit_tasks = [
            partial(Imputer.fit, train_df, layout.numeric, layout.codes),
            partial(GenderEncoder.fit, train_df),
        ]
        imputer, encoder = run_concurrently(df.sparkSession, fit_tasks)
        if null_cols := [
            name for name, value in imputer.fill_values.items() if value is None
        ]:
            raise ValueError(f"no training row has a value for {', '.join(null_cols)}")
        steps = (imputer, encoder)
        return cls(apply_steps(df, steps), layout, steps)

    def split(self, *names: str) -> DataFrame:
        return self.rows.filter(in_split(*names))

    def table(self, *gender_columns: str) -> DataFrame:
        """Select the key, split and label, then the numeric, categorical and gender columns."""
        return self.rows.select(
            KEY, SPLIT, LABEL, *self.layout.columns, *gender_columns
        )

    def rebalanced(self, fraction: float = NEGATIVE_SAMPLE_FRACTION) -> Self:
        """Downsample training negatives to ``fraction``, leaving the other splits unchanged."""
        is_sampled = downsampling_condition(self.split(TRAIN), fraction)
        return replace(self, rows=self.rows.filter(~in_split(TRAIN) | is_sampled))

    def standardised(self) -> Self:
        """Scale all splits using the means and standard deviations of the current train split."""
        n_indicators = len(get_gender_encoder(self.steps).genders)
        scaler = Scaler.fit(self.split(TRAIN), self.layout.columns, n_indicators)
        scaled_df = scaler.transform(self.rows)
        return replace(
            self, rows=scaled_df, steps=(*self.steps, scaler), encoding=SCALED
        )

    def encoded_as(self, encoding: str) -> Self:
        """Prepare unscaled features for a model that expects ``encoding``."""
        return (
            self.standardised()
            if encoding == SCALED
            else replace(self, encoding=encoding)
        )
