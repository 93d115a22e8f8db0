"""Row-level subscriber features."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.schema import LABEL, SPLIT

AGE_CAP = 75
UNKNOWN_GENDER = "not_specified"


def has_valid_label() -> Column:
    """Return whether the label is 0 (retained) or 1 (churned)."""
    return F.col(LABEL).isin(0, 1)


def in_split(*splits: str) -> Column:
    return F.col(SPLIT).isin(*splits)


def is_overpaid() -> Column:
    """Return whether the amount paid exceeds the list price, indicating an incorrect list price."""
    return F.col("plan_list_price") < F.col("actual_amount_paid")


def repaired_list_price() -> Column:
    """Return the amount paid if it exceeds the list price, otherwise the list price."""
    return F.when(is_overpaid(), F.col("actual_amount_paid")).otherwise(
        F.col("plan_list_price")
    )


def price_discount() -> Column:
    return F.col("plan_list_price") - F.col("actual_amount_paid")


def discount_flag() -> Column:
    """Return 1 if the discount is positive, else 0 (including when it is null)."""
    return F.when(price_discount() > 0, 1).otherwise(0)


def absolute_age() -> Column:
    """Return the absolute age, casting to BIGINT first to avoid overflow on the minimum INT."""
    return F.abs(F.col("bd").cast("bigint"))


def cleaned_age(cap: int = AGE_CAP) -> Column:
    """Return the absolute age capped at ``cap``, preserving nulls."""
    age = absolute_age()
    return F.when(age > cap, cap).otherwise(age).cast("int")


def gender_or_default() -> Column:
    return F.coalesce("gender", F.lit(UNKNOWN_GENDER))


def tenure_days(cutoff: date) -> Column:
    """Return the days from registration to the cutoff, negative if registered after the cutoff."""
    return F.datediff(F.lit(cutoff), "registration_init_time")
