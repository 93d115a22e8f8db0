"""Table definitions, schemas and cohort cutoff dates for the subscription service."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

Columns = Mapping[str, str]
"""Mapping of column name to Spark SQL type, in table order."""

KEY = "msno"
LABEL = "is_churn"
SPLIT = "split"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

FEBRUARY_CUTOFF = date(2017, 2, 28)
MARCH_CUTOFF = date(2017, 3, 31)
USAGE_WINDOW_DAYS = 30

LABEL_COLUMNS: Columns = {KEY: "string", LABEL: "int"}
PROFILE_COLUMNS: Columns = {
    "city": "int",
    "bd": "int",
    "gender": "string",
    "registered_via": "int",
    "registration_init_time": "date",
}
PAYMENT_COLUMNS: Columns = {
    "payment_method_id": "int",
    "payment_plan_days": "int",
    "plan_list_price": "double",
    "actual_amount_paid": "double",
    "is_auto_renew": "int",
    "transaction_date": "date",
    "membership_expire_date": "date",
    "is_cancel": "int",
}
MEASURES: Columns = {
    "num_25": "int",
    "num_50": "int",
    "num_75": "int",
    "num_985": "int",
    "num_100": "int",
    "num_unq": "int",
    "total_secs": "double",
}
USAGE_MEAN_COLUMNS: Columns = {
    **{f"avg_{measure}": "double" for measure in MEASURES},
    "number_of_days_used": "bigint",
}
USAGE_SUM_COLUMNS: Columns = {
    measure: "bigint" if dtype == "int" else dtype
    for measure, dtype in MEASURES.items()
}

MODELLING_COLUMNS: Columns = {
    **LABEL_COLUMNS,
    **PROFILE_COLUMNS,
    **PAYMENT_COLUMNS,
    **USAGE_MEAN_COLUMNS,
}
FEATURE_COLUMNS: Columns = {
    **MODELLING_COLUMNS,
    "price_discount": "double",
    "is_discount": "int",
    "cut_off_date": "date",
    "num_days_as_member": "int",
}
TOTALS_COLUMNS: Columns = {
    **LABEL_COLUMNS,
    **PAYMENT_COLUMNS,
    **PROFILE_COLUMNS,
    **USAGE_SUM_COLUMNS,
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Table:
    """An input table's file name and logical schema.

    ``alias`` is an alternative file name under which the table is exported.
    """

    name: str
    columns: Columns
    alias: str | None = None


LABELS = Table("churn_labels", LABEL_COLUMNS, alias="train")
MEMBERS = Table("members", {KEY: "string", **PROFILE_COLUMNS}, alias="members_v3")
PAYMENTS = Table("payments", {KEY: "string", **PAYMENT_COLUMNS}, alias="transactions")
USER_LOGS = Table("user_logs", {KEY: "string", "date": "date", **MEASURES})

NEXT_LABELS = replace(LABELS, name="churn_labels_v2", alias="train_v2")
NEXT_PAYMENTS = replace(PAYMENTS, name="payments_v2", alias="transactions_v2")
NEXT_USER_LOGS = replace(USER_LOGS, name="user_logs_v2")

PRICE_CORRECTIONS = Table(
    "price_corrections",
    {
        "correction_id": "bigint",
        KEY: "string",
        "transaction_date": "date",
        "plan_list_price": "double",
    },
)
MODEL_RUNS = Table(
    "model_runs",
    {
        "run_id": "bigint",
        "run_name": "string",
        "model_name": "string",
        "params": "string",
    },
)
PAST_SCORES = Table(
    "past_scores",
    {
        "run_id": "bigint",
        KEY: "string",
        SPLIT: "string",
        "fold": "int",
        "label": "int",
        "probability": "double",
    },
)


@dataclass(frozen=True)
class FeatureLayout:
    """A model's feature columns, excluding gender: numeric first, then categorical codes."""

    numeric: tuple[str, ...]
    codes: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numeric + self.codes


CATEGORY_CODES = (
    "payment_method_id",
    "payment_plan_days",
    "is_auto_renew",
    "is_cancel",
    "city",
    "registered_via",
)
PRICE_AND_AGE_COLUMNS = ("plan_list_price", "actual_amount_paid", "bd")

MEANS_LAYOUT = FeatureLayout(
    numeric=(
        *PRICE_AND_AGE_COLUMNS,
        *USAGE_MEAN_COLUMNS,
        "price_discount",
        "num_days_as_member",
    ),
    codes=(*CATEGORY_CODES, "is_discount"),
)
TOTALS_LAYOUT = FeatureLayout(
    numeric=(*PRICE_AND_AGE_COLUMNS, *USAGE_SUM_COLUMNS, "price_discount"),
    codes=CATEGORY_CODES,
)
