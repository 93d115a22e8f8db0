"""DuckDB SQL equivalents of the ``preprocessing`` jobs."""

from collections.abc import Iterable

from holdfast.plans.shared_sql import (
    IN_COHORT,
    LOGS,
    NEXT_LOGS,
    NEXT_PAYMENTS,
    PAYMENTS,
    PROFILES,
    format_each,
)
from holdfast.schema import MEASURES

# Column templates that compute their statistics from a table named training.
MEDIAN = "(SELECT median({0}::DOUBLE) FROM training)"
MODE = """(SELECT {0} FROM training WHERE {0} IS NOT NULL
    GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1)"""
STANDARDISED = """({0} - (SELECT avg({0}) FROM training))
    / (SELECT if(min({0}) = max({0}), 1, stddev_pop({0})) FROM training) AS {0}"""


def impute_columns(fill_value: str, columns: Iterable[str]) -> str:
    return format_each(f"coalesce({{0}}, {fill_value}) AS {{0}}", columns)


def _imputed_count(fill_value: str, columns: Iterable[str]) -> str:
    return format_each(
        f"(given.{{0}} IS NULL AND {fill_value} IS NOT NULL)::INTEGER", columns, " + "
    )


def with_gender_encodings(source_sql: str) -> str:
    return f"""
        SELECT * EXCLUDE (genders),
            coalesce(list_position(genders, gender) - 1, len(genders))::INTEGER AS gender_code,
            [(known = gender)::INTEGER FOR known IN genders] AS gender_onehot
        FROM (
            SELECT * REPLACE (coalesce(gender, 'not_specified') AS gender),
                (SELECT coalesce(list_sort(list(DISTINCT coalesce(gender, 'not_specified'))), [])
                    FROM training) AS genders
            FROM {source_sql})
    """


MEDIAN_IMPUTED_LOGS = f"""
    WITH training AS {LOGS}
    SELECT msno, date, {impute_columns(MEDIAN, MEASURES)}, {_imputed_count(MEDIAN, MEASURES)} AS n_filled
    FROM {NEXT_LOGS} given
"""

_PAYMENT_CODES = (
    "payment_method_id",
    "payment_plan_days",
    "is_auto_renew",
    "is_cancel",
)
MODE_IMPUTED_PAYMENTS = f"""
    WITH training AS {PAYMENTS}
    SELECT msno, transaction_date, {impute_columns(MODE, _PAYMENT_CODES)}, {_imputed_count(MODE, _PAYMENT_CODES)} AS n_filled
    FROM {NEXT_PAYMENTS} given
"""

STANDARDISED_LOGS = f"""
    WITH training AS {LOGS}
    SELECT msno, date, {format_each(STANDARDISED, MEASURES)} FROM {NEXT_LOGS}
"""

ENCODED_GENDERS = f"""
    WITH training AS (FROM {PROFILES} WHERE {IN_COHORT})
    SELECT msno, gender, gender_code, gender_onehot FROM ({with_gender_encodings(PROFILES)})
"""
