"""DuckDB SQL equivalents of the jobs in ``exploration``."""

from collections.abc import Iterable

from holdfast import schema
from holdfast.plans.datasets_sql import CLEANED_AGE, COHORT_PROFILES, MODELLING_TABLE
from holdfast.plans.shared_sql import format_each
from holdfast.plans.totals_sql import TOTALS_TABLE


def _missing_values(source_sql: str, columns: schema.Columns) -> str:
    return f"WITH subscribers AS ({source_sql}) " + " UNION ALL ".join(f"""
        SELECT '{name}' AS column_name, '{dtype}' AS data_type, count(*) AS n_rows,
            count(*) - count({name}) AS n_missing,
            100 * n_missing / nullif(n_rows, 0) AS missing_pct
        FROM subscribers
        """ for name, dtype in columns.items())


def _summary_statistics(source_sql: str, columns: Iterable[str]) -> str:
    template = """
        SELECT '{0}' AS column_name, count(x) AS n, avg(x) AS mean_value,
            stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
            median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
        FROM (SELECT "{0}"::DOUBLE AS x FROM subscribers)
    """
    return f"WITH subscribers AS ({source_sql}) {format_each(template, columns, ' UNION ALL ')}"


def _values_by_label(columns: Iterable[str], dtype: str) -> str:
    return f"""
        UNPIVOT (
            SELECT msno, is_churn, {format_each(f"{{0}}::{dtype} AS {{0}}", columns)}
            FROM ({MODELLING_TABLE}) WHERE is_churn IS NOT NULL)
        ON COLUMNS(* EXCLUDE (msno, is_churn)) INTO NAME feature VALUE value
    """


MISSING_VALUES = _missing_values(MODELLING_TABLE, schema.MODELLING_COLUMNS)

TOTALS_MISSING_VALUES = _missing_values(TOTALS_TABLE, schema.TOTALS_COLUMNS)

FIRST_FIVE_SUBSCRIBERS = f"""
    SELECT row_number() OVER (ORDER BY msno)::INTEGER AS position, *
    FROM ({MODELLING_TABLE}) QUALIFY position <= 5
"""

INCOMPLETE_ROW_RATE = f"""
    SELECT count(*) AS n_rows,
        count(*) FILTER ({format_each("{0} IS NULL", schema.MODELLING_COLUMNS, " OR ")}) AS n_incomplete,
        100 * n_incomplete / nullif(n_rows, 0) AS incomplete_pct
    FROM ({MODELLING_TABLE})
"""

TOTALS_SUMMARY_STATISTICS = _summary_statistics(
    TOTALS_TABLE,
    [
        "is_churn",
        *schema.CATEGORY_CODES,
        *schema.PRICE_AND_AGE_COLUMNS,
        *schema.MEASURES,
    ],
)

_AGES = f"""
    SELECT bd AS as_given, abs(bd::BIGINT) AS unsigned, {CLEANED_AGE} AS capped
    FROM ({COHORT_PROFILES})
"""
AGE_SUMMARY_STATISTICS = _summary_statistics(_AGES, ["as_given", "unsigned", "capped"])

CATEGORY_COUNTS = f"""
    SELECT feature, value, is_churn, count(*) AS n_subscribers
    FROM ({_values_by_label([*schema.CATEGORY_CODES, "gender"], "VARCHAR")}) GROUP BY ALL
"""

_VALUES_WITH_OUTLIER_FLAGS = f"""
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.75) OVER box AS q3,
        CASE WHEN value < q1 - 1.5 * (q3 - q1) - 1e-7 THEN 'low'
            WHEN value > q3 + 1.5 * (q3 - q1) + 1e-7 THEN 'high' END AS side
    FROM ({_values_by_label([*schema.PRICE_AND_AGE_COLUMNS, *schema.USAGE_MEAN_COLUMNS], "DOUBLE")})
    WINDOW box AS (PARTITION BY feature, is_churn)
"""

BOX_STATISTICS = f"""
    SELECT feature, is_churn, count(*) AS n, q1, median(value) AS median, q3,
        least(q1, min(value) FILTER (side IS NULL)) AS whisker_low,
        greatest(q3, max(value) FILTER (side IS NULL)) AS whisker_high, count(side) AS n_outliers
    FROM ({_VALUES_WITH_OUTLIER_FLAGS}) GROUP BY feature, is_churn, q1, q3
"""

OUTLIERS = f"""
    SELECT msno, feature, is_churn, value, side FROM ({_VALUES_WITH_OUTLIER_FLAGS}) WHERE side IS NOT NULL
"""

_NUMERIC = (
    *schema.CATEGORY_CODES,
    *schema.PRICE_AND_AGE_COLUMNS,
    *schema.USAGE_MEAN_COLUMNS,
)
PAIR_CORRELATIONS = f"""
    WITH cells AS (
        SELECT msno, is_churn, unnest([{format_each("'{0}'", _NUMERIC)}]) AS name,
            unnest([{format_each("{0}::DOUBLE", _NUMERIC)}]) AS x
        FROM ({MODELLING_TABLE}))
    SELECT is_churn, a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n,
        nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
    FROM cells a JOIN cells b USING (msno, is_churn) WHERE a.name < b.name GROUP BY ALL
"""
