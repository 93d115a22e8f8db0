"""Shared DuckDB SQL fragments. Table expressions are parenthesised subqueries."""

from collections.abc import Iterable

from holdfast import schema
from holdfast.schema import MEASURES, PAYMENT_COLUMNS, USAGE_SUM_COLUMNS, Table

_PARSE_TEMPLATES = {
    "string": "nullif({0}, '')",
    "int": """CASE WHEN regexp_full_match({0}, ' *[+-]?[0-9]+ *')
        THEN try_cast(trim({0}) AS INTEGER) END""",
    "double": """CASE WHEN isfinite(try_cast({0} AS DOUBLE))
        AND regexp_full_match({0}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast({0} AS DOUBLE) END""",
    "date": """CASE WHEN regexp_full_match({0}, '[0-9]{{8}}') AND {0} >= '0001'
        THEN try_strptime({0}, '%Y%m%d')::DATE END""",
}


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def parse_column(column: str, data_type: str) -> str:
    return _PARSE_TEMPLATES[data_type].format(column)


def select_typed(table: Table) -> str:
    _, *columns = table.columns.items()
    select_exprs = [
        f"{parse_column(name, data_type)} AS {name}" for name, data_type in columns
    ]
    return f"(SELECT msno, {', '.join(select_exprs)} FROM {table.name})"


LABELS = select_typed(schema.LABELS)
NEXT_LABELS = select_typed(schema.NEXT_LABELS)
MEMBERS = select_typed(schema.MEMBERS)
PROFILES = f"(SELECT DISTINCT * FROM {MEMBERS})"
PAYMENTS = select_typed(schema.PAYMENTS)
NEXT_PAYMENTS = select_typed(schema.NEXT_PAYMENTS)
BOTH_PAYMENTS = f"({PAYMENTS} UNION ALL {NEXT_PAYMENTS})"
LOGS = select_typed(schema.USER_LOGS)
NEXT_LOGS = select_typed(schema.NEXT_USER_LOGS)
FEBRUARY_LOGS = (
    f"(FROM {LOGS} WHERE date BETWEEN DATE '2017-01-30' AND DATE '2017-02-28')"
)

IN_COHORT = "msno IN (SELECT msno FROM churn_labels)"
USAGE_MEANS = (
    format_each("avg({0}) AS avg_{0}", MEASURES)
    + ", count(num_25) AS number_of_days_used"
)
USAGE_SUMS = ", ".join(
    f"coalesce(sum({name}), 0)::{data_type} AS {name}"
    for name, data_type in USAGE_SUM_COLUMNS.items()
)


def latest_per_subscriber(payments_sql: str) -> str:
    order_by = format_each(
        "{0} DESC NULLS LAST", ["transaction_date", *PAYMENT_COLUMNS]
    )
    return f"""(FROM {payments_sql} WHERE msno IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY msno ORDER BY {order_by}) = 1)"""


def mean_usage(logs_sql: str) -> str:
    return f"(SELECT msno, {USAGE_MEANS} FROM {logs_sql} GROUP BY msno)"


def random_rank(salt: str, partition_by: str = "") -> str:
    """Return SQL for a deterministic, 1-based random rank ordered by a salted hash of ``msno``."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return (
        f"row_number() OVER ({partition_clause} ORDER BY md5('{salt}:' || msno), msno)"
    )
