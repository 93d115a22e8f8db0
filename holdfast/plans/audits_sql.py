"""DuckDB reference queries for the jobs in ``audits``."""

from holdfast import schema
from holdfast.plans.shared_sql import IN_COHORT, format_each, parse_column, select_typed

PARSE_STATUS_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
        count(*) FILTER (coalesce({name}, '') = '') AS n_missing,
        count(*) FILTER ({name} <> '' AND {parse_column(name, dtype)} IS NULL) AS n_unreadable,
        count({parse_column(name, dtype)}) AS n_readable
    FROM {table.name}
    """
    for table in (schema.LABELS, schema.MEMBERS, schema.PAYMENTS, schema.USER_LOGS)
    for name, dtype in table.columns.items()
    if dtype != "string"
)

CLASS_DISTRIBUTION = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, is_churn, count(*) AS n_rows,
        100 * count(*) / (SELECT count(*) FROM {table.name}) AS pct
    FROM {select_typed(table)} WHERE is_churn IS NOT NULL GROUP BY is_churn
    """ for table in (schema.LABELS, schema.NEXT_LABELS))

KEY_COUNTS = format_each(
    """
    SELECT '{0}' AS table_name, count(*) AS n_rows, count(DISTINCT [msno]) AS n_keys,
        100 * n_keys / nullif(n_rows, 0) AS key_pct, n_keys = n_rows AS is_unique
    FROM {0}
    """,
    "churn_labels churn_labels_v2 members payments payments_v2 user_logs user_logs_v2".split(),
    " UNION ALL ",
)

COHORT_COVERAGE = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS n_rows, count(*) FILTER (inside) AS n_cohort_rows,
        count(DISTINCT msno) FILTER (inside) AS n_covered,
        (SELECT count(*) FROM churn_labels) - n_covered AS n_uncovered,
        count(DISTINCT msno) FILTER (NOT inside) AS n_outside_keys
    FROM (SELECT msno, {IN_COHORT} AS inside FROM {name})
    """ for name in ("members", "payments", "user_logs"))

_VIOLATIONS = (
    ("negative_discount", schema.PAYMENTS, "plan_list_price < actual_amount_paid"),
    ("paid_after_cutoff", schema.PAYMENTS, "transaction_date > DATE '2017-02-28'"),
    ("negative_age", schema.MEMBERS, "bd < 0"),
    ("age_over_cap", schema.MEMBERS, "bd NOT BETWEEN -75 AND 75"),
    (
        "registered_after_cutoff",
        schema.MEMBERS,
        "registration_init_time > DATE '2017-02-28'",
    ),
    ("logged_after_cutoff", schema.USER_LOGS, "date > DATE '2017-02-28'"),
)
VIOLATION_COUNTS = " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule, '{table.name}' AS table_name, count(*) AS n_rows,
        count({condition}) AS n_checked, count(*) FILTER ({condition}) AS n_violations
    FROM {select_typed(table)}
    """ for rule, table, condition in _VIOLATIONS)
