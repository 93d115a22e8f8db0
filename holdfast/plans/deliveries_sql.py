"""DuckDB SQL equivalents of the jobs in ``deliveries``."""

from holdfast.plans.shared_sql import (
    BOTH_PAYMENTS,
    LABELS,
    LOGS,
    NEXT_LABELS,
    NEXT_LOGS,
    PAYMENTS,
    format_each,
    latest_per_subscriber,
    parse_column,
)
from holdfast.schema import MEMBERS, PAYMENT_COLUMNS

MEMBERS_AS_TEXT = (
    f"""SELECT {format_each("nullif({0}, '') AS {0}", MEMBERS.columns)} FROM members"""
)

_TYPED_VALUES = ", ".join(
    f"{parse_column(f'p.{name}', dtype)} AS {name}"
    for name, dtype in PAYMENT_COLUMNS.items()
)
_UNPARSEABLE_COLUMN_NAMES = ", ".join(
    f"CASE WHEN p.{name} <> '' AND {parse_column(f'p.{name}', dtype)} IS NULL THEN '{name}' END"
    for name, dtype in PAYMENT_COLUMNS.items()
)
INGESTED_PAYMENTS = f"""
    SELECT *, if(msno IS NULL OR bad_columns <> '', 'quarantined', 'loaded') AS status
    FROM (
        SELECT nullif(msno, '') AS msno, {_TYPED_VALUES},
            concat_ws(',', {_UNPARSEABLE_COLUMN_NAMES}) AS bad_columns
        FROM payments p)
"""

DAILY_LOG_SUMMARY = f"""
    SELECT date, count(*) AS n_rows, count(DISTINCT msno) AS n_subscribers,
        coalesce(sum(num_100), 0)::BIGINT AS num_100, coalesce(sum(total_secs), 0) AS total_secs
    FROM {LOGS} GROUP BY date
"""

CORRECTED_PRICES = f"""
    WITH winners AS (
        FROM price_corrections WHERE isfinite(plan_list_price)
        QUALIFY correction_id = max(correction_id) OVER (PARTITION BY msno, transaction_date))
    SELECT p.msno, p.transaction_date, actual_amount_paid, p.plan_list_price AS old_list_price,
        coalesce(w.plan_list_price, p.plan_list_price) AS plan_list_price,
        coalesce(w.plan_list_price, p.plan_list_price) - actual_amount_paid AS price_discount,
        correction_id
    FROM {PAYMENTS} p LEFT JOIN winners w USING (msno, transaction_date)
"""

MERGED_LATEST_PAYMENTS = f"""
    SELECT merged.*, CASE
        WHEN earlier.msno IS NULL THEN 'inserted'
        WHEN {format_each("merged.{0} IS DISTINCT FROM earlier.{0}", PAYMENT_COLUMNS, " OR ")}
        THEN 'updated' ELSE 'kept' END AS action
    FROM {latest_per_subscriber(BOTH_PAYMENTS)} merged
    LEFT JOIN {latest_per_subscriber(PAYMENTS)} earlier ON merged.msno = earlier.msno
"""

MERGED_LABELS = f"""
    SELECT coalesce(march.msno, february.msno) AS msno,
        if(march.msno IS NULL, february.is_churn, march.is_churn) AS is_churn,
        february.is_churn AS previous_is_churn,
        CASE WHEN february.msno IS NULL THEN 'inserted'
            WHEN march.msno IS NOT NULL AND march.is_churn IS DISTINCT FROM february.is_churn
            THEN 'updated' ELSE 'kept' END AS action
    FROM {LABELS} february FULL JOIN {NEXT_LABELS} march ON february.msno = march.msno
"""

MERGED_LOGS = f"""
    SELECT DISTINCT *
    FROM (SELECT *, 1 AS delivery FROM {LOGS} UNION ALL SELECT *, 2 FROM {NEXT_LOGS})
    WHERE msno IS NOT NULL AND date IS NOT NULL
    QUALIFY delivery = max(delivery) OVER (PARTITION BY msno, date)
"""
