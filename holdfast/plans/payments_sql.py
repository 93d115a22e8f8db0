"""DuckDB SQL equivalents of the ``payments`` jobs."""

from holdfast.plans.shared_sql import (
    IN_COHORT,
    LABELS,
    PAYMENTS,
    format_each,
    latest_per_subscriber,
)
from holdfast.schema import PAYMENT_COLUMNS

LATEST_PAYMENTS = f"SELECT * FROM {latest_per_subscriber(PAYMENTS)} WHERE {IN_COHORT}"

_UP_TO_CUTOFF = f"(FROM {PAYMENTS} WHERE transaction_date <= DATE '2017-02-28')"
PAYMENTS_KNOWN_AT_CUTOFF = f"""
    SELECT * REPLACE (coalesce(n_later, 0) AS n_later)
    FROM (SELECT msno FROM churn_labels)
    LEFT JOIN {latest_per_subscriber(_UP_TO_CUTOFF)} USING (msno)
    LEFT JOIN (
        SELECT msno, count(*) AS n_later FROM {PAYMENTS}
        WHERE transaction_date > DATE '2017-02-28' GROUP BY msno) USING (msno)
"""

OVERPAID_PAYMENTS = f"""
    SELECT *, plan_list_price - actual_amount_paid AS price_discount
    FROM {PAYMENTS} WHERE plan_list_price < actual_amount_paid
"""

FIVE_NEWEST_PAYMENTS = f"""
    SELECT row_number() OVER (
        ORDER BY transaction_date DESC NULLS LAST, msno NULLS LAST,
            {format_each("{0} DESC NULLS LAST", PAYMENT_COLUMNS)})::INTEGER AS position, *
    FROM {PAYMENTS} QUALIFY position <= 5
"""

CHURN_BY_PAYMENT_FLAGS = f"""
    SELECT if(plan_list_price > actual_amount_paid, 1, 0) AS is_discount, is_auto_renew, is_cancel,
        count(*) AS n_subscribers, count(*) FILTER (is_churn = 1) AS n_churn,
        100 * n_churn / n_subscribers AS churn_pct
    FROM {LABELS} LEFT JOIN {latest_per_subscriber(PAYMENTS)} USING (msno)
    GROUP BY 1, 2, 3
"""
