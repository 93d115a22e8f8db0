"""DuckDB reference queries for the output of ``jobs`` once all input has been processed."""

from holdfast.plans.evaluation_sql import ON_VALIDATION
from holdfast.plans.shared_sql import (
    NEXT_LOGS,
    PAYMENTS,
    USAGE_SUMS,
    format_each,
    latest_per_subscriber,
)

LATEST_PAYMENTS_WITH_COUNTS = f"""
    SELECT * FROM {latest_per_subscriber(PAYMENTS)}
    JOIN (SELECT msno, count(*) AS n_payments FROM payments GROUP BY msno) USING (msno)
"""

DAILY_TOTALS = f"""
    SELECT date, count(*) AS n_rows, {USAGE_SUMS}
    FROM (SELECT DISTINCT * FROM {NEXT_LOGS} WHERE msno IS NOT NULL AND date IS NOT NULL)
    GROUP BY date
"""

VALIDATION_METRICS = f"""
    SELECT run_id, n_logged - coalesce(n_rows, 0) AS n_unusable,
        {format_each("coalesce({0}, 0) AS {0}", ["tp", "fp", "tn", "fn", "f1_score"])}, log_loss
    FROM (
        SELECT run_id, count(*) AS n_logged
        FROM past_scores WHERE split = 'validation' GROUP BY run_id)
    LEFT JOIN {ON_VALIDATION} USING (run_id)
"""
