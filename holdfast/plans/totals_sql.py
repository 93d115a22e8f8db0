"""DuckDB SQL equivalents of the ``totals`` jobs."""

from holdfast.plans.datasets_sql import with_discount
from holdfast.plans.features_sql import encode_features, standardised
from holdfast.plans.sampling_sql import rebalanced, with_holdout
from holdfast.plans.shared_sql import (
    NEXT_LABELS,
    NEXT_LOGS,
    NEXT_PAYMENTS,
    PROFILES,
    USAGE_SUMS,
    random_rank,
    latest_per_subscriber,
)
from holdfast.schema import TOTALS_LAYOUT

TOTALS_TABLE = f"""
    SELECT * FROM {NEXT_LABELS}
    LEFT JOIN {latest_per_subscriber(NEXT_PAYMENTS)} USING (msno)
    LEFT JOIN {PROFILES} USING (msno)
    LEFT JOIN (SELECT msno, {USAGE_SUMS} FROM {NEXT_LOGS} GROUP BY msno) USING (msno)
"""

THREE_WAY_SPLIT = f"""
    SELECT *, CASE
        WHEN {random_rank("30:split")} <= floor(0.75 * count(*) OVER ()) THEN 'train'
        WHEN {random_rank("30:split")} <= floor(0.9 * count(*) OVER ()) THEN 'validation'
        ELSE 'test' END AS split
    FROM ({TOTALS_TABLE})
"""

_SPLIT_AGAIN = f"""
    WITH divided AS ({with_discount(THREE_WAY_SPLIT)})
    {with_holdout("SELECT * EXCLUDE (split) FROM divided WHERE split <> 'test'", "0.15")}
    UNION ALL BY NAME SELECT * FROM divided WHERE split = 'test' AND is_churn IN (0, 1)
"""
ENCODED_TOTALS = encode_features(_SPLIT_AGAIN, TOTALS_LAYOUT)

SCALED_TOTALS = rebalanced(standardised(ENCODED_TOTALS, TOTALS_LAYOUT))
