"""DuckDB SQL equivalents of the jobs in ``usage``."""

from holdfast.plans.shared_sql import (
    FEBRUARY_LOGS,
    IN_COHORT,
    LOGS,
    NEXT_LOGS,
    USAGE_MEANS,
    USAGE_SUMS,
    mean_usage,
)
from holdfast.schema import MEASURES

COHORT_USAGE_MEANS = f"SELECT * FROM {mean_usage(FEBRUARY_LOGS)} WHERE {IN_COHORT}"

WEEKLY_USAGE_MEANS = f"""
    SELECT msno, cut_off_date, {USAGE_MEANS}
    FROM (SELECT *, DATE '2017-01-31' + unnest([0, 7, 14, 21, 28]) AS cut_off_date FROM {LOGS})
    WHERE {IN_COHORT} AND date BETWEEN cut_off_date - 29 AND cut_off_date
    GROUP BY msno, cut_off_date
"""

MARCH_USAGE_SUMS = f"""
    SELECT msno, {USAGE_SUMS} FROM {NEXT_LOGS}
    WHERE msno IS NOT NULL AND date BETWEEN DATE '2017-03-01' AND DATE '2017-03-31'
    GROUP BY msno
"""

DUPLICATE_DAYS = f"""
    SELECT msno, date, count(*) AS n_rows,
        count(DISTINCT row({", ".join(MEASURES)})) AS n_versions,
        min(total_secs) AS min_total_secs, max(total_secs) AS max_total_secs
    FROM {LOGS} WHERE msno IS NOT NULL AND date IS NOT NULL
    GROUP BY msno, date HAVING count(*) > 1
"""
