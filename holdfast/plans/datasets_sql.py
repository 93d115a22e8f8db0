"""DuckDB reference queries for the jobs in ``datasets``."""

from holdfast.plans.deliveries_sql import MERGED_LOGS
from holdfast.plans.shared_sql import (
    BOTH_PAYMENTS,
    FEBRUARY_LOGS,
    IN_COHORT,
    LABELS,
    NEXT_LABELS,
    PAYMENTS,
    PROFILES,
    latest_per_subscriber,
    mean_usage,
)

CLEANED_AGE = "if(abs(bd::BIGINT) > 75, 75, abs(bd::BIGINT))::INTEGER"


def with_discount(query: str) -> str:
    return f"""
        SELECT *, plan_list_price - actual_amount_paid AS price_discount FROM (
            SELECT * REPLACE (
                if(plan_list_price < actual_amount_paid, actual_amount_paid, plan_list_price)
                AS plan_list_price)
            FROM ({query}))
    """


def with_engineered_features(query: str, cutoff: str) -> str:
    return f"""
        SELECT * REPLACE ({CLEANED_AGE} AS bd), if(price_discount > 0, 1, 0) AS is_discount,
            DATE '{cutoff}' AS cut_off_date,
            (DATE '{cutoff}' - registration_init_time)::INTEGER AS num_days_as_member
        FROM ({with_discount(query)})
    """


MODELLING_TABLE = f"""
    SELECT * FROM {LABELS}
    LEFT JOIN {PROFILES} USING (msno)
    LEFT JOIN {latest_per_subscriber(PAYMENTS)} USING (msno)
    LEFT JOIN {mean_usage(FEBRUARY_LOGS)} USING (msno)
"""

ENGINEERED_TABLE = with_engineered_features(MODELLING_TABLE, "2017-02-28")

_MARCH_LOGS = (
    f"(FROM ({MERGED_LOGS}) WHERE date BETWEEN DATE '2017-03-02' AND DATE '2017-03-31')"
)
NEXT_MONTH_TABLE = f"""
    SELECT * FROM {NEXT_LABELS}
    LEFT JOIN {PROFILES} USING (msno)
    LEFT JOIN {latest_per_subscriber(BOTH_PAYMENTS)} USING (msno)
    LEFT JOIN {mean_usage(_MARCH_LOGS)} USING (msno)
"""

COHORT_PROFILES = f"SELECT * FROM {PROFILES} WHERE {IN_COHORT}"

CLEANED_MEMBERS = f"""
    SELECT * REPLACE ({CLEANED_AGE} AS bd, coalesce(gender, 'not_specified') AS gender),
        (DATE '2017-02-28' - registration_init_time)::INTEGER AS num_days_as_member
    FROM {PROFILES}
"""
