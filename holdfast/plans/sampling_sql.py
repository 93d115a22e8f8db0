"""DuckDB SQL equivalents of the ``sampling`` jobs."""

from holdfast.plans.shared_sql import LABELS, random_rank


def with_holdout(source_sql: str, validation_share: str) -> str:
    return f"""
        SELECT *, if({random_rank("10:holdout")} <= ceil({validation_share} * count(*) OVER ()),
            'validation', 'train') AS split
        FROM ({source_sql}) WHERE is_churn IN (0, 1)
    """


def rebalanced(source_sql: str) -> str:
    return f"""
        SELECT * FROM ({source_sql})
        QUALIFY split <> 'train' OR is_churn = 1
            OR {random_rank("10:downsample", "split, is_churn")}
                <= floor(0.3 * count(*) OVER (PARTITION BY split, is_churn))
    """


HOLDOUT_SPLIT = with_holdout(LABELS, "0.2")

STRATIFIED_FOLDS = f"""
    SELECT *, (({random_rank("10:folds", "is_churn")} - 1) % 5)::INTEGER AS fold
    FROM {LABELS} WHERE is_churn IN (0, 1)
"""
