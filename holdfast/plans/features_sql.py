"""DuckDB SQL equivalents of the jobs in ``features``."""

from holdfast.plans.datasets_sql import (
    ENGINEERED_TABLE,
    NEXT_MONTH_TABLE,
    with_engineered_features,
)
from holdfast.plans.preprocessing_sql import (
    MEDIAN,
    MODE,
    STANDARDISED,
    impute_columns,
    with_gender_encodings,
)
from holdfast.plans.sampling_sql import rebalanced, with_holdout
from holdfast.plans.shared_sql import format_each
from holdfast.schema import MEANS_LAYOUT, FeatureLayout


def encode_features(source_sql: str, layout: FeatureLayout) -> str:
    return f"""
        WITH subscribers AS ({source_sql}), training AS (FROM subscribers WHERE split = 'train')
        SELECT msno, split, is_churn, {impute_columns(MEDIAN, layout.numeric)},
            {impute_columns(MODE, layout.codes)}, gender_code, gender_onehot
        FROM ({with_gender_encodings("subscribers")})
    """


def standardised(source_sql: str, layout: FeatureLayout) -> str:
    return f"""
        WITH unscaled AS ({source_sql}), training AS (FROM unscaled WHERE split = 'train'),
        shares AS (
            SELECT place, avg(entry) AS share FROM (
                SELECT unnest(gender_onehot) AS entry,
                    generate_subscripts(gender_onehot, 1) AS place
                FROM training)
            GROUP BY place)
        SELECT msno, split, is_churn, {format_each(STANDARDISED, layout.columns)},
            [(gender_onehot[i] - p[i]) / if(p[i] IN (0, 1), 1, sqrt(p[i] * (1 - p[i])))
                FOR i IN generate_series(1, len(p))] AS gender_scaled
        FROM (SELECT *, (SELECT list(share ORDER BY place) FROM shares) AS p FROM unscaled)
    """


_SPLIT_COHORT = with_holdout(ENGINEERED_TABLE, "0.2")

ENCODED_FEATURES = encode_features(_SPLIT_COHORT, MEANS_LAYOUT)

DOWNSAMPLED_TRAINING_ROWS = f"""
    SELECT * EXCLUDE (split) FROM ({rebalanced(ENCODED_FEATURES)}) WHERE split = 'train'
"""

SCALED_FEATURES = standardised(rebalanced(ENCODED_FEATURES), MEANS_LAYOUT)

_BOTH_COHORTS = f"""
    {_SPLIT_COHORT} UNION ALL SELECT *, 'next' FROM ({with_engineered_features(NEXT_MONTH_TABLE, "2017-03-31")})
"""
ENCODED_COHORTS = encode_features(_BOTH_COHORTS, MEANS_LAYOUT)

NEXT_MONTH_FEATURES = (
    f"SELECT * EXCLUDE (split) FROM ({ENCODED_COHORTS}) WHERE split = 'next'"
)

CATEGORY_INDICATORS = f"""
    WITH cells AS (
        SELECT msno, split, unnest(codes) AS code, generate_subscripts(codes, 1) AS place
        FROM (SELECT *, [{", ".join(MEANS_LAYOUT.codes)}] AS codes FROM ({ENCODED_FEATURES}))),
    indicators AS (
        SELECT place, code, (row_number() OVER (ORDER BY place, code) - 1)::INTEGER AS number
        FROM cells WHERE split = 'train' GROUP BY place, code)
    SELECT msno, split, (SELECT count(*) FROM indicators)::INTEGER AS width,
        coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS positions
    FROM cells LEFT JOIN indicators USING (place, code) GROUP BY msno, split
"""
