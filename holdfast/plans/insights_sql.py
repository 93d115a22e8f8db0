"""DuckDB SQL equivalents of the ``insights`` jobs that do not require a model."""

from holdfast.plans.features_sql import ENCODED_COHORTS
from holdfast.plans.shared_sql import format_each
from holdfast.schema import MEANS_LAYOUT

_FEATURES = (*MEANS_LAYOUT.columns, "gender_code")

FEATURE_PSI = f"""
    WITH cells AS (
        SELECT split, unnest([{format_each("'{0}'", _FEATURES)}]) AS feature,
            unnest([{format_each("{0}::DOUBLE", _FEATURES)}]) AS x
        FROM ({ENCODED_COHORTS}) WHERE split <> 'validation'),
    sorted AS (
        SELECT feature, list(x ORDER BY x) AS xs FROM cells
        WHERE split = 'train' AND feature IN ({format_each("'{0}'", MEANS_LAYOUT.numeric)}) GROUP BY 1),
    tenths AS (
        SELECT feature, [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM sorted),
    bins AS (
        SELECT feature, count(*) FILTER (split = 'train') AS a,
            count(*) FILTER (split = 'next') AS b
        FROM cells LEFT JOIN tenths USING (feature)
        GROUP BY feature, coalesce(len([c FOR c IN cuts IF x - c > 1e-7]), x)),
    shares AS (
        SELECT *, greatest(a / sum(a) OVER own, 1e-4) AS p, greatest(b / sum(b) OVER own, 1e-4) AS q
        FROM bins WINDOW own AS (PARTITION BY feature))
    SELECT feature, sum(a)::BIGINT AS n_train, sum(b)::BIGINT AS n_current, count(*) AS n_bins,
        CASE WHEN sum(b) > 0 THEN sum((q - p) * ln(q / p)) END AS stability_index
    FROM shares GROUP BY feature
"""
