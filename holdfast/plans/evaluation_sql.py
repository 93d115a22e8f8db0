"""DuckDB SQL equivalents of the jobs in ``evaluation``."""

# Check NaN explicitly: Parquet statistics exclude it, so DuckDB may optimise away the range filter.
IS_VALID_SCORE = (
    "label IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)"
)


def metrics(group_by: str, condition: str = "true") -> str:
    """Build a subquery of all metrics per group of valid scores. AUC uses positives' mid-ranks."""
    return f"""(
        SELECT {group_by}, count(*) AS n_rows,
            count(*) FILTER (label = 1 AND probability > 0.5) AS tp,
            count(*) FILTER (label = 0 AND probability > 0.5) AS fp,
            count(*) FILTER (label = 0 AND probability <= 0.5) AS tn,
            count(*) FILTER (label = 1 AND probability <= 0.5) AS fn,
            tp + fn AS n_positive, tn + fp AS n_negative,
            if(tp = 0, 0, tp / (tp + fp)) AS precision_score,
            if(tp = 0, 0, tp / (tp + fn)) AS recall_score,
            if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score,
            (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
                / nullif(n_positive * n_negative, 0) AS roc_auc,
            avg(-ln(least(greatest(if(label = 1, probability, 1 - probability), 1e-15), 1 - 1e-15)))
                AS log_loss
        FROM (
            SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
            FROM past_scores WHERE {IS_VALID_SCORE} AND {condition}
            WINDOW rising AS (PARTITION BY {group_by} ORDER BY probability))
        GROUP BY {group_by})"""


_METRICS_PER_SPLIT = metrics("run_id, split")
_METRICS_PER_FOLD = metrics("run_id, fold", "split = 'cv' AND fold IS NOT NULL")
ON_VALIDATION = metrics("run_id", "split = 'validation'")

CONFUSION_METRICS = f"""
    SELECT run_id, split, tp, fp, tn, fn, precision_score, recall_score, f1_score FROM {_METRICS_PER_SPLIT}
"""

ROC_AUC = (
    f"SELECT run_id, split, n_positive, n_negative, roc_auc FROM {_METRICS_PER_SPLIT}"
)

LOG_LOSS = f"SELECT run_id, split, n_rows, log_loss FROM {_METRICS_PER_SPLIT}"

HARD_LABEL_SCORES = f"""
    SELECT run_id, split, n_rows, fp + fn AS n_wrong,
        (tp / nullif(n_positive, 0) + tn / nullif(n_negative, 0)) / 2 AS hard_roc_auc,
        -(n_wrong * ln(1e-15) + (tp + tn) * ln(1 - 1e-15)) / n_rows AS hard_log_loss
    FROM {_METRICS_PER_SPLIT}
"""

PER_CLASS_REPORT = f"""
    WITH counts AS {_METRICS_PER_SPLIT},
    classes AS (
        SELECT run_id, split, '1' AS entry, precision_score, recall_score, f1_score,
            n_positive AS support
        FROM counts
        UNION ALL
        SELECT run_id, split, '0', if(tn = 0, 0, tn / (tn + fn)), if(tn = 0, 0, tn / (tn + fp)),
            if(tn = 0, 0, 2 * tn / (2 * tn + fp + fn)), n_negative
        FROM counts)
    SELECT * FROM classes
    UNION ALL
    SELECT run_id, split, 'accuracy', NULL, NULL, (tp + tn) / n_rows, n_rows FROM counts
    UNION ALL
    SELECT run_id, split, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
        sum(support)::BIGINT
    FROM classes GROUP BY run_id, split
    UNION ALL
    SELECT run_id, split, 'weighted avg', weighted_avg(precision_score, support),
        weighted_avg(recall_score, support), weighted_avg(f1_score, support), sum(support)::BIGINT
    FROM classes GROUP BY run_id, split
"""

SCORES_BY_THRESHOLD = f"""
    SELECT run_id, threshold_pct,
        count(*) FILTER (label = 1 AND probability > threshold_pct / 100) AS tp,
        count(*) FILTER (label = 0 AND probability > threshold_pct / 100) AS fp,
        count(*) FILTER (label = 0) - fp AS tn, count(*) FILTER (label = 1) - tp AS fn,
        if(tp = 0, 0, tp / (tp + fp)) AS precision_score,
        if(tp = 0, 0, tp / (tp + fn)) AS recall_score,
        if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score
    FROM (
        SELECT *, unnest(range(5, 100, 5))::INTEGER AS threshold_pct
        FROM past_scores WHERE {IS_VALID_SCORE} AND split = 'validation')
    GROUP BY run_id, threshold_pct
"""

OVERFIT_GAP = f"""
    SELECT run_id, model_name, t.f1_score AS train_f1, v.f1_score AS validation_f1,
        t.f1_score - v.f1_score AS gap
    FROM {metrics("run_id", "split = 'train'")} t JOIN {ON_VALIDATION} v USING (run_id)
    LEFT JOIN model_runs USING (run_id)
"""

FOLD_SUMMARY = f"""
    SELECT run_id, count(*)::INTEGER AS n_folds, avg(f1_score) AS mean_f1,
        stddev_pop(f1_score) AS std_f1, avg(roc_auc) AS mean_roc_auc,
        avg(log_loss) AS mean_log_loss
    FROM {_METRICS_PER_FOLD} GROUP BY run_id
"""

BEST_RUNS = f"""
    SELECT model_name, run_id, params, mean_f1,
        count(*) OVER (PARTITION BY model_name) AS n_candidates
    FROM model_runs JOIN (
        SELECT run_id, avg(f1_score) AS mean_f1 FROM {_METRICS_PER_FOLD}
        WHERE fold BETWEEN 0 AND 4 GROUP BY run_id HAVING count(*) = 5) USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY round(mean_f1, 9) DESC, run_id) = 1
"""

RUN_METRICS = f"""
    SELECT run_id, metric, run_name, params, value
    FROM model_runs JOIN (
        UNPIVOT (
            SELECT run_id, mean_f1 AS mean_cv_f1_score, std_f1 AS std_cv_f1_score,
                f1_score AS validation_f1_score, roc_auc AS validation_auc_roc,
                log_loss AS validation_log_loss
            FROM ({FOLD_SUMMARY}) FULL JOIN {ON_VALIDATION} USING (run_id))
        ON COLUMNS(* EXCLUDE (run_id)) INTO NAME metric VALUE value) USING (run_id)
"""
