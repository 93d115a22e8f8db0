"""Every batch job expressible in SQL returns the same columns, types and rows as DuckDB."""

from functools import partial

import pytest

from holdfast.concurrency import run_concurrently
from holdfast.plans import (
    audits,
    audits_sql,
    datasets,
    datasets_sql,
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    insights,
    insights_sql,
    payments,
    payments_sql,
    preprocessing,
    preprocessing_sql,
    sampling,
    sampling_sql,
    totals,
    totals_sql,
    usage,
    usage_sql,
)
from tests.support import assert_matches_sql

JOBS_FOR_ANY_INPUT = {
    audits.class_distribution: audits_sql.CLASS_DISTRIBUTION,
    audits.cohort_coverage: audits_sql.COHORT_COVERAGE,
    audits.key_uniqueness: audits_sql.KEY_COUNTS,
    audits.raw_value_audit: audits_sql.PARSE_STATUS_COUNTS,
    audits.rule_violation_counts: audits_sql.VIOLATION_COUNTS,
    datasets.cohort_members: datasets_sql.COHORT_PROFILES,
    datasets.engineered_dataset: datasets_sql.ENGINEERED_TABLE,
    datasets.member_features: datasets_sql.CLEANED_MEMBERS,
    datasets.model_dataset: datasets_sql.MODELLING_TABLE,
    datasets.next_month_dataset: datasets_sql.NEXT_MONTH_TABLE,
    deliveries.labels_upsert: deliveries_sql.MERGED_LABELS,
    deliveries.latest_payment_upsert: deliveries_sql.MERGED_LATEST_PAYMENTS,
    deliveries.members_csv_roundtrip: deliveries_sql.MEMBERS_AS_TEXT,
    deliveries.payments_typed_ingest: deliveries_sql.INGESTED_PAYMENTS,
    deliveries.price_corrections_merge: deliveries_sql.CORRECTED_PRICES,
    deliveries.user_logs_daily_store: deliveries_sql.DAILY_LOG_SUMMARY,
    deliveries.user_logs_late_merge: deliveries_sql.MERGED_LOGS,
    evaluation.best_candidate: evaluation_sql.BEST_RUNS,
    evaluation.classification_report: evaluation_sql.PER_CLASS_REPORT,
    evaluation.confusion_metrics: evaluation_sql.CONFUSION_METRICS,
    evaluation.cv_summary: evaluation_sql.FOLD_SUMMARY,
    evaluation.hard_label_scores: evaluation_sql.HARD_LABEL_SCORES,
    evaluation.log_loss: evaluation_sql.LOG_LOSS,
    evaluation.overfit_gap: evaluation_sql.OVERFIT_GAP,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.run_results: evaluation_sql.RUN_METRICS,
    evaluation.threshold_sweep: evaluation_sql.SCORES_BY_THRESHOLD,
    exploration.age_summary: exploration_sql.AGE_SUMMARY_STATISTICS,
    exploration.box_outliers: exploration_sql.OUTLIERS,
    exploration.box_stats_by_label: exploration_sql.BOX_STATISTICS,
    exploration.category_counts_by_label: exploration_sql.CATEGORY_COUNTS,
    exploration.dataset_preview: exploration_sql.FIRST_FIVE_SUBSCRIBERS,
    exploration.dataset_profile: exploration_sql.MISSING_VALUES,
    exploration.describe_numeric: exploration_sql.TOTALS_SUMMARY_STATISTICS,
    exploration.incomplete_rows: exploration_sql.INCOMPLETE_ROW_RATE,
    exploration.pair_correlations_by_label: exploration_sql.PAIR_CORRELATIONS,
    exploration.totals_profile: exploration_sql.TOTALS_MISSING_VALUES,
    payments.churn_by_payment_flags: payments_sql.CHURN_BY_PAYMENT_FLAGS,
    payments.latest_payment: payments_sql.LATEST_PAYMENTS,
    payments.latest_payment_as_of: payments_sql.PAYMENTS_KNOWN_AT_CUTOFF,
    payments.negative_discount_payments: payments_sql.OVERPAID_PAYMENTS,
    payments.newest_payments: payments_sql.FIVE_NEWEST_PAYMENTS,
    preprocessing.gender_encoding: preprocessing_sql.ENCODED_GENDERS,
    preprocessing.impute_median: preprocessing_sql.MEDIAN_IMPUTED_LOGS,
    preprocessing.impute_mode: preprocessing_sql.MODE_IMPUTED_PAYMENTS,
    preprocessing.standard_scale: preprocessing_sql.STANDARDISED_LOGS,
    sampling.holdout_split: sampling_sql.HOLDOUT_SPLIT,
    sampling.stratified_folds: sampling_sql.STRATIFIED_FOLDS,
    totals.model_dataset_totals: totals_sql.TOTALS_TABLE,
    totals.totals_three_way_split: totals_sql.THREE_WAY_SPLIT,
    usage.monthly_usage_sums: usage_sql.MARCH_USAGE_SUMS,
    usage.repeated_log_days: usage_sql.DUPLICATE_DAYS,
    usage.usage_means: usage_sql.COHORT_USAGE_MEANS,
    usage.usage_means_backfill: usage_sql.WEEKLY_USAGE_MEANS,
}
JOBS_REQUIRING_TRAINING_ROWS = {
    features.downsampled_train: features_sql.DOWNSAMPLED_TRAINING_ROWS,
    features.encoded_features: features_sql.ENCODED_FEATURES,
    features.next_month_features: features_sql.NEXT_MONTH_FEATURES,
    features.one_hot_categories: features_sql.CATEGORY_INDICATORS,
    features.scaled_training_table: features_sql.SCALED_FEATURES,
    insights.feature_drift: insights_sql.FEATURE_PSI,
    totals.totals_encoded_features: totals_sql.ENCODED_TOTALS,
    totals.totals_training_table: totals_sql.SCALED_TOTALS,
}
ALL_JOBS = JOBS_FOR_ANY_INPUT | JOBS_REQUIRING_TRAINING_ROWS


@pytest.mark.parametrize("job", ALL_JOBS)
def test_job_matches_reference_sql(spark, small_dir, awkward_dir, empty_dir, job):
    data_dirs = {"typical": small_dir, "awkward": awkward_dir}
    if job in JOBS_FOR_ANY_INPUT:
        data_dirs["empty"] = empty_dir

    def check_case(case_name, data_dir):
        try:
            assert_matches_sql(job(spark, data_dir), data_dir, ALL_JOBS[job])
        except Exception as error:
            error.add_note(f"on the {case_name} delivery")
            raise

    run_concurrently(spark, [partial(check_case, *case) for case in data_dirs.items()])
