"""Model insights: contact lists, calibration, feature importance and drift monitoring."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions import scores
from holdfast.learning import families
from holdfast.learning.families import Family
from holdfast.learning.model_store import ModelStore
from holdfast.operators.combining import append_named
from holdfast.operators.drift import compute_psi
from holdfast.operators.metrics import evaluate
from holdfast.operators.ordering import add_row_numbers
from holdfast.operators.preprocessing import GENDER_CODE, GENDER_SCALED
from holdfast.operators.sampling import SEED, NEGATIVE_SAMPLE_FRACTION, sampling_key
from holdfast.plans.features import prepare_next_month, get_or_create_features
from holdfast.plans.scoring import get_or_create_monthly_scores
from holdfast.plans.selection import fit_and_save
from holdfast.plans.totals import build_totals_training_features
from holdfast.schema import KEY, LABEL, MARCH_CUTOFF, TRAIN, VALIDATION
from holdfast.sources.scratch import materialize
from holdfast.sources.workspace import Workspace

INTERPRETED_FAMILIES = (
    families.RANDOM_FOREST,
    families.BOOSTING_DEPTHWISE,
    families.LOGISTIC_REGRESSION,
)


def build_contact_list(scored_df: DataFrame) -> DataFrame:
    """Rank subscribers by descending churn probability, adding ``position`` and ``decile``."""
    ranked_df, n_rows = add_row_numbers(scored_df, [F.desc("probability"), F.asc(KEY)])
    return ranked_df.withColumn(
        "decile", F.expr(f"int((10 * position - 1) div {max(n_rows, 1)} + 1)")
    )


def corrected_probability(fraction: float) -> Column:
    """Correct ``probability`` for training with the negative class downsampled to ``fraction``."""
    probability = F.col("probability")
    return fraction * probability / (fraction * probability + 1 - probability)


def gains_by_decile(
    contacts_df: DataFrame, fraction: float = NEGATIVE_SAMPLE_FRACTION
) -> DataFrame:
    """Compute churn counts, cumulative gains and lift for each decile of a contact list.

    ``expected_churn`` is the sum of ``corrected_probability``.
    """
    deciles_df = contacts_df.groupBy("decile").agg(
        F.count("*").alias("n_subscribers"),
        F.count_if(F.col(LABEL) == 1).alias("n_churn"),
        F.min("probability").alias("min_probability"),
        F.sum(corrected_probability(fraction)).alias("expected_churn"),
    )
    running_window = Window.orderBy("decile")
    total_window = Window.partitionBy()
    captured_pct, contacted_pct = (
        F.try_divide(
            100.0 * F.sum(name).over(running_window), F.sum(name).over(total_window)
        )
        for name in ("n_churn", "n_subscribers")
    )
    return deciles_df.withColumns(
        {"captured_pct": captured_pct, "lift": captured_pct / contacted_pct}
    )


def retention_campaign(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cutoff: date = MARCH_CUTOFF,
    fraction: float = NEGATIVE_SAMPLE_FRACTION,
) -> DataFrame:
    """Build a ranked contact list for the next cohort and return its gains by decile.

    The list is written to the cutoff's partition of ``contact_lists``. Labels never affect ranking.
    """
    work = Workspace(spark, work_dir)
    contacts_df = build_contact_list(
        get_or_create_monthly_scores(work, data_dir, cutoff)
    )
    output_df = contacts_df.select(
        KEY, F.col("position").alias("number"), "decile", "probability"
    )
    work.write(f"contact_lists/cut_off_date={cutoff}", output_df)
    return gains_by_decile(contacts_df, fraction)


def calibration_by_decile(
    contacts_df: DataFrame, fraction: float = NEGATIVE_SAMPLE_FRACTION
) -> DataFrame:
    """Compute expected and observed churn rates and Brier scores for each decile.

    Subscribers without a valid label count towards decile boundaries but not towards the metrics.
    """
    corrected_prob = corrected_probability(fraction)
    label = F.col(LABEL)
    labelled_df = contacts_df.filter(label.isin(0, 1))
    return labelled_df.groupBy("decile").agg(
        F.count("*").alias("n_subscribers"),
        F.avg(corrected_prob).alias("expected_rate"),
        F.avg(label).alias("observed_rate"),
        F.avg((corrected_prob - label) ** 2).alias("brier_score"),
        F.avg((F.col("probability") - label) ** 2).alias("uncorrected_brier_score"),
    )


def probability_calibration(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cutoff: date = MARCH_CUTOFF,
    fraction: float = NEGATIVE_SAMPLE_FRACTION,
) -> DataFrame:
    """Compare expected and observed churn rates for each decile of the contact list."""
    scored_df = get_or_create_monthly_scores(
        Workspace(spark, work_dir), data_dir, cutoff
    )
    return calibration_by_decile(build_contact_list(scored_df), fraction)


def permute_each_feature(
    rows: DataFrame, columns: Sequence[str], seed: int
) -> DataFrame:
    """Expand each row into a baseline (null ``feature``) and one permuted copy per column.

    Each copy takes that column's value from the next subscriber in a random cyclic order.
    A single self-join covers all columns, and rows are exploded only after the join.
    """
    numbered_df, n_rows = add_row_numbers(
        rows.select(KEY, LABEL, *columns), [sampling_key("importance", seed)]
    )
    previous_position = (F.pmod(F.col("position") - 2, max(n_rows, 1)) + 1).alias(
        "position"
    )
    shifted_df = numbered_df.select(previous_position, F.struct(*columns).alias("next"))
    # Avoid a broadcast join: Spark estimates size from Parquet, but rows are far larger in memory.
    joined_df = materialize(numbered_df.join(shifted_df.hint("merge"), "position"))
    exploded_df = joined_df.withColumn("feature", F.explode(F.lit([None, *columns])))
    permuted_columns = [
        F.when(F.col("feature") == name, F.col("next")[name])
        .otherwise(F.col(name))
        .alias(name)
        for name in columns
    ]
    return exploded_df.select(KEY, LABEL, "feature", *permuted_columns)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    seed: int = SEED,
    lineup: Sequence[Family] = INTERPRETED_FAMILIES,
) -> DataFrame:
    """Compute each saved model's permutation feature importance as the drop in validation F1.

    A family that has no saved model is first fitted on the totals features with its defaults.
    """
    work = Workspace(spark, work_dir)
    features = build_totals_training_features(spark, data_dir)
    store = ModelStore(work)
    fit_and_save(
        work, features, [family for family in lineup if not store.has(family.name)]
    )
    columns = [*features.layout.columns, GENDER_SCALED]
    permuted_df = permute_each_feature(features.split(VALIDATION), columns, seed)
    scores_by_model = {
        name: model.score(permuted_df).select(
            "feature", F.col(LABEL).alias("label"), "probability"
        )
        for name, model in store.load_all([family.name for family in lineup]).items()
    }
    metrics_df = evaluate(
        append_named("model_name", scores_by_model),
        ["f1_score"],
        ["model_name", "feature"],
    )
    f1 = F.col("f1_score")
    baseline_f1 = F.max(F.when(F.isnull("feature"), f1)).over(
        Window.partitionBy("model_name")
    )
    importance_df = metrics_df.select(
        "model_name",
        "feature",
        scores.row_count().alias("n_rows"),
        baseline_f1.alias("base_f1"),
        f1.alias("shuffled_f1"),
        (baseline_f1 - f1).alias("importance"),
    )
    return importance_df.dropna(subset="feature").replace(
        GENDER_SCALED, "gender", "feature"
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cutoff: date = MARCH_CUTOFF,
) -> DataFrame:
    """Compute each feature's population stability index (PSI), next cohort versus training split.

    By convention, a PSI below 0.1 means no significant drift, and above 0.25 calls for retraining.
    """
    work = Workspace(spark, work_dir)
    features = get_or_create_features(work, data_dir)
    current_df = prepare_next_month(work, data_dir, features.steps, cutoff)
    layout = features.layout
    categorical_columns = [*layout.codes, GENDER_CODE]
    return compute_psi(
        features.split(TRAIN), current_df, layout.numeric, categorical_columns
    )
