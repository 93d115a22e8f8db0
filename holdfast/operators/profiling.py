"""Data profiling summaries. Each one profiles all of its columns in the same pass."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.lanes import partition_salt
from holdfast.functions.parsing import is_missing, parse
from holdfast.functions.reporting import percent, explode_records
from holdfast.operators.joins import join_lookup
from holdfast.operators.quantiles import (
    QUARTILES,
    unpivot_features,
    quantiles,
    value_counts,
)
from holdfast.schema import KEY, LABEL, Columns
from holdfast.sources.scratch import checkpoint

IQR_MULTIPLIER = 1.5
# Tolerance around the IQR fences, so floating-point error in a mean cannot create an outlier.
FENCE_TOLERANCE = 1e-7
# Quartiles have one row per column and class, so only a corrupt label column exceeds this limit.
MAX_BROADCAST_GROUPS = 10_000
# A theta sketch of 65,536 hashes estimates distinct keys with a standard error of 0.4%.
KEY_SKETCH_BITS = 16
# A KLL sketch of this size has a rank error below 0.02% at 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384


def missing_values(rows: DataFrame) -> DataFrame:
    """Return the data type, null count and null percentage of each column."""
    counts = rows.agg(
        F.count("*").alias("n_rows"),
        F.array(*map(F.count, rows.columns)).alias("present"),
    )
    report = explode_records(
        {
            "column_name": name,
            "data_type": dtype,
            "n_rows": F.col("n_rows"),
            "n_missing": F.col("n_rows") - F.col("present")[index],
        }
        for index, (name, dtype) in enumerate(rows.dtypes)
    )
    return counts.select(report).withColumn(
        "missing_pct", percent("n_missing", "n_rows")
    )


def incomplete_share(rows: DataFrame) -> DataFrame:
    """Return the count and percentage of rows with a null in any column."""
    has_null = F.array_contains(F.array(*map(F.isnull, rows.columns)), True)
    counts = rows.agg(
        F.count("*").alias("n_rows"), F.count_if(has_null).alias("n_incomplete")
    )
    return counts.withColumn("incomplete_pct", percent("n_incomplete", "n_rows"))


def class_shares(rows: DataFrame) -> DataFrame:
    """Return each class's size and percentage. Unlabelled rows count only in the denominator."""
    class_counts = rows.groupBy(LABEL).agg(F.count("*").alias("n_rows"))
    pct = 100.0 * F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())
    return class_counts.withColumn("pct", pct).filter(F.col(LABEL).isNotNull())


def key_counts(rows: DataFrame) -> DataFrame:
    """Compare the row count with the distinct subscriber key count. Null counts as one key."""
    counts = (
        rows.groupBy(KEY)
        .count()
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
            F.count("*").alias("n_keys"),
        )
    )
    return counts.withColumns(
        {
            "key_pct": percent("n_keys", "n_rows"),
            "is_unique": F.col("n_keys") == F.col("n_rows"),
        }
    )


def estimated_key_counts(rows: DataFrame) -> DataFrame:
    """Approximate ``key_counts`` with a theta sketch, without shuffling the keys."""
    # Hash first because the sketch would skip null and empty keys.
    sketch = F.theta_sketch_agg(F.xxhash64(KEY), KEY_SKETCH_BITS)
    partials = rows.groupBy(partition_salt()).agg(
        F.count("*").alias("n"), sketch.alias("sketch")
    )
    counts = partials.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", KEY_SKETCH_BITS)).alias(
            "approx_keys"
        ),
    )
    return counts.withColumn("approx_key_pct", percent("approx_keys", "n_rows"))


def coverage(cohort: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Measure each source's key overlap with the cohort, using per-key counts instead of a join."""
    keys = cohort.select(KEY, F.lit(None).cast("string").alias("source"))
    for name, source_df in sources.items():
        keys = keys.unionByName(source_df.select(KEY, F.lit(name).alias("source")))
    per_key = keys.groupBy(KEY).agg(
        F.bool_or(F.col("source").isNull() & F.col(KEY).isNotNull()).alias("in_cohort"),
        *[F.count_if(F.col("source") == name).alias(name) for name in sources],
    )
    in_cohort = F.col("in_cohort")
    outside_cohort = ~in_cohort & F.col(KEY).isNotNull()
    return per_key.select(
        explode_records(
            {
                "table_name": name,
                "n_rows": F.coalesce(F.sum(name), F.lit(0)),
                "n_cohort_rows": F.coalesce(
                    F.sum(F.when(in_cohort, F.col(name))), F.lit(0)
                ),
                "n_covered": F.count_if(in_cohort & (F.col(name) > 0)),
                "n_uncovered": F.count_if(in_cohort & (F.col(name) == 0)),
                "n_outside_keys": F.count_if(outside_cohort & (F.col(name) > 0)),
            }
            for name in sources
        )
    )


def parse_status_counts(raw_df: DataFrame, columns: Columns) -> DataFrame:
    """Count the missing, unparseable and parseable values in each raw string column."""
    counts = raw_df.select(
        explode_records(
            {
                "column_name": name,
                "n_rows": F.count("*"),
                "n_missing": F.count_if(is_missing(F.col(name))),
                "n_readable": F.count(parse(F.col(name), dtype)),
            }
            for name, dtype in columns.items()
        )
    )
    n_unparseable = F.col("n_rows") - F.col("n_missing") - F.col("n_readable")
    return counts.select(
        "column_name",
        "n_rows",
        "n_missing",
        n_unparseable.alias("n_unreadable"),
        "n_readable",
    )


def violation_counts(rows: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Count the rows checked (condition is not null) and in violation (true) for each rule."""
    return rows.select(
        explode_records(
            {
                "rule": rule,
                "n_rows": F.count("*"),
                "n_checked": F.count(condition),
                "n_violations": F.count_if(condition),
            }
            for rule, condition in violations.items()
        )
    )


def category_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count subscribers per class for each value of the categorical columns, excluding nulls."""
    counts = value_counts(
        rows.filter(F.col(LABEL).isNotNull()), columns, [LABEL], "string"
    )
    return counts.withColumnRenamed("n", "n_subscribers")


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles. Scans ``rows`` twice."""
    stats = rows.select(
        explode_records(
            {
                "feature": name,
                "n": F.count(name),
                "mean_value": F.avg(name),
                "std_value": F.stddev_samp(name),
                "min_value": F.min(name).cast("double"),
                "max_value": F.max(name).cast("double"),
            }
            for name in columns
        )
    )
    quartiles = quantiles(checkpoint(value_counts(rows, columns)), QUARTILES)
    stat_columns = [
        "n",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    ]
    summary = stats.join(quartiles, "feature", "left")
    return summary.select(F.col("feature").alias("column_name"), *stat_columns)


def estimated_quartiles(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate quartiles per class and column with a KLL sketch. Count, min and max are exact."""

    def build_column_stats(name: str) -> dict[str, object]:
        value = F.col(name).cast("double")
        return {
            "feature": name,
            "n": F.count(value),
            "lowest": F.min(value),
            "highest": F.max(value),
            "sketch": F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE),
        }

    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    quartiles = [
        F.kll_sketch_get_quantile_double(merged_sketch, F.lit(prob)).alias(name)
        for name, prob in QUARTILES.items()
    ]
    return (
        rows.groupBy(LABEL, partition_salt())
        .agg(explode_records(map(build_column_stats, columns)))
        .filter(F.col("n") > 0)
        .groupBy("feature", LABEL)
        .agg(
            F.sum("n").alias("n"),
            F.min("lowest").alias("min_value"),
            *quartiles,
            F.max("highest").alias("max_value"),
        )
    )


def _outlier_side() -> Column:
    """Return 'low' or 'high' if ``value`` is outside the ``q1``/``q3`` IQR fences, else null."""
    value = F.col("value")
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return F.when(value < F.col("q1") - margin - FENCE_TOLERANCE, "low").when(
        value > F.col("q3") + margin + FENCE_TOLERANCE, "high"
    )


def _with_quartiles(values: DataFrame, counts: DataFrame) -> DataFrame:
    """Join values to the quartiles of their ``feature`` and class, using checkpointed counts."""
    join_keys = ["feature", LABEL]
    quartiles = quantiles(counts, QUARTILES, [LABEL])
    collected = quartiles.limit(MAX_BROADCAST_GROUPS + 1).toArrow()
    if len(collected) > MAX_BROADCAST_GROUPS:
        return join_lookup(values, quartiles, join_keys, "inner")
    return values.join(
        F.broadcast(values.sparkSession.createDataFrame(collected, quartiles.schema)),
        join_keys,
    )


def box_stats(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per class and column: quartiles, whiskers and outlier count."""
    group_keys = ["feature", LABEL]
    counts = checkpoint(
        value_counts(rows.filter(F.col(LABEL).isNotNull()), columns, [LABEL])
    )
    is_outlier = _outlier_side().isNotNull()
    inlier = F.when(~is_outlier, F.col("value"))
    return (
        _with_quartiles(counts, counts)
        .groupBy(*group_keys, *QUARTILES)
        .agg(
            F.sum("n").alias("n"),
            F.least(F.min(inlier), "q1").alias("whisker_low"),
            F.greatest(F.max(inlier), "q3").alias("whisker_high"),
            F.sum(F.when(is_outlier, F.col("n")).otherwise(0)).alias("n_outliers"),
        )
        .select(
            *group_keys, "n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers"
        )
    )


def find_outliers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return subscriber values outside the IQR fences of their class. Scans ``rows`` twice."""
    group_keys = ["feature", LABEL]
    labelled = rows.filter(F.col(LABEL).isNotNull())
    counts = checkpoint(value_counts(labelled, columns, [LABEL]))
    return (
        _with_quartiles(unpivot_features(labelled, columns, [KEY, LABEL]), counts)
        .select(KEY, *group_keys, "value", _outlier_side().alias("side"))
        .filter(F.col("side").isNotNull())
    )


def column_ranges(rows: DataFrame) -> DataFrame:
    """Return each column's data type and null count, plus min and max for numeric columns."""

    def build_column_stats(name: str, dtype: str) -> dict[str, object]:
        is_numeric = dtype in ("int", "bigint", "double")
        numeric_value = (F.col(name) if is_numeric else F.lit(None)).cast("double")
        return {
            "column_name": name,
            "data_type": dtype,
            "n_rows": F.count("*"),
            "n_missing": F.count_if(F.isnull(name)),
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
        }

    return rows.select(
        explode_records(build_column_stats(*column) for column in rows.dtypes)
    )


def pair_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson correlation per class and column pair, over rows where both are non-null.

    The result is null if either column is constant. Each task aggregates its rows into running
    moments per pair, which are numerically stable with extreme values. Only these are shuffled.
    """
    names = sorted(columns)
    pairs = ", ".join(
        f"struct({i} AS i, {j} AS j)" for i, j in combinations(range(len(names)), 2)
    )
    values = F.array(*names).cast("array<double>").alias("row")
    paired = (
        rows.select(LABEL, values)
        .select("*", F.expr(f"inline(array({pairs}))"))
        .selectExpr(LABEL, "i", "j", "row[i] AS a", "row[j] AS b")
    )
    a = F.when(F.isnotnull("b"), F.col("a"))
    b = F.when(F.isnotnull("a"), F.col("b"))
    stddev_product = F.stddev_pop(a) * F.stddev_pop(b)
    clipped_corr = F.greatest(
        F.least(F.covar_pop(a, b) / stddev_product, F.lit(1.0)), F.lit(-1.0)
    )
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b)) & (stddev_product > 0)
    return (
        paired.filter(F.col(LABEL).isNotNull())
        .groupBy(LABEL, "i", "j")
        .agg(
            F.lit(names)[F.col("i")].alias("column_a"),
            F.lit(names)[F.col("j")].alias("column_b"),
            F.count(a).alias("n"),
            F.when(both_vary, clipped_corr).alias("correlation"),
        )
        .drop("i", "j")
    )
