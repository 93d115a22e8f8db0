"""Joins between potentially skewed event tables and tables with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.schema import KEY
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import materialize_with_size

BROADCAST_LIMIT_BYTES = 8 * 2**20
# Approximate event count at which a key is considered hot. Outside the top 1,000, no key can
# account for more than 0.1% of all events.
HOT_KEY_EVENTS = 10_000
MAX_HOT_KEYS = 1_000
HOT_KEY_SAMPLE_FRACTION = 0.01
SALTS_PER_PARTITION = 16


def restrict_to_cohort(summary: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter to the cohort's subscribers. Duplicate cohort keys do not duplicate rows.

    Aggregate events before calling this: partial aggregation reduces a shared account to one row
    per task, whereas joining first shuffles all its events to a single task.
    """
    return summary.join(cohort.select(KEY), KEY, "left_semi")


def enrich(cohort: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Left-join per-subscriber summaries to the cohort, with nulls for unmatched rows.

    Aggregation already partitions the summaries by subscriber, so only the cohort is shuffled.
    """
    for summary in summaries:
        cohort = cohort.join(summary, KEY, "left")
    return cohort


def join_lookup(
    events: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join events that cannot be pre-aggregated to a lookup table with one row per key.

    The lookup is materialized to measure its size, and broadcast if it is small enough. Otherwise
    events with hot keys are salted, and the matching lookup rows are replicated for every salt.
    ``how`` must be an inner join or one of the left joins.
    """
    lookup, size_bytes = materialize_with_size(lookup)
    keys = list(keys)
    if size_bytes <= BROADCAST_LIMIT_BYTES:
        return events.join(F.broadcast(lookup), keys, how)
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(events.schema[key].dataType) for key in keys]
    )
    hot_hashes = _find_hot_key_hashes(events, key_hash)
    if not hot_hashes:
        return events.join(lookup, keys, how)
    is_hot = key_hash.isin(hot_hashes)
    n_salts = SALTS_PER_PARTITION * get_shuffle_partitions(events.sparkSession)
    # The input partition ID spreads out exact duplicates and is stable across task retries.
    salt = F.pmod(F.hash(*events.columns, F.spark_partition_id()), n_salts)
    salted_events = events.withColumn("salt", F.when(is_hot, salt).otherwise(0))
    salt_values = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    replicated_lookup = lookup.withColumn("salt", F.explode(salt_values))
    return salted_events.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def _find_hot_key_hashes(events: DataFrame, key_hash: Column) -> list[int]:
    """Find hot key hashes by sampling. They affect join performance but not the result."""
    sample_df = events.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    counts = sample_df.groupBy(key_hash.alias("hash")).count()
    hot_keys = counts.filter(F.col("count") >= HOT_KEY_EVENTS * HOT_KEY_SAMPLE_FRACTION)
    return [row.hash for row in hot_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS)]
