"""Jobs that build and write the tables with one row per subscriber."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast import schema
from holdfast.concurrency import run_concurrently
from holdfast.functions import subscriber
from holdfast.operators.features import engineer_features
from holdfast.operators.joins import restrict_to_cohort
from holdfast.operators.payments import filter_overpaid
from holdfast.plans.subscribers import (
    join_sources,
    read_member_profiles,
    build_modelling_table,
    build_next_month_table,
)
from holdfast.schema import FEBRUARY_CUTOFF, KEY, MARCH_CUTOFF, USAGE_WINDOW_DAYS
from holdfast.sources.exports import InputError, read_export
from holdfast.sources.scratch import checkpoint
from holdfast.sources.workspace import Workspace

MODELLING_TABLE = "model_dataset"
MODELLING_OUTPUTS = (
    "cohort_members",
    "latest_payments",
    "usage_summary",
    MODELLING_TABLE,
)
ENGINEERED_TABLE = "engineered_dataset"
NEGATIVE_DISCOUNTS = "negative_discounts"
# Stored in the table directory so a rebuilt table never inherits a stale cutoff. Readers skip the
# file because of its underscore prefix.
_CUTOFF_METADATA_PATH = f"{MODELLING_TABLE}/_cutoff.json"

log = logging.getLogger(__name__)


def model_dataset(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cutoff: date = FEBRUARY_CUTOFF,
    window_days: int = USAGE_WINDOW_DAYS,
) -> DataFrame:
    """Join each labelled subscriber to their profile, latest payment and recent usage.

    Writes the result and its three component tables as CSV. Each export is read once and reduced
    to one row per subscriber before any join.
    """
    work = Workspace(spark, work_dir)
    joined = checkpoint(join_sources(spark, data_dir, cutoff, window_days))
    tables = [
        joined.filter("has_profile").select(KEY, *schema.PROFILE_COLUMNS),
        joined.filter("has_payment").select(KEY, *schema.PAYMENT_COLUMNS),
        joined.filter("has_usage").select(KEY, *schema.USAGE_MEAN_COLUMNS),
        joined.select(*schema.MODELLING_COLUMNS),
    ]
    run_concurrently(
        spark,
        [partial(work.write_csv, *output) for output in zip(MODELLING_OUTPUTS, tables)],
    )
    work.write_json(_CUTOFF_METADATA_PATH, cutoff.isoformat())
    return get_or_create_modelling_table(work, data_dir)


def read_stored_cutoff(work: Workspace) -> date | None:
    """Return the stored modelling table's cutoff, or None if the table is missing or incomplete."""
    iso_cutoff = work.has(MODELLING_TABLE) and work.read_json(_CUTOFF_METADATA_PATH)
    return date.fromisoformat(iso_cutoff) if iso_cutoff else None


def get_or_create_modelling_table(
    work: Workspace, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Return the workspace's modelling table, building it from the exports if it is missing.

    Raises ``InputError`` if the stored cutoff differs, since its usage covers a different window.
    """
    stored_cutoff = read_stored_cutoff(work)
    cutoff = cutoff or stored_cutoff or FEBRUARY_CUTOFF
    if not stored_cutoff:
        work.write_csv(
            MODELLING_TABLE, build_modelling_table(work.spark, data_dir, cutoff)
        )
        work.write_json(_CUTOFF_METADATA_PATH, cutoff.isoformat())
    elif stored_cutoff != cutoff:
        raise InputError(
            f"{work.path(MODELLING_TABLE)} has the cutoff {stored_cutoff}, not {cutoff}"
        )
    return work.read_subscriber_csv(MODELLING_TABLE, schema.MODELLING_COLUMNS)


def list_negative_discounts(work: Workspace, name: str, rows: DataFrame) -> None:
    """Write the rows whose list price needs correcting, with their count in a JSON sidecar file."""
    n_rows = work.write(name, filter_overpaid(rows)).count()
    work.write_json(f"{name}.json", {"n_rows": n_rows})
    log.info("%d rows have a negative discount; see %s", n_rows, work.path(name))


def engineered_dataset(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cutoff: date | None = None,
) -> DataFrame:
    """Correct list prices, derive discount and tenure, and clean ages in the modelling table.

    Writes the result as CSV, and the rows that needed a price correction as ``negative_discounts``.
    Usage and tenure share one cutoff, which defaults to the stored table's, or else to February's.
    """
    work = Workspace(spark, work_dir)
    table = get_or_create_modelling_table(work, data_dir, cutoff)
    writes = [
        partial(list_negative_discounts, work, NEGATIVE_DISCOUNTS, table),
        partial(
            work.write_csv,
            ENGINEERED_TABLE,
            engineer_features(table, read_stored_cutoff(work)),
        ),
    ]
    run_concurrently(spark, writes)
    return get_or_create_engineered_table(work, data_dir)


def get_or_create_engineered_table(work: Workspace, data_dir: str) -> DataFrame:
    """Return the workspace's engineered table, building it first if it is missing."""
    if not work.has(ENGINEERED_TABLE):
        work.write_csv(
            ENGINEERED_TABLE, load_or_compute_engineered_table(work, data_dir)
        )
    return load_or_compute_engineered_table(work, data_dir)


def load_or_compute_engineered_table(work: Workspace, data_dir: str) -> DataFrame:
    """Load the engineered table or compute it from the latest stored stage, without writing."""
    if work.has(ENGINEERED_TABLE):
        return work.read_subscriber_csv(ENGINEERED_TABLE, schema.FEATURE_COLUMNS)
    if cutoff := read_stored_cutoff(work):
        return engineer_features(get_or_create_modelling_table(work, data_dir), cutoff)
    return engineer_features(build_modelling_table(work.spark, data_dir))


def next_month_dataset(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cutoff: date = MARCH_CUTOFF,
    window_days: int = USAGE_WINDOW_DAYS,
) -> DataFrame:
    """Build the modelling table for the next cohort from both deliveries.

    The second delivery's logs are upserted into the first's by subscriber-day, and resent log rows
    are deduplicated. The table is written to its cutoff date partition, alongside earlier months.
    """
    table = build_next_month_table(spark, data_dir, cutoff, window_days)
    return Workspace(spark, work_dir).write(
        f"monthly_datasets/cut_off_date={cutoff}", table
    )


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed profiles of the labelled subscribers found in the members table."""
    cohort = read_export(spark, data_dir, schema.LABELS)
    return restrict_to_cohort(read_member_profiles(spark, data_dir), cohort)


def member_features(
    spark: SparkSession, data_dir: str, *, cutoff: date = FEBRUARY_CUTOFF
) -> DataFrame:
    """Clean age and gender and derive tenure for every member, labelled or not."""
    return read_member_profiles(spark, data_dir).withColumns(
        {
            "bd": subscriber.cleaned_age(),
            "gender": subscriber.gender_or_default(),
            "num_days_as_member": subscriber.tenure_days(cutoff),
        }
    )
