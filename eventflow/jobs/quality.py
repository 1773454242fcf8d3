"""Jobs on row rules, quarantine and dedup over Bronze."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.jobs.inputs import ADDED_FIELDS, BRONZE, QUARANTINE, SILVER, TOPIC, load, table_path
from eventflow.operators.dedup import conflicting_versions, duplicates_by_day, first_seen
from eventflow.operators.drift import drift_report
from eventflow.operators.layers import as_quarantine
from eventflow.operators.metrics import daily_quarantine_rate as quarantine_rate_by_day
from eventflow.operators.metrics import PAGE_VIEW, hot_keys, ingest_progress
from eventflow.operators.metrics import late_event_profile as lateness_by_day
from eventflow.operators.metrics import purchases
from eventflow.operators.metrics import quarantine_reason_trend as reasons_by_day
from eventflow.operators.parse import to_bronze
from eventflow.operators.references import Reference, reference_report
from eventflow.operators.rules import (
    REASONS_COLUMN,
    VALID_COLUMN,
    clean,
    first_rejects,
    is_valid,
    reason_counts,
    strict_rules,
    tag_reasons,
)
from eventflow.plans.refine import refine_batch, unquarantined
from eventflow.plans.retention import expire
from eventflow.workspace import run_folder
from eventflow.schema import BRONZE_COLUMNS, QUARANTINE_COLUMNS
from eventflow.sources.lake import quarantine_table, silver_table
from eventflow.sources.tables import Table

# The day a retention run is pinned to, and how long rejects are kept.
RETENTION_AS_OF = dt.date(2026, 3, 31)
RETENTION_DAYS = 180


def tag_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Bronze row with all the rules it breaks and a validity flag."""
    return tag_reasons(load(spark, tables_dir, BRONZE))


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows that break no rule, before dedup, with exactly the Bronze columns."""
    return clean(load(spark, tables_dir, BRONZE)).select(*BRONZE_COLUMNS)


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route rejected Bronze rows to a new quarantine table with reasons and a stamp; return it."""
    bronze = load(spark, tables_dir, BRONZE)
    table = quarantine_table(f"{run_folder(spark, 'quarantine')}/quarantine")
    rejected = as_quarantine(bronze)
    if not rejected.select("kafka_offset").isEmpty():
        table.append(rejected)
    return table.read(spark).select(*BRONZE_COLUMNS, REASONS_COLUMN, VALID_COLUMN, "event_time", "quarantined_ts")


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per reject reason and their share of all Bronze rows."""
    return reason_counts(load(spark, tables_dir, BRONZE))


def quarantine_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight rejected Bronze rows by offset, with their reasons."""
    return first_rejects(load(spark, tables_dir, BRONZE), 8)


def strict_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows checked by the strict rules: required columns, payload, price and clock."""
    return tag_reasons(load(spark, tables_dir, BRONZE), strict_rules()).select(
        "kafka_partition", "kafka_offset", "event_id", REASONS_COLUMN, VALID_COLUMN
    )


def dedup_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-seen clean Bronze row of each event id."""
    return first_seen(clean(load(spark, tables_dir, BRONZE))).select(*BRONZE_COLUMNS)


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date, clean rows that repeat an id already seen at a lower offset."""
    return duplicates_by_day(clean(load(spark, tables_dir, BRONZE)))


def daily_quarantine_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject rate of Bronze per load date."""
    return quarantine_rate_by_day(load(spark, tables_dir, BRONZE))


def late_event_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late events reach the broker, per broker date."""
    return lateness_by_day(load(spark, tables_dir, BRONZE))


def ingest_progress_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets held per broker partition, with repeats and the last load time."""
    return ingest_progress(load(spark, tables_dir, BRONZE))


def key_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five hottest users, products, categories, countries and devices in Bronze, by share of rows."""
    bronze = load(spark, tables_dir, BRONZE)
    return hot_keys(bronze, bronze.count())


def quarantine_reason_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per reason per day in the quarantine history, each message once."""
    return reasons_by_day(load(spark, tables_dir, QUARANTINE))


def quarantine_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep rejects younger than 180 days (as of 2026-03-31) in a new location; return them."""
    target = f"{run_folder(spark, 'retention')}/quarantine"
    expire(load(spark, tables_dir, QUARANTINE), target, RETENTION_AS_OF, RETENTION_DAYS)
    return quarantine_table(target).read(spark)


def quarantine_append_evolving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new Bronze rejects to the quarantine history, skipping messages already there.

    The history is used in place as a read-only seed; new rows go to the
    table's own folder, and the table is read back with the full schema, so
    columns an older writer lacked read as null.
    """
    table = quarantine_table(f"{run_folder(spark, 'quarantine-append')}/quarantine", [table_path(tables_dir, QUARANTINE)])
    return _appended(spark, table, load(spark, tables_dir, BRONZE)).select(*QUARANTINE_COLUMNS)


def _appended(spark: SparkSession, table: Table, bronze: DataFrame) -> DataFrame:
    """The quarantine table after the rejects of ``bronze`` that it lacks were appended, if there are any."""
    new_rejects = unquarantined(as_quarantine(bronze), table.read(spark, added=False)).persist()
    try:
        if not new_rejects.isEmpty():
            table.append(new_rejects)
    finally:
        new_rejects.unpersist()
    return table.read(spark, added=False)


def quarantine_new_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append rejected messages, parsed with the fields that producers have added, to the quarantine history.

    The table gains the new columns, which older rows hold as null.
    """
    run = run_folder(spark, "quarantine-fields")
    table = quarantine_table(f"{run}/quarantine", [table_path(tables_dir, QUARANTINE)], ADDED_FIELDS)
    return _appended(spark, table, to_bronze(load(spark, tables_dir, TOPIC), added_fields=ADDED_FIELDS))


def batch_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the values of the new Bronze batch are distributed unlike those in Silver."""
    batch = first_seen(clean(load(spark, tables_dir, BRONZE)))
    return drift_report(batch, load(spark, tables_dir, SILVER), ["event_type", "category", "country", "device"], ["price", "quantity"])


def conflicting_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows that bring other content under an id that is already taken, with the fields that differ."""
    return conflicting_versions(clean(load(spark, tables_dir, BRONZE)), load(spark, tables_dir, SILVER))


def referential_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine Bronze, then look for events lost between the tables and purchases of products nobody viewed."""
    run = run_folder(spark, "references")
    silver_out = silver_table(f"{run}/silver", [table_path(tables_dir, SILVER)])
    quarantine_out = quarantine_table(f"{run}/quarantine", [table_path(tables_dir, QUARANTINE)])
    bronze = load(spark, tables_dir, BRONZE)
    refine_batch(spark, bronze, silver_out, quarantine_out)
    silver, quarantine = silver_out.read(spark), quarantine_out.read(spark, added=False)
    message = ["kafka_partition", "kafka_offset"]
    # Payloads are compared by digest, which is shorter to shuffle.
    rejected, held = (df.select(*message, F.sha2("event_raw", 256).alias("payload")) for df in (bronze.where(~is_valid()), quarantine))
    bought = purchases(silver).where(F.col("product_id").isNotNull())
    return reference_report(
        [
            Reference("valid_in_silver", clean(bronze), silver, ["event_id"]),
            Reference("rejected_in_quarantine", rejected, held, [*message, "payload"]),
            Reference("silver_in_bronze", silver, bronze, message),
            Reference("purchase_of_known_product", bought, purchases(silver, PAGE_VIEW), ["product_id"]),
        ]
    )
