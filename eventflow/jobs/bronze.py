"""Jobs on raw messages and Bronze rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.timecols import millis_to_date, millis_to_timestamp
from eventflow.jobs.inputs import BRONZE, SILVER, TOPIC, load, message_log
from eventflow.operators.dedup import first_seen
from eventflow.operators.metrics import PURCHASE, sales_by_category_daily
from eventflow.operators.parse import encode_messages, malformed_messages, parse_messages
from eventflow.operators.rules import clean
from eventflow.plans.ingest import ingest_available
from eventflow.sources.lake import bronze_table
from eventflow.workspace import run_folder
from eventflow.sources.messages import write_messages
from eventflow.streaming.control import drain
from eventflow.streaming.ingest import start_bronze_ingest


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as typed event columns, the raw payload and its broker position."""
    return parse_messages(load(spark, tables_dir, TOPIC))


def parse_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload does not parse cleanly, with what is wrong with each."""
    return malformed_messages(load(spark, tables_dir, TOPIC))


def event_time_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time and UTC event date derived from producer milliseconds, per Bronze row."""
    return load(spark, tables_dir, BRONZE).select(
        "kafka_partition",
        "kafka_offset",
        "event_ts",
        millis_to_timestamp("event_ts").alias("event_time"),
        millis_to_date("event_ts").alias("event_date"),
    )


def publish_keyed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver events encoded as keyed JSON messages, written to a message folder and read back."""
    folder = f"{run_folder(spark, 'publish')}/messages"
    write_messages(encode_messages(load(spark, tables_dir, SILVER)), path=folder)
    return spark.read.schema("key string, value string").parquet(folder)


def ingest_bronze_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the whole message log into a new Bronze table, then return that table."""
    run = run_folder(spark, "ingest-batch")
    ingest_available(spark, message_log(tables_dir), f"{run}/bronze", f"{run}/_checkpoints/bronze")
    return bronze_table(f"{run}/bronze").read(spark)


def ingest_bronze_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the continuous ingest (10-second trigger) until it has consumed the log; return Bronze."""
    run = run_folder(spark, "ingest-stream")
    query = start_bronze_ingest(spark, message_log(tables_dir), f"{run}/bronze", f"{run}/_checkpoints/bronze")
    drain([query])
    return bronze_table(f"{run}/bronze").read(spark)


def revenue_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per category straight from raw messages, ignoring bad and duplicate events.

    Parse, drop rows that break a rule, keep the first-seen copy of each id,
    then aggregate purchases. Nothing is written.
    """
    events = clean(parse_messages(load(spark, tables_dir, TOPIC)))
    # Only first-seen purchases reach the sales, so other rows need only their
    # id, position and type to take part in the dedup: their other columns are
    # nulled to keep the dedup shuffle small.
    is_purchase = F.col("event_type") == F.lit(PURCHASE)
    slim = events.select(
        "event_id",
        "kafka_offset",
        "kafka_partition",
        "event_type",
        *[F.when(is_purchase, F.col(c)).alias(c) for c in ("category", "price", "quantity", "user_id", "event_ts")],
    )
    return sales_by_category_daily(first_seen(slim))
