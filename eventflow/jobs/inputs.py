"""The standard input tables of a deployment folder, read with their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.schema import bronze_schema, message_schema, quarantine_schema, silver_schema
from eventflow.sources.messages import MessageLog

TOPIC = "topic_messages"
BRONZE = "bronze_events"
SILVER = "silver_events"
QUARANTINE = "quarantine_history"

# Text fields that producers have added to their payloads since the tables were laid out.
ADDED_FIELDS = ("app_version", "campaign")

_SCHEMAS = {
    TOPIC: message_schema,
    BRONZE: bronze_schema,
    SILVER: silver_schema,
    QUARANTINE: quarantine_schema,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, read with its explicit schema."""
    return spark.read.schema(_SCHEMAS[name]()).parquet(table_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """A path a file stream can read one table from, whether it is stored as a file or a folder.

    A file stream lists a folder or a glob; a bare file is neither, so the
    table path is given as a glob that matches it.
    """
    return table_path(tables_dir, name) + "*"


def message_log(tables_dir: str) -> MessageLog:
    """The exported message log as a replayable file source."""
    return MessageLog(path=stream_path(tables_dir, TOPIC))
