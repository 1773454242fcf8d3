"""The tables of a deployment: their schemas, partitioning and read options."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import StringType, StructField, StructType

from eventflow.schema import (
    bronze_schema,
    campaigns_schema,
    funnel_schema,
    quarantine_schema,
    retention_schema,
    sales_schema,
    sessions_schema,
    silver_schema,
)
from eventflow.sources.tables import Table


def bronze_table(path: str) -> Table:
    """Bronze: append-only, partitioned by load date."""
    return Table(path, bronze_schema(), partition_by=("ingest_date",))


def silver_table(path: str, seed_paths: Sequence[str] = ()) -> Table:
    """Silver: one row per ``event_id``, partitioned by load date."""
    return Table(path, silver_schema(), partition_by=("ingest_date",), seed_paths=tuple(seed_paths))


def quarantine_table(path: str, seed_paths: Sequence[str] = (), added_fields: Sequence[str] = ()) -> Table:
    """Quarantine: unpartitioned, and free to gain columns that producers add.

    ``added_fields`` are text fields that the table is known to have by now.

    Streaming micro-batches live in subfolders, so it is read recursively.
    """
    options = {"recursiveFileLookup": "true"}
    schema = StructType(quarantine_schema().fields + [StructField(name, StringType()) for name in added_fields])
    return Table(path, schema, seed_paths=tuple(seed_paths), read_options=options, evolving=True)


def sales_table(path: str) -> Table:
    """Gold daily sales by category, partitioned by ``event_date``."""
    return Table(path, sales_schema(), partition_by=("event_date",))


def funnel_table(path: str, by_date: bool = False) -> Table:
    """Gold daily funnel: one small file, or a partition per ``event_date`` where single days are renewed."""
    return Table(path, funnel_schema(), partition_by=("event_date",) if by_date else ())


def sessions_table(path: str) -> Table:
    """Gold shopping sessions, unpartitioned."""
    return Table(path, sessions_schema())


def retention_table(path: str) -> Table:
    """Gold weekly retention, unpartitioned."""
    return Table(path, retention_schema())


def campaigns_table(path: str) -> Table:
    """Gold sales per campaign, unpartitioned."""
    return Table(path, campaigns_schema())
