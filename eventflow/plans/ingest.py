"""Backfill ingest: drain the message log into Bronze and stop."""

from __future__ import annotations

from pyspark.sql import SparkSession

from eventflow.sources.messages import MessageLog
from eventflow.streaming.control import await_all, progress_log
from eventflow.streaming.ingest import start_bronze_ingest


def ingest_available(
    spark: SparkSession,
    log: MessageLog,
    bronze_path: str,
    checkpoint_path: str,
    *,
    max_files_per_trigger: int | None = None,
) -> int:
    """Ingest every message not yet recorded in the checkpoint, then stop.

    Uses the streaming ingest with an ``availableNow`` trigger, so a rerun with
    the same checkpoint reads only messages that arrived since. Returns the
    number of messages read.
    """
    with progress_log(spark) as progress:
        query = start_bronze_ingest(
            spark,
            log,
            bronze_path,
            checkpoint_path,
            available_now=True,
            max_files_per_trigger=max_files_per_trigger,
        )
        await_all([query])
        return sum(int(p.get("numInputRows") or 0) for p in progress.of(query))
