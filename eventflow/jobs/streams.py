"""Streaming jobs over Bronze, each run to completion and then read back.

Queries whose trigger is part of the job (the quarantine sink's 15 seconds)
run with it until everything available is processed; the others drain the
source with ``availableNow`` in the same micro-batches. Each job returns what
was written, so it can be compared with the equivalent batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.jobs.inputs import BRONZE, SILVER, stream_path, table_path
from eventflow.operators.dedup import first_seen
from eventflow.operators.layers import with_event_time
from eventflow.operators.rules import REASONS_COLUMN, VALID_COLUMN, clean
from eventflow.workspace import run_folder
from eventflow.schema import BRONZE_COLUMNS
from eventflow.streaming.control import await_all, drain, progress_log
from eventflow.sources.lake import quarantine_table, silver_table
from eventflow.streaming.refine import (
    StreamRefine,
    pending_table,
    read_bronze_stream,
    start_collect_query,
    start_merge_query,
    start_quarantine_query,
    watermark_dedup,
)


def _refine(tables_dir: str, run: str) -> StreamRefine:
    silver = silver_table(f"{run}/silver", [table_path(tables_dir, SILVER)])
    return StreamRefine(stream_path(tables_dir, BRONZE), silver, quarantine_table(f"{run}/quarantine"), f"{run}/_work")


def refine_silver_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming refine of Bronze into Silver (seeded with the given Silver) and quarantine.

    Returns the final Silver table.
    """
    refine = _refine(tables_dir, run_folder(spark, "refine-stream"))
    refine.run_available(spark)
    return refine.silver.read(spark)


def stream_dedup_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean Bronze rows deduplicated on ``event_id`` within a 60-minute event-time watermark.

    Returns the stream's rows with ``event_time``, one per id.
    """
    run = run_folder(spark, "stream-dedup")
    deduped = watermark_dedup(clean(read_bronze_stream(spark, stream_path(tables_dir, BRONZE))))
    pending = pending_table(f"{run}/deduped")
    await_all([start_collect_query(deduped, pending, f"{run}/_checkpoints/dedup", available_now=True)])
    return with_event_time(first_seen(pending.read(spark)))


def stream_merge_microbatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean Bronze rows collected and merged batch by batch into Silver by ``event_id``; final Silver ids."""
    run = run_folder(spark, "stream-merge")
    silver = silver_table(f"{run}/silver", [table_path(tables_dir, SILVER)])
    pending = pending_table(f"{run}/pending")
    rows = clean(read_bronze_stream(spark, stream_path(tables_dir, BRONZE)))
    await_all([start_collect_query(rows, pending, f"{run}/_checkpoints/collect", available_now=True)])
    await_all([start_merge_query(spark, pending, silver, f"{run}/_checkpoints/merge", available_now=True)])
    return silver.read(spark).select("event_id", "event_type", "user_id")


def stream_quarantine_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected Bronze rows streamed to a new quarantine table; the final table."""
    run = run_folder(spark, "stream-quarantine")
    quarantine = quarantine_table(f"{run}/quarantine")
    bronze = read_bronze_stream(spark, stream_path(tables_dir, BRONZE))
    drain([start_quarantine_query(bronze, quarantine, f"{run}/_checkpoints/quarantine")])
    return quarantine.read(spark).select(*BRONZE_COLUMNS, REASONS_COLUMN, VALID_COLUMN, "event_time", "quarantined_ts")


def stream_fanout_two_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both refine branches as two queries over one Bronze stream; what each one did.

    One row per branch: micro-batches run, input rows read, and rows in its
    table at the end (Silver includes the given Silver).
    """
    refine = _refine(tables_dir, run_folder(spark, "fanout"))
    with progress_log(spark) as log:
        queries = refine.run_available(spark)
        reports = [log.of(query) for query in (queries.clean, queries.quarantine)]
    rows = []
    for branch, progress, table in zip(("silver", "quarantine"), reports, (refine.silver, refine.quarantine), strict=True):
        read = [int(p.get("numInputRows") or 0) for p in progress]
        rows.append((branch, sum(n > 0 for n in read), sum(read), table.read(spark).count()))
    return spark.createDataFrame(rows, "branch string, batches bigint, input_rows bigint, table_rows bigint")
