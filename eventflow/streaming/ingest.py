"""Streaming ingest of the message log into Bronze.

Bronze is append-only and map-only: each micro-batch is parsed and stamped in
place and becomes a folder within that of its load date. No shuffle happens,
so throughput scales with source partitions. The folders' names and the
checkpoint make every message land exactly once, also when a query is stopped
mid-batch and restarted from its checkpoint, on the same day or a later one.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.parse import to_bronze
from eventflow.sources.lake import bronze_table
from eventflow.sources.messages import MessageLog, read_message_stream
from eventflow.streaming.batches import BatchAppender
from eventflow.streaming.control import with_trigger

BRONZE_TRIGGER_SECONDS = 10


def start_bronze_ingest(
    spark: SparkSession,
    log: MessageLog,
    bronze_path: str,
    checkpoint_path: str,
    *,
    trigger_seconds: int = BRONZE_TRIGGER_SECONDS,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    query_name: str | None = None,
    load_ts: Column | None = None,
) -> StreamingQuery:
    """Start the ingest query; with ``available_now`` it drains the log and stops.

    ``load_ts`` is the load clock, by default the time of each micro-batch.
    """
    bronze = to_bronze(read_message_stream(spark, log, max_files_per_trigger), load_ts)
    append = BatchAppender(bronze_table(bronze_path), checkpoint_path)
    writer = bronze.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_path)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger_seconds, available_now).start()
