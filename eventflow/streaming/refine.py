"""Streaming refine of Bronze: two independent branches over one Bronze stream.

Clean branch: row rules, ``event_time`` from producer time, a 60-minute
event-time watermark and ``dropDuplicatesWithinWatermark`` on ``event_id``
(state is bounded by the watermark). The rows left are collected in a pending
table. A query of its own with a longer trigger merges what is pending into
Silver, insert-only. So Silver's keys are read once per merge, not in every
micro-batch, and the merge catches duplicates whose dedup state has expired.

Rejected branch: every rejected row with its reasons, no dedup and no
watermark, appended to quarantine.

Late rows (event time at or before the watermark) are dropped by the dedup
operator and reach neither table; Spark counts them per batch
(``numRowsDroppedByWatermark``) and a batch refine recovers them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.dedup import first_seen
from eventflow.operators.layers import as_quarantine, as_silver, with_event_time
from eventflow.operators.merge import insert_only
from eventflow.operators.parse import to_bronze
from eventflow.operators.rules import DEFAULT_RULES, Rule, clean
from eventflow.schema import BRONZE_COLUMNS, bronze_schema
from eventflow.sources.messages import MessageLog, read_message_stream
from eventflow.sources.tables import Table
from eventflow.streaming.batches import BatchAppender
from eventflow.streaming.control import await_all, with_trigger

REFINE_TRIGGER_SECONDS = 15
MERGE_TRIGGER_SECONDS = 600
WATERMARK_MINUTES = 60

# Ids that are no real ids but may stand on a large share of the rows, and into
# how many parts the dedup deals the rows of each.
SHARED_IDS = ("",)
SHARED_ID_PARTS = 256


def read_bronze_stream(
    spark: SparkSession, bronze_path: str, max_files_per_trigger: int | None = None, options: dict | None = None
) -> DataFrame:
    """Bronze as a stream: existing files first, then each new append."""
    reader = spark.readStream.schema(bronze_schema()).format("parquet").options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Partition folders outside the schema would add columns; keep exactly Bronze's.
    return reader.load(bronze_path).select(*BRONZE_COLUMNS)


def dedup_part(key: str = "event_id", shared_ids: Sequence[str] = SHARED_IDS) -> Column:
    """Which part of its id's rows a row belongs to: 0, but for shared ids, which are dealt by message position."""
    position = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(SHARED_ID_PARTS)).cast("int")
    return F.when(F.col(key).isin(*shared_ids), position).otherwise(0)


def watermark_dedup(
    clean_rows: DataFrame,
    watermark_minutes: int = WATERMARK_MINUTES,
    key: str = "event_id",
    shared_ids: Sequence[str] = SHARED_IDS,
) -> DataFrame:
    """Drop repeats of ``key`` seen within the watermark; state older than it is evicted.

    All rows of an id meet in one state partition. An id on a large share of
    the rows would make that partition hot, so the rows of ``shared_ids`` are
    dealt into parts and only deduplicated within each. A few copies of such an
    id pass, for the merge to catch.
    """
    return (
        with_event_time(clean_rows)
        .withWatermark("event_time", f"{watermark_minutes} minutes")
        .withColumn("_part", dedup_part(key, shared_ids))
        .dropDuplicatesWithinWatermark([key, "_part"])
        .drop("_part")
    )


def silver_merge_batch(silver: Table, key: str = "event_id") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each micro-batch insert-only into Silver.

    Empty batches are skipped. Rows are deduplicated first-seen within the
    batch; the first non-empty batch creates Silver when it does not exist. A
    batch that Spark repeats after a failure finds its ids in Silver and
    inserts nothing twice.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        candidates = as_silver(first_seen(batch.select(*BRONZE_COLUMNS)))
        if silver.exists(spark):
            candidates = insert_only(candidates, silver.read(spark), key, probe=batch.select(key))
        silver.append(candidates)

    return merge


def pending_table(path: str) -> Table:
    """Clean rows on their way into Silver, one folder per micro-batch. Merged folders may be removed by age."""
    return Table(path, bronze_schema(), read_options={"recursiveFileLookup": "true"})


def start_collect_query(
    clean_rows: DataFrame,
    pending: Table,
    checkpoint_path: str,
    *,
    trigger_seconds: int = REFINE_TRIGGER_SECONDS,
    available_now: bool = False,
) -> StreamingQuery:
    """Append a stream of clean rows to the pending table; Silver is not read."""
    writer = clean_rows.writeStream.foreachBatch(BatchAppender(pending, checkpoint_path)).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, trigger_seconds, available_now).start()


def start_merge_query(
    spark: SparkSession,
    pending: Table,
    silver: Table,
    checkpoint_path: str,
    *,
    trigger_seconds: int = MERGE_TRIGGER_SECONDS,
    available_now: bool = False,
) -> StreamingQuery:
    """Merge what has been pending since the last merge into Silver, as one batch."""
    if not pending.exists(spark):
        pending.append(spark.createDataFrame([], pending.schema))
    rows = spark.readStream.schema(pending.schema).format(pending.format).options(**pending.read_options).load(pending.path)
    writer = rows.writeStream.foreachBatch(silver_merge_batch(silver)).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, trigger_seconds, available_now).start()


def start_quarantine_query(
    bronze_stream: DataFrame,
    quarantine: Table,
    checkpoint_path: str,
    *,
    rules: Sequence[Rule] = DEFAULT_RULES,
    trigger_seconds: int = REFINE_TRIGGER_SECONDS,
    available_now: bool = False,
) -> StreamingQuery:
    """Rejected branch: every rejected row with reasons, appended per micro-batch.

    Columns that the stream has beyond Bronze's are kept, so the table gains them.
    """
    rejected = as_quarantine(bronze_stream, None, rules)
    writer = rejected.writeStream.foreachBatch(BatchAppender(quarantine, checkpoint_path)).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, trigger_seconds, available_now).start()


def start_message_quarantine(
    spark: SparkSession, log: MessageLog, quarantine: Table, checkpoint_path: str, added_fields: Sequence[str] = (), **settings
) -> StreamingQuery:
    """Quarantine bad messages straight from the log, for deployments that watch producers before Bronze.

    A query restarted from its checkpoint may be given ``added_fields``: the
    table gains them as columns, and rows from before hold nulls there.
    """
    bronze = to_bronze(read_message_stream(spark, log), added_fields=added_fields)
    return start_quarantine_query(bronze, quarantine, checkpoint_path, **settings)


@dataclass(frozen=True)
class RefineQueries:
    """The queries of a running refine; ``merge`` is missing where the caller merges after the others have ended."""

    clean: StreamingQuery
    quarantine: StreamingQuery
    merge: StreamingQuery | None = None

    def all(self) -> list[StreamingQuery]:
        return [q for q in (self.clean, self.quarantine, self.merge) if q is not None]


@dataclass(frozen=True)
class StreamRefine:
    """A streaming refine of one Bronze location: its tables, its checkpoints and its settings.

    Checkpoints and the pending table lie under ``work``, which must stay the
    same from one start to the next.
    """

    bronze_path: str
    silver: Table
    quarantine: Table
    work: str
    rules: Sequence[Rule] = DEFAULT_RULES
    watermark_minutes: int = WATERMARK_MINUTES
    max_files_per_trigger: int | None = None

    @property
    def pending(self) -> Table:
        return pending_table(f"{self.work}/pending")

    def start_branches(self, spark: SparkSession, trigger_seconds: int = REFINE_TRIGGER_SECONDS, available_now: bool = False) -> RefineQueries:
        """Start the clean and the rejected branch, each with its own checkpoint."""
        when = {"trigger_seconds": trigger_seconds, "available_now": available_now}
        bronze = read_bronze_stream(spark, self.bronze_path, self.max_files_per_trigger)
        deduped = watermark_dedup(clean(bronze, self.rules), self.watermark_minutes)
        collecting = start_collect_query(deduped, self.pending, f"{self.work}/clean", **when)
        rejecting = start_quarantine_query(bronze, self.quarantine, f"{self.work}/quarantine", rules=self.rules, **when)
        return RefineQueries(collecting, rejecting)

    def start_merge(self, spark: SparkSession, trigger_seconds: int = MERGE_TRIGGER_SECONDS, available_now: bool = False) -> StreamingQuery:
        """Start merging pending rows into Silver."""
        return start_merge_query(
            spark, self.pending, self.silver, f"{self.work}/merge", trigger_seconds=trigger_seconds, available_now=available_now
        )

    def start(self, spark: SparkSession, trigger_seconds: int = REFINE_TRIGGER_SECONDS, merge_seconds: int = MERGE_TRIGGER_SECONDS) -> RefineQueries:
        """Start all three queries, to run until they are stopped."""
        branches = self.start_branches(spark, trigger_seconds)
        return RefineQueries(branches.clean, branches.quarantine, self.start_merge(spark, merge_seconds))

    def run_available(self, spark: SparkSession) -> RefineQueries:
        """Refine all that Bronze holds by now, merge it into Silver, and stop."""
        branches = self.start_branches(spark, available_now=True)
        await_all(branches.all())
        merge = self.start_merge(spark, available_now=True)
        await_all([merge])
        return RefineQueries(branches.clean, branches.quarantine, merge)
