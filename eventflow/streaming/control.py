"""Triggers, waiting and progress for streaming queries."""

from __future__ import annotations

import json
import threading
import time
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener
from pyspark.sql.types import LongType, StringType, StructField, StructType


def with_trigger(writer: DataStreamWriter, trigger_seconds: int | None, available_now: bool) -> DataStreamWriter:
    """``availableNow`` drains what is there and stops; otherwise a fixed processing-time trigger."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{trigger_seconds} seconds")


def stream_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """A session with the settings of ``spark`` whose queries keep their state in ``state_partitions`` parts.

    A stateful query opens and saves every part in every micro-batch, also parts
    that hold nothing, so the number of shuffle partitions that suits a batch job
    may take far longer than the rows do. A query keeps the number of its first
    start. Queries are listened to through the session that they were started in.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return session


def await_all(queries: Sequence[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query stops; if any fails, stop the others and raise its error.

    Two queries fed by one source are independent, so a failure in one would
    otherwise go unnoticed while the other keeps running.
    """
    pending = list(queries)
    while pending:
        for q in list(pending):
            try:
                finished = q.awaitTermination(poll_seconds)
            except StreamingQueryException:
                finished = True
            if finished:
                pending.remove(q)
                error = q.exception()
                if error is not None:
                    for other in pending:
                        other.stop()
                    raise error


def drain(queries: Sequence[StreamingQuery]) -> None:
    """Process everything currently available on running queries, then stop them."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def stop_after_batches(query: StreamingQuery, batches: int, timeout_seconds: float = 600.0) -> None:
    """Stop a running query once it has completed ``batches`` micro-batches, or run out of data."""
    deadline = time.monotonic() + timeout_seconds
    while time.monotonic() < deadline:
        progress = query.lastProgress
        if query.exception() is not None:
            raise query.exception()
        if progress is not None and progress["batchId"] + 1 >= batches:
            break
        status = query.status
        idle = progress is not None and not status["isDataAvailable"] and not status["isTriggerActive"]
        if idle or not query.isActive:
            break
        time.sleep(0.2)
    query.stop()


class ProgressLog(StreamingQueryListener):
    """Every progress report of the queries that run while it listens.

    A query itself keeps only its latest reports, so counts taken from it miss
    the earlier micro-batches of a long run.
    """

    def __init__(self):
        self._reports = defaultdict(list)
        self._ended = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        report = json.loads(event.progress.json)
        with self._changed:
            self._reports[report["runId"]].append(report)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()

    def of(self, query: StreamingQuery, timeout_seconds: float = 120.0) -> list[dict]:
        """All reports of a query that has stopped; its end is reported after them."""
        run = str(query.runId)
        with self._changed:
            if not self._changed.wait_for(lambda: run in self._ended, timeout_seconds):
                raise TimeoutError(f"no end of query run {run} was reported")
            return list(self._reports[run])


@contextmanager
def progress_log(spark: SparkSession) -> Iterator[ProgressLog]:
    """Listen to all queries started inside the block."""
    log = ProgressLog()
    spark.streams.addListener(log)
    try:
        yield log
    finally:
        spark.streams.removeListener(log)


PROGRESS_SCHEMA = StructType(
    [
        StructField("query", StringType()),
        StructField("batch_id", LongType()),
        StructField("input_rows", LongType()),
        StructField("watermark", StringType()),
        StructField("rows_dropped_by_watermark", LongType()),
        StructField("state_rows", LongType()),
    ]
)


def progress_report(spark: SparkSession, name: str, reports: Sequence[dict]) -> DataFrame:
    """One row per micro-batch that a query reported: input rows, watermark and late drops.

    ``rows_dropped_by_watermark`` is Spark's own count of rows its stateful
    operators discarded as later than the watermark in that batch.
    """
    rows = []
    for p in reports:
        ops = p.get("stateOperators") or []
        rows.append(
            (
                name,
                int(p["batchId"]),
                int(p.get("numInputRows") or 0),
                (p.get("eventTime") or {}).get("watermark"),
                sum(int(op.get("numRowsDroppedByWatermark") or 0) for op in ops),
                sum(int(op.get("numRowsTotal") or 0) for op in ops),
            )
        )
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)
