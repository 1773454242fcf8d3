"""Streaming queries on small multi-file inputs written by the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventflow.operators.layers import as_quarantine, as_silver
from eventflow.operators.rules import clean
from eventflow.plans.ingest import ingest_available
from eventflow.sources.lake import bronze_table, quarantine_table, silver_table
from eventflow.schema import BRONZE_COLUMNS, bronze_schema, message_schema
from eventflow.sources.messages import MessageLog
from eventflow.streaming.batches import BatchAppender, batch_name
from eventflow.streaming.control import await_all, progress_report, stop_after_batches
from eventflow.streaming.ingest import start_bronze_ingest
from eventflow.streaming.refine import StreamRefine, dedup_part, read_bronze_stream, watermark_dedup

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
BASE_MS = int(BASE.timestamp() * 1000)


def _write_batches(spark, folder, batches, schema):
    """One Parquet file per batch, with increasing modification times so a stream reads them in order."""
    for i, rows in enumerate(batches):
        path = f"{folder}/batch={i:03d}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + i
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (stamp, stamp))


def _bronze_row(event_id, minute, offset, event_type="page_view", user="u1", price=1.0):
    """A made-up Bronze row for the test, ``minute`` minutes after the base time."""
    return (
        event_id, event_type, user, "s", "p", "c", price, 1, "FR", "mobile", BASE_MS + minute * 60_000,
        "{}", BASE, 0, offset, BASE, BASE.date(),
    )


def _dedup_trace(spark, scratch_dir, batches):
    source = f"{scratch_dir}/bronze"
    _write_batches(spark, source, batches, bronze_schema())
    emitted = []

    def collect(batch, batch_id):
        emitted.append(sorted(r["event_id"] for r in batch.collect()))

    stream = watermark_dedup(clean(read_bronze_stream(spark, source, max_files_per_trigger=1)))
    query = (
        stream.writeStream.foreachBatch(collect)
        .option("checkpointLocation", f"{scratch_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    await_all([query])
    return [e for e in emitted if e], query


def test_watermark_dedup_trace(spark, scratch_dir):
    batches = [
        [_bronze_row("a", 0, 1), _bronze_row("a", 1, 2)],
        [_bronze_row("b", 300, 3)],
        [_bronze_row("c", 301, 4)],
        [_bronze_row("late", 10, 5), _bronze_row("ok", 270, 6)],
        [_bronze_row("a", 302, 7), _bronze_row("b", 303, 8)],
    ]
    emitted, query = _dedup_trace(spark, scratch_dir, batches)
    assert emitted == [["a"], ["b"], ["c"], ["ok"], ["a"]]
    report = progress_report(spark, "dedup", query.recentProgress).collect()
    assert sum(r["rows_dropped_by_watermark"] for r in report) == 1


def test_far_future_event_makes_later_rows_late(spark, scratch_dir):
    batches = [
        [_bronze_row("a", 0, 1), _bronze_row("future", 1_000_000, 2)],
        [_bronze_row("b", 1, 3)],
        [_bronze_row("c", 2, 4)],
        [_bronze_row("d", 3, 5)],
    ]
    emitted, _ = _dedup_trace(spark, scratch_dir, batches)
    assert [x for batch in emitted for x in batch] == ["a", "future", "b"]


def _message(i, payload, day=0):
    ts = BASE + dt.timedelta(days=day, minutes=i)
    return (b"u1", payload.encode() if payload is not None else None, "t", i % 2, 1000 + i, ts, 0)


def _event(i, event_type="page_view", event_id=None, price=1.0):
    return json.dumps(
        {"event_id": event_id or f"e{i}", "event_type": event_type, "user_id": "u1", "session_id": "s",
         "product_id": "p", "category": "c", "price": price, "quantity": 1, "country": "FR", "device": "mobile",
         "event_ts": BASE_MS + i * 60_000}
    )


def _message_batches():
    # Made-up messages for the test; one per day is deliberately not JSON.
    batches = []
    for day in range(4):
        rows = [_message(day * 10 + j, _event(day * 10 + j), day) for j in range(5)]
        rows.append(_message(day * 10 + 9, "not json", day))
        batches.append(rows)
    batches[2].append(batches[2][0])  # the same message read twice
    return batches


@pytest.mark.parametrize("stop_after", [1, 2, 3])
def test_ingest_resume_lands_every_message_once(spark, scratch_dir, stop_after):
    log_dir = f"{scratch_dir}/log"
    batches = _message_batches()
    _write_batches(spark, log_dir, batches, message_schema())
    log = MessageLog(path=log_dir)
    bronze, checkpoint = f"{scratch_dir}/bronze", f"{scratch_dir}/_checkpoint"
    first = start_bronze_ingest(spark, log, bronze, checkpoint, trigger_seconds=1, max_files_per_trigger=1)
    stop_after_batches(first, stop_after)
    ingest_available(spark, log, bronze, checkpoint, max_files_per_trigger=1)
    landed = sorted((r["kafka_partition"], r["kafka_offset"]) for r in bronze_table(bronze).read(spark).collect())
    expected = sorted((m[3], m[4]) for batch in batches for m in batch)
    assert landed == expected
    assert ingest_available(spark, log, bronze, checkpoint) == 0


def test_ingest_matches_batch_parse(spark, scratch_dir):
    log_dir = f"{scratch_dir}/log"
    _write_batches(spark, log_dir, _message_batches(), message_schema())
    ingest_available(spark, MessageLog(path=log_dir), f"{scratch_dir}/bronze", f"{scratch_dir}/_cp")
    bronze = bronze_table(f"{scratch_dir}/bronze").read(spark)
    assert bronze.filter("event_id IS NULL").count() == 4
    assert bronze.filter("event_raw = 'not json'").count() == 4
    assert bronze.filter("ingest_date IS NULL OR bronze_load_ts IS NULL").count() == 0


def _bronze_batches():
    return [
        [_bronze_row("a", 0, 1), _bronze_row("a", 0, 1), _bronze_row(None, 1, 2), _bronze_row("b", 2, 3)],
        [_bronze_row("a", 3, 4), _bronze_row("c", 4, 5, event_type="bogus"), _bronze_row("c", 5, 6)],
        [_bronze_row("d", 6, 7, price=-1.0), _bronze_row("e", 7, 8), _bronze_row("seeded", 8, 9)],
    ]


def _refine(spark, scratch_dir, **kwargs):
    source = f"{scratch_dir}/bronze"
    _write_batches(spark, source, _bronze_batches(), bronze_schema())
    seed = f"{scratch_dir}/seed"
    as_silver(spark.createDataFrame([_bronze_row("seeded", 0, 99)], bronze_schema())).write.parquet(seed)
    silver = silver_table(f"{scratch_dir}/silver", [seed])
    quarantine = quarantine_table(f"{scratch_dir}/quarantine")
    return source, silver, quarantine


def _final(spark, silver, quarantine):
    ids = sorted(r["event_id"] for r in silver.read(spark).collect())
    rejects = sorted((r["kafka_offset"], tuple(r["_reject_reasons"])) for r in quarantine.read(spark).collect())
    return ids, rejects


EXPECTED_IDS = ["a", "b", "c", "e", "seeded"]
EXPECTED_REJECTS = [(2, ("missing_event_id",)), (5, ("invalid_event_type",)), (7, ("negative_price",))]


def test_refine_stream_fans_out_to_silver_and_quarantine(spark, scratch_dir):
    source, silver, quarantine = _refine(spark, scratch_dir)
    StreamRefine(source, silver, quarantine, f"{scratch_dir}/_work", max_files_per_trigger=1).run_available(spark)
    assert _final(spark, silver, quarantine) == (EXPECTED_IDS, EXPECTED_REJECTS)
    assert silver.read(spark).filter("event_id = 'seeded'").first()["kafka_offset"] == 99


def test_refine_stream_resume_loses_and_repeats_nothing(spark, scratch_dir):
    source, silver, quarantine = _refine(spark, scratch_dir)
    refine = StreamRefine(source, silver, quarantine, f"{scratch_dir}/_work", max_files_per_trigger=1)
    for q in refine.start(spark, trigger_seconds=1, merge_seconds=1).all():
        stop_after_batches(q, 1)
    refine.run_available(spark)
    assert _final(spark, silver, quarantine) == (EXPECTED_IDS, EXPECTED_REJECTS)


def test_stream_and_batch_refine_agree(spark, scratch_dir):
    from eventflow.plans.refine import refine_batch

    source, silver, quarantine = _refine(spark, scratch_dir)
    StreamRefine(source, silver, quarantine, f"{scratch_dir}/_work").run_available(spark)
    streamed = _final(spark, silver, quarantine)
    batch_silver = silver_table(f"{scratch_dir}/silver-batch", silver.seed_paths)
    batch_quarantine = quarantine_table(f"{scratch_dir}/quarantine-batch")
    bronze = bronze_table(source).read(spark)
    refine_batch(spark, bronze, batch_silver, batch_quarantine)
    assert _final(spark, batch_silver, batch_quarantine) == streamed


def test_a_failing_branch_stops_the_other_and_raises(spark, scratch_dir):
    source, silver, quarantine = _refine(spark, scratch_dir)
    blocked = f"{scratch_dir}/not-a-folder"
    with open(blocked, "w") as f:
        f.write("x")
    broken = quarantine_table(f"{blocked}/quarantine")
    queries = StreamRefine(source, silver, broken, f"{scratch_dir}/_work").start(spark, trigger_seconds=1)
    with pytest.raises(StreamingQueryException):
        await_all(queries.all())
    assert not any(query.isActive for query in queries.all())


def test_bronze_columns_survive_the_stream(spark, scratch_dir):
    source = f"{scratch_dir}/bronze"
    _write_batches(spark, source, _bronze_batches(), bronze_schema())
    assert read_bronze_stream(spark, source).columns == BRONZE_COLUMNS


def test_batch_refine_recovers_rows_the_watermark_dropped(spark, scratch_dir):
    from eventflow.plans.refine import refine_batch

    source = f"{scratch_dir}/bronze"
    batches = [[_bronze_row("a", 0, 1)], [_bronze_row("b", 300, 2)], [_bronze_row("c", 301, 3)],
               [_bronze_row("late", 10, 4), _bronze_row("ok", 270, 5)]]
    _write_batches(spark, source, batches, bronze_schema())
    silver = silver_table(f"{scratch_dir}/silver")
    quarantine = quarantine_table(f"{scratch_dir}/quarantine")
    StreamRefine(source, silver, quarantine, f"{scratch_dir}/_work", max_files_per_trigger=1).run_available(spark)
    assert sorted(r["event_id"] for r in silver.read(spark).collect()) == ["a", "b", "c", "ok"]
    result = refine_batch(spark, bronze_table(source).read(spark), silver, quarantine)
    assert result.inserted_rows == 1
    assert sorted(r["event_id"] for r in silver.read(spark).collect()) == ["a", "b", "c", "late", "ok"]


def test_dedup_trace_on_the_recommended_state_store(spark, scratch_dir):
    from eventflow.settings import CLUSTER_SETTINGS

    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    spark.conf.set(key, CLUSTER_SETTINGS[key])
    try:
        batches = [[_bronze_row("a", 0, 1), _bronze_row("a", 1, 2)], [_bronze_row("b", 300, 3)], [_bronze_row("a", 2, 4)]]
        emitted, _ = _dedup_trace(spark, scratch_dir, batches)
    finally:
        spark.conf.set(key, previous)
    assert emitted == [["a"], ["b"]]


def test_stop_after_batches_returns_when_the_source_runs_dry(spark, scratch_dir):
    source = f"{scratch_dir}/bronze"
    _write_batches(spark, source, _bronze_batches()[:1], bronze_schema())
    query = (
        read_bronze_stream(spark, source).writeStream.format("noop")
        .option("checkpointLocation", f"{scratch_dir}/_cp").trigger(processingTime="1 second").start()
    )
    started = time.monotonic()
    stop_after_batches(query, 5, timeout_seconds=60)
    assert time.monotonic() - started < 30 and not query.isActive


def test_batch_names_ignore_a_trailing_slash():
    assert batch_name("s3a://lake/_work/quarantine", 3) == batch_name("s3a://lake/_work/quarantine/", 3)


def test_micro_batches_leave_silver_to_the_merge(spark, scratch_dir):
    source, silver, quarantine = _refine(spark, scratch_dir)
    refine = StreamRefine(source, silver, quarantine, f"{scratch_dir}/_work", max_files_per_trigger=1)
    # A table that can't be read shows that the branches never try to.
    blind = StreamRefine(source, silver_table(f"{scratch_dir}/silver", [__file__]), quarantine, refine.work, max_files_per_trigger=1)
    await_all(blind.start_branches(spark, available_now=True).all())
    assert not os.path.exists(silver.path)
    assert sorted(r["event_id"] for r in refine.pending.read(spark).collect()) == ["a", "b", "c", "e", "seeded"]
    await_all([refine.start_merge(spark, available_now=True)])
    assert _final(spark, silver, quarantine) == (EXPECTED_IDS, EXPECTED_REJECTS)
    refine.run_available(spark)
    assert _final(spark, silver, quarantine) == (EXPECTED_IDS, EXPECTED_REJECTS)


def test_a_repeated_batch_is_appended_once(spark, scratch_dir):
    rows = spark.createDataFrame(_bronze_batches()[0], bronze_schema())
    for table in (bronze_table(f"{scratch_dir}/dated"), quarantine_table(f"{scratch_dir}/flat")):
        batch = rows if table.partition_by else as_quarantine(rows)
        for _ in range(2):  # A new appender is what a restarted query has.
            append = BatchAppender(table, f"{scratch_dir}/_cp")
            append(batch, 7)
            append(batch.limit(0), 8)
        append(batch, 9)
        assert table.read(spark).count() == 2 * batch.count()
        assert [name for name in os.listdir(table.path) if name.startswith("_unfinished")] == []


def test_ingest_restarted_on_a_later_day_keeps_no_list_of_files(spark, scratch_dir):
    log_dir, bronze = f"{scratch_dir}/log", f"{scratch_dir}/bronze"
    batches = _message_batches()
    _write_batches(spark, log_dir, batches, message_schema())
    days = [BASE, BASE + dt.timedelta(days=1)]
    for day, batch_count in zip(days, (2, 4)):
        query = start_bronze_ingest(
            spark, MessageLog(path=log_dir), bronze, f"{scratch_dir}/_cp", trigger_seconds=1, max_files_per_trigger=1, load_ts=F.lit(day)
        )
        stop_after_batches(query, batch_count)
    table = bronze_table(bronze).read(spark)
    landed = sorted((r["kafka_partition"], r["kafka_offset"]) for r in table.collect())
    assert landed == sorted((m[3], m[4]) for batch in batches for m in batch)
    assert sorted(os.listdir(bronze)) == [f"ingest_date={day.date()}" for day in days]
    one_day = table.filter(F.col("ingest_date") == days[1].date())
    assert "PartitionFilters: [isnotnull(ingest_date" in one_day._jdf.queryExecution().executedPlan().toString()
    # The refine's stream finds the rows below the load dates.
    refine = StreamRefine(bronze, silver_table(f"{scratch_dir}/silver"), quarantine_table(f"{scratch_dir}/quarantine"), f"{scratch_dir}/_work")
    refine.run_available(spark)
    assert refine.silver.read(spark).count() == 20 and refine.quarantine.read(spark).count() == 4


def test_rows_of_the_empty_id_spread_over_the_state(spark):
    rows = spark.range(20_000).selectExpr("if(id % 2 = 0, '', uuid()) AS event_id", "id AS kafka_offset", "0 AS kafka_partition")
    state = F.pmod(F.hash("event_id", dedup_part()), F.lit(8))
    sizes = [r["count"] for r in rows.groupBy(state.alias("state")).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1.3 * 20_000 / 8


def test_copies_of_the_empty_id_reach_silver_once(spark, scratch_dir):
    source = f"{scratch_dir}/bronze"
    _write_batches(spark, source, [[_bronze_row("", i, 100 * b + i) for i in range(50)] + [_bronze_row(f"e{b}", 1, 99)] for b in range(2)], bronze_schema())
    refine = StreamRefine(source, silver_table(f"{scratch_dir}/silver"), quarantine_table(f"{scratch_dir}/quarantine"), f"{scratch_dir}/_work", max_files_per_trigger=1)
    refine.run_available(spark)
    assert refine.pending.read(spark).filter("event_id = ''").count() > 1
    assert sorted(r["event_id"] for r in refine.silver.read(spark).collect()) == ["", "e0", "e1"]


def test_ingest_reports_the_messages_it_read(spark, scratch_dir):
    log_dir = f"{scratch_dir}/log"
    batches = _message_batches()
    _write_batches(spark, log_dir, batches[:2], message_schema())
    log = MessageLog(path=log_dir)
    bronze, checkpoint = f"{scratch_dir}/bronze", f"{scratch_dir}/_cp"
    assert ingest_available(spark, log, bronze, checkpoint) == sum(len(b) for b in batches[:2])
    for i, rows in enumerate(batches[2:], start=len(batches)):
        spark.createDataFrame(rows, message_schema()).coalesce(1).write.parquet(f"{log_dir}/batch={i:03d}")
    assert ingest_available(spark, log, bronze, checkpoint) == sum(len(b) for b in batches[2:])


def test_ingest_counts_every_micro_batch(spark, scratch_dir, small_tables):
    messages = spark.read.parquet(f"{small_tables}/topic_messages.parquet")
    log_dir = f"{scratch_dir}/log"
    messages.repartition(8).write.parquet(log_dir)
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(kept, "2")
    try:
        read = ingest_available(
            spark, MessageLog(path=log_dir), f"{scratch_dir}/bronze", f"{scratch_dir}/_cp", max_files_per_trigger=1
        )
    finally:
        spark.conf.unset(kept)
    assert read == messages.count()
