"""Streaming jobs over the given tables end where the equivalent batch jobs do."""

from __future__ import annotations

from compare import diff, spark_rows

from eventflow.jobs import bronze, quality, streams
from eventflow.schema import BRONZE_COLUMNS


def test_stream_ingest_equals_parse(spark, small_tables):
    landed = bronze.ingest_bronze_stream(spark, small_tables).drop("bronze_load_ts", "ingest_date")
    assert not diff(spark_rows(landed), spark_rows(bronze.parse_events(spark, small_tables)))


def test_stream_quarantine_equals_batch_quarantine(spark, odd_tables):
    streamed = streams.stream_quarantine_sink(spark, odd_tables).drop("quarantined_ts")
    batch = quality.quarantine_rows(spark, odd_tables).drop("quarantined_ts")
    assert streamed.count() > 0
    assert not diff(spark_rows(streamed), spark_rows(batch))


def test_stream_dedup_keeps_one_row_per_id(spark, odd_tables):
    deduped = streams.stream_dedup_watermark(spark, odd_tables)
    first = quality.dedup_first_seen(spark, odd_tables)
    assert deduped.count() == deduped.select("event_id").distinct().count()
    assert set(r[0] for r in deduped.select("event_id").collect()) == set(r[0] for r in first.select("event_id").collect())
    assert deduped.columns == BRONZE_COLUMNS + ["event_time"]


def test_fanout_reports_both_branches(spark, small_tables):
    rows = {r["branch"]: r for r in streams.stream_fanout_two_queries(spark, small_tables).collect()}
    total = spark.read.parquet(f"{small_tables}/bronze_events.parquet").count()
    assert rows["silver"]["input_rows"] == total and rows["quarantine"]["input_rows"] == total
    assert rows["quarantine"]["table_rows"] == quality.quarantine_rows(spark, small_tables).count()


def test_stream_quarantine_matches_reference_sql(spark, small_tables):
    from compare import duck_rows, duckdb_connection

    from eventflow.jobs import reference_sql as R

    got = spark_rows(streams.stream_quarantine_sink(spark, small_tables).drop("quarantined_ts"))
    assert not diff(got, duck_rows(duckdb_connection(small_tables), R.REJECTED_BRONZE_SQL))


def test_stream_merge_matches_reference_sql(spark, small_tables):
    from compare import duck_rows, duckdb_connection

    from eventflow.jobs import reference_sql as R

    got = spark_rows(streams.stream_merge_microbatch(spark, small_tables))
    sql = f"SELECT event_id, event_type, user_id FROM ({R.REFINED_SILVER_SQL})"
    assert not diff(got, duck_rows(duckdb_connection(small_tables), sql))
