"""Batch plans: refine, replay, quarantine evolution, retention, the gate and the command line."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventflow.cli import main
from eventflow.operators.layers import as_silver
from eventflow.plans.gold import gated_refresh, refresh_gold
from eventflow.plans.refine import refine_batch
from eventflow.plans.retention import within_retention
from eventflow.schema import QUARANTINE_COLUMNS, bronze_schema
from eventflow.sources.lake import funnel_table, quarantine_table, sales_table, silver_table

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
BASE_MS = int(BASE.timestamp() * 1000)
NAIVE_BASE = BASE.replace(tzinfo=None)


def _row(event_id, offset, event_type="purchase", price=2.0, raw="{}"):
    """A made-up Bronze row for the test."""
    return (
        event_id, event_type, "u1", "s", "p", "c", price, 1, "FR", "mobile", BASE_MS,
        raw, BASE, 0, offset, BASE, BASE.date(),
    )


def _bronze(spark):
    rows = [
        _row("a", 1), _row("a", 2, price=99.0), _row(None, 3, raw=None), _row(None, 3, raw=None),
        _row("b", 4, event_type="bogus"), _row("b", 5), _row("seeded", 6, price=50.0),
    ]
    return spark.createDataFrame(rows, bronze_schema())


def test_refine_accounts_for_every_row_and_replays_to_nothing(spark, scratch_dir):
    seed = f"{scratch_dir}/seed"
    as_silver(spark.createDataFrame([_row("seeded", 0, price=1.0)], bronze_schema())).write.parquet(seed)
    silver = silver_table(f"{scratch_dir}/silver", [seed])
    quarantine = quarantine_table(f"{scratch_dir}/quarantine")
    first = refine_batch(spark, _bronze(spark), silver, quarantine)
    assert (first.input_rows, first.clean_rows, first.quarantined_rows) == (7, 4, 3)
    assert (first.duplicate_rows, first.inserted_rows, first.quarantine_appended) == (1, 2, 3)
    assert first.input_rows == first.clean_rows + first.quarantined_rows
    rows = {r["event_id"]: r for r in silver.read(spark).collect()}
    assert sorted(rows) == ["a", "b", "seeded"]
    assert rows["a"]["price"] == 2.0 and rows["seeded"]["price"] == 1.0
    assert rows["a"]["event_time"] == NAIVE_BASE and rows["a"]["silver_load_ts"] is not None
    before = (silver.read(spark).collect(), quarantine.read(spark).count())
    second = refine_batch(spark, _bronze(spark), silver, quarantine)
    assert (second.inserted_rows, second.quarantine_appended) == (0, 0)
    assert sorted(map(tuple, silver.read(spark).collect())) == sorted(map(tuple, before[0]))
    assert quarantine.read(spark).count() == before[1]


def test_refine_with_no_rejects_writes_no_quarantine(spark, scratch_dir):
    silver = silver_table(f"{scratch_dir}/silver")
    quarantine = quarantine_table(f"{scratch_dir}/quarantine")
    clean_only = spark.createDataFrame([_row("x", 1)], bronze_schema())
    result = refine_batch(spark, clean_only, silver, quarantine)
    assert result.quarantined_rows == 0 and not quarantine.exists(spark)
    assert silver.read(spark).count() == 1


def test_quarantine_reads_older_rows_without_newer_columns(spark, scratch_dir):
    old = f"{scratch_dir}/old"
    legacy = [c for c in QUARANTINE_COLUMNS if c != "event_time"]
    spark.createDataFrame([_row(None, 1)], bronze_schema()).withColumns(
        {"_reject_reasons": F.array(F.lit("missing_event_id")), "_is_valid": F.lit(False),
         "quarantined_ts": F.current_timestamp()}
    ).select(*legacy).write.parquet(old)
    table = quarantine_table(f"{scratch_dir}/quarantine", [old])
    refine_batch(spark, spark.createDataFrame([_row(None, 2)], bronze_schema()), silver_table(f"{scratch_dir}/silver"), table)
    got = {r["kafka_offset"]: r["event_time"] for r in table.read(spark).collect()}
    assert got == {1: None, 2: NAIVE_BASE}


def test_retention_keeps_rows_younger_than_the_limit(spark):
    as_of = dt.date(2026, 3, 31)
    stamps = [dt.datetime(2025, 10, 2, 23, 59, tzinfo=dt.timezone.utc), dt.datetime(2025, 10, 3, tzinfo=dt.timezone.utc),
              dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(s,) for s in stamps], "quarantined_ts timestamp")
    kept = [r[0] for r in within_retention(df, as_of, 180).collect()]
    assert kept == [s.replace(tzinfo=None) for s in stamps[1:]]


def _silver(spark, rows):
    return as_silver(spark.createDataFrame(rows, bronze_schema()))


def test_failed_gate_leaves_gold_intact(spark, scratch_dir):
    sales, funnel = sales_table(f"{scratch_dir}/sales"), funnel_table(f"{scratch_dir}/funnel")
    good = _silver(spark, [_row("a", 1), _row("b", 2, event_type="page_view")])
    first = gated_refresh(spark, good, sales, funnel)
    assert (first.gate_passed, first.gold_refreshed, first.sales_rows, first.funnel_rows) == (True, True, 1, 1)
    before = sorted(map(tuple, sales.read(spark).collect()))
    bad = _silver(spark, [_row("a", 1), _row("a", 2), _row("c", 3)])
    second = gated_refresh(spark, bad, sales, funnel)
    assert (second.gate_passed, second.gold_refreshed, second.sales_rows, second.funnel_rows) == (False, False, 1, 1)
    assert second.failed_checks == ["expect_unique:event_id"]
    assert sorted(map(tuple, sales.read(spark).collect())) == before


def test_gold_overwrite_replaces_previous_rows(spark, scratch_dir):
    sales, funnel = sales_table(f"{scratch_dir}/sales"), funnel_table(f"{scratch_dir}/funnel")
    refresh_gold(_silver(spark, [_row("a", 1), _row("b", 2)]), sales, funnel)
    later = BASE_MS + 86_400_000
    rows = [_row("c", 3)[:10] + (later,) + _row("c", 3)[11:]]
    counts = refresh_gold(_silver(spark, rows), sales, funnel)
    assert counts.sales_rows == 1
    assert [r["event_date"] for r in sales.read(spark).collect()] == [dt.date(2026, 3, 2)]


def test_validate_command_exit_status(spark, scratch_dir):
    path = f"{scratch_dir}/silver"
    _silver(spark, [_row("a", 1), _row("a", 2)]).write.partitionBy("ingest_date").parquet(path)
    assert main(["validate", "--silver", path]) == 1
    assert main(["validate", "--silver", path, "--report-only"]) == 0


def test_refine_since_prunes_bronze_partitions(spark, scratch_dir):
    from eventflow.sources.lake import bronze_table
    from eventflow.plans.refine import loaded_since

    path = f"{scratch_dir}/bronze"
    rows = [_row("a", 1), _row("b", 2)[:16] + (dt.date(2026, 3, 2),)]
    spark.createDataFrame(rows, bronze_schema()).write.partitionBy("ingest_date").parquet(path)
    recent = loaded_since(bronze_table(path).read(spark), dt.date(2026, 3, 2))
    assert [r["event_id"] for r in recent.collect()] == ["b"]
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan


def test_flow_writes_report_and_gates_before_gold(spark, scratch_dir, small_tables):
    from eventflow.jobs.inputs import message_log
    from eventflow.operators.expectations import QualityGateFailed
    from eventflow.plans.flow import FlowLayout, run_flow
    from eventflow.sources.tables import path_exists

    layout = FlowLayout(f"{scratch_dir}/lake")
    with pytest.raises(QualityGateFailed):
        run_flow(spark, message_log(small_tables), layout, silver_seed=[f"{small_tables}/silver_events.parquet"])
    report = spark.read.parquet(layout.validation_report).orderBy("_check").collect()
    assert len(report) == 8 and report[0]["expectation"] == "expect_not_null"
    assert not path_exists(spark, layout.gold_sales)


def test_flow_refines_only_what_is_new(spark, scratch_dir, small_tables, monkeypatch):
    from eventflow.jobs.inputs import message_log
    from eventflow.plans import flow

    layout, log = flow.FlowLayout(f"{scratch_dir}/lake"), message_log(small_tables)
    messages = spark.read.parquet(f"{small_tables}/topic_messages.parquet").count()
    progress = flow._progress_table(layout.refined)

    def fail(*args, **options):
        raise RuntimeError("made-up failure for the test")

    with monkeypatch.context() as patched:
        patched.setattr(flow, "refine_batch", fail)
        with pytest.raises(RuntimeError):
            flow.run_flow(spark, log, layout, fail_on_gate=False)
    assert not progress.exists(spark)
    # The failed run had ingested the messages; this one refines them.
    second = flow.run_flow(spark, log, layout, fail_on_gate=False)
    assert (second.ingested, second.refine.input_rows) == (0, messages)
    (loaded_until,) = progress.read(spark).first()
    # As if a later run had seen the next day: this day is not read again.
    progress.append(spark.createDataFrame([(loaded_until + dt.timedelta(days=1),)], progress.schema))
    assert flow.run_flow(spark, log, layout, fail_on_gate=False).refine.input_rows == 0
    assert flow.run_flow(spark, log, layout, fail_on_gate=False, since=loaded_until).refine.input_rows == messages


def test_commands_ingest_refine_and_gated_gold(spark, scratch_dir, small_tables):
    from eventflow.jobs.inputs import stream_path
    from eventflow.sources.lake import bronze_table

    lake = f"{scratch_dir}/lake"
    assert main(["ingest", "--log", stream_path(small_tables, "topic_messages"), "--bronze", f"{lake}/bronze",
                 "--checkpoint", f"{lake}/_cp/bronze", "--once"]) == 0
    assert bronze_table(f"{lake}/bronze").read(spark).count() == spark.read.parquet(
        f"{small_tables}/topic_messages.parquet").count()
    assert main(["refine", "--bronze", f"{lake}/bronze", "--silver", f"{lake}/silver", "--quarantine",
                 f"{lake}/quarantine", "--work", f"{lake}/_work"]) == 0
    silver = silver_table(f"{lake}/silver").read(spark)
    assert silver.count() == silver.select("event_id").distinct().count() > 0
    status = main(["gold", "--silver", f"{lake}/silver", "--sales", f"{lake}/gold/sales", "--funnel",
                   f"{lake}/gold/funnel", "--gated"])
    gate_passed = main(["validate", "--silver", f"{lake}/silver"]) == 0
    assert status == (0 if gate_passed else 1)


def test_flow_command_report_only_publishes(spark, scratch_dir, small_tables):
    from eventflow.jobs.inputs import stream_path
    from eventflow.plans.flow import FlowLayout

    root = f"{scratch_dir}/lake"
    assert main(["flow", "--log", stream_path(small_tables, "topic_messages"), "--root", root, "--report-only"]) == 0
    assert sales_table(FlowLayout(root).gold_sales).read(spark).count() > 0


def test_gold_tables_equal_the_standalone_metrics(spark, scratch_dir, odd_tables):
    from compare import diff, spark_rows

    from eventflow.operators.metrics import funnel_daily, sales_by_category_daily

    silver = spark.read.parquet(f"{odd_tables}/silver_events.parquet")
    sales, funnel = sales_table(f"{scratch_dir}/sales"), funnel_table(f"{scratch_dir}/funnel")
    counts = refresh_gold(silver, sales, funnel)
    assert not diff(spark_rows(sales.read(spark)), spark_rows(sales_by_category_daily(silver)))
    assert not diff(spark_rows(funnel.read(spark)), spark_rows(funnel_daily(silver)))
    assert (counts.sales_rows, counts.funnel_rows) == (sales.read(spark).count(), funnel.read(spark).count())


def test_report_on_a_row_sample_stays_near_the_whole_table(spark, small_tables):
    from eventflow.operators.expectations import sample_rows, validation_report

    silver, fraction = spark.read.parquet(f"{small_tables}/silver_events.parquet"), 0.3
    rows = silver.count()
    whole = {(r["expectation"], r["column"]): r for r in validation_report(silver).collect()}
    for r in validation_report(sample_rows(silver, fraction)).collect():
        sampled = r["element_count"]
        assert abs(sampled - fraction * rows) <= 4 * (rows * fraction * (1 - fraction)) ** 0.5
        share = whole[r["expectation"], r["column"]]["unexpected_percent"] / 100
        assert abs(r["unexpected_percent"] / 100 - share) <= 4 * (share * (1 - share) / sampled) ** 0.5 + 1e-4
