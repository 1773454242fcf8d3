"""Keeping stored tables up to date: single Gold days, erased users, and streams whose schema grows."""

from __future__ import annotations

import json
import os

import pytest
from compare import diff, spark_rows
from pyspark.sql import functions as F

from eventflow.operators.metrics import funnel_daily, sales_by_category_daily
from eventflow.plans.erase import erase_users, without_users
from eventflow.plans.gold import refresh_gold, renew_gold_days
from eventflow.schema import message_schema
from eventflow.sources.lake import funnel_table, quarantine_table, sales_table
from eventflow.sources.messages import MessageLog
from eventflow.streaming.control import await_all
from eventflow.streaming.refine import start_message_quarantine


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_renewed_days_equal_a_full_rebuild(spark, request, scratch_dir, tables):
    silver = spark.read.parquet(f"{request.getfixturevalue(tables)}/silver_events.parquet")
    is_new = F.coalesce(F.date_trunc("month", "silver_load_ts") == "2026-02-01", F.lit(False))
    sales, funnel = sales_table(f"{scratch_dir}/sales"), funnel_table(f"{scratch_dir}/funnel", by_date=True)
    refresh_gold(silver.where(~is_new), sales, funnel)
    earlier = {name: os.stat(f"{sales.path}/{name}").st_mtime_ns for name in os.listdir(sales.path) if "=" in name}
    inserted = silver.where(is_new)
    renew_gold_days(silver, inserted, sales, funnel, f"{scratch_dir}/changes")
    assert not diff(spark_rows(sales.read(spark)), spark_rows(sales_by_category_daily(silver)))
    assert not diff(spark_rows(funnel.read(spark)), spark_rows(funnel_daily(silver)))
    changes = spark.read.parquet(f"{scratch_dir}/changes")
    assert changes.count() == inserted.where("event_type = 'purchase'").select(F.to_date(F.timestamp_millis("event_ts")), "category").distinct().count()
    assert changes.where("orders <= coalesce(orders_before, 0)").count() == 0
    kept = [name for name, written in earlier.items() if os.stat(f"{sales.path}/{name}").st_mtime_ns == written]
    assert len(kept) > len(earlier) / 2


def test_users_are_erased_wherever_a_row_names_them(spark, scratch_dir):
    # Made-up rows for the test; some payloads are cut off or no JSON.
    rows = [
        ("u_17", None), ("u_1", '{"user_id": "u_17"}'), (None, "broken u_17"), (None, '{"ref":"/u_17/x'), ("u_2", "u_17,u_3"),
        ("u_170", '{"user_id": "u_170"}'), (None, "xu_17 u_17_ u_1"), (None, None), ("U_17", "U_17"), ("u_2", '{"user_id":"u_2"}'), ("u_2", '{"user_id":"u_2"}'),
    ]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "n int, user_id string, event_raw string")
    requested = spark.createDataFrame([("u_17",), ("u_17",), ("u_99",)], "user_id string")
    assert sorted(r["n"] for r in without_users(table, requested).collect()) == list(range(5, 11))
    outcome = erase_users(table, requested, f"{scratch_dir}/clean")
    assert (outcome.erased, outcome.kept) == (5, 6)
    again = erase_users(spark.read.parquet(f"{scratch_dir}/clean"), requested, f"{scratch_dir}/again")
    assert (again.erased, again.kept) == (0, 6)


def test_a_restarted_quarantine_stream_gains_columns(spark, scratch_dir):
    log = MessageLog(path=f"{scratch_dir}/log")
    table = quarantine_table(f"{scratch_dir}/quarantine")
    for start, fields in ((0, ()), (10, ("campaign",))):
        payloads = [json.dumps({"event_id": f"e{start + i}", "user_id": None, "campaign": "spring"}) for i in range(3)]
        rows = [(None, text.encode(), "t", 0, start + i, None, 0) for i, text in enumerate(payloads)]
        spark.createDataFrame(rows, message_schema()).write.mode("append").parquet(log.path)
        await_all([start_message_quarantine(spark, log, table, f"{scratch_dir}/_cp", fields, available_now=True)])
    found = table.read(spark).orderBy("kafka_offset").collect()
    assert [(r["event_id"], r["campaign"]) for r in found] == [(f"e{i}", None) for i in range(3)] + [(f"e{i}", "spring") for i in range(10, 13)]
