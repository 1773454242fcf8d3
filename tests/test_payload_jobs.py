"""Jobs that read stored payloads again, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from brute_force import FIELDS, decode, messages, parse
from compare import diff, spark_rows

from eventflow.jobs import gold, quality
from eventflow.operators.journeys import campaign_sales
from eventflow.plans.replay import replay_quarantine
from eventflow.schema import silver_schema
from eventflow.sources.lake import quarantine_table, silver_table

TABLES = pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
ADDED = ("app_version", "campaign")


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def fields_of(raw):
    """The payload's fields as sent, none if it isn't one JSON object."""
    try:
        found = json.loads(raw or "")
    except ValueError:
        return {}
    return found if isinstance(found, dict) else {}


def text_fields(raw):
    sent = fields_of(raw)
    return [sent.get(name) if isinstance(sent.get(name), str) else None for name in ADDED]


def recovered(row):
    sent, row = fields_of(row["event_raw"]), dict(row)
    price, time = sent.get("price"), sent.get("event_ts")
    if row["price"] is None:
        if isinstance(price, str) and re.fullmatch(r"[0-9]+(\.[0-9]+)?", price):
            price = float(price)
        if isinstance(price, (int, float)) and not isinstance(price, bool) and price >= 0 and math.isfinite(price):
            row["price"] = float(price)
    if row["event_ts"] is None:
        if isinstance(time, int) and not isinstance(time, bool):
            row["event_ts"] = time
        elif isinstance(time, str) and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z", time):
            seconds = dt.datetime.fromisoformat(time[:19] + "+00:00") - EPOCH
            row["event_ts"] = int(seconds.total_seconds()) * 1000 + int((time[20:-1] + "000")[:3])
    if row["event_time"] is None and row["event_ts"] is not None and -62135596800000 <= row["event_ts"] <= 253402300799999:
        row["event_time"] = EPOCH + dt.timedelta(milliseconds=row["event_ts"])
    return row


def broken_rules(row):
    tests = {
        "missing_event_id": row["event_id"] is None,
        "missing_user_id": row["user_id"] is None,
        "invalid_event_type": row["event_type"] not in (None, "page_view", "add_to_cart", "purchase"),
        "negative_price": row["price"] is not None and row["price"] < 0,
        "non_positive_quantity": row["quantity"] is not None and row["quantity"] <= 0,
    }
    return [name for name, broken in tests.items() if broken]


@TABLES
def test_quarantine_gains_the_added_fields(spark, request, tables):
    folder = request.getfixturevalue(tables)
    old = table(folder, "quarantine_history")
    known = {(r["kafka_partition"], r["kafka_offset"], r["event_raw"]) for r in old}
    clocks = ("bronze_load_ts", "ingest_date", "quarantined_ts")
    want = [(*[v for k, v in row.items() if k not in clocks], None, None) for row in old]
    for m in messages(folder):
        raw = decode(m["value"])
        row, _ = parse(raw)
        reasons = broken_rules(row)
        if reasons and (m["partition"], m["offset"], raw) not in known:
            ts = row["event_ts"]
            time = EPOCH + dt.timedelta(milliseconds=ts) if ts is not None and abs(ts) < 2 * 10**14 else None
            want.append((*[row[f] for f in FIELDS], raw, m["timestamp"], m["partition"], m["offset"], time, reasons, False, *text_fields(raw)))
    found = quality.quarantine_new_fields(spark, folder)
    assert len(want) > len(old) and found.columns[-2:] == list(ADDED)
    assert not diff(spark_rows(found.drop(*clocks)), want)


def test_streamed_quarantine_and_retention_keep_added_columns(spark, scratch_dir):
    from pyspark.sql import functions as F

    from eventflow.operators.layers import as_quarantine
    from eventflow.plans.retention import expire
    from eventflow.schema import bronze_schema
    from eventflow.streaming.batches import BatchAppender

    old = quarantine_table(f"{scratch_dir}/quarantine")
    rejected = spark.createDataFrame([tuple([None] * len(bronze_schema()))], bronze_schema())
    append = BatchAppender(old, f"{scratch_dir}/_cp")
    append(as_quarantine(rejected), 0)
    append(as_quarantine(rejected.withColumn("campaign", F.lit("spring"))), 1)
    assert sorted((r["campaign"] or "") for r in old.read(spark).collect()) == ["", "spring"]
    expire(old.read(spark), f"{scratch_dir}/kept", dt.date.today(), 30)
    kept = quarantine_table(f"{scratch_dir}/kept").read(spark)
    assert sorted((r["campaign"] or "") for r in kept.collect()) == ["", "spring"]


def test_a_second_replay_inserts_nothing(spark, small_tables, scratch_dir):
    history = spark.read.parquet(f"{small_tables}/quarantine_history.parquet")
    target = silver_table(f"{scratch_dir}/silver", [f"{small_tables}/silver_events.parquet"])
    replay_quarantine(spark, history, target)
    once = target.read(spark).count()
    replay_quarantine(spark, history, target)
    assert target.read(spark).count() == once


def plain_campaign_sales(rows):
    events = [(r, text_fields(r["event_raw"])[1]) for r in rows]
    lent = defaultdict(list)
    for r, campaign in events:
        if campaign is not None and r["event_ts"] is not None:
            lent[r["user_id"]].append((r["event_ts"], r["event_id"], campaign))
    orders, buyers, revenue = Counter(), defaultdict(set), {}
    for r, campaign in events:
        if r["event_type"] != "purchase":
            continue
        if campaign is None and r["event_ts"] is not None:
            campaign = max((mark for mark in lent[r["user_id"]] if mark[0] <= r["event_ts"]), default=(0, 0, None))[2]
        orders[campaign] += 1
        buyers[campaign].add(r["user_id"])
        if r["price"] is not None and r["quantity"] is not None:
            revenue[campaign] = revenue.get(campaign, 0) + r["price"] * r["quantity"]
    return [(c, n, len(buyers[c]), revenue.get(c)) for c, n in orders.items()]


@TABLES
def test_campaign_sales(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert not diff(spark_rows(gold.gold_campaign_attribution(spark, folder)), plain_campaign_sales(table(folder, "silver_events")))


def test_campaigns_are_borrowed_from_the_latest_event(spark):
    # Made-up events for the test: days apart, at equal times, without a time, and of other users.
    columns = silver_schema().fieldNames()
    hour = 3_600_000
    made = [
        ("a", "page_view", "u", 0, "old"), ("b", "purchase", "u", 200 * hour, None), ("c", "page_view", "u", 300 * hour, "x"),
        ("d", "page_view", "u", 300 * hour, "y"), ("e", "purchase", "u", 300 * hour, None), ("f", "purchase", "u", 301 * hour, "own"),
        ("g", "purchase", "v", 302 * hour, None), ("h", "purchase", "u", None, None), ("i", "page_view", "v", None, "timeless"),
        ("j", "purchase", "u", 900 * hour, None), ("k", "page_view", "v", 303 * hour, "later"), ("l", "purchase", "w", -(2**63), None),
    ]
    rows = [
        {"event_id": i, "event_type": kind, "user_id": user, "event_ts": ts, "price": 1.0, "quantity": 2,
         "event_raw": json.dumps({"campaign": campaign} if campaign else {})}
        for i, kind, user, ts, campaign in made
    ]
    found = campaign_sales(spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], silver_schema()))
    assert not diff(spark_rows(found), plain_campaign_sales(rows))
    assert {r["campaign"]: r["orders"] for r in found.collect()} == {"old": 1, "y": 1, "own": 2, None: 3}
