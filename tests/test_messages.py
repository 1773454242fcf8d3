"""Message parsing, malformed detection and encoding, checked against plain Python."""

from __future__ import annotations

import json
import math

import pytest
from brute_force import FIELDS, flow_sales, malformed, parse, parsed_events, revenue_by_day
from compare import diff, spark_rows

from eventflow.jobs import bronze, gold
from eventflow.operators.parse import encode_messages, malformed_messages, parse_messages
from eventflow.schema import message_schema


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_parse_events_matches_python(spark, request, tables):
    folder = request.getfixturevalue(tables)
    problem = diff(spark_rows(bronze.parse_events(spark, folder)), parsed_events(folder))
    assert not problem, problem


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_parse_malformed_matches_python(spark, request, tables):
    folder = request.getfixturevalue(tables)
    problem = diff(spark_rows(bronze.parse_malformed(spark, folder)), malformed(folder))
    assert not problem, problem


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_revenue_from_messages_matches_python(spark, request, tables):
    folder = request.getfixturevalue(tables)
    problem = diff(spark_rows(bronze.revenue_from_messages(spark, folder)), revenue_by_day(folder))
    assert not problem, problem


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_end_to_end_flow_matches_python(spark, request, tables):
    folder = request.getfixturevalue(tables)
    problem = diff(spark_rows(gold.end_to_end_flow(spark, folder)), flow_sales(folder))
    assert not problem, problem


def _messages(spark, payloads):
    rows = [(None, p, "t", 0, i, None, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, message_schema())


def test_permissive_parse_edge_cases(spark):
    # Made-up payloads for the test, corrupted on purpose: truncated, plain text, invalid UTF-8.
    payloads = [
        b'{"event_id":"a","price":"NaN","quantity":2,"extra":{"x":1}}',
        b'{"event_id":"b","price":"19.5","quantity":1}',
        b'{"event_id":"c","quantity":1.5,"event_ts":"2026-03-19T00:42:37"}',
        b'{"event_id":"d","price":2',
        b'[{"event_id":"e"}]',
        b"heartbeat producer=edge-7 status=ok",
        b"",
        None,
        b'{"event_id":"\xff\xfeok","event_type":" purchase"}',
        b"{}",
    ]
    got = {r["kafka_offset"]: r for r in parse_messages(_messages(spark, payloads)).collect()}
    assert math.isnan(got[0]["price"]) and got[0]["quantity"] == 2
    assert got[1]["event_id"] == "b" and got[1]["price"] is None and got[1]["quantity"] == 1
    assert got[2]["quantity"] is None and got[2]["event_ts"] is None and got[2]["event_id"] == "c"
    for i in (3, 4, 5, 6, 7, 9):
        assert got[i]["event_id"] is None and got[i]["price"] is None
    assert got[6]["event_raw"] == "" and got[7]["event_raw"] is None
    assert got[8]["event_id"] == "��ok" and got[8]["event_type"] == " purchase"
    kinds = {r["offset"]: r["kind"] for r in malformed_messages(_messages(spark, payloads)).collect()}
    assert kinds == {
        1: "type_mismatch",
        2: "type_mismatch",
        3: "not_an_object",
        4: "not_an_object",
        5: "not_an_object",
        6: "null_or_empty",
        7: "null_or_empty",
    }


def test_text_that_only_looks_like_a_payload(spark):
    # Made-up payloads for the test: almost JSON, or with values of other types.
    payloads = {
        b'{"event_id":"a"},"b":2': "not_an_object",
        b'{"event_id":"a"}, {"event_id":"b"}': "not_an_object",
        b'{"event_id":"a"} x': "not_an_object",
        b'{"event_id":"a"}]': "not_an_object",
        b'{"event_id":"a","price":NaN}': "not_an_object",
        b'{"event_id":"a","other":-Infinity}': "not_an_object",
        b'null': "not_an_object",
        b'{"event_id":5,"user_id":"7","event_type":true}': "type_mismatch",
        b'{"event_id":"a","event_id":5}': "type_mismatch",
        b'{"event_id":"NaN","price":"NaN","note":"\\"INF"}': None,
        b' {"event_id":"5","user_id":null} ': None,
        b'{"price":"NaN","quantity":"2"}': "type_mismatch",
        b'{"price":1e999}': "type_mismatch",
        b'{"price":"Infinity"}': "type_mismatch",
    }
    kinds = {r["offset"]: r["kind"] for r in malformed_messages(_messages(spark, payloads)).collect()}
    assert kinds == {i: kind for i, kind in enumerate(payloads.values()) if kind}
    rows = {r["kafka_offset"]: (r["event_id"], r["user_id"], r["event_type"]) for r in parse_messages(_messages(spark, payloads)).collect()}
    found = {7: (None, "7", None), 9: ("NaN", None, None), 10: ("5", None, None)}
    assert rows == {i: found.get(i, (None, None, None)) for i in range(len(payloads))}


def test_added_fields_become_columns(spark):
    payloads = [b'{"event_id":"a","campaign":" S\xc3\xa9 ","app_version":"1.0"}', b'{"event_id":"b","campaign":7}', b"x"]
    rows = parse_messages(_messages(spark, payloads), ["app_version", "campaign"])
    assert rows.columns[-2:] == ["app_version", "campaign"]
    assert [tuple(r) for r in rows.select("event_id", "app_version", "campaign").orderBy("kafka_offset").collect()] == [
        ("a", "1.0", " Sé "), ("b", None, None), (None, None, None)
    ]


def test_encode_messages_round_trips(spark, small_tables):
    silver = spark.read.parquet(f"{small_tables}/silver_events.parquet")
    fields = [f for f in silver.columns][:11]
    originals = {r["event_id"]: r for r in silver.select(*fields).collect()}
    encoded = encode_messages(silver).collect()
    assert len(encoded) == len(originals)
    for message in encoded:
        value = json.loads(message["value"])
        assert list(value) == fields
        row = originals[value["event_id"]]
        assert message["key"] == (row["user_id"] if row["user_id"] else "unknown")
        for f in fields:
            if f == "price" and row[f] is not None and math.isnan(row[f]):
                continue
            assert value[f] == row[f]


def test_encode_messages_keys_unknown_users(spark):
    # Made-up ids for the test.
    df = spark.createDataFrame([("e1", None), ("e2", ""), ("e3", "u_1")], "event_id string, user_id string")
    got = encode_messages(df, fields=("event_id", "user_id")).collect()
    assert [r["key"] for r in got] == ["unknown", "unknown", "u_1"]
    assert json.loads(got[0]["value"]) == {"event_id": "e1", "user_id": None}


def test_publish_keyed_messages_writes_a_folder(spark, small_tables):
    out = bronze.publish_keyed_messages(spark, small_tables)
    assert out.count() == spark.read.parquet(f"{small_tables}/silver_events.parquet").count()


def test_read_messages_reads_a_log_folder_or_file(spark, small_tables):
    from eventflow.jobs.inputs import stream_path
    from eventflow.sources.messages import MessageLog, read_messages

    log = read_messages(spark, MessageLog(path=stream_path(small_tables, "topic_messages")))
    assert log.columns == message_schema().fieldNames()
    assert log.count() == spark.read.parquet(f"{small_tables}/topic_messages.parquet").count()


def test_blank_payload_is_not_an_object(spark):
    # Made-up payloads for the test.
    kinds = {r["offset"]: r["kind"] for r in malformed_messages(_messages(spark, [b"   ", b"\n", b"{}"])).collect()}
    assert kinds == {0: "not_an_object", 1: "not_an_object"}


def test_wrongly_typed_fields_and_trailing_text(spark):
    # Made-up payloads for the test, most of them wrong on purpose.
    payloads = [
        '{"event_id":123,"user_id":"u","quantity":1}',
        '{"event_id":"123","user_id":"-4.5e3","category":"true","country":"{x","device":"[1]"}',
        '{"event_id":"a","category":true,"country":false}',
        '{"event_id":{"x":1},"device":["d"],"product_id":-2.50}',
        '{"event_id":"3f0e-11","user_id":1e3}',
        '{"event_id":"a"} trailing',
        '{"event_id":"a"}} trailing',
        '{"event_id":"a"}{"event_id":"b"}',
        '{"event_id":"a"},{"event_id":"b"}',
        "{'event_id':'a'}",
        '{"event_id":"a","price":"Infinity"}',
        '{"event_id":"a","price":1e999}',
        '{"event_id":"a","price":"NaN"}',
        ' {"event_id":"a"} \n',
        "null",
        "7",
        '"text"',
    ]
    messages = _messages(spark, [p.encode() for p in payloads])
    kinds = {r["offset"]: r["kind"] for r in malformed_messages(messages).collect()}
    for row in parse_messages(messages).collect():
        offset = row["kafka_offset"]
        fields, kind = parse(payloads[offset])
        assert repr([row[f] for f in FIELDS]) == repr([fields[f] for f in FIELDS]), payloads[offset]
        assert kinds.get(offset) == kind, payloads[offset]


def test_kafka_log_options():
    from eventflow.sources.messages import MessageLog

    log = MessageLog.kafka("broker:9092", "clicks", startingOffsets="latest")
    assert log.is_kafka and log.path is None
    assert log.options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "clicks",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert MessageLog.kafka("broker:9092", "clicks").options["startingOffsets"] == "earliest"
