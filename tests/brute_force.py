"""Plain-Python versions of the message jobs, row by row, to test the Spark plans against."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

STRING_FIELDS = ("event_id", "event_type", "user_id", "session_id", "product_id", "category", "country", "device")
FIELDS = (
    "event_id", "event_type", "user_id", "session_id", "product_id", "category",
    "price", "quantity", "country", "device", "event_ts",
)


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def _typed(name, v):
    """(value, fits) for one JSON field under the event schema."""
    if v is None:
        return None, True
    if name in STRING_FIELDS:
        return (v, True) if isinstance(v, str) else (None, False)
    if name == "price":
        if isinstance(v, bool):
            return None, False
        if isinstance(v, (int, float)):
            return (None, False) if math.isinf(v) else (float(v), True)
        if v == "NaN":
            return math.nan, True
        return None, False
    if name == "quantity":
        if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
            return v, True
        return None, False
    if name == "event_ts":
        if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63:
            return v, True
        return None, False
    raise KeyError(name)


def parse(raw: str | None):
    """(fields, kind): typed fields (all None if unparseable) and the malformed kind or None."""
    empty = dict.fromkeys(FIELDS)
    if raw is None or raw == "":
        return empty, "null_or_empty"
    try:
        obj = json.loads(raw)
    except ValueError:
        return empty, "not_an_object"
    if not isinstance(obj, dict):
        return empty, "not_an_object"
    out, kind = {}, None
    for name in FIELDS:
        value, fits = _typed(name, obj.get(name))
        out[name] = value
        if not fits:
            kind = "type_mismatch"
    return out, kind


def messages(tables_dir: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/topic_messages.parquet").to_pylist()


def parsed_events(tables_dir: str) -> list[tuple]:
    rows = []
    for m in messages(tables_dir):
        raw = decode(m["value"])
        fields, _ = parse(raw)
        ts = m["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        rows.append(tuple(fields[f] for f in FIELDS) + (raw, ts, m["partition"], m["offset"]))
    return rows


def malformed(tables_dir: str) -> list[tuple]:
    out = []
    for m in messages(tables_dir):
        raw = decode(m["value"])
        if m["value"] is not None and len(m["value"]) == 0:
            kind = "null_or_empty"
        else:
            _, kind = parse(raw)
        if kind:
            out.append((m["partition"], m["offset"], kind, raw))
    return out


def _valid(e: dict) -> bool:
    return not (
        e["event_id"] is None
        or e["user_id"] is None
        or (e["event_type"] is not None and e["event_type"] not in ("page_view", "add_to_cart", "purchase"))
        or (e["price"] is not None and e["price"] < 0)
        or (e["quantity"] is not None and e["quantity"] <= 0)
    )


def _date(ms):
    if ms is None or not (-62_135_596_800_000 <= ms <= 253_402_300_799_999):
        return None
    return dt.date(1970, 1, 1) + dt.timedelta(days=ms // 86_400_000)


def first_seen_messages(tables_dir: str) -> dict:
    """Valid parsed messages, the lowest (offset, partition) copy of each event id."""
    best = {}
    for m in messages(tables_dir):
        fields, _ = parse(decode(m["value"]))
        if not _valid(fields):
            continue
        key = (m["offset"], m["partition"])
        current = best.get(fields["event_id"])
        if current is None or key < current[0]:
            best[fields["event_id"]] = (key, fields)
    return {event_id: fields for event_id, (_, fields) in best.items()}


def sales(events) -> list[tuple]:
    """Daily sales by category over purchase events given as dicts."""
    groups = defaultdict(list)
    for e in events:
        if e["event_type"] == "purchase":
            groups[(_date(e["event_ts"]), e["category"])].append(e)
    out = []
    for (day, category), rows in groups.items():
        terms = [(e["price"], e["quantity"]) for e in rows if e["price"] is not None and e["quantity"] is not None]
        if any(not math.isfinite(p) for p, _ in terms):
            revenue = sum(p * q for p, q in terms)
            avg = revenue / len(rows)
        elif terms:
            exact = sum(Decimal(repr(p)) * q for p, q in terms)
            revenue = float(exact)
            avg = float((exact / len(rows)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        else:
            revenue = avg = None
        buyers = len({e["user_id"] for e in rows if e["user_id"] is not None})
        out.append((day, category, revenue, len(rows), buyers, avg))
    return out


def revenue_by_day(tables_dir: str) -> list[tuple]:
    """Parse, drop rule breakers, keep the lowest (offset, partition) per id, aggregate purchases."""
    return sales(first_seen_messages(tables_dir).values())


def flow_sales(tables_dir: str) -> list[tuple]:
    """Gold sales after the messages are merged insert-only into the given Silver."""
    silver = pq.read_table(f"{tables_dir}/silver_events.parquet").to_pylist()
    loaded = {e["event_id"] for e in silver}
    new = [e for event_id, e in first_seen_messages(tables_dir).items() if event_id not in loaded]
    return sales(silver + new)
