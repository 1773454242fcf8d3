"""Messages to Bronze rows, malformed-payload detection, and message encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.payload import decode_payload, event_fields, parsed_payload, payload_problem
from eventflow.functions.timecols import utc_date
from eventflow.schema import BRONZE_COLUMNS, EVENT_FIELDS, event_schema


def parse_messages(messages: DataFrame, added_fields: Sequence[str] = ()) -> DataFrame:
    """Broker messages as typed event columns plus the raw payload and its position.

    One row per message, never dropped. ``value`` is decoded to ``event_raw``
    (invalid UTF-8 replaced) and parsed permissively; ``timestamp``,
    ``partition`` and ``offset`` become ``kafka_ingest_ts``,
    ``kafka_partition`` and ``kafka_offset``. Key and topic are not kept; no
    text is trimmed or case-folded. ``added_fields`` are further text fields
    that producers send by now; they become the last columns.
    """
    schema = event_schema(added_fields)
    raw = messages.select(
        decode_payload(F.col("value")).alias("event_raw"),
        F.col("timestamp").alias("kafka_ingest_ts"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
    )
    columns = [*EVENT_FIELDS, "event_raw", "kafka_ingest_ts", "kafka_partition", "kafka_offset", *added_fields]
    return raw.select("*", parsed_payload(F.col("event_raw"), schema)).select(
        *event_fields(schema), "event_raw", "kafka_ingest_ts", "kafka_partition", "kafka_offset"
    ).select(*columns)


def stamp_load(df: DataFrame, load_ts: Column | None = None) -> DataFrame:
    """Add ``bronze_load_ts`` (the load clock) and ``ingest_date`` (its UTC date).

    ``load_ts`` defaults to ``current_timestamp()``, which Spark fixes once per
    query or micro-batch; pass a literal to make a load reproducible.
    """
    ts = load_ts if load_ts is not None else F.current_timestamp()
    stamped = df.withColumn("bronze_load_ts", ts).withColumn("ingest_date", utc_date("bronze_load_ts"))
    return stamped.select(*BRONZE_COLUMNS, *[c for c in df.columns if c not in BRONZE_COLUMNS])


def to_bronze(messages: DataFrame, load_ts: Column | None = None, added_fields: Sequence[str] = ()) -> DataFrame:
    """Broker messages as Bronze rows: parsed, with lineage and load stamps, then any added fields."""
    return stamp_load(parse_messages(messages, added_fields), load_ts)


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload does not parse cleanly, with the kind of problem.

    Columns ``partition``, ``offset``, ``kind`` and ``event_raw``; repeated
    input rows give repeated output rows.
    """
    raw = messages.select("partition", "offset", "value", decode_payload(F.col("value")).alias("event_raw"))
    kind = payload_problem(F.col("value"), F.col("event_raw")).alias("kind")
    parsed = raw.select("*", parsed_payload(F.col("event_raw")))
    return parsed.select("partition", "offset", kind, "event_raw").filter(F.col("kind").isNotNull())


def encode_messages(
    df: DataFrame,
    key_column: str = "user_id",
    fields: Sequence[str] = tuple(EVENT_FIELDS),
    unknown_key: str = "unknown",
) -> DataFrame:
    """Rows as keyed JSON messages (``key string, value string``).

    The key is ``key_column``, or ``unknown_key`` when that is null or empty;
    the value is a JSON object of ``fields`` in order, with nulls written out.
    """
    key = F.coalesce(F.nullif(F.col(key_column), F.lit("")), F.lit(unknown_key))
    value = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return df.select(key.alias("key"), value.alias("value"))
