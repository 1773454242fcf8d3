"""Column layouts of the message log and of the Bronze, Silver, quarantine and Gold tables.

Schemas are built fresh by functions so that no caller can mutate a shared
``StructType`` in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eleven payload fields of a clickstream event, in message order.
EVENT_FIELDS = [
    "event_id",
    "event_type",
    "user_id",
    "session_id",
    "product_id",
    "category",
    "price",
    "quantity",
    "country",
    "device",
    "event_ts",
]

# Broker envelope columns added to Bronze, then the load stamps.
LINEAGE_FIELDS = ["event_raw", "kafka_ingest_ts", "kafka_partition", "kafka_offset"]
LOAD_FIELDS = ["bronze_load_ts", "ingest_date"]

BRONZE_COLUMNS = EVENT_FIELDS + LINEAGE_FIELDS + LOAD_FIELDS
SILVER_COLUMNS = BRONZE_COLUMNS + ["event_time", "silver_load_ts"]
QUARANTINE_COLUMNS = BRONZE_COLUMNS + ["event_time", "_reject_reasons", "_is_valid", "quarantined_ts"]

SALES_COLUMNS = ["event_date", "category", "revenue", "orders", "distinct_buyers", "avg_order_value"]
FUNNEL_COLUMNS = [
    "event_date",
    "page_views",
    "add_to_carts",
    "purchases",
    "view_to_cart_rate",
    "cart_to_purchase_rate",
    "overall_conversion_rate",
]

SESSION_COLUMNS = [
    "user_id",
    "session_id",
    "first_event_time",
    "last_event_time",
    "events",
    "page_views",
    "add_to_carts",
    "purchases",
    "revenue",
    "cart_abandoned",
]

RETENTION_COLUMNS = ["cohort_week", "weeks_later", "cohort_users", "active_users", "retention_rate"]
CAMPAIGN_COLUMNS = ["campaign", "orders", "distinct_buyers", "revenue"]

# The event types a clickstream producer may send.
VALID_EVENT_TYPES = ("page_view", "add_to_cart", "purchase")

_TYPES = {
    "event_id": StringType(),
    "event_type": StringType(),
    "user_id": StringType(),
    "session_id": StringType(),
    "product_id": StringType(),
    "category": StringType(),
    "price": DoubleType(),
    "quantity": IntegerType(),
    "country": StringType(),
    "device": StringType(),
    "event_ts": LongType(),
    "event_raw": StringType(),
    "kafka_ingest_ts": TimestampType(),
    "kafka_partition": IntegerType(),
    "kafka_offset": LongType(),
    "bronze_load_ts": TimestampType(),
    "ingest_date": DateType(),
    "event_time": TimestampType(),
    "silver_load_ts": TimestampType(),
    "_reject_reasons": ArrayType(StringType()),
    "_is_valid": BooleanType(),
    "quarantined_ts": TimestampType(),
    "event_date": DateType(),
    "revenue": DoubleType(),
    "orders": LongType(),
    "distinct_buyers": LongType(),
    "avg_order_value": DoubleType(),
    "cohort_week": DateType(),
    "weeks_later": IntegerType(),
    "cohort_users": LongType(),
    "active_users": LongType(),
    "retention_rate": DoubleType(),
    "campaign": StringType(),
    "first_event_time": TimestampType(),
    "last_event_time": TimestampType(),
    "events": LongType(),
    "cart_abandoned": BooleanType(),
    "page_views": LongType(),
    "add_to_carts": LongType(),
    "purchases": LongType(),
    "view_to_cart_rate": DoubleType(),
    "cart_to_purchase_rate": DoubleType(),
    "overall_conversion_rate": DoubleType(),
}


def struct_of(columns: list[str]) -> StructType:
    """A nullable struct with the standard type of each named column."""
    return StructType([StructField(c, _TYPES[c], True) for c in columns])


def event_schema(added_fields: Sequence[str] = ()) -> StructType:
    """The payload's fields, and further text fields that producers have added."""
    return StructType(struct_of(EVENT_FIELDS).fields + [StructField(name, StringType(), True) for name in added_fields])


def bronze_schema() -> StructType:
    return struct_of(BRONZE_COLUMNS)


def silver_schema() -> StructType:
    return struct_of(SILVER_COLUMNS)


def quarantine_schema() -> StructType:
    return struct_of(QUARANTINE_COLUMNS)


def sales_schema() -> StructType:
    return struct_of(SALES_COLUMNS)


def funnel_schema() -> StructType:
    return struct_of(FUNNEL_COLUMNS)


def sessions_schema() -> StructType:
    return struct_of(SESSION_COLUMNS)


def retention_schema() -> StructType:
    return struct_of(RETENTION_COLUMNS)


def campaigns_schema() -> StructType:
    return struct_of(CAMPAIGN_COLUMNS)


def message_schema() -> StructType:
    """Columns of a message-broker source, as a Kafka source delivers them."""
    return StructType(
        [
            StructField("key", BinaryType(), True),
            StructField("value", BinaryType(), True),
            StructField("topic", StringType(), True),
            StructField("partition", IntegerType(), True),
            StructField("offset", LongType(), True),
            StructField("timestamp", TimestampType(), True),
            StructField("timestampType", IntegerType(), True),
        ]
    )
