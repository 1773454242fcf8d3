"""Gold tables that follow users over time: sessions, retention and the campaigns behind purchases.

Some accounts, such as crawlers, have a large share of all events. So events
are first aggregated to short periods of a user, and only those few rows are
put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventflow.functions.numeric import half_up_ratio
from eventflow.functions.payload import event_fields, parsed_payload
from eventflow.functions.timecols import MILLIS_PER_DAY, floor_div, in_timestamp_range, millis_to_timestamp
from eventflow.operators.metrics import ADD_TO_CART, PAGE_VIEW, PURCHASE, revenue_aggregates, revenue_sum
from eventflow.schema import SESSION_COLUMNS

# Day 0 of the epoch was a Thursday; days are counted from the Monday before it.
_EPOCH_WEEKDAY = 3


def sessions(silver: DataFrame) -> DataFrame:
    """One row per user and session: when it began and ended, its events by type, and its revenue.

    Rows without a session id are left out. Times are null where no event has
    a usable one. ``cart_abandoned`` is true for sessions that put something in
    the cart and bought nothing.
    """
    is_purchase = F.col("event_type") == PURCHASE
    time = millis_to_timestamp("event_ts")
    grouped = silver.where(F.col("session_id").isNotNull()).groupBy("user_id", "session_id").agg(
        F.min(time).alias("first_event_time"),
        F.max(time).alias("last_event_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == PAGE_VIEW).alias("page_views"),
        F.count_if(F.col("event_type") == ADD_TO_CART).alias("add_to_carts"),
        F.count_if(is_purchase).alias("purchases"),
        *revenue_aggregates(is_purchase),
    )
    abandoned = (F.col("add_to_carts") > 0) & (F.col("purchases") == 0)
    return grouped.withColumns({"revenue": revenue_sum(), "cart_abandoned": abandoned}).select(*SESSION_COLUMNS)


def retention_cohorts(silver: DataFrame) -> DataFrame:
    """How many users first seen in one week come back in each later one.

    Weeks begin on Monday, UTC. One row per ``cohort_week`` and ``weeks_later``
    with any active user; events without a usable time are left out.
    """
    day = floor_div("event_ts", MILLIS_PER_DAY)
    week = floor_div(day + _EPOCH_WEEKDAY, 7)
    active = silver.where(in_timestamp_range("event_ts")).select("user_id", week.alias("week")).distinct()
    since = active.withColumn("first_week", F.min("week").over(Window.partitionBy("user_id")))
    counts = since.groupBy("first_week", (F.col("week") - F.col("first_week")).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # All users of a cohort are active in its first week.
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("first_week"))
    monday = F.date_from_unix_date((F.col("first_week") * 7 - _EPOCH_WEEKDAY).cast("int"))
    return counts.withColumn("cohort_users", cohort).select(
        monday.alias("cohort_week"),
        "weeks_later",
        "cohort_users",
        "active_users",
        half_up_ratio(F.col("active_users"), F.col("cohort_users"), 4).alias("retention_rate"),
    )


def campaign_sales(silver: DataFrame, field: str = "campaign") -> DataFrame:
    """Purchases per campaign: ``orders``, ``distinct_buyers`` and ``revenue``.

    A purchase counts for the campaign in its own payload, or else for that of
    its user's latest event with one, up to the time of the purchase; of
    several at that time the largest event id decides. Purchases without any
    campaign form the null group.
    """
    sent = StructType([StructField(field, StringType())])
    columns = ["event_id", "event_type", "user_id", "event_ts", "price", "quantity"]
    events = silver.where((F.col("event_type") == PURCHASE) | F.contains("event_raw", F.lit(field)) | F.contains("event_raw", F.lit("\\u")))
    parsed = events.select(*columns, parsed_payload(F.col("event_raw"), sent)).select(*columns, *event_fields(sent))
    # Periods of 2**27 milliseconds, about a day and a half.
    period = F.shiftright("event_ts", 27)
    mark = F.when(F.col(field).isNotNull() & F.col("event_ts").isNotNull(), F.struct("event_ts", "event_id", field))
    rows = parsed.withColumns({"_period": period, "_mark": mark})

    # The last campaign before each of a user's periods, from one row per period.
    periods = rows.where(F.col("_mark").isNotNull()).groupBy("user_id", "_period").agg(F.max("_mark").alias("_mark"))
    credited = rows.where((F.col("event_type") == PURCHASE) & F.col(field).isNull() & F.col("event_ts").isNotNull())
    asked = credited.select("user_id", "_period").distinct().withColumn("_asked", F.lit(True))
    earlier = Window.partitionBy("user_id").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        periods.join(asked, ["user_id", "_period"], "full")
        .withColumn("_before", F.max("_mark").over(earlier))
        .where("_asked")
        .select("user_id", "_period", "_before")
    )
    # Within a period, events up to the purchase's own time, equal times included.
    within = Window.partitionBy("user_id", "_period").orderBy("event_ts").rangeBetween(Window.unboundedPreceding, 0)
    recent = rows.where(F.col("_mark").isNotNull() | (F.col("event_type") == PURCHASE)).withColumn("_recent", F.max("_mark").over(within))
    orders = recent.where(F.col("event_type") == PURCHASE).join(before, ["user_id", "_period"], "left")
    borrowed = F.when(F.col("event_ts").isNotNull(), F.coalesce(F.col("_recent"), F.col("_before"))[field])
    return (
        orders.withColumn(field, F.coalesce(F.col(field), borrowed))
        .groupBy(field)
        .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("distinct_buyers"), *revenue_aggregates())
        .select(field, "orders", "distinct_buyers", revenue_sum().alias("revenue"))
    )
