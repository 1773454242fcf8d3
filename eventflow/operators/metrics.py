"""Daily business metrics and operational reports over event tables.

Every report is one or two hash aggregations with map-side partial
aggregation, so a hot key (a crawler account, a promoted product, a skewed
category) is pre-combined in each map task before it is shuffled.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.numeric import half_up_ratio
from eventflow.functions.timecols import floor_millis, millis_to_date, utc_date
from eventflow.operators.rules import DEFAULT_RULES, is_valid
from eventflow.schema import FUNNEL_COLUMNS, SALES_COLUMNS, VALID_EVENT_TYPES

PURCHASE = "purchase"
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"

# Unit prices are summed as decimals with this many fractional digits, and up
# to 18 integral digits; a price outside that range falls back to doubles.
PRICE_DECIMAL = "decimal(24,6)"


def purchases(silver: DataFrame, event_type: str = PURCHASE) -> DataFrame:
    """Rows whose ``event_type`` equals ``event_type`` exactly (case and spaces matter).

    A plain equality, so Catalyst pushes it into the Parquet scan.
    """
    return silver.filter(F.col("event_type") == F.lit(event_type))


def revenue_aggregates(only: Column | None = None) -> list[Column]:
    """Partial sums of revenue, over the rows where ``only`` holds (all rows when None)."""
    term = F.col("price") * F.col("quantity")
    exact_price = F.col("price").try_cast(PRICE_DECIMAL)
    exact_term = exact_price * F.col("quantity")
    # A term is exact when its price converts to the decimal and back without
    # change: not NaN, infinite, too large, or finer than the decimal's scale.
    exact_ok = term.isNull() | (exact_term.isNotNull() & (exact_price.cast("double") == F.col("price")))
    if only is not None:
        term, exact_term, exact_ok = F.when(only, term), F.when(only, exact_term), F.when(only, exact_ok)
    return [
        F.sum(term).alias("_rev_double"),
        F.try_sum(exact_term).alias("_rev_exact"),
        F.bool_and(exact_ok).alias("_rev_ok"),
    ]


def _exact_revenue() -> tuple[Column, Column]:
    # A revenue beyond decimal(30,6) (24 integral digits) falls back to doubles
    # rather than failing the job under ANSI mode.
    narrow = F.col("_rev_exact").try_cast("decimal(30,6)")
    return narrow, F.col("_rev_ok") & narrow.isNotNull()


def revenue_sum() -> Column:
    """The revenue that ``revenue_aggregates`` have summed; null without any term."""
    return F.when(_exact_revenue()[1], F.col("_rev_exact").cast("double")).otherwise(F.col("_rev_double"))


def _revenue_columns() -> tuple[Column, Column]:
    narrow, exact = _exact_revenue()
    per_order = F.when(
        exact, F.round(narrow / F.col("orders").cast("decimal(20,0)"), 2).cast("double")
    ).otherwise(F.round(F.col("_rev_double") / F.col("orders"), 2))
    return revenue_sum(), per_order


def sales_by_category_daily(silver: DataFrame) -> DataFrame:
    """Purchases per UTC event date and category.

    ``revenue`` sums ``price * quantity`` over rows where both are present
    (null when none are; a NaN price makes it NaN). It is summed as a decimal
    and converted to a double last, so the result does not depend on the order
    in which partial sums meet. ``orders`` counts rows, ``distinct_buyers``
    counts distinct non-null users exactly, and ``avg_order_value`` is
    revenue / orders rounded half-up to 2 places. Null dates and categories
    form their own groups. The purchase filter is applied first, so it reaches
    the Parquet scan.
    """
    return sales_from_activity(daily_category_activity(purchases(silver)))


def daily_category_activity(silver: DataFrame) -> DataFrame:
    """Per UTC event date and category: funnel stage counts and the sales measures.

    One aggregation over every Silver row gives both Gold tables: sales are
    its groups with purchases, and the funnel sums its stage counts per date.
    The result is small (dates times categories), so rebuilding Gold scans
    Silver once instead of once per table.
    """
    is_purchase = F.col("event_type") == PURCHASE
    return (
        silver.select(
            millis_to_date("event_ts").alias("event_date"), "category", "event_type", "price", "quantity", "user_id"
        )
        .groupBy("event_date", "category")
        .agg(
            F.count_if(F.col("event_type") == PAGE_VIEW).alias("page_views"),
            F.count_if(F.col("event_type") == ADD_TO_CART).alias("add_to_carts"),
            F.count_if(is_purchase).alias("purchases"),
            *revenue_aggregates(is_purchase),
            F.count_distinct(F.when(is_purchase, F.col("user_id"))).alias("distinct_buyers"),
        )
    )


def sales_from_activity(activity: DataFrame) -> DataFrame:
    """Gold sales rows from ``daily_category_activity``: its groups that have purchases."""
    revenue, per_order = _revenue_columns()
    return (
        activity.filter(F.col("purchases") > 0)
        .withColumnRenamed("purchases", "orders")
        .select(
            "event_date",
            "category",
            revenue.alias("revenue"),
            "orders",
            "distinct_buyers",
            per_order.alias("avg_order_value"),
        )
    )


def funnel_from_activity(activity: DataFrame) -> DataFrame:
    """Gold funnel rows from ``daily_category_activity``: stage counts summed per date."""
    counts = activity.groupBy("event_date").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("page_views", "add_to_carts", "purchases")]
    )
    return counts.select(
        "event_date",
        "page_views",
        "add_to_carts",
        "purchases",
        half_up_ratio(F.col("add_to_carts"), F.col("page_views"), 4).alias("view_to_cart_rate"),
        half_up_ratio(F.col("purchases"), F.col("add_to_carts"), 4).alias("cart_to_purchase_rate"),
        half_up_ratio(F.col("purchases"), F.col("page_views"), 4).alias("overall_conversion_rate"),
    )


def sorted_sales(sales: DataFrame) -> DataFrame:
    """Sales in (event_date, category) order, nulls first."""
    return sales.orderBy(F.col("event_date").asc_nulls_first(), F.col("category").asc_nulls_first())


def funnel_daily(silver: DataFrame) -> DataFrame:
    """Events per funnel stage per UTC event date, with three conversion rates.

    Every date with any row gets a row (a null date forms its own); stages
    absent that day count 0. Rates are carts / views, purchases / carts and
    purchases / views, half-up to 4 places, null when the divisor is 0 and not
    capped at 1. Sorted by date.
    """
    counts = (
        silver.select(millis_to_date("event_ts").alias("event_date"), "event_type")
        .groupBy("event_date")
        .agg(
            F.count_if(F.col("event_type") == PAGE_VIEW).alias("page_views"),
            F.count_if(F.col("event_type") == ADD_TO_CART).alias("add_to_carts"),
            F.count_if(F.col("event_type") == PURCHASE).alias("purchases"),
        )
    )
    return (
        counts.withColumns(
            {
                "view_to_cart_rate": half_up_ratio(F.col("add_to_carts"), F.col("page_views"), 4),
                "cart_to_purchase_rate": half_up_ratio(F.col("purchases"), F.col("add_to_carts"), 4),
                "overall_conversion_rate": half_up_ratio(F.col("purchases"), F.col("page_views"), 4),
            }
        )
        .select(*FUNNEL_COLUMNS)
        .orderBy(F.col("event_date").asc_nulls_first())
    )


def funnel_mean_rates(funnel: DataFrame) -> DataFrame:
    """Unweighted mean of the daily view-to-cart and cart-to-purchase rates.

    Each day counts once whatever its volume; days with a null rate are
    skipped. The 4-place rates are added as decimals, so the sum does not
    depend on the order of days, and divided as doubles.
    """

    def mean(c: str) -> Column:
        return F.try_divide(F.sum(F.col(c).cast("decimal(28,4)")).cast("double"), F.count(c).cast("double"))

    return funnel.agg(
        mean("view_to_cart_rate").alias("avg_view_to_cart"),
        mean("cart_to_purchase_rate").alias("avg_cart_to_purchase"),
    )


def silver_audit(silver: DataFrame) -> DataFrame:
    """Rows against distinct ids, and counts of leaked bad types and negative prices."""
    return silver.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("distinct_event_ids"),
        F.count_if(F.col("event_type").isNotNull() & ~F.col("event_type").isin(*VALID_EVENT_TYPES)).alias(
            "bad_event_types"
        ),
        F.count_if(F.col("price") < 0).alias("negative_prices"),
    )


def daily_quarantine_rate(bronze: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Input rows, rejected rows and the reject percentage per load date."""
    return (
        bronze.groupBy("ingest_date")
        .agg(F.count(F.lit(1)).alias("input_rows"), F.count_if(~is_valid(rules)).alias("quarantined_rows"))
        .select(
            "ingest_date",
            "input_rows",
            "quarantined_rows",
            half_up_ratio(F.col("quarantined_rows"), F.col("input_rows"), 2, scale=100).alias("quarantine_rate_pct"),
        )
    )


def late_event_profile(bronze: DataFrame, late_after_ms: int = 3_600_000) -> DataFrame:
    """How far producer time trails broker time, per UTC broker date.

    ``lag_ms`` is broker time (floored to milliseconds) minus ``event_ts``.
    Rows with no ``event_ts`` are skipped. ``late_rows`` lag more than
    ``late_after_ms`` (60 minutes by default, the refine watermark);
    ``future_rows`` have a negative lag.
    """
    lag = F.try_subtract(floor_millis("kafka_ingest_ts"), F.col("event_ts"))
    return (
        bronze.filter(F.col("event_ts").isNotNull())
        .select(utc_date("kafka_ingest_ts").alias("ingest_day"), lag.alias("lag_ms"))
        .groupBy("ingest_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag_ms") > F.lit(late_after_ms)).alias("late_rows"),
            F.count_if(F.col("lag_ms") < 0).alias("future_rows"),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )


def ingest_progress(bronze: DataFrame) -> DataFrame:
    """Per broker partition: rows, distinct offsets, offset range, repeats and last load time."""
    return (
        bronze.groupBy("kafka_partition")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("kafka_offset").alias("distinct_offsets"),
            F.min("kafka_offset").alias("min_offset"),
            F.max("kafka_offset").alias("max_offset"),
            F.max("bronze_load_ts").alias("last_load_ts"),
        )
        .select(
            "kafka_partition",
            "rows",
            "distinct_offsets",
            "min_offset",
            "max_offset",
            (F.col("rows") - F.col("distinct_offsets")).alias("repeated_rows"),
            "last_load_ts",
        )
    )


def quarantine_reason_trend(quarantine: DataFrame) -> DataFrame:
    """Rejected messages per reason per UTC date of first quarantine.

    Rows sharing partition, offset and raw payload (nulls equal) are one
    message, dated by its earliest ``quarantined_ts`` and carrying the reasons
    it was first quarantined with. Grouping keys treat nulls as equal, and
    payloads, which may be long, are compared by their SHA-256.
    """
    messages = quarantine.groupBy("kafka_partition", "kafka_offset", F.sha2("event_raw", 256).alias("payload")).agg(
        F.min("quarantined_ts").alias("first_ts"),
        F.min_by("_reject_reasons", "quarantined_ts").alias("reasons"),
    )
    return (
        messages.select(
            utc_date("first_ts").alias("quarantine_date"),
            F.explode(F.array_distinct("reasons")).alias("reason"),
        )
        .groupBy("quarantine_date", "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


# Dimensions whose hot values decide how skewed a shuffle on them can get.
SKEW_DIMENSIONS = ("user_id", "product_id", "category", "country", "device")


def hot_keys(df: DataFrame, total_rows: int, dimensions=SKEW_DIMENSIONS, top: int = 5) -> DataFrame:
    """The ``top`` values of each dimension by row count, with their share of all rows.

    Shows which keys (a crawler account, a promoted product) would make a
    shuffle on that column skewed. One scan counts the values of all
    dimensions, pre-aggregated in each task, and each task keeps its best
    ``top`` per dimension, so the distinct values of a dimension never meet in
    one task. Columns: ``dimension``, ``rank``, ``value`` (as text; null is a
    value), ``rows`` and ``share_pct`` (of ``total_rows``, half-up to 2 places).
    """
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    counts = df.select(F.inline(values)).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("dimension").orderBy(F.desc("rows"), F.asc_nulls_first("value"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .select(
            "dimension",
            "rank",
            "value",
            "rows",
            half_up_ratio(F.col("rows"), F.lit(total_rows), 2, scale=100).alias("share_pct"),
        )
    )


def load_latency(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long events took from the broker to Silver, per UTC Silver load date.

    ``latency_s`` is ``silver_load_ts - kafka_ingest_ts`` in seconds. The
    median and 95th percentile come from ``percentile_approx`` (a bounded
    sketch per group, merged across tasks, with rank error about
    1 / ``accuracy``), so a day with billions of rows never sorts them in one
    task; the maximum is exact. Rows without either stamp are skipped.
    """
    latency = (F.unix_micros("silver_load_ts") - F.unix_micros("kafka_ingest_ts")) / F.lit(1_000_000.0)
    return (
        silver.filter(F.col("silver_load_ts").isNotNull() & F.col("kafka_ingest_ts").isNotNull())
        .select(utc_date("silver_load_ts").alias("load_date"), latency.alias("latency_s"))
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx("latency_s", 0.5, accuracy).alias("p50_latency_s"),
            F.percentile_approx("latency_s", 0.95, accuracy).alias("p95_latency_s"),
            F.max("latency_s").alias("max_latency_s"),
        )
    )
