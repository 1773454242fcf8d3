"""Operator behaviour on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from eventflow.operators import expectations as ex
from eventflow.operators.dedup import duplicates_by_day, first_seen
from eventflow.operators.merge import anti_join, insert_only
from eventflow.operators.metrics import funnel_daily, funnel_mean_rates, sales_by_category_daily
from eventflow.operators.rules import DEFAULT_RULES, clean, first_rejects, reason_counts, rejects, strict_rules, tag_reasons

RULE_INPUT = "event_id string, event_type string, user_id string, price double, quantity int"
JUN_3_2024_MS = 1717372800000


def _reasons(spark, row):
    """Reasons for one made-up row."""
    df = spark.createDataFrame([row], RULE_INPUT)
    r = tag_reasons(df).first()
    return r["_reject_reasons"], r["_is_valid"]


@pytest.mark.parametrize(
    "row",
    [
        ("view-7", "page_view", "ann", None, None),
        ("cart-7", "add_to_cart", "ann", 0.0, 1),
        ("untyped", None, "bo", 3.75, 12),
    ],
)
def test_rows_within_the_rules_have_no_reasons(spark, row):
    assert _reasons(spark, row) == ([], True)


@pytest.mark.parametrize(
    "row, expected",
    [
        (("no-user", "page_view", None, None, None), ["missing_user_id"]),
        (("returned", "purchase", "ann", 8.4, -3), ["non_positive_quantity"]),
        (("padded", "add_to_cart ", "ann", 8.4, 1), ["invalid_event_type"]),
        (("cased", "Page_View", "ann", None, None), ["invalid_event_type"]),
        (("blank", "", "ann", None, None), ["invalid_event_type"]),
        ((None, "add_to_cart", "bo", -0.01, 2), ["missing_event_id", "negative_price"]),
        (
            (None, "refund", None, -62.5, -1),
            ["missing_event_id", "missing_user_id", "invalid_event_type", "negative_price", "non_positive_quantity"],
        ),
    ],
)
def test_rule_reasons_in_order(spark, row, expected):
    assert _reasons(spark, row) == (expected, False)


@pytest.mark.parametrize(
    "row",
    [
        ("", None, "u1", None, None),
        ("e7", "page_view", "u1", 0.0, 1),
        ("e8", "page_view", "u1", float("nan"), 1),
    ],
)
def test_null_tests_pass(spark, row):
    assert _reasons(spark, row) == ([], True)


def test_clean_and_rejects_partition_the_rows(spark, odd_tables):
    bronze = spark.read.parquet(f"{odd_tables}/bronze_events.parquet")
    total = bronze.count()
    assert clean(bronze).count() + rejects(bronze).count() == total
    assert rejects(bronze).filter(F.size("_reject_reasons") == 0).count() == 0


def test_reason_counts_share_is_half_up(spark):
    rows = [("e", "page_view", None, 1.0, 1)] * 1 + [("e", "page_view", "u", 1.0, 1)] * 7
    got = {r["reason"]: (r["rows"], r["share_pct"]) for r in reason_counts(spark.createDataFrame(rows, RULE_INPUT)).collect()}
    assert got == {"missing_user_id": (1, 12.5)}


def test_strict_rules_add_reasons_after_the_default_ones(spark):
    schema = (
        "event_id string, event_type string, user_id string, session_id string, product_id string, category string, "
        "price double, quantity int, country string, device string, event_ts bigint, event_raw string, "
        "kafka_ingest_ts timestamp, kafka_partition int, kafka_offset bigint"
    )
    broker = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    broker_ms = int(broker.timestamp() * 1000)
    # Made-up rows for the test; "{oops" is a deliberately broken payload.
    rows = [
        ("e1", None, "u", None, "p", "c", float("inf"), 1, "FR", "mobile", broker_ms + 3_600_001, "{}", broker, 0, 1),
        (None, None, None, None, None, None, None, None, None, None, None, "{oops", broker, 0, 2),
        ("e3", "purchase", "u", "s", "p", "c", 1.0, 1, "FR", "mobile", broker_ms + 3_600_000, "{}", broker, 0, 3),
    ]
    got = {r["kafka_offset"]: r["_reject_reasons"] for r in tag_reasons(spark.createDataFrame(rows, schema), strict_rules()).collect()}
    assert got[1] == ["missing_session_id", "missing_event_type", "non_finite_price", "event_time_out_of_range"]
    assert got[2] == [
        "missing_event_id",
        "missing_user_id",
        "missing_session_id",
        "missing_event_type",
        "missing_event_ts",
        "unparseable_payload",
    ]
    assert got[3] == []


POSITION = "event_id string, kafka_offset bigint, kafka_partition int, ingest_date date, tag string"


def test_first_seen_lowest_offset_then_partition_nulls_last(spark):
    d = dt.date(2026, 3, 1)
    rows = [
        ("a", 9, 0, d, "late"),
        ("a", 3, 1, d, "winner"),
        ("a", None, 0, d, "no offset"),
        ("a", 3, 2, d, "higher partition"),
        ("b", None, 0, d, "only"),
        ("", 5, 0, d, "empty id"),
        ("", 5, 0, d, "empty id"),
    ]
    got = {r["event_id"]: r["tag"] for r in first_seen(spark.createDataFrame(rows, POSITION)).collect()}
    assert got == {"a": "winner", "b": "only", "": "empty id"}


def test_first_seen_plan_limits_before_the_shuffle(spark):
    rows = [("a", 1, 0, dt.date(2026, 3, 1), "x")]
    plan = first_seen(spark.createDataFrame(rows, POSITION))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_duplicates_by_day_counts_every_extra_copy(spark):
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    rows = [
        ("a", 1, 0, d1, ""),
        ("a", 1, 0, d1, ""),
        ("a", 7, 0, d2, ""),
        ("b", 2, 0, d2, ""),
    ]
    got = sorted(tuple(r) for r in duplicates_by_day(spark.createDataFrame(rows, POSITION)).collect())
    assert got == [(d1, 2, 1, 50.0), (d2, 2, 1, 50.0)]


def test_insert_only_never_updates_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1.0)], "event_id string, price double")
    source = spark.createDataFrame([("a", 99.0), ("b", 2.0)], "event_id string, price double")
    assert [tuple(r) for r in insert_only(source, target).collect()] == [("b", 2.0)]
    merged = target.unionByName(insert_only(source, target))
    assert insert_only(source, merged).count() == 0


def test_merge_of_a_small_batch_does_not_shuffle_the_target(spark, scratch_dir):
    target = spark.range(1000).selectExpr("CAST(id AS STRING) AS event_id")
    spark.createDataFrame([("5",), ("x",)], "event_id string").write.parquet(f"{scratch_dir}/batch")
    source = spark.read.parquet(f"{scratch_dir}/batch")
    plan = insert_only(source, target)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_null_safe_anti_join_matches_null_payloads(spark):
    schema = "kafka_partition int, kafka_offset bigint, event_raw string"
    target = spark.createDataFrame([(0, 1, None), (0, 2, "x")], schema)
    source = spark.createDataFrame([(0, 1, None), (0, 2, "y"), (0, 3, None)], schema)
    keys = ("kafka_partition", "kafka_offset", "event_raw")
    got = sorted(tuple(r) for r in anti_join(source, target, keys, null_safe=True, locate_by=keys[:2]).collect())
    assert got == [(0, 2, "y"), (0, 3, None)]


SALES_INPUT = "event_type string, category string, price double, quantity bigint, user_id string, event_ts bigint"


MARCH_9_2026 = int(dt.datetime(2026, 3, 9, 14, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_sales_of_a_repeat_buyer_in_two_categories(spark):
    rows = [
        ("purchase", "garden", 7.25, 3, "ann", MARCH_9_2026),
        ("purchase", "garden", 4.5, 2, "ann", MARCH_9_2026),
        ("purchase", "garden", 12.3, 1, "bo", MARCH_9_2026),
        ("add_to_cart", "garden", 99.0, 1, "cy", MARCH_9_2026),
        ("purchase", "toys", 0.8, 4, "ann", MARCH_9_2026),
    ]
    got = {r["category"]: tuple(r)[2:] for r in sales_by_category_daily(spark.createDataFrame(rows, SALES_INPUT)).collect()}
    # 21.75 + 9.00 + 12.30 = 43.05 over three orders.
    assert got == {"garden": (43.05, 3, 2, 14.35), "toys": (3.2, 1, 1, 3.2)}


def test_sales_null_terms_nan_and_null_keys(spark):
    rows = [
        ("purchase", "a", 10.0, 1, "u1", JUN_3_2024_MS),
        ("purchase", "a", None, 1, "u1", JUN_3_2024_MS),
        ("purchase", "b", float("nan"), 1, "u1", JUN_3_2024_MS),
        ("purchase", "b", 1.0, 1, "u2", JUN_3_2024_MS),
        ("purchase", None, None, None, None, None),
        ("Purchase", "a", 1.0, 1, "u9", JUN_3_2024_MS),
        ("purchase", "c", 1.005, 1, "u1", JUN_3_2024_MS),
    ]
    got = {(r["event_date"], r["category"]): r for r in sales_by_category_daily(spark.createDataFrame(rows, SALES_INPUT)).collect()}
    day = dt.date(2024, 6, 3)
    assert tuple(got[(day, "a")])[2:] == (10.0, 2, 1, 5.0)
    assert math.isnan(got[(day, "b")]["revenue"]) and math.isnan(got[(day, "b")]["avg_order_value"])
    assert tuple(got[(None, None)])[2:] == (None, 1, 0, None)
    assert got[(day, "c")]["avg_order_value"] == 1.01


FUNNEL_INPUT = "event_type string, user_id string, event_ts bigint"


def test_funnel_rates_are_rounded_to_four_places(spark):
    stages = ["page_view"] * 8 + ["add_to_cart"] * 3 + ["purchase"] * 2
    r = funnel_daily(spark.createDataFrame([(stage, "ann", MARCH_9_2026) for stage in stages], FUNNEL_INPUT)).first()
    assert (r["view_to_cart_rate"], r["cart_to_purchase_rate"], r["overall_conversion_rate"]) == (0.375, 0.6667, 0.25)


def test_funnel_zero_divisors_and_uncapped_rates(spark):
    day2 = JUN_3_2024_MS + 86_400_000
    rows = [("purchase", "u", JUN_3_2024_MS), ("page_view", "u", day2)] + [("add_to_cart", "u", day2)] * 3
    rows += [("unknown", "u", None)]
    got = {r["event_date"]: r for r in funnel_daily(spark.createDataFrame(rows, FUNNEL_INPUT)).collect()}
    first = got[dt.date(2024, 6, 3)]
    assert (first["purchases"], first["view_to_cart_rate"], first["cart_to_purchase_rate"]) == (1, None, None)
    assert got[dt.date(2024, 6, 4)]["view_to_cart_rate"] == 3.0
    assert tuple(got[None])[1:4] == (0, 0, 0)
    means = funnel_mean_rates(funnel_daily(spark.createDataFrame(rows, FUNNEL_INPUT))).first()
    assert means["avg_view_to_cart"] == 3.0 and means["avg_cart_to_purchase"] == 0.0


def _between_report(spark, bad: int):
    rows = [(float(i % 50),) for i in range(100 - bad)] + [(200000.0,)] * bad + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "price double")
    return ex.suite_rows(df, [ex.Between("price", mostly=0.99, min_value=0, max_value=100000)]).first()


def test_between_tolerance_threshold(spark):
    one = _between_report(spark, 1)
    assert (one["missing_count"], one["unexpected_count"], one["success"]) == (2, 1, True)
    assert one["unexpected_percent"] == 1.0
    assert _between_report(spark, 2)["success"] is False


def test_unique_counts_every_row_of_a_repeated_value(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), ("",), ("",)], "event_id string")
    r = ex.suite_rows(df, [ex.Unique("event_id")]).first()
    assert (r["element_count"], r["missing_count"], r["unexpected_count"]) == (7, 1, 5)


def test_empty_table_passes_every_check(spark):
    df = spark.createDataFrame([], "event_id string, user_id string, event_ts bigint, product_id string, "
                               "event_type string, price double, quantity int")
    report = ex.validation_report(df).collect()
    assert len(report) == 8 and all(r["success"] and r["all_passed"] for r in report)


def test_gate_lists_failures_in_suite_order_and_raises(spark):
    df = spark.createDataFrame(
        [("a", None, 1, None, "purchase", 1.0, 1), ("a", "u", 1, "p", "bogus", 1.0, 1)],
        "event_id string, user_id string, event_ts bigint, product_id string, event_type string, price double, quantity int",
    )
    verdict = ex.gate_verdict(ex.suite_rows(df)).first()
    assert verdict["passed"] is False
    assert verdict["failed_checks"] == [
        "expect_not_null:user_id",
        "expect_not_null:product_id",
        "expect_unique:event_id",
        "expect_in_set:event_type",
    ]
    with pytest.raises(ex.QualityGateFailed):
        ex.enforce(verdict, fail_on_error=True)
    assert ex.enforce(verdict, fail_on_error=False) is False


def test_key_sampling_keeps_copies_together(spark):
    df = spark.range(4000).selectExpr("CAST(id % 1000 AS STRING) AS event_id")
    sample = ex.sample_rows(df, 0.3, by_key="event_id")
    counts = {r["event_id"]: r["count"] for r in sample.groupBy("event_id").count().collect()}
    assert set(counts.values()) == {4}
    assert 150 < len(counts) < 450


def test_first_rejects_takes_lowest_offsets(spark):
    rows = [(f"e{i}", "bogus", "u", 1.0, 1, i % 3, 100 - i) for i in range(20)]
    df = spark.createDataFrame(rows, RULE_INPUT + ", kafka_partition int, kafka_offset bigint")
    got = [r["kafka_offset"] for r in first_rejects(df, 8, DEFAULT_RULES).collect()]
    assert got == list(range(81, 89))


def test_load_latency_percentiles_are_close_to_exact(spark, odd_tables):
    import numpy as np

    from eventflow.operators.metrics import load_latency

    silver = spark.read.parquet(f"{odd_tables}/silver_events.parquet")
    got = {r["load_date"]: r for r in load_latency(silver).collect()}
    rows = silver.select(
        F.to_date(F.col("silver_load_ts")).alias("d"),
        ((F.unix_micros("silver_load_ts") - F.unix_micros("kafka_ingest_ts")) / 1e6).alias("s"),
    ).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r["d"], []).append(r["s"])
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values = np.sort(np.array(values))
        r = got[day]
        assert r["rows"] == len(values) and r["max_latency_s"] == values[-1]
        for q, name in ((0.5, "p50_latency_s"), (0.95, "p95_latency_s")):
            rank = np.searchsorted(values, r[name], side="left")
            assert abs(rank / len(values) - q) <= 0.01 + 1 / len(values)


def test_merge_agrees_with_a_plain_anti_join(spark, odd_tables):
    from eventflow.operators.dedup import first_seen
    from eventflow.operators.rules import clean as clean_rows

    bronze = spark.read.parquet(f"{odd_tables}/bronze_events.parquet")
    silver = spark.read.parquet(f"{odd_tables}/silver_events.parquet").unionByName(
        spark.read.parquet(f"{odd_tables}/silver_events.parquet").limit(0)
    )
    batch = first_seen(clean_rows(bronze))
    plain = sorted(r["event_id"] for r in batch.join(silver.select("event_id"), "event_id", "left_anti").collect())
    got = insert_only(batch, silver)
    assert sorted(r["event_id"] for r in got.collect()) == plain


def test_null_safe_anti_join_over_partitions(spark):
    schema = "kafka_partition int, kafka_offset bigint, event_raw string"
    target = spark.createDataFrame([(0, 1, None), (0, 2, "x"), (1, 1, "z")], schema)
    source = spark.createDataFrame([(0, 1, None), (0, 2, "y"), (0, 3, None), (1, 1, "z")], schema)
    keys = ("kafka_partition", "kafka_offset", "event_raw")
    got = anti_join(source, target, keys, null_safe=True, locate_by=keys[:2])
    assert sorted(tuple(r) for r in got.collect()) == [(0, 2, "y"), (0, 3, None)]


def test_mean_rates_are_exact(spark):
    from eventflow.operators.metrics import funnel_mean_rates

    rows = [(0.1, None), (0.25, None), (0.3333, None), (None, None)]
    got = funnel_mean_rates(spark.createDataFrame(rows, "view_to_cart_rate double, cart_to_purchase_rate double")).first()
    assert got["avg_view_to_cart"] == pytest.approx(0.6833 / 3, abs=1e-12)
    assert got["avg_cart_to_purchase"] is None


def test_quarantine_gains_columns(spark, scratch_dir, odd_tables):
    from eventflow.operators.layers import as_quarantine
    from eventflow.sources.lake import quarantine_table

    table = quarantine_table(f"{scratch_dir}/quarantine", [f"{odd_tables}/quarantine_history.parquet"])
    before = table.read(spark).count()
    bronze = spark.read.parquet(f"{odd_tables}/bronze_events.parquet")
    rejected = as_quarantine(bronze.withColumn("app_version", F.lit("2.1")))
    table.append(rejected)
    counts = {r["app_version"]: r["count"] for r in table.read(spark).groupBy("app_version").count().collect()}
    assert counts == {None: before, "2.1": rejected.count()}


def test_sales_fall_back_to_doubles_for_inexact_or_huge_revenue(spark):
    day = JUN_3_2024_MS
    rows = [
        ("purchase", "fine", 9.9999996, 1_000_000, "u1", day),
        ("purchase", "fine", 0.0000004, 1, "u1", day),
        ("purchase", "huge", 1e17, 100_000_000, "u1", day),
    ]
    got = {r["category"]: r for r in sales_by_category_daily(spark.createDataFrame(rows, SALES_INPUT)).collect()}
    assert got["fine"]["revenue"] == pytest.approx(9999999.6000004, rel=1e-15)
    assert got["huge"]["revenue"] == pytest.approx(1e25) and got["huge"]["avg_order_value"] == pytest.approx(1e25)


def test_half_up_ratio_beyond_double_precision(spark):
    from eventflow.functions.numeric import half_up_ratio

    df = spark.createDataFrame([(901708071586, 4783427276077)], "n long, d long")
    assert df.select(half_up_ratio(F.col("n"), F.col("d"), 2, scale=100)).first()[0] == 18.85
