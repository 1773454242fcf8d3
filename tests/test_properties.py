"""Property tests: operators against plain-Python statements of the same rules, on random rows."""

from __future__ import annotations

import math
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventflow.functions.numeric import half_up_ratio
from eventflow.operators.dedup import first_seen
from eventflow.operators.rules import tag_reasons

RULE_INPUT = "event_id string, event_type string, user_id string, price double, quantity int"
TYPES = st.sampled_from([None, "page_view", "add_to_cart", "purchase", "PURCHASE", " purchase", "", "unknown_action"])
IDS = st.one_of(st.none(), st.just(""), st.text(alphabet="abc", min_size=1, max_size=3))
PRICES = st.one_of(st.none(), st.just(math.nan), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
QUANTITIES = st.one_of(st.none(), st.integers(min_value=-3, max_value=60))
ROWS = st.lists(st.tuples(IDS, TYPES, IDS, PRICES, QUANTITIES), min_size=1, max_size=40)
FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def expected_reasons(row):
    event_id, event_type, user_id, price, quantity = row
    reasons = []
    if event_id is None:
        reasons.append("missing_event_id")
    if user_id is None:
        reasons.append("missing_user_id")
    if event_type is not None and event_type not in ("page_view", "add_to_cart", "purchase"):
        reasons.append("invalid_event_type")
    if price is not None and not math.isnan(price) and price < 0:
        reasons.append("negative_price")
    if quantity is not None and quantity <= 0:
        reasons.append("non_positive_quantity")
    return reasons


@FAST
@given(rows=ROWS)
def test_reasons_match_the_rules(spark, rows):
    df = spark.createDataFrame(rows, RULE_INPUT).withColumn("_n", F.monotonically_increasing_id())
    got = [(r["_reject_reasons"], r["_is_valid"]) for r in tag_reasons(df).orderBy("_n").collect()]
    assert got == [(expected_reasons(r), not expected_reasons(r)) for r in rows]


@FAST
@given(pairs=st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**6)), min_size=1, max_size=30))
def test_half_up_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"), 4)).collect()]
    want = []
    for n, d in pairs:
        if d == 0:
            want.append(None)
        else:
            q = Fraction(n, d) * 10_000
            want.append(float(math.floor(q + Fraction(1, 2)) / 10_000))
    assert got == want


@FAST
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "b", "", "c"]), st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 3)),
        min_size=1,
        max_size=40,
    )
)
def test_first_seen_keeps_the_lowest_position(spark, rows):
    tagged = [(k, o, p, i) for i, (k, o, p) in enumerate(rows)]
    df = spark.createDataFrame(tagged, "event_id string, kafka_offset long, kafka_partition int, i int")
    got = {r["event_id"]: (r["kafka_offset"], r["kafka_partition"]) for r in first_seen(df).collect()}

    def position(row):
        _, o, p, _ = row
        return (o is None, o if o is not None else 0, p)

    want = {}
    for row in sorted(tagged, key=position):
        want.setdefault(row[0], (row[1], row[2]))
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, odd_tables):
    from eventflow.jobs import bronze, gold, quality

    jobs = (bronze.revenue_from_messages, gold.sales_by_category_daily, gold.funnel_mean_rates, quality.dedup_first_seen)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "3", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append([sorted(map(repr, job(spark, odd_tables).collect())) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1] == results[2]
