"""DuckDB SQL stating what each deterministic job returns, over the same tables.

The input tables are views named ``topic_messages``, ``bronze_events``,
``silver_events`` and ``quarantine_history``. Each constant is named for what
it computes; the tests run it and compare its rows with the job's.

Arithmetic follows the jobs exactly: rates and percentages are rounded half-up
on integers, money is summed as decimals, dates are UTC.
"""

# Epoch-millisecond bounds of years 0001-9999, as in eventflow.functions.timecols.
_IN_RANGE = "event_ts BETWEEN -62135596800000 AND 253402300799999"
_EVENT_DATE = f"CASE WHEN {_IN_RANGE} THEN CAST(epoch_ms(event_ts) AS DATE) END"
_EVENT_TIME = f"CASE WHEN {_IN_RANGE} THEN epoch_ms(event_ts) END"

# The five default row rules; each is NULL-safe (a NULL test passes).
_R1 = "coalesce(event_id IS NULL, false)"
_R2 = "coalesce(user_id IS NULL, false)"
_R3 = "coalesce(event_type NOT IN ('page_view', 'add_to_cart', 'purchase'), false)"
_R4 = "coalesce(price < 0, false)"
_R5 = "coalesce(quantity <= 0, false)"
_VALID = f"NOT ({_R1} OR {_R2} OR {_R3} OR {_R4} OR {_R5})"
_REASONS = (
    f"list_filter([CASE WHEN {_R1} THEN 'missing_event_id' END, CASE WHEN {_R2} THEN 'missing_user_id' END, "
    f"CASE WHEN {_R3} THEN 'invalid_event_type' END, CASE WHEN {_R4} THEN 'negative_price' END, "
    f"CASE WHEN {_R5} THEN 'non_positive_quantity' END], lambda x: x IS NOT NULL)"
)
_BRONZE_COLUMNS = (
    "event_id, event_type, user_id, session_id, product_id, category, price, quantity, country, device, "
    "event_ts, event_raw, kafka_ingest_ts, kafka_partition, kafka_offset, bronze_load_ts, ingest_date"
)


def _half_up(num: str, den: str, places: int, scale: int = 1) -> str:
    q = 10**places
    return f"CASE WHEN ({den}) > 0 THEN ((2 * {scale * q} * ({num}) + ({den})) // (2 * ({den}))) / {q} END"


# First-seen clean row per event id: lowest offset, then partition.
_FIRST_SEEN = f"""
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY kafka_offset ASC NULLS LAST, kafka_partition ASC NULLS LAST) AS _rn
    FROM bronze_events WHERE {_VALID}
  ) WHERE _rn = 1"""

EVENT_TIME_COLUMNS_SQL = f"""
SELECT kafka_partition, kafka_offset, event_ts, {_EVENT_TIME} AS event_time, {_EVENT_DATE} AS event_date
FROM bronze_events"""

TAGGED_BRONZE_SQL = f"""
SELECT {_BRONZE_COLUMNS}, {_REASONS} AS _reject_reasons, {_VALID} AS _is_valid FROM bronze_events"""

CLEAN_BRONZE_SQL = f"SELECT {_BRONZE_COLUMNS} FROM bronze_events WHERE {_VALID}"

REJECT_REASON_COUNTS_SQL = f"""
WITH counts AS (
  SELECT count(*) AS n,
         count(*) FILTER ({_R1}) AS r1, count(*) FILTER ({_R2}) AS r2, count(*) FILTER ({_R3}) AS r3,
         count(*) FILTER ({_R4}) AS r4, count(*) FILTER ({_R5}) AS r5
  FROM bronze_events
), per_reason AS (
  SELECT 'missing_event_id' AS reason, r1 AS rows, n FROM counts
  UNION ALL SELECT 'missing_user_id', r2, n FROM counts
  UNION ALL SELECT 'invalid_event_type', r3, n FROM counts
  UNION ALL SELECT 'negative_price', r4, n FROM counts
  UNION ALL SELECT 'non_positive_quantity', r5, n FROM counts
)
SELECT reason, CAST(rows AS BIGINT) AS rows, {_half_up('rows', 'n', 2, 100)} AS share_pct
FROM per_reason WHERE rows > 0"""

QUARANTINE_PREVIEW_SQL = f"""
SELECT kafka_partition, kafka_offset, event_id, event_type, user_id, price, quantity, {_REASONS} AS _reject_reasons
FROM bronze_events WHERE NOT ({_VALID})
ORDER BY kafka_offset ASC NULLS LAST, kafka_partition ASC NULLS LAST
LIMIT 8"""

STRICT_REJECT_REASONS_SQL = f"""
SELECT kafka_partition, kafka_offset, event_id, reasons AS _reject_reasons, len(reasons) = 0 AS _is_valid
FROM (
  SELECT kafka_partition, kafka_offset, event_id,
         list_concat({_REASONS}, list_filter([
           CASE WHEN session_id IS NULL THEN 'missing_session_id' END,
           CASE WHEN event_type IS NULL THEN 'missing_event_type' END,
           CASE WHEN event_ts IS NULL THEN 'missing_event_ts' END,
           CASE WHEN coalesce(isnan(price) OR isinf(price), false) THEN 'non_finite_price' END,
           CASE WHEN event_raw IS NOT NULL AND event_id IS NULL AND event_type IS NULL AND user_id IS NULL
                 AND session_id IS NULL AND product_id IS NULL AND category IS NULL AND price IS NULL
                 AND quantity IS NULL AND country IS NULL AND device IS NULL AND event_ts IS NULL
                THEN 'unparseable_payload' END,
           CASE WHEN coalesce(event_ts - (epoch_us(kafka_ingest_ts) // 1000) > 3600000, false)
                THEN 'event_time_out_of_range' END], lambda x: x IS NOT NULL)) AS reasons
  FROM bronze_events
)"""

DEDUP_FIRST_SEEN_SQL = f"SELECT {_BRONZE_COLUMNS} FROM ({_FIRST_SEEN})"

DUPLICATE_DELIVERY_SQL = f"""
WITH ranked AS (
  SELECT ingest_date,
         row_number() OVER (PARTITION BY event_id
                            ORDER BY kafka_offset ASC NULLS LAST, kafka_partition ASC NULLS LAST) AS rn
  FROM bronze_events WHERE {_VALID}
)
SELECT ingest_date, CAST(count(*) AS BIGINT) AS clean_rows,
       CAST(count(*) FILTER (rn > 1) AS BIGINT) AS duplicate_rows,
       {_half_up('count(*) FILTER (rn > 1)', 'count(*)', 2, 100)} AS duplicate_pct
FROM ranked GROUP BY ingest_date"""

DAILY_QUARANTINE_RATE_SQL = f"""
SELECT ingest_date, CAST(count(*) AS BIGINT) AS input_rows,
       CAST(count(*) FILTER (NOT ({_VALID})) AS BIGINT) AS quarantined_rows,
       {_half_up(f'count(*) FILTER (NOT ({_VALID}))', 'count(*)', 2, 100)} AS quarantine_rate_pct
FROM bronze_events GROUP BY ingest_date"""

LATE_EVENT_PROFILE_SQL = """
SELECT CAST(kafka_ingest_ts AT TIME ZONE 'UTC' AS DATE) AS ingest_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (lag_ms > 3600000) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (lag_ms < 0) AS BIGINT) AS future_rows,
       CAST(max(lag_ms) AS BIGINT) AS max_lag_ms
FROM (SELECT kafka_ingest_ts, (epoch_us(kafka_ingest_ts) // 1000) - event_ts AS lag_ms
      FROM bronze_events WHERE event_ts IS NOT NULL)
GROUP BY 1"""

INGEST_PROGRESS_SQL = """
SELECT kafka_partition, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT kafka_offset) AS BIGINT) AS distinct_offsets,
       min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       CAST(count(*) - count(DISTINCT kafka_offset) AS BIGINT) AS repeated_rows, max(bronze_load_ts) AS last_load_ts
FROM bronze_events GROUP BY kafka_partition"""

QUARANTINE_REASON_TREND_SQL = """
WITH messages AS (
  SELECT kafka_partition, kafka_offset, event_raw, min(quarantined_ts) AS first_ts,
         arg_min(_reject_reasons, quarantined_ts) AS reasons
  FROM quarantine_history GROUP BY kafka_partition, kafka_offset, event_raw
)
SELECT CAST(first_ts AT TIME ZONE 'UTC' AS DATE) AS quarantine_date, reason, CAST(count(*) AS BIGINT) AS messages
FROM (SELECT first_ts, unnest(list_distinct(reasons)) AS reason FROM messages)
GROUP BY 1, 2"""

QUARANTINE_RETENTION_SQL = """
SELECT event_id, event_type, user_id, session_id, product_id, category, price, quantity, country, device, event_ts,
       event_raw, kafka_ingest_ts, kafka_partition, kafka_offset, bronze_load_ts, ingest_date, event_time,
       _reject_reasons, _is_valid, quarantined_ts
FROM quarantine_history
WHERE DATE '2026-03-31' - CAST(quarantined_ts AT TIME ZONE 'UTC' AS DATE) < 180"""

MERGE_INSERTED_SQL = f"""
SELECT {_BRONZE_COLUMNS} FROM ({_FIRST_SEEN}) c
WHERE NOT EXISTS (SELECT 1 FROM silver_events s WHERE s.event_id = c.event_id)"""

RUN_SUMMARY_SQL = f"""
WITH totals AS (
  SELECT count(*) AS input_rows, count(*) FILTER ({_VALID}) AS clean_rows FROM bronze_events
), ids AS (
  SELECT DISTINCT event_id FROM bronze_events WHERE {_VALID}
), counts AS (
  SELECT (SELECT count(*) FROM ids) AS distinct_ids,
         (SELECT count(*) FROM ids WHERE event_id NOT IN (SELECT event_id FROM silver_events)) AS inserted_rows
)
SELECT CAST(input_rows AS BIGINT) AS input_rows, CAST(clean_rows AS BIGINT) AS clean_rows,
       CAST(input_rows - clean_rows AS BIGINT) AS quarantined_rows,
       CAST(clean_rows - distinct_ids AS BIGINT) AS duplicate_rows, CAST(inserted_rows AS BIGINT) AS inserted_rows,
       {_half_up('input_rows - clean_rows', 'input_rows', 2, 100)} AS quarantine_rate_pct
FROM totals, counts"""

REFINE_REPLAY_SQL = f"""
WITH inserted AS ({MERGE_INSERTED_SQL})
SELECT 'silver' AS "table", CAST((SELECT count(*) FROM silver_events) + (SELECT count(*) FROM inserted) AS BIGINT)
         AS count_after_first,
       CAST((SELECT count(*) FROM silver_events) + (SELECT count(*) FROM inserted) AS BIGINT) AS count_after_second
UNION ALL
SELECT 'quarantine', CAST(count(*) FILTER (NOT ({_VALID})) AS BIGINT), CAST(count(*) FILTER (NOT ({_VALID})) AS BIGINT)
FROM bronze_events"""

# Exact revenue: decimal sum of finite terms; doubles when any term is NaN or infinite.
_SALES_FROM = """
  SELECT {date} AS event_date, category, count(*) AS orders, count(DISTINCT user_id) AS distinct_buyers,
         bool_or(price IS NOT NULL AND quantity IS NOT NULL AND (NOT isfinite(price)
                 OR CAST(CAST(price AS DECIMAL(24, 6)) AS DOUBLE) <> price)) AS non_finite,
         sum(price * quantity) AS rev_double,
         sum(CAST(CASE WHEN isfinite(price) THEN price END AS DECIMAL(24, 6)) * quantity) AS rev_exact
  FROM ({source}) WHERE event_type = 'purchase' GROUP BY 1, 2"""
_SALES_SELECT = """
SELECT event_date, category,
       CASE WHEN non_finite THEN rev_double ELSE CAST(rev_exact AS DOUBLE) END AS revenue,
       CAST(orders AS BIGINT) AS orders, CAST(distinct_buyers AS BIGINT) AS distinct_buyers,
       CASE WHEN non_finite THEN round(rev_double / orders, 2)
            ELSE ((2 * CAST(rev_exact * 1000000 AS HUGEINT) + orders * 10000) // (2 * orders * 10000)) / 100 END
         AS avg_order_value
FROM ({grouped})"""


def _sales(source: str) -> str:
    return _SALES_SELECT.format(grouped=_SALES_FROM.format(date=_EVENT_DATE, source=source))


SALES_BY_CATEGORY_DAILY_SQL = _sales("SELECT * FROM silver_events")

GOLD_PREVIEW_SQL = f"""
SELECT * FROM ({SALES_BY_CATEGORY_DAILY_SQL}) ORDER BY event_date ASC NULLS FIRST, category ASC NULLS FIRST LIMIT 10"""

PURCHASE_EVENTS_SQL = """
SELECT event_id, user_id, product_id, category, price, quantity, event_ts FROM silver_events
WHERE event_type = 'purchase'"""

FUNNEL_DAILY_SQL = f"""
SELECT event_date, CAST(v AS BIGINT) AS page_views, CAST(c AS BIGINT) AS add_to_carts, CAST(p AS BIGINT) AS purchases,
       {_half_up('c', 'v', 4)} AS view_to_cart_rate, {_half_up('p', 'c', 4)} AS cart_to_purchase_rate,
       {_half_up('p', 'v', 4)} AS overall_conversion_rate
FROM (
  SELECT {_EVENT_DATE} AS event_date, count(*) FILTER (event_type = 'page_view') AS v,
         count(*) FILTER (event_type = 'add_to_cart') AS c, count(*) FILTER (event_type = 'purchase') AS p
  FROM silver_events GROUP BY 1
)"""

FUNNEL_MEAN_RATES_SQL = f"""
SELECT CAST(avg(CAST(view_to_cart_rate AS DECIMAL(12, 4))) AS DOUBLE) AS avg_view_to_cart,
       CAST(avg(CAST(cart_to_purchase_rate AS DECIMAL(12, 4))) AS DOUBLE) AS avg_cart_to_purchase
FROM ({FUNNEL_DAILY_SQL})"""

SILVER_AUDIT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_event_ids,
       CAST(count(*) FILTER (event_type IS NOT NULL AND event_type NOT IN ('page_view', 'add_to_cart', 'purchase'))
            AS BIGINT) AS bad_event_types,
       CAST(count(*) FILTER (price < 0) AS BIGINT) AS negative_prices
FROM silver_events"""


def _not_null(table: str, column: str, order: int) -> str:
    return f"""
  SELECT {order} AS k, 'expect_not_null' AS expectation, '{column}' AS "column", count(*) AS element_count,
         0 AS missing_count, count(*) FILTER ({column} IS NULL) AS unexpected_count, 1.0 AS mostly, true AS over_all
  FROM {table}"""


def _missing(column: str) -> str:
    return f"({column} IS NULL OR isnan({column}))" if column == "price" else f"({column} IS NULL)"


def _unique(table: str, column: str, order: int) -> str:
    return f"""
  SELECT {order} AS k, 'expect_unique' AS expectation, '{column}' AS "column", sum(n) AS element_count,
         coalesce(sum(n) FILTER (m), 0) AS missing_count, coalesce(sum(n) FILTER (NOT m AND n > 1), 0) AS unexpected_count,
         1.0 AS mostly, false AS over_all
  FROM (SELECT {column}, {_missing(column)} AS m, count(*) AS n FROM {table} GROUP BY 1, 2)"""


def _in_set(table: str, order: int) -> str:
    return f"""
  SELECT {order} AS k, 'expect_in_set' AS expectation, 'event_type' AS "column", count(*) AS element_count,
         count(*) FILTER (event_type IS NULL) AS missing_count,
         count(*) FILTER (event_type IS NOT NULL AND event_type NOT IN ('page_view', 'add_to_cart', 'purchase'))
           AS unexpected_count, 1.0 AS mostly, false AS over_all
  FROM {table}"""


def _between(table: str, column: str, low: int, high: int, order: int) -> str:
    return f"""
  SELECT {order} AS k, 'expect_between' AS expectation, '{column}' AS "column", count(*) AS element_count,
         count(*) FILTER ({_missing(column)}) AS missing_count,
         count(*) FILTER (NOT {_missing(column)} AND NOT ({column} BETWEEN {low} AND {high})) AS unexpected_count,
         0.99 AS mostly, false AS over_all
  FROM {table}"""


def _report(parts: list[str]) -> str:
    body = "\n  UNION ALL".join(parts)
    return f"""
SELECT k, expectation, "column", CAST(element_count AS BIGINT) AS element_count,
       CAST(missing_count AS BIGINT) AS missing_count, CAST(unexpected_count AS BIGINT) AS unexpected_count,
       CASE WHEN (CASE WHEN over_all THEN element_count ELSE element_count - missing_count END) > 0
            THEN 100.0 * unexpected_count / (CASE WHEN over_all THEN element_count ELSE element_count - missing_count END)
       END AS unexpected_percent,
       (element_count - missing_count = 0)
         OR (element_count - missing_count - unexpected_count >= mostly * (element_count - missing_count)) AS success
FROM ({body})"""


def _suite(table: str) -> str:
    return _report(
        [
            _not_null(table, "event_id", 0),
            _not_null(table, "user_id", 1),
            _not_null(table, "event_ts", 2),
            _not_null(table, "product_id", 3),
            _unique(table, "event_id", 4),
            _in_set(table, 5),
            _between(table, "price", 0, 100000, 6),
            _between(table, "quantity", 1, 50, 7),
        ]
    )


_REPORT_COLUMNS = 'expectation, "column", element_count, missing_count, unexpected_count, unexpected_percent, success'

EXPECT_NOT_NULL_SQL = f"""
SELECT {_REPORT_COLUMNS} FROM ({_report([_not_null('bronze_events', c, i) for i, c in enumerate(['event_id', 'user_id', 'event_ts', 'product_id'])])})"""

EXPECT_UNIQUE_SQL = f"SELECT {_REPORT_COLUMNS} FROM ({_report([_unique('bronze_events', 'event_id', 0)])})"

EXPECT_IN_SET_SQL = f"SELECT {_REPORT_COLUMNS} FROM ({_report([_in_set('bronze_events', 0)])})"

EXPECT_BETWEEN_SQL = f"""
SELECT {_REPORT_COLUMNS} FROM ({_report([_between('bronze_events', 'price', 0, 100000, 0), _between('bronze_events', 'quantity', 1, 50, 1)])})"""

VALIDATION_REPORT_SQL = f"""
SELECT {_REPORT_COLUMNS}, bool_and(success) OVER () AS all_passed FROM ({_suite('silver_events')}) ORDER BY k"""

VALIDATION_SAMPLED_SQL = f"SELECT {_REPORT_COLUMNS} FROM ({_suite('silver_events')}) ORDER BY k"

SILVER_QUALITY_GATE_SQL = f"""
SELECT bool_and(success) AS passed,
       coalesce(list(expectation || ':' || "column" ORDER BY k) FILTER (NOT success), []) AS failed_checks
FROM ({_suite('silver_events')})"""

GOLD_REFRESH_SQL = SALES_BY_CATEGORY_DAILY_SQL


def _hot_values(column: str) -> str:
    return f"""
  SELECT '{column}' AS dimension, CAST({column} AS VARCHAR) AS value, count(*) AS rows
  FROM bronze_events GROUP BY 2"""


KEY_SKEW_REPORT_SQL = f"""
WITH counts AS ({" UNION ALL ".join(_hot_values(c) for c in ("user_id", "product_id", "category", "country", "device"))}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY rows DESC, value ASC NULLS FIRST) AS rank FROM counts
)
SELECT dimension, rank, value, CAST(rows AS BIGINT) AS rows,
       {_half_up('rows', '(SELECT count(*) FROM bronze_events)', 2, 100)} AS share_pct
FROM ranked WHERE rank <= 5"""


# Jobs that stamp rows with the run's clock: their rows without that stamp.

REJECTED_BRONZE_SQL = f"""
SELECT {_BRONZE_COLUMNS}, {_REASONS} AS _reject_reasons, false AS _is_valid, {_EVENT_TIME} AS event_time
FROM bronze_events WHERE NOT ({_VALID})"""

QUARANTINE_APPENDED_SQL = f"""
SELECT {_BRONZE_COLUMNS}, event_time, _reject_reasons, _is_valid FROM quarantine_history
UNION ALL
SELECT {_BRONZE_COLUMNS}, {_EVENT_TIME} AS event_time, {_REASONS} AS _reject_reasons, false AS _is_valid
FROM bronze_events b
WHERE NOT ({_VALID}) AND NOT EXISTS (
  SELECT 1 FROM quarantine_history q
  WHERE q.kafka_partition IS NOT DISTINCT FROM b.kafka_partition AND q.kafka_offset IS NOT DISTINCT FROM b.kafka_offset
    AND q.event_raw IS NOT DISTINCT FROM b.event_raw)"""

REFINED_SILVER_SQL = f"""
SELECT {_BRONZE_COLUMNS}, event_time FROM silver_events
UNION ALL
SELECT {_BRONZE_COLUMNS}, {_EVENT_TIME} AS event_time FROM ({MERGE_INSERTED_SQL})"""


# Checks between tables, and the way back from quarantine.

_TEXT_COLUMNS = ("event_type", "category", "country", "device")


def _text_distance(column: str, place: int) -> str:
    return f"""
SELECT {place} AS k, '{column}' AS "column", (SELECT count(*) FROM batch) AS a, (SELECT count(*) FROM silver_events) AS b,
       (SELECT sum(abs(x / (SELECT count(*) FROM batch) - y / (SELECT count(*) FROM silver_events))) / 2 FROM (
          SELECT sum(x) AS x, sum(y) AS y FROM (
            SELECT {column} AS v, 1 AS x, 0 AS y FROM batch UNION ALL SELECT {column}, 0, 1 FROM silver_events) GROUP BY v)) AS d"""


def _number_distance(column: str, place: int) -> str:
    return f"""
SELECT {place}, '{column}', max(na), max(nb), max(abs(x / na - y / nb)) FROM (
  SELECT sum(x) OVER up_to AS x, sum(y) OVER up_to AS y, sum(x) OVER () AS na, sum(y) OVER () AS nb FROM (
    SELECT CAST({column} AS DOUBLE) AS v, 1 AS x, 0 AS y FROM batch UNION ALL SELECT {column}, 0, 1 FROM silver_events
  ) WHERE v IS NOT NULL AND NOT isnan(v) WINDOW up_to AS (ORDER BY v RANGE UNBOUNDED PRECEDING))"""


BATCH_DRIFT_SQL = f"""
WITH batch AS ({_FIRST_SEEN}), distances AS ({" UNION ALL ".join(
    [_text_distance(c, i) for i, c in enumerate(_TEXT_COLUMNS)] + [_number_distance(c, 4 + i) for i, c in enumerate(("price", "quantity"))])})
SELECT "column", CAST(a AS BIGINT), CAST(b AS BIGINT), d FROM distances ORDER BY k"""

_COMPARED = ("event_type", "user_id", "session_id", "product_id", "category", "price", "quantity", "country", "device", "event_ts")

CONFLICTING_REDELIVERIES_SQL = f"""
WITH kept AS (
  SELECT * FROM (SELECT event_id, {", ".join(_COMPARED)} FROM silver_events)
  UNION ALL SELECT event_id, {", ".join(_COMPARED)} FROM ({MERGE_INSERTED_SQL})
), compared AS (
  SELECT b.kafka_partition, b.kafka_offset, b.event_id, list_filter([{", ".join(
      f"CASE WHEN b.{c} IS DISTINCT FROM k.{c} THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL) AS changed_fields
  FROM ({CLEAN_BRONZE_SQL}) b JOIN kept k USING (event_id)
)
SELECT * FROM compared WHERE len(changed_fields) > 0"""


def _reference(name: str, rows: str, partner: str) -> str:
    return f"""
SELECT '{name}' AS reference, count(*) AS n, count(*) FILTER (NOT EXISTS ({partner})) AS missing FROM {rows} r"""


REFERENTIAL_COMPLETENESS_SQL = f"""
WITH silver AS ({REFINED_SILVER_SQL}), quarantine AS ({QUARANTINE_APPENDED_SQL}), checks AS ({" UNION ALL ".join((
    _reference("valid_in_silver", f"({CLEAN_BRONZE_SQL})", "SELECT 1 FROM silver s WHERE s.event_id = r.event_id"),
    _reference("rejected_in_quarantine", f"({REJECTED_BRONZE_SQL})", """
      SELECT 1 FROM quarantine q WHERE q.kafka_partition = r.kafka_partition AND q.kafka_offset = r.kafka_offset
      AND q.event_raw IS NOT DISTINCT FROM r.event_raw"""),
    _reference("silver_in_bronze", "silver", """
      SELECT 1 FROM bronze_events b WHERE b.kafka_partition = r.kafka_partition AND b.kafka_offset = r.kafka_offset"""),
    _reference("purchase_of_known_product", "(SELECT * FROM silver WHERE event_type = 'purchase' AND product_id IS NOT NULL)",
               "SELECT 1 FROM silver s WHERE s.event_type = 'page_view' AND s.product_id = r.product_id"),
))})
SELECT reference, CAST(n AS BIGINT), CAST(missing AS BIGINT), CASE WHEN n > 0 THEN 100.0 * missing / n END, missing = 0 FROM checks"""

QUARANTINE_REPLAYED_SQL = f"""
SELECT {_BRONZE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_offset, kafka_partition, quarantined_ts) AS _rn
  FROM (SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM quarantine_history) WHERE {_VALID}
) c WHERE _rn = 1 AND NOT EXISTS (SELECT 1 FROM silver_events s WHERE s.event_id = c.event_id)"""

# Gold tables that follow users.

GOLD_SESSIONS_SQL = f"""
SELECT user_id, session_id, min({_EVENT_TIME}), max({_EVENT_TIME}), count(*),
       count(*) FILTER (event_type = 'page_view'), count(*) FILTER (event_type = 'add_to_cart'),
       count(*) FILTER (event_type = 'purchase'), sum(price * quantity) FILTER (event_type = 'purchase'),
       count(*) FILTER (event_type = 'add_to_cart') > 0 AND count(*) FILTER (event_type = 'purchase') = 0
FROM silver_events WHERE session_id IS NOT NULL GROUP BY user_id, session_id"""

RETENTION_COHORTS_SQL = f"""
WITH weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', {_EVENT_DATE}) AS DATE) AS week FROM silver_events WHERE {_IN_RANGE}
), cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER), CAST(cohort_users AS BIGINT), CAST(count(*) AS BIGINT),
       {_half_up("count(*)", "cohort_users", 4)}
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_users"""
