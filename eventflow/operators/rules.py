"""Row rules: tag each row with every rule it breaks, then route it.

A rule fires only when its test is TRUE; a test that is NULL passes. Reasons
are listed in rule order, and a valid row has an empty list, never null.

Validity is derived from the plain predicates rather than from the size of the
reason array, so the clean side stays a simple filter that Catalyst can push
toward the scan, and the reason array is only built where it is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.numeric import half_up_ratio
from eventflow.functions.timecols import floor_millis
from eventflow.schema import EVENT_FIELDS, VALID_EVENT_TYPES

REASONS_COLUMN = "_reject_reasons"
VALID_COLUMN = "_is_valid"


@dataclass(frozen=True)
class Rule:
    """A named row rule. ``fires`` builds the predicate that marks a bad row."""

    name: str
    fires: Callable[[], Column]

    def hit(self) -> Column:
        """True when the rule fires; a NULL test counts as a pass."""
        return F.coalesce(self.fires(), F.lit(False))


def _null(column: str) -> Callable[[], Column]:
    return lambda: F.col(column).isNull()


# The five default rules, in reporting order.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("missing_event_id", _null("event_id")),
    Rule("missing_user_id", _null("user_id")),
    Rule("invalid_event_type", lambda: ~F.col("event_type").isin(*VALID_EVENT_TYPES)),
    Rule("negative_price", lambda: F.col("price") < 0),
    Rule("non_positive_quantity", lambda: F.col("quantity") <= 0),
)


def _unparseable() -> Column:
    every_field_null = F.lit(True)
    for name in EVENT_FIELDS:
        every_field_null = every_field_null & F.col(name).isNull()
    return F.col("event_raw").isNotNull() & every_field_null


def strict_rules(max_future_minutes: int = 60) -> tuple[Rule, ...]:
    """The default rules followed by stricter ones.

    They enforce the declared required columns, reject non-finite prices and
    payloads that parsed to nothing, and bound producer time by broker time so
    one far-future clock cannot push a streaming watermark ahead of real data.
    """
    limit_ms = max_future_minutes * 60_000
    return DEFAULT_RULES + (
        Rule("missing_session_id", _null("session_id")),
        Rule("missing_event_type", _null("event_type")),
        Rule("missing_event_ts", _null("event_ts")),
        Rule(
            "non_finite_price",
            lambda: F.isnan(F.col("price")) | F.col("price").isin(float("inf"), float("-inf")),
        ),
        Rule("unparseable_payload", _unparseable),
        Rule(
            "event_time_out_of_range",
            lambda: F.try_subtract(F.col("event_ts"), floor_millis("kafka_ingest_ts")) > F.lit(limit_ms),
        ),
    )


def is_valid(rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """True when no rule fires."""
    cond = F.lit(True)
    for rule in rules:
        cond = cond & ~rule.hit()
    return cond


def reject_reasons(rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """Array of the names of every firing rule, in rule order; empty when valid."""
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(rule.hit(), F.array(F.lit(rule.name))).otherwise(empty) for rule in rules])


def tag_reasons(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """All input rows and columns plus ``_reject_reasons`` and ``_is_valid``."""
    return df.withColumns({REASONS_COLUMN: reject_reasons(rules), VALID_COLUMN: is_valid(rules)})


def clean(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Rows that break no rule, with exactly the input columns."""
    return df.filter(is_valid(rules))


def rejects(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Rows that break at least one rule, tagged with every reason."""
    return tag_reasons(df.filter(~is_valid(rules)), rules)


def reason_counts(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Rows per firing reason and their share of all rows, in one pass.

    Columns: ``reason``, ``rows`` and ``share_pct`` (percent of all input rows,
    half-up to 2 places). Reasons that never fire are left out.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(rule.hit()).alias(f"_r{i}") for i, rule in enumerate(rules)],
    )
    per_reason = F.inline(
        F.array(
            *[
                F.struct(F.lit(i).alias("ord"), F.lit(rule.name).alias("reason"), F.col(f"_r{i}").alias("rows"))
                for i, rule in enumerate(rules)
            ]
        )
    )
    return (
        counts.select("_all", per_reason)
        .filter(F.col("rows") > 0)
        .select(
            "reason",
            F.col("rows").cast("long").alias("rows"),
            half_up_ratio(F.col("rows"), F.col("_all"), 2, scale=100).alias("share_pct"),
        )
    )


def first_rejects(df: DataFrame, n: int = 8, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """The ``n`` rejected rows with the lowest offset (then partition), with reasons.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its own best
    ``n`` rows, so no full sort happens.
    """
    return (
        rejects(df, rules)
        .orderBy(F.col("kafka_offset").asc_nulls_last(), F.col("kafka_partition").asc_nulls_last())
        .limit(n)
        .select(
            "kafka_partition", "kafka_offset", "event_id", "event_type", "user_id", "price", "quantity", REASONS_COLUMN
        )
    )
