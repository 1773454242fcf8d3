"""The way back from quarantine: repair rejected events, check them again and load them into Silver."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.dedup import arrival_order, first_seen
from eventflow.operators.layers import as_silver
from eventflow.operators.merge import insert_only
from eventflow.operators.rules import DEFAULT_RULES, Rule, clean
from eventflow.schema import BRONZE_COLUMNS
from eventflow.sources.tables import Table


def plain_event_type(rows: DataFrame) -> DataFrame:
    """Event types without outer spaces and in lower case, for producers that misspelt them."""
    return rows.withColumn("event_type", F.lower(F.trim("event_type")))


def replayable(quarantine: DataFrame, repair: Callable[[DataFrame], DataFrame] = plain_event_type, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Quarantined rows that break no rule once repaired, as Bronze rows, one per event id.

    Of several rows with one id, the first message counts, and of its repeats
    in quarantine the earliest.
    """
    order = [*arrival_order(), F.col("quarantined_ts").asc_nulls_last()]
    return first_seen(clean(repair(quarantine), rules), order=order).select(*BRONZE_COLUMNS)


def replay_quarantine(
    spark: SparkSession,
    quarantine: DataFrame,
    silver: Table,
    *,
    repair: Callable[[DataFrame], DataFrame] = plain_event_type,
    rules: Sequence[Rule] = DEFAULT_RULES,
    load_ts: Column | None = None,
) -> None:
    """Append the repaired events that Silver lacks to it.

    Quarantine stays as it is, as the record of what was rejected. Events
    loaded before are found in Silver, so a second replay inserts nothing.
    """
    events = replayable(quarantine, repair, rules)
    silver.append(as_silver(insert_only(events, silver.read(spark)), load_ts))
