"""Shape rows for the Silver and quarantine tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.timecols import millis_to_timestamp
from eventflow.operators.rules import DEFAULT_RULES, Rule, rejects
from eventflow.schema import QUARANTINE_COLUMNS, SILVER_COLUMNS


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` from ``event_ts`` milliseconds (null when null or out of range)."""
    return df.withColumn("event_time", millis_to_timestamp("event_ts"))


def as_silver(rows: DataFrame, load_ts: Column | None = None) -> DataFrame:
    """Bronze rows as Silver rows: ``event_time`` and the ``silver_load_ts`` stamp added."""
    ts = load_ts if load_ts is not None else F.current_timestamp()
    return with_event_time(rows).withColumn("silver_load_ts", ts).select(*SILVER_COLUMNS)


def as_quarantine(bronze: DataFrame, stamp: Column | None = None, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Rejected Bronze rows with reasons, validity, ``event_time`` and ``quarantined_ts``.

    Columns that Bronze has beyond the known ones follow, so they are kept.
    """
    ts = stamp if stamp is not None else F.current_timestamp()
    rows = with_event_time(rejects(bronze, rules)).withColumn("quarantined_ts", ts)
    return rows.select(*QUARANTINE_COLUMNS, *[c for c in rows.columns if c not in QUARANTINE_COLUMNS])
