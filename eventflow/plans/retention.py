"""Quarantine retention: keep rejects younger than a number of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def within_retention(quarantine: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Rows whose UTC quarantine date ``d`` satisfies ``as_of - d < days``; no row is altered."""
    first_day = as_of - dt.timedelta(days=days - 1)
    # A fixed instant, so that the scan can skip files and row groups.
    return quarantine.filter(F.col("quarantined_ts") >= F.lit(dt.datetime.combine(first_day, dt.time(), dt.UTC)))


def expire(quarantine: DataFrame, target_path: str, as_of: dt.date, days: int) -> None:
    """Write the rows still within retention to ``target_path`` with all their columns; the source is left as it is."""
    within_retention(quarantine, as_of, days).write.mode("errorifexists").parquet(target_path)
