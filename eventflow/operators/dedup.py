"""First-seen deduplication and redelivery measurement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.numeric import half_up_ratio


def arrival_order() -> list[Column]:
    """Lowest broker offset first, then lowest partition; null positions last."""
    return [F.col("kafka_offset").asc_nulls_last(), F.col("kafka_partition").asc_nulls_last()]


def first_seen(df: DataFrame, keys: Sequence[str] = ("event_id",), order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: the first row in ``order`` (by default, lowest offset then partition).

    ``row_number() == 1`` over a window lets Spark plan a WindowGroupLimit on
    both sides of the shuffle: each map task keeps only its first row per key
    before exchanging, so a key repeated on a third of all rows (an empty id,
    say) still sends one row per map task, not all of its rows, to one reducer.
    Identical repeats of a row collapse to one.
    """
    w = Window.partitionBy(*keys).orderBy(*(order or arrival_order()))
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def duplicates_by_day(clean_rows: DataFrame, day_column: str = "ingest_date") -> DataFrame:
    """Per load date: clean rows, rows that repeat an earlier copy, and their share.

    Per ``event_id`` the survivor is the first-seen row; every other row is a
    duplicate, identical repeats included. Survivors are counted per day from
    ``first_seen`` (which pre-aggregates per map task, so a hot id cannot skew
    a reducer) and combined with the per-day row counts in one aggregation,
    without a join.
    """
    narrow = clean_rows.select("event_id", "kafka_offset", "kafka_partition", day_column)
    survivors = first_seen(narrow).select(day_column, F.lit(0).alias("_rows"), F.lit(1).alias("_survivors"))
    rows = narrow.select(day_column, F.lit(1).alias("_rows"), F.lit(0).alias("_survivors"))
    per_day = rows.unionByName(survivors).groupBy(day_column).agg(
        F.sum("_rows").cast("long").alias("clean_rows"), F.sum("_survivors").cast("long").alias("_kept")
    )
    return per_day.select(
        day_column,
        "clean_rows",
        (F.col("clean_rows") - F.col("_kept")).alias("duplicate_rows"),
        half_up_ratio(F.col("clean_rows") - F.col("_kept"), F.col("clean_rows"), 2, scale=100).alias("duplicate_pct"),
    )


# The fields in which two versions of an event may differ; raw text may differ by white space alone.
COMPARED_FIELDS = ("event_type", "user_id", "session_id", "product_id", "category", "price", "quantity", "country", "device", "event_ts")


def conflicting_versions(clean_rows: DataFrame, silver: DataFrame, fields: Sequence[str] = COMPARED_FIELDS) -> DataFrame:
    """Rows whose content differs from the version of their event that is kept, with the fields that differ.

    Kept is the version in Silver, or else the first-seen row. An insert-only
    merge drops the others without a word, so a correction sent under the same
    id is lost. Nulls are equal to each other, and so are NaN.
    """
    content = F.struct(*fields)
    first = first_seen(clean_rows).select("event_id", content.alias("_first"))
    loaded = silver.select("event_id", content.alias("_loaded"))
    # One row per id, so a join with all of an id's rows can be split where they are many.
    kept = first.join(loaded, "event_id", "left").select("event_id", F.coalesce("_loaded", "_first").alias("_kept"))
    differs = [F.when(~F.col(f).eqNullSafe(F.col("_kept")[f]), F.lit(f)) for f in fields]
    return (
        clean_rows.join(kept, "event_id")
        .select("kafka_partition", "kafka_offset", "event_id", F.array_compact(F.array(*differs)).alias("changed_fields"))
        .where(F.size("changed_fields") > 0)
    )
