"""Erasing users from stored tables, raw payloads included."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

#: What a user id looks like in a payload. Ids consist of letters, digits and underscores.
USER_ID_PATTERN = "u_[0-9]+"


@dataclass(frozen=True)
class ErasedRows:
    erased: int
    kept: int


def named_users(id_pattern: str = USER_ID_PATTERN) -> Column:
    """All user ids that a row names: its own, and those anywhere in its payload, parseable or not.

    An id inside a longer run of letters, digits and underscores is another id.
    """
    held = F.regexp_extract_all("event_raw", F.lit(f"(?<![A-Za-z0-9_])({id_pattern})(?![A-Za-z0-9_])"))
    none = F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.array_compact(F.concat(F.array("user_id"), F.coalesce(held, none)))))


def without_users(rows: DataFrame, requested: DataFrame, id_pattern: str = USER_ID_PATTERN) -> DataFrame:
    """Rows that name none of the ``requested`` ids (column ``user_id``), unchanged.

    Most rows name just their own user, so there are about as many different
    lists of names as users. Those lists are looked up, not every row.
    """
    named = rows.withColumn("_named", named_users(id_pattern))
    lists = named.select("_named").distinct().select("_named", F.explode("_named").alias("user_id"))
    erased = lists.join(requested.select("user_id"), "user_id", "left_semi").select("_named").distinct()
    return named.join(erased, "_named", "left_anti").select(*rows.columns)


def erase_users(rows: DataFrame, requested: DataFrame, target_path: str, id_pattern: str = USER_ID_PATTERN) -> ErasedRows:
    """Write a table anew without the requested users; the earlier copy is for the caller to remove."""
    kept = Observation()
    one = F.count(F.lit(1)).alias("rows")
    without_users(rows, requested, id_pattern).observe(kept, one).write.mode("errorifexists").parquet(target_path)
    left = kept.get["rows"]
    return ErasedRows(rows.count() - left, left)
