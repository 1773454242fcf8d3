"""Batch refine: Bronze to Silver and quarantine, with run accounting.

Plan of one run:

1. Deduplicate the clean rows first-seen per ``event_id`` (a top-1 window
   that pre-aggregates before its shuffle) and merge them insert-only into
   Silver, as one job. Input, clean, candidate and inserted counts are
   observed on that same job.
2. Only if there are rejects, append those not already quarantined (matched
   null-safely on partition, offset and raw payload), so a rerun appends
   nothing.

Nothing is materialised in between, and every count comes from ``observe``
on a write, so no table is scanned again to report.
A failed run can simply be rerun: Silver and quarantine appends are both
insert-only against what is already there.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.dedup import first_seen
from eventflow.operators.layers import as_quarantine, as_silver
from eventflow.operators.merge import anti_join, insert_only
from eventflow.operators.rules import DEFAULT_RULES, Rule, clean, is_valid
from eventflow.sources.tables import Table

QUARANTINE_MATCH = ("kafka_partition", "kafka_offset", "event_raw")
QUARANTINE_LOCATE = ("kafka_partition", "kafka_offset")


@dataclass(frozen=True)
class RefineResult:
    input_rows: int
    clean_rows: int
    quarantined_rows: int
    duplicate_rows: int
    inserted_rows: int
    quarantine_appended: int

    @property
    def quarantine_rate_pct(self) -> float | None:
        if self.input_rows == 0:
            return None
        # Half-up on integers, as in half_up_ratio.
        return ((20000 * self.quarantined_rows + self.input_rows) // (2 * self.input_rows)) / 100

    def as_dict(self) -> dict:
        return {**asdict(self), "quarantine_rate_pct": self.quarantine_rate_pct}


def loaded_since(bronze: DataFrame, since=None) -> DataFrame:
    """Bronze rows loaded on or after ``since`` (a date), or all rows.

    Bronze is partitioned by ``ingest_date``, so the filter prunes whole
    partitions at the scan: a daily run reads one day of Bronze, not all of it.
    """
    return bronze if since is None else bronze.filter(F.col("ingest_date") >= F.lit(since))


def unquarantined(rejected: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Rejected rows whose message is not in quarantine yet, by position and payload, nulls equal."""
    return anti_join(rejected, quarantine, QUARANTINE_MATCH, null_safe=True, locate_by=QUARANTINE_LOCATE)


def _observed(obs: Observation, key: str) -> int:
    return int(obs.get.get(key) or 0)


def silver_candidates(bronze: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, load_ts: Column | None = None) -> DataFrame:
    """Clean Bronze rows, first-seen per ``event_id``, shaped as Silver rows."""
    return as_silver(first_seen(clean(bronze, rules)), load_ts)


def refine_batch(
    spark: SparkSession,
    bronze: DataFrame,
    silver: Table,
    quarantine: Table,
    *,
    rules: Sequence[Rule] = DEFAULT_RULES,
    load_ts: Column | None = None,
) -> RefineResult:
    """Refine a Bronze batch into ``silver`` and ``quarantine`` and account for every row.

    Rerunning with the same Bronze inserts nothing and appends nothing.
    """
    read_obs = Observation("refine_read")
    merged = Observation("refine_merge")
    inserted_obs = Observation("refine_inserted")
    read = bronze.observe(
        read_obs, F.count(F.lit(1)).alias("input"), F.count_if(is_valid(rules)).alias("clean")
    )
    candidates = silver_candidates(read, rules, load_ts).observe(merged, F.count(F.lit(1)).alias("candidates"))
    inserted = insert_only(candidates, silver.read(spark), probe=clean(bronze, rules).select("event_id"))
    silver.append(inserted.observe(inserted_obs, F.count(F.lit(1)).alias("inserted")))

    input_rows, clean_rows = _observed(read_obs, "input"), _observed(read_obs, "clean")
    rejected = input_rows - clean_rows
    appended = 0
    if rejected > 0:
        appended_obs = Observation("refine_quarantined")
        # A few percent of the batch, needed for their positions and again for their rows.
        rejects = as_quarantine(bronze, load_ts, rules).persist()
        try:
            new_rejects = unquarantined(rejects, quarantine.read(spark, added=False))
            quarantine.append(new_rejects.observe(appended_obs, F.count(F.lit(1)).alias("appended")))
        finally:
            rejects.unpersist()
        appended = _observed(appended_obs, "appended")

    return RefineResult(
        input_rows=input_rows,
        clean_rows=clean_rows,
        quarantined_rows=rejected,
        duplicate_rows=clean_rows - _observed(merged, "candidates"),
        inserted_rows=_observed(inserted_obs, "inserted"),
        quarantine_appended=appended,
    )
