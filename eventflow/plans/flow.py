"""The whole flow: messages to Bronze, Silver with quarantine, validation, then Gold."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from eventflow.operators.expectations import SILVER_SUITE, Check
from eventflow.plans.gold import GateResult, GoldCounts, gate_from_report, refresh_gold, write_report
from eventflow.plans.ingest import ingest_available
from eventflow.plans.refine import RefineResult, loaded_since, refine_batch
from eventflow.sources.messages import MessageLog
from eventflow.sources.lake import bronze_table, funnel_table, quarantine_table, sales_table, silver_table
from eventflow.sources.tables import Table


@dataclass(frozen=True)
class FlowLayout:
    """Locations of every table and checkpoint of one deployment, under ``root``."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def bronze_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/bronze"

    @property
    def refined(self) -> str:
        """How far successful refines got in Bronze: one small row per run."""
        return f"{self.root}/_progress/refined"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def validation_report(self) -> str:
        return f"{self.root}/reports/validation"

    @property
    def gold_sales(self) -> str:
        return f"{self.root}/gold/sales_by_category_daily"

    @property
    def gold_funnel(self) -> str:
        return f"{self.root}/gold/funnel_daily"


@dataclass(frozen=True)
class FlowResult:
    ingested: int
    refine: RefineResult
    gate: GateResult
    gold: GoldCounts | None


def _progress_table(path: str) -> Table:
    return Table(path, StructType([StructField("loaded_until", DateType())]))


def _last_load(table: DataFrame, column: str) -> dt.date | None:
    return table.agg(F.max(column)).first()[0]


def run_flow(
    spark: SparkSession,
    log: MessageLog,
    layout: FlowLayout,
    *,
    silver_seed: Sequence[str] = (),
    quarantine_seed: Sequence[str] = (),
    checks: Sequence[Check] = SILVER_SUITE,
    fail_on_gate: bool = True,
    since: dt.date | None = None,
) -> FlowResult:
    """Ingest, refine, validate and publish, in that order.

    The refine reads Bronze loaded on or after ``since``, and other partitions
    are pruned. By default it starts with the last load date that a successful
    refine has seen. That day is read again, as it may have grown; the refine
    is insert-only, so nothing is loaded twice. After a failed refine, or one
    with ``since``, the next run starts where this one would. The validation report
    is written next to the tables. With
    ``fail_on_gate`` a failing check raises before any Gold write; report-only
    mode publishes Gold whatever the verdict.
    """
    ingested = ingest_available(spark, log, layout.bronze, layout.bronze_checkpoint)
    silver = silver_table(layout.silver, silver_seed)
    quarantine = quarantine_table(layout.quarantine, quarantine_seed)
    progress = _progress_table(layout.refined)
    bronze = loaded_since(bronze_table(layout.bronze).read(spark), since or _last_load(progress.read(spark), "loaded_until"))
    # Taken before the refine, so what is loaded meanwhile is read next time.
    loaded_until = _last_load(bronze, "ingest_date")
    refined = refine_batch(spark, bronze, silver, quarantine)
    if loaded_until and since is None:
        progress.append(spark.createDataFrame([(loaded_until,)], progress.schema))
    final_silver = silver.read(spark)
    write_report(final_silver, layout.validation_report, checks)
    gate = gate_from_report(spark.read.parquet(layout.validation_report), fail_on_error=fail_on_gate)
    gold = refresh_gold(final_silver, sales_table(layout.gold_sales), funnel_table(layout.gold_funnel))
    return FlowResult(ingested, refined, gate, gold)
