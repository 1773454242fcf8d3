"""Gold refresh and the quality gate in front of it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.timecols import millis_to_date
from eventflow.operators.expectations import SILVER_SUITE, Check, enforce, gate_verdict, suite_rows, with_verdict
from eventflow.operators.metrics import daily_category_activity, funnel_from_activity, purchases, sales_from_activity
from eventflow.schema import FUNNEL_COLUMNS
from eventflow.sources.tables import Table


# Gold holds one row per date and category, so a few hundred writers are plenty.
MAX_GOLD_WRITERS = 256


@dataclass(frozen=True)
class GoldCounts:
    sales_rows: int
    funnel_rows: int


def refresh_gold(silver: DataFrame, sales: Table, funnel: Table) -> GoldCounts:
    """Rebuild both Gold tables from Silver, replacing their data and schema.

    Silver is scanned once: one aggregation per (date, category) feeds both
    tables and is kept (it is small) while they are written. If an executor
    holding it is lost, Spark recomputes the lost part from Silver. Sales are
    hash-partitioned by date before the write, so each date partition gets one
    file, written in parallel; the funnel is one small file. Row counts are observed during the
    writes.
    """
    activity = daily_category_activity(silver).persist()
    try:
        sales_obs, funnel_obs = Observation("gold_sales"), Observation("gold_funnel")
        # An explicit partition count keeps AQE from coalescing this small
        # shuffle into one task that would write every date folder in turn.
        writers = min(activity.sparkSession.sparkContext.defaultParallelism, MAX_GOLD_WRITERS)
        daily_sales = sales_from_activity(activity).repartition(writers, "event_date")
        sales.overwrite(daily_sales.observe(sales_obs, F.count(F.lit(1)).alias("rows")))
        daily_funnel = funnel_from_activity(activity).select(*FUNNEL_COLUMNS).coalesce(1)
        funnel.overwrite(daily_funnel.observe(funnel_obs, F.count(F.lit(1)).alias("rows")))
    finally:
        activity.unpersist()
    return GoldCounts(int(sales_obs.get["rows"]), int(funnel_obs.get["rows"]))


def renew_gold_days(silver: DataFrame, inserted: DataFrame, sales: Table, funnel: Table, report_path: str) -> None:
    """Renew Gold only for the event dates of newly ``inserted`` Silver rows, and report what changed.

    Both Gold tables must be partitioned by ``event_date``; partitions of other
    dates are not written. The report is written first, while the earlier
    figures still stand: one row per date and category with new purchases,
    with revenue and orders before and after.
    """
    day = millis_to_date("event_ts")
    touched = inserted.select(day.alias("day")).distinct()
    activity = daily_category_activity(silver.join(touched, day.eqNullSafe(F.col("day")), "left_semi")).persist()
    try:
        renewed = sales_from_activity(activity)
        groups = purchases(inserted).select(day.alias("event_date"), "category").distinct()
        earlier = sales.read(silver.sparkSession).select("event_date", "category", *[F.col(c).alias(f"{c}_before") for c in ("revenue", "orders")])
        report = _with_group(_with_group(groups, renewed, "inner"), earlier, "left")
        columns = ["event_date", "category", "revenue_before", "revenue", "orders_before", "orders", "distinct_buyers"]
        report.select(*columns).write.mode("errorifexists").parquet(report_path)
        writers = min(silver.sparkSession.sparkContext.defaultParallelism, MAX_GOLD_WRITERS)
        sales.overwrite(renewed.repartition(writers, "event_date"), only_touched=True)
        funnel.overwrite(funnel_from_activity(activity).select(*FUNNEL_COLUMNS).repartition(writers, "event_date"), only_touched=True)
    finally:
        activity.unpersist()


def _with_group(groups: DataFrame, figures: DataFrame, how: str) -> DataFrame:
    """Join Gold figures to their date and category, of which either may be null."""
    g, f = groups.alias("g"), figures.alias("f")
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("event_date", "category")]
    return g.join(f, same[0] & same[1], how).select("g.*", *[f"f.{c}" for c in figures.columns if c not in ("event_date", "category")])


def refresh_table(rows: DataFrame, table: Table) -> None:
    """Replace a Gold table that no other one shares its aggregation with."""
    table.overwrite(rows.select(*table.columns))


@dataclass(frozen=True)
class GateResult:
    passed: bool
    failed_checks: list[str]


def run_gate(silver: DataFrame, checks: Sequence[Check] = SILVER_SUITE, fail_on_error: bool = True) -> GateResult:
    """Run every check on Silver; raise ``QualityGateFailed`` on failure unless report-only.

    Only the one-row verdict reaches the driver.
    """
    verdict = gate_verdict(suite_rows(silver, checks)).first()
    passed = enforce(verdict, fail_on_error)
    return GateResult(passed, list(verdict["failed_checks"]))


def write_report(silver: DataFrame, path: str, checks: Sequence[Check] = SILVER_SUITE) -> None:
    """Write the validation report (one row per check, its position and the verdict) as a small table."""
    with_verdict(suite_rows(silver, checks)).coalesce(1).write.mode("overwrite").parquet(path)


def gate_from_report(report: DataFrame, fail_on_error: bool = True) -> GateResult:
    """The gate verdict from a written report, so Silver is not scanned again."""
    verdict = gate_verdict(report).first()
    passed = enforce(verdict, fail_on_error)
    return GateResult(passed, list(verdict["failed_checks"]))


def table_rows(spark: SparkSession, table: Table) -> int:
    """Rows currently in a table; 0 when it does not exist yet."""
    return table.read(spark).count() if table.exists(spark) else 0


@dataclass(frozen=True)
class GatedRefresh:
    gate_passed: bool
    gold_refreshed: bool
    sales_rows: int
    funnel_rows: int
    failed_checks: list[str]


def gated_refresh(
    spark: SparkSession, silver: DataFrame, sales: Table, funnel: Table, checks: Sequence[Check] = SILVER_SUITE
) -> GatedRefresh:
    """Validate Silver first; rebuild Gold only when every check passes.

    On failure nothing is written and the earlier Gold stays as it was; the
    returned counts are then those of the existing tables.
    """
    gate = run_gate(silver, checks, fail_on_error=False)
    if gate.passed:
        counts = refresh_gold(silver, sales, funnel)
    else:
        counts = GoldCounts(table_rows(spark, sales), table_rows(spark, funnel))
    return GatedRefresh(gate.passed, gate.passed, counts.sales_rows, counts.funnel_rows, gate.failed_checks)
