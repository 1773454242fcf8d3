"""Jobs over Silver: Gold metrics, audits, expectations and the publish."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventflow.jobs.inputs import BRONZE, SILVER, load, message_log, table_path
from eventflow.operators import expectations as ex
from eventflow.operators import journeys, metrics
from eventflow.plans.flow import FlowLayout, run_flow
from eventflow.plans.gold import refresh_gold, refresh_table
from eventflow.sources.lake import campaigns_table, funnel_table, retention_table, sales_table, sessions_table
from eventflow.sources.tables import Table
from eventflow.workspace import run_folder
from eventflow.schema import SALES_COLUMNS

# Sampling used by the sampled validation job: the whole table unless a smaller fraction is asked for.
VALIDATION_FRACTION = 1.0
VALIDATION_SEED = 42


def sales_by_category_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per UTC day and category: revenue, orders, distinct buyers, average order value."""
    return metrics.sales_by_category_daily(load(spark, tables_dir, SILVER))


def purchase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver purchase events (event type exactly ``purchase``)."""
    return metrics.purchases(load(spark, tables_dir, SILVER)).select(
        "event_id", "user_id", "product_id", "category", "price", "quantity", "event_ts"
    )


def funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily funnel stage counts and conversion rates."""
    return metrics.funnel_daily(load(spark, tables_dir, SILVER))


def funnel_mean_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean of the daily conversion rates."""
    return metrics.funnel_mean_rates(metrics.funnel_daily(load(spark, tables_dir, SILVER)))


def gold_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten Gold sales rows in date and category order (a top-k, not a full sort)."""
    return metrics.sorted_sales(metrics.sales_by_category_daily(load(spark, tables_dir, SILVER))).limit(10)


def silver_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows against distinct ids in Silver, and leaked bad types and negative prices."""
    return metrics.silver_audit(load(spark, tables_dir, SILVER))


def load_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker-to-Silver latency per Silver load date: rows, median, 95th percentile and maximum."""
    return metrics.load_latency(load(spark, tables_dir, SILVER))


def _bronze_report(spark: SparkSession, tables_dir: str, checks) -> DataFrame:
    return ex.suite_rows(load(spark, tables_dir, BRONZE), checks).orderBy(ex.ORDER).select(*ex.REPORT_COLUMNS)


def expect_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null checks on the required Bronze columns."""
    checks = [ex.NotNull(c) for c in ("event_id", "user_id", "event_ts", "product_id")]
    return _bronze_report(spark, tables_dir, checks)


def expect_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness of ``event_id`` in Bronze, counting every row of a repeated id."""
    return _bronze_report(spark, tables_dir, [ex.Unique("event_id")])


def expect_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed values of ``event_type`` in Bronze."""
    return _bronze_report(spark, tables_dir, [ex.InSet("event_type", values=ex.VALID_EVENT_TYPES)])


def expect_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price in [0, 100000] and quantity in [1, 50] for at least 99% of Bronze values."""
    checks = [c for c in ex.SILVER_SUITE if isinstance(c, ex.Between)]
    return _bronze_report(spark, tables_dir, checks)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight-check suite over Silver, one row per check, with the overall verdict."""
    return ex.validation_report(load(spark, tables_dir, SILVER))


def validation_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The suite over a seeded row sample of Silver (the whole table at fraction 1)."""
    sample = ex.sample_rows(load(spark, tables_dir, SILVER), VALIDATION_FRACTION, VALIDATION_SEED)
    return ex.suite_rows(sample).orderBy(ex.ORDER).select(*ex.REPORT_COLUMNS)


def silver_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate's verdict on Silver in report-only mode: passed, and the failing checks."""
    return ex.gate_verdict(ex.suite_rows(load(spark, tables_dir, SILVER)))


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild both Gold tables from Silver in a new folder; return the sales table, sorted."""
    run = run_folder(spark, "gold")
    sales, funnel = sales_table(f"{run}/sales"), funnel_table(f"{run}/funnel")
    refresh_gold(load(spark, tables_dir, SILVER), sales, funnel)
    return metrics.sorted_sales(sales.read(spark).select(*SALES_COLUMNS))


def _rebuilt(spark: SparkSession, tables_dir: str, aggregate: Callable[[DataFrame], DataFrame], table: Callable[[str], Table]) -> DataFrame:
    """A Gold table made from Silver in a new folder, read back."""
    gold = table(f"{run_folder(spark, 'gold')}/{aggregate.__name__}")
    refresh_table(aggregate(load(spark, tables_dir, SILVER)), gold)
    return gold.read(spark)


def gold_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the Gold table of shopping sessions, with their events, revenue and abandoned carts."""
    return _rebuilt(spark, tables_dir, journeys.sessions, sessions_table)


def gold_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the Gold table of weekly retention: how many new users of a week come back later."""
    return _rebuilt(spark, tables_dir, journeys.retention_cohorts, retention_table)


def gold_campaign_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the Gold table of sales per campaign that the buyers last came through."""
    return _rebuilt(spark, tables_dir, journeys.campaign_sales, campaigns_table)


def end_to_end_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages to Bronze, refine into Silver (seeded with the given Silver), validate, publish Gold.

    The gate runs report-only here, so Gold is published either way; the Gold
    sales table is returned.
    """
    layout = FlowLayout(run_folder(spark, "flow"))
    run_flow(
        spark,
        message_log(tables_dir),
        layout,
        silver_seed=[table_path(tables_dir, SILVER)],
        fail_on_gate=False,
    )
    return metrics.sorted_sales(sales_table(layout.gold_sales).read(spark).select(*SALES_COLUMNS))
