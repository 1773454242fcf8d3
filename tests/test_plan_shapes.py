"""Physical plans: no Python in the data path, one JSON parse, filters at the scan."""

from __future__ import annotations

import pytest

from eventflow.jobs import bronze, gold, quality

READ_ONLY_JOBS = [
    bronze.parse_events, bronze.parse_malformed, bronze.event_time_columns, bronze.revenue_from_messages,
    quality.tag_reject_reasons, quality.clean_rows, quality.reject_reason_counts, quality.quarantine_preview,
    quality.strict_reject_reasons, quality.dedup_first_seen, quality.duplicate_delivery_report,
    quality.daily_quarantine_rate, quality.late_event_profile, quality.ingest_progress_by_partition,
    quality.quarantine_reason_trend, quality.key_skew_report, gold.sales_by_category_daily, gold.purchase_events,
    gold.funnel_daily, gold.funnel_mean_rates, gold.gold_preview, gold.silver_audit, gold.load_latency_report,
    gold.expect_not_null, gold.expect_unique, gold.expect_in_set, gold.expect_between, gold.validation_report,
    gold.validation_sampled, gold.silver_quality_gate,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_at_most_one_json_parse(spark, small_tables, job):
    plan = _plan(job(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("from_json(") <= 1


def test_purchase_filter_reaches_the_scan(spark, small_tables):
    plan = _plan(gold.sales_by_category_daily(spark, small_tables))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan
    assert "ReadSchema: struct<event_type:string,user_id:string,category:string,price:double,quantity:int,event_ts:bigint>" in plan
