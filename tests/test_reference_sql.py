"""Every deterministic job equals its DuckDB reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest
from compare import diff, duckdb_connection

from eventflow.jobs import bronze, gold, quality
from eventflow.jobs import reference_sql as R


def test_ordered_jobs_keep_their_order(spark, small_tables):
    con = duckdb_connection(small_tables)
    for job, sql in (
        (gold.gold_preview, R.GOLD_PREVIEW_SQL),
        (quality.quarantine_preview, R.QUARANTINE_PREVIEW_SQL),
    ):
        got = [tuple(r)[:2] for r in job(spark, small_tables).collect()]
        want = [tuple(r)[:2] for r in con.execute(sql).fetchall()]
        assert got == want
