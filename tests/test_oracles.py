"""Spark queries compared with the reference SQL (run by DuckDB over the same raw tables)."""

from __future__ import annotations

import os
import pytest

from gridwx.plans import gold, ingest, silver_load, silver_weather

from table_checks import assert_same_rows, duck, rows_of

CASES = [
    ("silver_load", silver_load.silver_load, silver_load.SILVER_LOAD_ROWS_SQL),
    ("load_dedup_audit", silver_load.load_dedup_audit, silver_load.LOAD_DEDUP_AUDIT_SQL),
    ("load_critical_null_check", silver_load.load_critical_null_check, silver_load.LOAD_CRITICAL_NULL_CHECK_SQL),
    ("load_revisions", silver_load.load_revisions, silver_load.LOAD_REVISIONS_SQL),
    ("load_component_coverage", silver_load.load_component_coverage, silver_load.LOAD_COMPONENT_COVERAGE_SQL),
    ("partition_slice_load", silver_load.partition_slice_load, silver_load.PARTITION_SLICE_LOAD_SQL),
    ("landing_file_audit", silver_load.landing_file_audit, silver_load.LANDING_FILE_AUDIT_SQL),
    ("gold_daily_load", gold.gold_daily_load, gold.GOLD_DAILY_LOAD_SQL),
    ("monthly_load_summary", gold.monthly_load_summary, gold.MONTHLY_LOAD_SUMMARY_SQL),
    ("plan_load_windows", ingest.plan_load_windows, ingest.PLAN_LOAD_WINDOWS_SQL),
    ("missing_load_windows", ingest.missing_load_windows, ingest.MISSING_LOAD_WINDOWS_SQL),
    ("latest_weather_snapshot", silver_weather.latest_weather_snapshot, silver_weather.LATEST_WEATHER_SNAPSHOT_SQL),
    ("load_day_completeness", gold.load_day_completeness, gold.LOAD_DAY_COMPLETENESS_SQL),
    ("rejected_load_requests", ingest.rejected_load_requests, ingest.REJECTED_LOAD_REQUESTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, query, sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, scale, name, query, sql):

    tables = os.environ["TEST_DATA_DIR"] + "/" + scale
    df = query(spark, tables)
    expected = duck(tables).sql(sql)
    assert [c.lower() for c in expected.columns] == [c.lower() for c in df.columns], name
    assert_same_rows(rows_of(df), rows_of(expected.fetchall()))
