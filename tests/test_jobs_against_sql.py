"""Cleaning, quality, star-schema, statistics and change-feed jobs match their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from adlens.plans import changes, cleaning, quality, reports, streams, warehouse
from tests.compare import assert_same_rows, assert_same_types, duck

# (module, job, reference SQL constant, rows ordered?, relative tolerance for doubles)
CASES = [
    (cleaning, "clean_campaigns", "CLEAN_CAMPAIGNS_TABLE_SQL", False, 0),
    (cleaning, "dedup_by_key", "DEDUP_BY_KEY_SQL", False, 0),
    (cleaning, "drop_duplicate_rows", "DROP_DUPLICATE_ROWS_SQL", False, 0),
    (cleaning, "drop_incomplete_rows", "DROP_INCOMPLETE_ROWS_SQL", False, 0),
    (cleaning, "parse_currency", "PARSE_CURRENCY_SQL", False, 0),
    (cleaning, "parse_dates", "PARSE_DATES_SQL", False, 0),
    (cleaning, "add_ctr", "ADD_CTR_SQL", False, 0),
    (cleaning, "add_duration_days", "ADD_DURATION_DAYS_SQL", False, 0),
    (cleaning, "add_month", "ADD_MONTH_SQL", False, 0),
    (cleaning, "quarantine_rejected_rows", "QUARANTINE_REJECTED_ROWS_SQL", False, 0),
    (cleaning, "notebook_clean_export", "NOTEBOOK_CLEAN_EXPORT_SQL", False, 0),
    (quality, "null_counts", "NULL_COUNTS_SQL", False, 0),
    (quality, "staging_null_counts", "STAGING_NULL_COUNTS_SQL", False, 0),
    (quality, "table_shape", "TABLE_SHAPE_SQL", False, 0),
    (quality, "column_profile", "COLUMN_PROFILE_SQL", False, 0),
    (quality, "duplicate_row_count", "DUPLICATE_ROW_COUNT_SQL", False, 0),
    (quality, "key_violations", "KEY_VIOLATIONS_SQL", False, 0),
    (quality, "domain_violations", "DOMAIN_VIOLATIONS_SQL", False, 0),
    (quality, "company_name_variants", "COMPANY_NAME_VARIANTS_SQL", False, 0),
    (warehouse, "dim_company", "DIM_COMPANY_SQL", False, 0),
    (warehouse, "dim_channel", "DIM_CHANNEL_SQL", False, 0),
    (warehouse, "dim_campaign_type", "DIM_CAMPAIGN_TYPE_SQL", False, 0),
    (warehouse, "dim_location", "DIM_LOCATION_SQL", False, 0),
    (warehouse, "dim_date", "DIM_DATE_SQL", False, 0),
    (reports, "kpi_correlations", "KPI_CORRELATIONS_SQL", False, 1.01e-4),
    (reports, "correlation_matrix", "CORRELATION_MATRIX_SQL", False, 1e-9),
    (reports, "describe_numeric", "DESCRIBE_NUMERIC_SQL", False, 1e-9),
    (changes, "quarantine_invalid_changes", "QUARANTINE_INVALID_CHANGES_SQL", False, 0),
    (changes, "upsert_campaign_deliveries", "UPSERT_CAMPAIGN_DELIVERIES_SQL", False, 0),
    (changes, "channel_performance_after_feed", "CHANNEL_PERFORMANCE_AFTER_FEED_SQL", False, 0),
    (changes, "kpi_cube_after_feed", "KPI_CUBE_AFTER_FEED_SQL", False, 0),
    (changes, "campaign_version_history", "CAMPAIGN_VERSION_HISTORY_SQL", False, 0),
    (changes, "delivery_batch_audit", "DELIVERY_BATCH_AUDIT_SQL", True, 0),
    (streams, "stream_delivery_dedup", "STREAM_DELIVERY_DEDUP_SQL", False, 0),
    (streams, "stream_deliveries_per_hour", "STREAM_DELIVERIES_PER_HOUR_SQL", False, 0),
    (streams, "stream_campaign_upsert", "STREAM_CAMPAIGN_UPSERT_SQL", False, 0),
    (streams, "stream_campaign_upsert_history", "STREAM_CAMPAIGN_UPSERT_HISTORY_SQL", False, 0),
]


@pytest.mark.parametrize("module,job,sql,ordered,tol", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, sf001, module, job, sql, ordered, tol):
    df = getattr(module, job)(spark, sf001)
    con = duck(sf001)
    expected = con.execute(getattr(module, sql)).fetchall()
    assert_same_rows(df, expected, ordered=ordered, tol=tol or 1e-12)
    assert_same_types(df, con, getattr(module, sql))


# The odd tables hold NULLs everywhere, repeated rows and repeated keys.
ODD_CASES = [c for c in CASES if c[0] in (cleaning, quality, changes)]


@pytest.mark.parametrize("module,job,sql,ordered,tol", ODD_CASES, ids=[c[1] for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, module, job, sql, ordered, tol):
    df = getattr(module, job)(spark, odd_dir)
    expected = duck(odd_dir).execute(getattr(module, sql)).fetchall()
    assert_same_rows(df, expected, ordered=ordered, tol=tol or 1e-12)
