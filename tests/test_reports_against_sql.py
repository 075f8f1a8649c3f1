"""Every report matches its independently written DuckDB reference SQL."""

from __future__ import annotations

import pytest

from adlens.plans import reports
from tests.compare import assert_same_rows, assert_same_types, duck

REPORTS = [
    "overall_kpis",
    "dashboard_kpi_cube",
    "channel_performance",
    "campaign_type_performance",
    "roi_by_cost_bucket",
    "monthly_trend",
    "segment_performance",
    "location_performance",
    "engagement_by_channel",
    "engagement_by_type",
    "engagement_distribution",
    "audience_performance",
    "language_performance",
    "roi_by_duration",
    "weekday_performance",
    "conversion_trend",
    "channel_type_matrix",
    "audience_channel_breakdown",
    "cost_roi_density",
    "roi_histogram",
    "campaign_type_share",
    "campaign_type_roi_rank",
    "running_clicks",
    "roi_month_over_month",
    "top_campaign_per_channel",
    "top_campaigns",
    "top_companies",
    "rolling_three_month_roi",
    "channel_monthly_share",
    "channel_month_kpis",
    "company_scorecard",
    "pearson_from_moments",
    "channel_cost_efficiency",
]
# Reports whose row order is part of what they return.
ORDERED = {"monthly_trend", "running_clicks", "roi_month_over_month", "rolling_three_month_roi", "top_campaigns",
           "top_companies", "engagement_distribution", "roi_by_duration", "conversion_trend",
           "channel_cost_efficiency"}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    df = getattr(reports, name)(spark, sf001)
    sql = getattr(reports, f"{name.upper()}_SQL")
    con = duck(sf001)
    expected = con.execute(sql).fetchall()
    assert_same_rows(df, expected, ordered=name in ORDERED, tol=1e-12)
    assert_same_types(df, con, sql)
