"""The star schema and its views over a few made-up campaigns, with the expected rows written out."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from adlens.operators import cleaning as C
from adlens.operators import quality as Q
from adlens.operators import star as ST
from tests.rows import staging, staging_row

DAY = datetime.date(2021, 3, 15)


@pytest.fixture(scope="module")
def star(spark):
    rows = [
        staging_row(1, company="Beta", roi="3.00", clicks="2147483647", impressions="2147483647"),
        staging_row(2, company="Alpha", roi="5.00", clicks="50", impressions="0", duration="two weeks"),
        staging_row(3, company="Beta", channel_used="Video", roi="5.00", campaign_date="2021-04-01", clicks=None),
        staging_row(4, company=None, roi="9.00"),
    ]
    return ST.build_star_schema(C.clean_campaigns(staging(spark, rows)))


def test_fact_rows(star):
    fact = {r["campaign_id"]: r for r in star.fact_campaign_performance.collect()}
    assert set(fact) == {1, 2, 3}  # the campaign without a company is left out
    keys = {i: (r["company_id"], r["channel_id"], r["campaign_type_id"], r["location_id"]) for i, r in fact.items()}
    assert keys == {1: (2, 1, 1, 1), 2: (1, 1, 1, 1), 3: (2, 2, 1, 1)}
    assert [fact[i]["ctr"] for i in (1, 2, 3)] == [Decimal("100.00"), None, None]
    assert [fact[i]["duration_days"] for i in (1, 2, 3)] == [30, None, 30]
    assert fact[1]["date_id"] == DAY


def test_views(star):
    channels = {r["channel_name"]: (r["total_clicks"], r["avg_roi"]) for r in ST.vw_channel_performance(star).collect()}
    assert channels == {"Email": (2147483697, Decimal("4.00")), "Video": (None, Decimal("5.00"))}
    months = [(r["year_num"], r["month_num"], r["monthly_avg_roi"]) for r in ST.vw_monthly_trend(star).collect()]
    assert months == [(2021, 3, Decimal("4.00")), (2021, 4, Decimal("5.00"))]
    assert [r["campaign_id"] for r in ST.vw_top_campaigns(star).collect()] == [2, 3, 1]


def test_click_through_rate_of_the_largest_counts(spark):
    clean = C.clean_campaigns(staging(spark, [staging_row(1, clicks="2147483647", impressions="2147483647")]))
    assert C.add_ctr(clean).first()["ctr"] == Decimal("100.00")


def test_white_space_of_any_script_is_blank(spark):
    rows = [staging_row(i, company=c) for i, c in enumerate(["\u00a0", "\u3000 \t", "", "x\u00a0", None])]
    found = {r["column_name"]: (r["missing"], r["blank"]) for r in Q.staging_null_counts(staging(spark, rows)).collect()}
    assert found["company"] == (1, 3)
