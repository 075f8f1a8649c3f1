"""Cleaning rules on hand-built staging rows."""

from __future__ import annotations

import datetime
from decimal import Decimal

from adlens.operators import cleaning as C
from tests.rows import staging, staging_row


def _by_id(df):
    return {r["campaign_id"]: r for r in df.collect()}


def test_currency_forms(spark):
    rows = [
        staging_row(1, acquisition_cost="$16,174.00"),
        staging_row(2, acquisition_cost="16174"),
        staging_row(3, acquisition_cost="$-"),
        staging_row(4, acquisition_cost="$1,234.565"),
        staging_row(5, acquisition_cost="$12,345,678,901.00"),
        staging_row(6, acquisition_cost=""),
        staging_row(7, acquisition_cost=None),
        staging_row(8, acquisition_cost=" $2,000 "),
    ]
    got = {r["campaign_id"]: r["acquisition_cost"] for r in C.parse_currency(staging(spark, rows)).collect()}
    assert got == {
        1: Decimal("16174.00"),
        2: Decimal("16174.00"),
        3: None,
        4: Decimal("1234.57"),
        5: None,
        6: None,
        7: None,
        8: Decimal("2000.00"),
    }


def test_number_and_date_parsing(spark):
    rows = [
        staging_row(1, conversion_rate="0.07", roi="4.25", clicks="12", impressions="0"),
        staging_row(2, conversion_rate="0.00005", roi=" 4.25", clicks="1,024", impressions="99999999999"),
        staging_row(3, conversion_rate="123.4", roi="bad", clicks="12.0", impressions=""),
        staging_row(4, conversion_rate="n/a", roi="-0.125", clicks=" 7 ", campaign_date="2021-02-30"),
        staging_row(5, campaign_date="15/03/2021"),
        staging_row(6, campaign_date="2020-02-29"),
    ]
    got = _by_id(C.parse_record(staging(spark, rows)))
    assert got[1]["conversion_rate"] == Decimal("0.0700") and got[1]["impressions"] == 0
    assert got[2]["conversion_rate"] == Decimal("0.0001")  # rounded half up
    assert got[2]["roi"] == Decimal("4.2500") and got[2]["clicks"] is None and got[2]["impressions"] is None
    assert got[3]["conversion_rate"] is None and got[3]["roi"] is None and got[3]["clicks"] is None
    assert got[4]["conversion_rate"] is None and got[4]["roi"] == Decimal("-0.1250") and got[4]["clicks"] == 7
    assert got[4]["campaign_date"] is None and got[5]["campaign_date"] is None
    assert got[6]["campaign_date"] == datetime.date(2020, 2, 29)


def test_dedup_keeps_smallest_raw_row_nulls_last(spark):
    rows = [
        staging_row(1, company="Beta"),
        staging_row(1, company="Alpha"),
        staging_row(1, company=None),
        staging_row(2, company=None, roi="1.00"),
        staging_row(2, company=None, roi="0.50"),
        staging_row(None, company="no id"),
        staging_row(None, company="no id"),
    ]
    df = staging(spark, rows)
    deduped = C.dedup_by_key(df).collect()
    with_id = {r["campaign_id"]: r for r in deduped if r["campaign_id"] is not None}
    assert with_id[1]["company"] == "Alpha"
    assert with_id[2]["roi"] == "0.50"
    assert sum(1 for r in deduped if r["campaign_id"] is None) == 2


def test_clean_drops_after_dedup_and_quarantine_balances(spark):
    rows = [
        staging_row(1, company="A", acquisition_cost="bad"),  # chosen for id 1, then rejected
        staging_row(1, company="B"),
        staging_row(2),
        staging_row(2),  # identical copy: one chosen, one duplicate
        staging_row(3, roi="n/a"),
        staging_row(None),
        staging_row(4, campaign_type=" email", channel_used="EMAIL "),
    ]
    df = staging(spark, rows)
    clean = _by_id(C.clean_campaigns(df))
    assert set(clean) == {2, 4}
    assert clean[4]["campaign_type"] == " email" and clean[4]["channel_used"] == "EMAIL "
    reasons = sorted((r["campaign_id"] or 0, r["reason"]) for r in C.quarantine_rejected_rows(df).collect())
    assert reasons == [(0, "null_id"), (1, "bad_cost"), (1, "duplicate_id"), (2, "duplicate_id"), (3, "bad_roi")]
    assert len(clean) + len(reasons) == len(rows)


def test_duration_days(spark):
    rows = [
        staging_row(1, duration="30 days"),
        staging_row(2, duration="2 weeks"),
        staging_row(3, duration="30 Days "),
        staging_row(4, duration="unknown"),
        staging_row(5, duration=" 30 days"),
        staging_row(6, duration=""),
        staging_row(7, duration=None),
        staging_row(8, duration="45"),
    ]
    clean = C.clean_campaigns(staging(spark, rows))
    got = {r["campaign_id"]: r["duration_days"] for r in C.add_duration_days(clean).collect()}
    assert got == {1: 30, 2: 2, 3: 30, 4: None, 5: None, 6: None, 7: None, 8: 45}


def test_ctr_exact_rounding(spark):
    rows = [
        staging_row(1, clicks="23", impressions="160"),
        staging_row(2, clicks="200", impressions="1000"),
        staging_row(3, clicks="5", impressions="0"),
        staging_row(4, clicks=None, impressions="10"),
        staging_row(5, clicks="1", impressions="8"),
    ]
    clean = C.clean_campaigns(staging(spark, rows))
    got = {r["campaign_id"]: r["ctr"] for r in C.add_ctr(clean).collect()}
    assert got == {1: Decimal("14.38"), 2: Decimal("20.00"), 3: None, 4: None, 5: Decimal("12.50")}


def test_notebook_clean_keeps_distinct_complete_rows(spark):
    rows = [
        staging_row(1),
        staging_row(1),
        staging_row(1, company="Other"),
        staging_row(2, clicks="bad"),
        staging_row(None),
    ]
    got = C.notebook_clean(staging(spark, rows)).collect()
    assert sorted(r["company"] for r in got) == ["Acme Media", "Other"]
    assert all(r["ctr"] == Decimal("10.00") for r in got)
