"""Rows told apart by ids: nothing is lost, and ids that share a bit of the filter do no harm."""

from __future__ import annotations

import pytest

from adlens.operators import changes as CH
from adlens.operators import cleaning as C
from adlens.operators import id_filter
from tests.rows import deliveries, delivery_row, staging, staging_row


def test_only_repeated_ids_are_set_apart(spark):
    rows = spark.createDataFrame([(i, "a") for i in range(500)] + [(7, "b"), (8, "a"), (None, "c"), (None, "c")], "campaign_id long, t string")
    single, repeated = id_filter.split_repeated(rows)
    assert sorted(map(tuple, repeated.collect())) == [(7, "a"), (7, "b"), (8, "a"), (8, "a")]
    assert single.count() == 500 and single.where("campaign_id IS NULL").count() == 2


def test_rows_that_need_no_comparing_are_not_shuffled(spark):
    single, _ = id_filter.split_by_ids(spark.range(100).toDF("campaign_id"), spark.range(5).toDF("campaign_id"))
    plan = single._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan
    assert single.count() == 95


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_clean_table_with_a_full_filter(spark, monkeypatch, bits):
    monkeypatch.setattr(id_filter, "FILTER_BITS", bits)
    rows = staging(spark, [staging_row(i % 150) for i in range(200)] + [staging_row(None)])
    assert sorted(r["campaign_id"] for r in C.clean_campaigns(rows).collect()) == list(range(150))
    reasons = [r["reason"] for r in C.quarantine_rejected_rows(rows).collect()]
    assert sorted(reasons) == ["duplicate_id"] * 50 + ["null_id"]


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_changes_reach_their_campaigns_alone(spark, monkeypatch, bits):
    monkeypatch.setattr(id_filter, "FILTER_BITS", bits)
    clean = C.clean_campaigns(staging(spark, [staging_row(i) for i in range(100)]))
    feed = deliveries(spark, [delivery_row(1, 1, "2023-01-02 10:00:00", "U", 3, roi="5.00"), delivery_row(2, 1, "2023-01-02 11:00:00", "D", 4)])
    merged = {r["campaign_id"]: float(r["roi"]) for r in CH.upsert_campaign_deliveries(clean, feed).collect()}
    assert merged == {i: 5.0 if i == 3 else 2.5 for i in range(100) if i != 4}
    versions = [(r["campaign_id"], r["version"], r["is_current"]) for r in CH.campaign_version_history(clean, feed).collect()]
    assert sorted(versions) == sorted([(i, 1, i not in (3, 4)) for i in range(100)] + [(3, 2, True)])
