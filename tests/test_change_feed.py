"""Change-feed merge, history, quarantine and audit on hand-built feeds."""

from __future__ import annotations

import datetime
from decimal import Decimal

from adlens.operators import changes as CH
from adlens.operators import cleaning as C
from adlens.operators import reports as R
from tests.rows import deliveries, delivery_row, staging, staging_row


def _feed(spark):
    rows = [
        # campaign 1: newer upsert in batch 1, older (late) upsert in batch 2 must not win
        delivery_row(10, 1, "2023-01-02 10:00:00", "U", 1, roi="5.00"),
        delivery_row(11, 2, "2023-01-01 09:00:00", "U", 1, roi="9.00"),
        # campaign 2: deleted, then replayed delete
        delivery_row(12, 1, "2023-01-02 11:00:00", "D", 2),
        delivery_row(12, 1, "2023-01-02 11:00:00", "D", 2),
        # campaign 3: invalid upsert ignored, clean row kept
        delivery_row(13, 1, "2023-01-02 12:00:00", "U", 3, acquisition_cost="$-"),
        # campaign 4: new campaign, then delete, then a later re-insert
        delivery_row(14, 1, "2023-01-02 08:00:00", "U", 4, roi="1.00"),
        delivery_row(15, 2, "2023-01-03 08:00:00", "D", 4),
        delivery_row(16, 3, "2023-01-04 08:00:00", "U", 4, roi="2.00"),
        # campaign 5: delete of a campaign that never existed
        delivery_row(17, 3, "2023-01-04 09:00:00", "D", 5),
        # campaign 6: two changes at the same instant, higher delivery_id wins
        delivery_row(18, 3, "2023-01-04 10:00:00", "U", 6, roi="3.00"),
        delivery_row(19, 3, "2023-01-04 10:00:00", "U", 6, roi="4.00"),
    ]
    return deliveries(spark, rows)


def _clean(spark):
    return C.clean_campaigns(staging(spark, [staging_row(1), staging_row(2), staging_row(3)]))


def test_upsert_latest_valid_change_wins(spark):
    merged = {r["campaign_id"]: r for r in CH.upsert_campaign_deliveries(_clean(spark), _feed(spark)).collect()}
    assert set(merged) == {1, 3, 4, 6}
    assert merged[1]["roi"] == Decimal("5.0000")
    assert merged[3]["roi"] == Decimal("2.5000")
    assert merged[4]["roi"] == Decimal("2.0000")
    assert merged[6]["roi"] == Decimal("4.0000")


def test_upsert_is_idempotent(spark):
    once = CH.upsert_campaign_deliveries(_clean(spark), _feed(spark))
    twice = CH.upsert_campaign_deliveries(once, _feed(spark))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_quarantine_invalid_changes(spark):
    got = [(r["delivery_id"], r["reason"]) for r in CH.quarantine_invalid_changes(_feed(spark)).collect()]
    assert got == [(13, "bad_cost")]


def test_version_history(spark):
    hist = CH.campaign_version_history(_clean(spark), _feed(spark)).collect()
    by = {}
    for r in hist:
        by.setdefault(r["campaign_id"], []).append(r)
    for rows in by.values():
        rows.sort(key=lambda r: r["version"])
    one = by[1]
    assert [r["version"] for r in one] == [1, 2, 3]
    assert one[0]["valid_from"] is None
    assert one[1]["roi"] == Decimal("9.0000") and one[2]["roi"] == Decimal("5.0000")
    assert [r["is_current"] for r in one] == [False, False, True]
    two = by[2]
    assert len(two) == 1 and not two[0]["is_current"]
    assert two[0]["valid_to"] == datetime.datetime(2023, 1, 2, 11, 0)
    four = by[4]
    assert [r["is_current"] for r in four] == [False, True]
    assert four[0]["valid_to"] == datetime.datetime(2023, 1, 3, 8, 0)
    assert 5 not in by


def test_batch_audit(spark):
    audit = {r["batch_no"]: r for r in CH.delivery_batch_audit(_feed(spark)).collect()}
    assert audit[1]["row_count"] == 5 and audit[1]["distinct_deliveries"] == 4 and audit[1]["replayed_rows"] == 1
    assert audit[1]["late_deliveries"] == 0 and audit[1]["deletes"] == 1
    assert audit[2]["late_deliveries"] == 1  # delivery 11 is older than batch 1's newest change
    assert audit[3]["late_deliveries"] == 0 and audit[3]["deletes"] == 1


def test_sequencing_splits_a_hot_campaign_across_partitions(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from adlens.operators.ordering import sequence_within

    # one campaign holds most events; a few others are small
    rows = [(1, i, i * 10) for i in range(400)] + [(k, i, i) for k in range(2, 40) for i in range(3)]
    df = spark.createDataFrame(rows, "campaign_id long, seq long, ts long")
    got = sequence_within(df, "campaign_id", [F.col("ts"), F.col("seq")], "ts", partitions=16)
    w = Window.partitionBy("campaign_id").orderBy("ts", "seq")
    want = df.withColumn("position", F.row_number().over(w)).withColumn("following", F.lead("ts").over(w))
    cols = ["campaign_id", "seq", "ts", "position", "following"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_updated_kpi_sums_equal_those_of_the_merged_table(spark):
    def sums(cells):
        return {tuple(r[c] for c in R.DASHBOARD_FILTERS): r.asDict() for r in cells.collect()}

    clean = _clean(spark)
    updated = R.update_kpi_cells(R.kpi_cells(clean), *CH.replaced_rows(clean, _feed(spark)))
    assert sums(updated) == sums(R.kpi_cells(CH.upsert_campaign_deliveries(clean, _feed(spark))))
    emptied = R.update_kpi_cells(R.kpi_cells(clean), clean, clean.limit(0))
    assert emptied.count() == 0
