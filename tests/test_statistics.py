"""Statistics jobs checked against brute-force computations on small data."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.operators import attribution as A
from adlens.operators import cleaning as C
from adlens.operators import statistics as S
from adlens.plans import inputs
from tests.rows import staging, staging_row


def _clean_from(spark, rows):
    return C.clean_campaigns(staging(spark, rows))


def test_linear_model_matches_numpy(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        cost, clicks, imps = rng.randint(1000, 20000), rng.randint(100, 1000), rng.randint(1000, 10000)
        rate, eng = rng.randint(1, 15) / 100, rng.randint(1, 10)
        roi = 1.5 + 0.0001 * cost - 0.002 * clicks + 0.0003 * imps + 4 * rate + 0.1 * eng + rng.gauss(0, 0.2)
        rows.append(
            staging_row(i, acquisition_cost=str(cost), clicks=str(clicks), impressions=str(imps),
                        conversion_rate=f"{rate:.2f}", engagement_score=str(eng), roi=f"{roi:.4f}")
        )
    clean = _clean_from(spark, rows)
    got = {r["term"]: r["coefficient"] for r in S.roi_linear_model(clean).collect()}
    data = np.array(
        [[float(r[c]) for c in ["acquisition_cost", "clicks", "impressions", "conversion_rate", "engagement_score", "roi"]]
         for r in clean.collect()]
    )
    x = np.column_stack([np.ones(len(data)), data[:, :5]])
    beta, *_ = np.linalg.lstsq(x, data[:, 5], rcond=None)
    for term, b in zip(["intercept", *S.ROI_MODEL_TERMS], beta):
        assert math.isclose(got[term], b, rel_tol=1e-6, abs_tol=1e-9), term


def test_kmeans_recovers_separated_groups(spark):
    rows = []
    for i in range(60):
        group = i % 3
        rows.append(
            staging_row(i, acquisition_cost=str(1000 + 8000 * group + i % 5), roi=f"{1 + 3 * group}.0{i % 5}",
                        clicks=str(100 + 300 * group), impressions="1000", engagement_score=str(1 + 4 * group))
        )
    rows.append(staging_row(999, clicks=None))  # lacks a feature: no segment
    seg = {r["campaign_id"]: r["segment"] for r in S.campaign_kmeans_segments(_clean_from(spark, rows), k=3).collect()}
    assert seg[999] is None
    for group in range(3):
        labels = {seg[i] for i in range(60) if i % 3 == group}
        assert len(labels) == 1
    assert len({seg[0], seg[1], seg[2]}) == 3


def test_kmeans_tasks_hold_few_rows_whatever_the_files(spark, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_TASK", 40)
    ids = spark.range(400).toDF("campaign_id").coalesce(1)
    sizes = S._dealt(ids, 400).groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in sizes) == 400 and max(n for _, n in sizes) < 80
    rows = [staging_row(i, acquisition_cost=str(1000 + 37 * i % 900), roi=f"{i % 7}.10", engagement_score=str(i % 10)) for i in range(200)]
    clean = _clean_from(spark, rows).cache()
    forth, back = (sorted(map(tuple, S.campaign_kmeans_segments(clean.coalesce(1).sortWithinPartitions(order)).collect())) for order in (F.asc("campaign_id"), F.desc("campaign_id")))
    assert len(forth) == 200 and forth == back


def _brute_attribution(rows, lookback=30, half_life=7.0):
    touches = [r for r in rows if r["campaign_date"] is not None]
    out = {}
    for t in touches:
        out.setdefault(t["channel_used"], [0, 0.0, 0.0, 0.0])
    for e in touches:
        conv = float(e["clicks"] or 0) * float(e["conversion_rate"] or 0) if e["clicks"] is not None and e["conversion_rate"] is not None else 0.0
        cohort = tuple(e[c] for c in A.COHORT)
        window = [t for t in touches if tuple(t[c] for c in A.COHORT) == cohort
                  and 0 <= (e["campaign_date"] - t["campaign_date"]).days <= lookback]
        out[e["channel_used"]][0] += 1
        out[e["channel_used"]][1] += conv
        weights = [2 ** (-(e["campaign_date"] - t["campaign_date"]).days / half_life) for t in window]
        for t, w in zip(window, weights):
            out[t["channel_used"]][2] += conv / len(window)
            out[t["channel_used"]][3] += conv * w / sum(weights)
    return out


def test_attribution_matches_pairwise_definition(spark):
    rng = random.Random(5)
    rows = []
    for i in range(120):
        day = rng.randint(1, 90)
        rows.append(
            staging_row(i, channel_used=rng.choice(["Email", "Video", "Search Ads"]),
                        target_audience=rng.choice(["Men 18-24", "All Ages", None]),
                        campaign_date=f"2021-{1 + (day - 1) // 30:02d}-{1 + (day - 1) % 28:02d}",
                        clicks=str(rng.randint(100, 999)), conversion_rate=f"0.{rng.randint(1, 15):02d}")
        )
    rows.append(staging_row(500, campaign_date="bad"))
    rows.append(staging_row(501, campaign_date="1990-01-01"))
    clean = _clean_from(spark, rows)
    credited = A.conversion_attribution(clean).collect()
    assert {r["campaign_id"] for r in credited} == {*range(120), 501}
    models = ["last_touch_conversions", "linear_conversions", "time_decay_conversions"]
    got = {}
    for r in credited:
        total = got.setdefault(r["channel_used"], {"campaigns": 0, **dict.fromkeys(models, 0.0)})
        total["campaigns"] += 1
        for m in models:
            total[m] += r[m]
    want = _brute_attribution(clean.collect())
    assert set(got) == set(want)
    for ch, (n, last, lin, decay) in want.items():
        r = got[ch]
        assert r["campaigns"] == n
        assert math.isclose(r["last_touch_conversions"], last, rel_tol=1e-9)
        assert math.isclose(r["linear_conversions"], lin, rel_tol=1e-9)
        assert math.isclose(r["time_decay_conversions"], decay, rel_tol=1e-9)
    totals = [sum(r[k] for r in got.values()) for k in ("last_touch_conversions", "linear_conversions", "time_decay_conversions")]
    assert math.isclose(totals[0], totals[1], rel_tol=1e-9) and math.isclose(totals[0], totals[2], rel_tol=1e-9)


def test_describe_quartiles_match_numpy(spark):
    rng = random.Random(9)
    rows = [staging_row(i, roi=f"{rng.choice([1, 2, 2, 3, 10, -1])}.{rng.randint(0, 99):02d}",
                        clicks=str(rng.choice([5, 5, 5, 7, 100]))) for i in range(97)]
    rows += [staging_row(200, clicks=None)]
    clean = _clean_from(spark, rows)
    got = {r["column_name"]: r for r in S.describe_numeric(clean).collect()}
    local = clean.collect()
    for name in ["roi", "clicks", "campaign_id"]:
        values = np.array([float(r[name]) for r in local if r[name] is not None])
        for q, col in [(25, "p25"), (50, "p50"), (75, "p75")]:
            assert math.isclose(got[name][col], np.percentile(values, q), rel_tol=1e-12), (name, col)
        assert got[name]["count"] == len(values)
        assert math.isclose(got[name]["std"], values.std(ddof=1), rel_tol=1e-9)


@pytest.fixture(scope="module")
def clean001(spark, sf001):
    return inputs.clean(spark, sf001).cache()


def test_approximate_results_within_bounds(spark, clean001):
    rows = clean001.collect()
    n = len(rows)
    by_channel = {}
    for r in rows:
        by_channel.setdefault(r["channel_used"], []).append(r)
    approx = {r["channel_used"]: r["approx_companies"] for r in S.approx_distinct_companies(clean001).collect()}
    for ch, rs in by_channel.items():
        exact = len({r["company"] for r in rs if r["company"] is not None})
        assert abs(approx[ch] - exact) <= 0.05 * exact
    medians = {r["channel_used"]: r["median_roi"] for r in S.approx_median_roi_by_channel(clean001).collect()}
    for ch, rs in by_channel.items():
        vals = sorted(r["roi"] for r in rs if r["roi"] is not None)
        target = (len(vals) - 1) / 2
        positions = [i for i, v in enumerate(vals) if v == medians[ch]]
        # an even-sized group has no value at (n - 1) / 2 itself; half a position is the closest possible
        assert any(abs(p - target) <= max(0.01 * len(vals), 0.5) for p in positions)
    counts = {}
    for r in rows:
        if r["company"] is not None:
            counts[r["company"]] = counts.get(r["company"], 0) + 1
    heavy = {r["company"]: r["approx_count"] for r in S.approx_heavy_companies(clean001).collect()}
    for c, f in counts.items():
        if f >= 0.01 * n:
            assert c in heavy and abs(heavy[c] - f) <= 0.005 * n
        if f < 0.005 * n:
            assert c not in heavy


def test_approx_quartiles_within_rank_bound(spark, clean001):
    got = {r["column_name"]: r for r in S.approx_describe_numeric(clean001).collect()}
    local = clean001.select("roi", "clicks", "impressions").collect()
    for name in ["roi", "clicks", "impressions"]:
        vals = sorted(float(r[name]) for r in local if r[name] is not None)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            positions = [i for i, v in enumerate(vals) if v == got[name][col]]
            assert any(abs(p - (len(vals) - 1) * q) <= 0.01 * len(vals) for p in positions), (name, col)


def test_describe_on_empty_table_lists_every_column(spark):
    empty = _clean_from(spark, [staging_row(1, roi="bad")])
    got = S.describe_numeric(empty).collect()
    assert [r["column_name"] for r in got] == S.DESCRIBED_COLUMNS
    assert all(r["count"] == 0 and r["mean"] is None and r["p50"] is None for r in got)
    approx = S.approx_describe_numeric(empty).collect()
    assert [r["column_name"] for r in approx] == S.DESCRIBED_COLUMNS
