"""Attribution, channel paths, reach and time to conversion against plain Python on the raw tables."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adlens.operators import credits as A
from adlens.operators import intervals as I
from adlens.operators import paths as P
from adlens.plans import inputs, journeys
from adlens.sources.tables import read_table

DAY = 86_400


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    """The customer tables of the smallest scale as plain rows."""
    channels = {r.campaign_id: r.channel_used and r.channel_used.strip().lower() for r in inputs.clean(spark, sf0001).select("campaign_id", "channel_used").collect()}
    seconds = lambda name, at: read_table(spark, sf0001, name).withColumn("at", F.unix_seconds(at)).collect()
    touches = {r.touch_id: r for r in seconds("customer_touches", "touched_at")}.values()
    conversions = seconds("customer_conversions", "converted_at")
    known = [r for r in touches if r.customer_id is not None and r.campaign_id is not None]
    events = defaultdict(list)
    for r in known:
        events[r.customer_id].append((r.at, 0, r.touch_id, r.campaign_id))
    for r in conversions:
        if r.customer_id is not None:
            events[r.customer_id].append((r.at, 1, r.conversion_id, r.value_cents))
    paths = []
    for of_customer in events.values():
        path = []
        for _, converts, _, campaign in sorted(of_customer, key=lambda e: e[:3]):
            if converts:
                paths += [(path, True)] if path else []
                path = []
            else:
                path.append(channels.get(campaign))
        paths += [(path, False)] if path else []
    return SimpleNamespace(dir=sf0001, channels=channels, touches=touches, known=known, conversions=conversions, events=events, paths=paths)


def test_shapley_values(spark, raw):
    names = sorted({c for path, _ in raw.paths for c in path}, key=str)
    worth = {}
    for chosen in itertools.chain.from_iterable(itertools.combinations(names, n) for n in range(len(names) + 1)):
        inside = [converted for path, converted in raw.paths if set(path) <= set(chosen)]
        worth[frozenset(chosen)] = sum(inside) / len(inside) if inside else 0
    orders = list(itertools.permutations(names))
    expected = {n: sum(worth[frozenset(o[: o.index(n) + 1])] - worth[frozenset(o[: o.index(n)])] for o in orders) / len(orders) for n in names}
    found = {r.channel: r for r in journeys.channel_shapley_value(spark, raw.dir).collect()}
    assert set(found) == set(names)
    for name, r in found.items():
        assert r.paths == sum(name in path for path, _ in raw.paths)
        assert r.conversions == pytest.approx(expected[name] * len(raw.paths), abs=2e-6)
    assert sum(r.conversions for r in found.values()) == pytest.approx(sum(c for _, c in raw.paths), abs=1e-4)


def test_frequent_paths(spark, raw):
    def contains(path, sequence):
        rest = iter(path)
        return all(channel in rest for channel in sequence)

    names, expected, level = {c for path, _ in raw.paths for c in path}, {}, [()]
    while level:
        grown = {s: [c for path, c in raw.paths if contains(path, s)] for s in (old + (n,) for old in level for n in names)}
        level = [s for s, found in grown.items() if 20 * len(found) >= len(raw.paths)]
        expected |= {s: (len(grown[s]), sum(grown[s])) for s in level}
    found = {tuple(r.sequence): (r.paths, r.conversions) for r in journeys.frequent_channel_paths(spark, raw.dir).collect()}
    assert found == expected and max(map(len, found)) > 2


def test_thinned_paths_contain_the_same_short_sequences():
    rng = np.random.default_rng(2)
    for longest in (1, 2, 3):
        word = rng.choice(4, 300, p=[0.6, 0.3, 0.09, 0.01]).tolist()
        batch = pa.RecordBatch.from_pydict({"customer_id": [1] * 300, "path": [0] * 300, "place": word})
        thin = [p for b in P._thinned(longest)(iter([batch.slice(0, 100), batch.slice(100)])) for p in b["place"].to_pylist()]
        contained = lambda w: {s for s in itertools.product(range(4), repeat=longest) if all(c in rest for rest in [iter(w)] for c in s)}
        assert contained(thin) == contained(word) and len(thin) < 100


def test_time_to_conversion(spark, raw):
    end = max(r.at for r in [*raw.touches, *raw.conversions])
    customers = []
    for events in raw.events.values():
        touches = [e for e in events if not e[1]]
        if touches:
            start = min(touches)
            bought = [e[0] for e in events if e[1] and e[0] >= start[0]]
            customers.append((raw.channels.get(start[3]), (min(bought, default=end) - start[0]) // DAY, bool(bought)))
    expected = {}
    for channel in {c for c, *_ in customers}:
        left = 1.0
        for day in sorted({d for c, d, bought in customers if c == channel and bought}):
            at_risk = sum(c == channel and d >= day for c, d, _ in customers)
            converted = sum(c == channel and d == day and bought for c, d, bought in customers)
            left *= 1 - converted / at_risk
            expected[channel, day] = (at_risk, converted, pytest.approx(left))
    found = {(r.channel, r.day): (r.at_risk, r.converted, r.not_yet_converted) for r in journeys.time_to_conversion(spark, raw.dir).collect()}
    assert found == expected


def test_reach_overlap(spark, raw):
    reached = defaultdict(set)
    for r in raw.touches:
        channel = raw.channels.get(r.campaign_id)
        if r.customer_id is not None and channel is not None:
            for period in (r.touched_at.strftime("%Y-%m"), "all"):
                reached[period, channel].add(r.customer_id)
    expected = {
        (p, a, b): (len(x), len(y), len(x & y), len(x | y)) for (p, a), x in reached.items() for (q, b), y in reached.items() if p == q and a < b
    }
    found = {tuple(r)[:3]: tuple(r)[3:] for r in journeys.channel_reach_overlap(spark, raw.dir).collect()}
    assert found == expected


def test_attribution_credits_every_conversion(spark, raw):
    expected = Counter()
    for events in raw.events.values():
        for at, converts, key, value in events:
            if not converts:
                continue
            day = at // DAY
            before = [(e, day - e[0] // DAY) for e in events if not e[1] and e[:3] < (at, 1, key) and day - e[0] // DAY <= 30]
            if not before:
                expected.update({(m, None): 1 for m in A.MODELS})
                continue
            expected["last_touch", max(before)[0][3]] += 1
            decayed = sum(0.5 ** (age / 7) for _, age in before)
            for touch, age in before:
                expected["linear", touch[3]] += 1 / len(before)
                expected["time_decay", touch[3]] += 0.5 ** (age / 7) / decayed
    rows = A.customer_attribution(read_table(spark, raw.dir, "customer_touches"), read_table(spark, raw.dir, "customer_conversions")).collect()
    assert {(r.model, r.campaign_id): pytest.approx(r.conversions) for r in rows} == dict(expected)
    value = sum(r.value_cents for r in raw.conversions if r.customer_id is not None)
    for model in A.MODELS:
        assert sum(r.value_cents for r in rows if r.model == model) == pytest.approx(value)


def test_looking_back_meets_only_days_with_touches(spark):
    days = [(1, 100, 2, 7, False), (1, 129, 1, 8, True), (1, 130, 0, None, True), (1, 131, 0, None, True), (2, 130, 0, None, True)]
    pairs = A._looking_back(spark.createDataFrame(days, "customer_id long, day long, touches long, last long, buying boolean"), 30, 10.0)
    found = {(r.customer_id, r.of, r.day): (r.touches, r.last, r.decay) for r in pairs.collect()}
    half = lambda age: pytest.approx(0.5 ** (age / 10))
    assert found == {(1, 129, 100): (2, 7, half(29)), (1, 130, 100): (2, 7, half(30)), (1, 130, 129): (1, 8, half(1)), (1, 131, 129): (1, 8, half(2))}


def test_dashboard_covers_all_campaigns(spark, raw):
    rows = journeys.attribution_roi_dashboard(spark, raw.dir).collect()
    lost = {r.model: r.conversions for r in spark.table(journeys.UNPLACED_CREDIT_TABLE).collect()}
    known = sum(r.customer_id is not None for r in raw.conversions)
    for model in A.MODELS:
        own = [r for r in rows if r.model == model]
        assert sum(r.num_campaigns for r in own) == len(raw.channels)
        assert sum(r.conversions for r in own) + lost.get(model, 0) == pytest.approx(known)
    r = next(r for r in rows if r.conversions and r.total_acquisition_cost)
    cost = float(r.total_acquisition_cost)
    assert r.cost_per_conversion == pytest.approx(cost / r.conversions) and r.attributed_roi == pytest.approx((r.revenue - cost) / cost)


def test_intervals_match_resampling_row_by_row(spark, raw):
    clean = inputs.clean_once(spark, raw.dir)
    found = {(r.channel_used, r.kpi): r for r in I.kpi_confidence_intervals(clean).collect()}
    rows = clean.where("channel_used = 'Email'").select(F.col("roi").cast("double"), "clicks", "impressions").toPandas()
    random = np.random.default_rng(3)
    picks = random.integers(len(rows), size=(4000, len(rows)))
    roi, clicks, impressions = (np.nan_to_num(rows[c].to_numpy(float)) for c in rows)
    samples = {"avg_roi": roi[picks].mean(axis=1), "overall_ctr": 100 * clicks[picks].sum(axis=1) / impressions[picks].sum(axis=1)}
    for kpi, values in samples.items():
        low, high = np.quantile(values, [0.025, 0.975])
        r = found["Email", kpi]
        assert abs(r.lower - low) < 0.1 * (high - low) and abs(r.upper - high) < 0.1 * (high - low)
    assert found["Email", "avg_roi"].value == pytest.approx(roi.mean())
    empty = I.kpi_confidence_intervals(clean.limit(1).withColumn("impressions", F.lit(0)).withColumn("clicks", F.lit(None).cast("int"))).collect()
    assert [(r.value, r.lower) for r in empty if r.kpi == "overall_ctr"] == [(None, None)]
