"""The removal effect of channels against a chain followed step by step. All customers are made up for the test."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

import pytest

from adlens.operators import cleaning as C
from adlens.operators.journeys import channel_removal_effect
from tests.rows import staging, staging_row

CHANNELS = {1: "Email", 2: "Video", 3: "Search", 4: None}
NOON = datetime.datetime(2023, 1, 1, 12)
TOUCHES = "touch_id long, customer_id long, campaign_id long, touched_at timestamp"
CONVERSIONS = "conversion_id long, customer_id long, converted_at timestamp, value_cents long"


def _converting(steps, removed=()):
    """The chance of a conversion from the start, by following the chain for many steps."""
    chance = {"start": 1.0}
    converted = 0.0
    for _ in range(3000):
        after = defaultdict(float)
        for state, p in chance.items():
            total = sum(steps[state].values())
            for target, n in steps[state].items():
                if target == "converted":
                    converted += p * n / total
                elif target != "lost" and target not in removed:
                    after[target] += p * n / total
        chance = after
    return converted


def _expected(touches, conversions):
    events = defaultdict(list)
    for i, customer, campaign, at in set(touches):
        if customer is not None and campaign is not None:
            events[customer].append((at, 0, i, ("channel", CHANNELS.get(campaign))))
    for i, customer, at, _ in conversions:
        if customer is not None:
            events[customer].append((at, 1, i, "converted"))
    steps, count = defaultdict(Counter), Counter()
    for rows in events.values():
        state = "start"
        for *_, event in sorted(rows, key=lambda e: e[:3]):
            if event == "converted":
                if state != "start":
                    steps[state][event] += 1
                state = "start"
            else:
                steps[state][event] += 1
                count[event] += 1
                state = event
        if state != "start":
            steps[state]["lost"] += 1
    p = _converting(steps)
    return {s[1]: (n, 1 - _converting(steps, {s}) / p if p else None) for s, n in count.items()}


@pytest.mark.parametrize("converting", [True, False])
def test_removal_effect(spark, converting):
    draw = random.Random(5)
    at = lambda: NOON + datetime.timedelta(seconds=draw.randrange(40))
    touches = [(i, draw.choice([None, *range(12)]), draw.choice([None, 1, 1, 1, 2, 3, 4, 99]), at()) for i in range(150)]
    touches += touches[:20]  # replays
    conversions = [(i, draw.choice([None, *range(12)]), at(), 100) for i in range(25)] if converting else []
    clean = C.clean_campaigns(staging(spark, [staging_row(i, channel_used=c) for i, c in CHANNELS.items()]))
    found = channel_removal_effect(clean, spark.createDataFrame(touches, TOUCHES), spark.createDataFrame(conversions, CONVERSIONS))
    expected = _expected(touches, conversions)
    rows = {r["channel_used"]: (r["touches"], r["removal_effect"]) for r in found.collect()}
    assert rows.keys() == expected.keys()
    for channel, (n, effect) in expected.items():
        assert rows[channel] == (n, effect if effect is None else pytest.approx(effect, abs=2e-6)), channel


def test_no_touches(spark):
    clean = C.clean_campaigns(staging(spark, [staging_row(1)]))
    assert channel_removal_effect(clean, spark.createDataFrame([], TOUCHES), spark.createDataFrame([], CONVERSIONS)).collect() == []
