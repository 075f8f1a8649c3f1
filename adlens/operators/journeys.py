"""Channels in the order in which customers touch them, as a Markov chain.

A customer's touches up to a conversion, or up to their last touch, are a path
through channels. The observed steps give each channel's chances of leading to
another channel, to a conversion, or nowhere. Removing a channel sends everybody
who reaches it nowhere; the share of conversions lost that way is its effect.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.ordering import sequence_within


def channel_steps(clean: DataFrame, touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """How often a step is taken: origin, target (struct<kind, channel>) and steps.

    Kinds are start, touch, converted and lost. Customers with a great many
    touches are spread over tasks like all others.
    """
    known = touches.where("customer_id IS NOT NULL AND campaign_id IS NOT NULL").dropDuplicates(["touch_id"])
    channels = clean.where("campaign_id IS NOT NULL").select("campaign_id", "channel_used")
    state = lambda kind, channel: F.struct(F.lit(kind).alias("kind"), channel.cast("string").alias("channel"))
    touched = known.join(channels, "campaign_id", "left").select(
        "customer_id", F.col("touched_at").alias("at"), F.lit(0).alias("after"), "touch_id", state("touch", F.col("channel_used")).alias("state")
    )
    converted = conversions.where("customer_id IS NOT NULL").select(
        "customer_id", F.col("converted_at").alias("at"), F.lit(1).alias("after"), F.col("conversion_id").alias("touch_id"),
        state("converted", F.lit(None)).alias("state"),
    )
    order = [F.col("at"), F.col("after"), F.col("touch_id")]
    events = sequence_within(touched.unionByName(converted), "customer_id", order, "state", following="next")
    # A touch leads to what follows it. A path starts at a customer's first touch and at a touch after a conversion.
    onward = events.where("state.kind = 'touch'").select(
        F.col("state").alias("origin"), F.coalesce("next", state("lost", F.lit(None))).alias("target")
    )
    start = state("start", F.lit(None)).alias("origin")
    first = events.where("position = 1 AND state.kind = 'touch'").select(start, F.col("state").alias("target"))
    again = events.where("state.kind = 'converted' AND next.kind = 'touch'").select(start, F.col("next").alias("target"))
    return onward.unionByName(first).unionByName(again).groupBy("origin", "target").agg(F.count(F.lit(1)).alias("steps"))


def _removal_effects(steps: pa.Table) -> pa.Table:
    """Solve the chain; `steps` has a row per pair of channels at most."""
    rows = [((r["origin"]["kind"], r["origin"]["channel"]), (r["target"]["kind"], r["target"]["channel"]), r["steps"]) for r in steps.to_pylist()]
    states = sorted({o for o, _, _ in rows if o[0] == "touch"}, key=lambda s: (s[1] is None, s[1] or ""))
    place = {s: i for i, s in enumerate(states)}
    counts = np.zeros((len(states) + 1, len(states) + 2))  # last row: start; last columns: converted, lost
    for origin, target, n in rows:
        column = place.get(target, len(states) + (target[0] == "lost"))
        counts[place.get(origin, len(states)), column] += n
    chances = counts / counts.sum(axis=1, keepdims=True)
    visits = np.linalg.inv(np.eye(len(states)) - chances[:-1, :-2])
    converts = visits @ chances[:-1, -2]
    # Expected visits over expected returns are the chance of coming to a channel at all.
    reached = (chances[-1, :-2] @ visits) / np.diag(visits)
    overall = float(chances[-1, :-2] @ converts)
    effects = [round(float(e), 6) + 0.0 if overall else None for e in reached * converts / (overall or 1.0)]
    touches = [int(n) for n in counts[:-1].sum(axis=1)]
    return pa.table(
        {"channel_used": pa.array([s[1] for s in states], pa.string()), "touches": pa.array(touches, pa.int64()), "removal_effect": pa.array(effects, pa.float64())}
    )


def channel_removal_effect(clean: DataFrame, touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per channel: its touches and the share of conversions that would be lost without it.

    Replayed touches count once. Touches of campaigns without a known channel
    form the channel NULL. The effect is NULL if nobody converts after a touch.
    """
    steps = channel_steps(clean, touches, conversions)
    return steps.groupBy().applyInArrow(_removal_effects, "channel_used string, touches long, removal_effect double")
