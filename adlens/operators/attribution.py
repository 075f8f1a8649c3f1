"""Multi-touch attribution of conversions to campaigns and channels.

The campaign table has no customer ids, so an audience cohort (target
audience, customer segment, location and language) plays the customer: every
campaign is a touch on that cohort on its campaign date, and its estimated
conversions (clicks x conversion rate) are conversions of the cohort on that
date. A conversion credits the cohort's touches in the `lookback_days` before
it, the converting campaign included, under three models:

* last_touch: all credit to the converting campaign;
* linear: equal credit to every touch in the window;
* time_decay: credit proportional to 2^(-age / half_life_days).

Touches are summed per cohort and day first, and each day with conversions looks
back over at most `lookback_days` + 1 such days, so a hot cohort costs a row per
day, not per campaign. Cohorts with a NULL column count like any others. Every
model hands out exactly the estimated conversions, so the totals of all three
models are the same.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COHORT = ["target_audience", "customer_segment", "location", "language"]


def estimated_conversions() -> Column:
    """clicks x conversion rate, 0 when either is missing."""
    return F.coalesce(F.col("clicks").cast("double") * F.col("conversion_rate").cast("double"), F.lit(0.0))


def _by_cohort_day(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on cohort and day, NULL matching NULL; the columns are the left side's and then the right side's others."""
    keys = [*COHORT, "day"]
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return left.join(renamed, same).drop(*[f"_{k}" for k in keys])


def conversion_attribution(clean: DataFrame, lookback_days: int = 30, half_life_days: float = 7.0) -> DataFrame:
    """Per dated campaign: its channel, and the conversions that each of the three models credits to it."""
    dated = clean.where(F.col("campaign_date").isNotNull()).select(
        "campaign_id",
        "channel_used",
        *COHORT,
        F.unix_date("campaign_date").alias("day"),
        estimated_conversions().alias("conv"),
    )
    per_day = dated.groupBy(*COHORT, "day").agg(F.count(F.lit(1)).alias("touches"), F.sum("conv").alias("conv"))
    # One row for each day with conversions and each day it looks back on.
    looking = per_day.select(
        *COHORT, F.col("day").alias("conversion_day"), "conv", F.explode(F.sequence(F.lit(0), F.lit(lookback_days))).alias("age")
    ).withColumn("day", F.col("conversion_day") - F.col("age"))
    pairs = _by_cohort_day(looking, per_day.drop("conv")).withColumn(
        "decay", F.pow(F.lit(2.0), -F.col("age") / F.lit(half_life_days))
    )
    window = Window.partitionBy(*COHORT, "conversion_day")
    credit = (
        pairs.withColumn("linear", F.col("conv") / F.sum("touches").over(window))
        .withColumn("decayed", F.col("conv") * F.col("decay") / F.sum(F.col("touches") * F.col("decay")).over(window))
        .groupBy(*COHORT, "day")
        .agg(F.sum("linear").alias("linear_conversions"), F.sum("decayed").alias("time_decay_conversions"))
    )
    return _by_cohort_day(dated, credit).select(
        "campaign_id", "channel_used", F.col("conv").alias("last_touch_conversions"), "linear_conversions", "time_decay_conversions"
    )
