"""How many customers channels reach, and how long these take to convert."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.paths import known_touches, with_channel

#: A summary is exact up to 2^16 customers; beyond, its standard error is 0.4%.
SUMMARY_SIZE = 16


def time_to_conversion(clean: DataFrame, touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Survival table per first channel: day, at_risk, converted and not_yet_converted, for days on which customers convert.

    A customer starts with the first touch and converts at the first conversion
    from then on. The others are observed up to the last event of all, and count
    as at risk until then.
    """
    first = F.min(F.struct("touched_at", "touch_id", "campaign_id")).alias("first")
    started = with_channel(known_touches(touches).groupBy("customer_id").agg(first).select("customer_id", "first.*"), clean)
    bought = conversions.where("customer_id IS NOT NULL").select("customer_id", "converted_at")
    customers = started.join(bought, (started["customer_id"] == bought["customer_id"]) & (F.col("converted_at") >= F.col("touched_at")), "left").groupBy(
        started["customer_id"], "channel", "touched_at"
    ).agg(F.min("converted_at").alias("converted_at"))
    last = touches.agg(F.max("touched_at").alias("end")).union(conversions.agg(F.max("converted_at"))).agg(F.max("end").alias("end"))
    until = F.unix_micros(F.coalesce("converted_at", "end")) - F.unix_micros("touched_at")
    day = F.floor(until / F.lit(86_400_000_000)).cast("int").alias("day")
    by_day = customers.crossJoin(F.broadcast(last)).groupBy("channel", day).agg(F.count(F.lit(1)).alias("leaving"), F.count("converted_at").alias("converted"))
    # One row per channel and day from here on.
    later = Window.partitionBy("channel").orderBy(F.col("day").desc())
    so_far = Window.partitionBy("channel").orderBy("day")
    at_risk = by_day.withColumn("at_risk", F.sum("leaving").over(later)).where("converted > 0")
    left = F.product(1 - F.col("converted") / F.col("at_risk")).over(so_far)
    return at_risk.select("channel", "day", "at_risk", "converted", left.alias("not_yet_converted"))


def reach_summaries(clean: DataFrame, touches: DataFrame) -> DataFrame:
    """One summary of the customers reached per channel and month: month, channel and reached (a theta sketch).

    Summaries can be combined and intersected, so longer periods need no touches.
    """
    known = with_channel(touches.where("customer_id IS NOT NULL"), clean).where("channel IS NOT NULL")
    month = F.date_format(F.to_utc_timestamp("touched_at", F.current_timezone()), "yyyy-MM").alias("month")
    # Customers are counted once before they are summarised, which spreads large channels over tasks.
    once = known.select(month, "channel", "customer_id").distinct()
    return once.groupBy("month", "channel").agg(F.theta_sketch_agg("customer_id", SUMMARY_SIZE).alias("reached"))


def channel_reach_overlap(summaries: DataFrame) -> DataFrame:
    """Customers that two channels reach, alone, in common and together, per month and over `all` months."""
    monthly = summaries.select(F.col("month").alias("period"), "channel", "reached")
    whole = summaries.groupBy("channel").agg(F.theta_union_agg("reached", SUMMARY_SIZE).alias("reached"))
    periods = monthly.unionByName(whole.withColumn("period", F.lit("all")))
    a, b = (periods.select("period", F.col("channel").alias(f"channel_{x}"), F.col("reached").alias(x)) for x in "ab")
    size = lambda sketch, name: F.theta_sketch_estimate(sketch).alias(name)
    return a.join(b, "period").where("channel_a < channel_b").select(
        "period",
        "channel_a",
        "channel_b",
        size("a", "reach_a"),
        size("b", "reach_b"),
        size(F.theta_intersection("a", "b"), "reach_both"),
        size(F.theta_union("a", "b", SUMMARY_SIZE), "reach_any"),
    )
