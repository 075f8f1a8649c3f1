"""Credit of customers' conversions to the campaigns that they touched before, and what campaigns earned by it.

A conversion looks back over the customer's earlier touches of the same day (UTC)
and those of the `lookback_days` days before. Under `last_touch` the latest of them
gets all the credit, under `linear` all get the same, and under `time_decay` a touch
counts half as much for every `half_life_days` that it lies back.

Nothing pairs conversions with touches: within a day running sums do, and other days
meet as one row each. Days without touches cost nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import measures as M
from adlens.functions import parsing as P
from adlens.operators.paths import known_touches
from adlens.sources.warehouse import written

MODELS = ["last_touch", "linear", "time_decay"]
_DAY = ["customer_id", "day"]


def _looking_back(days: DataFrame, lookback_days: int, half_life_days: float) -> DataFrame:
    """Pair each day on which a customer converts (`of`) with the earlier days that have touches: customer_id, of, day, touches, last and decay.

    `days` holds a row per customer and day: customer_id, day, touches, last (the campaign touched last) and buying.
    """
    lately = Window.partitionBy("customer_id").orderBy("day").rangeBetween(-lookback_days, Window.currentRow)
    touched = F.collect_list(F.when(F.col("touches") > 0, F.struct("day", "touches", "last"))).over(lately)
    buying = days.select("customer_id", F.col("day").alias("of"), "buying", touched.alias("touched")).where("buying")
    pairs = buying.select("customer_id", "of", F.inline("touched")).where("day < of")
    return pairs.withColumn("decay", F.pow(F.lit(0.5), (F.col("of") - F.col("day")) / F.lit(half_life_days)))


def customer_attribution(touches: DataFrame, conversions: DataFrame, lookback_days: int = 30, half_life_days: float = 7.0) -> DataFrame:
    """Per model and campaign the conversions credited to it, and their value: model, campaign_id, conversions, value_cents.

    A conversion without a touch to credit counts for the campaign NULL, so every
    model hands out all conversions of known customers.
    """
    day = lambda at: F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).alias("day")
    touched = known_touches(touches).select("customer_id", day("touched_at"), F.col("touched_at").alias("at"), F.lit(0).alias("after"), F.col("touch_id").alias("id"), "campaign_id", F.lit(None).cast("long").alias("value"))
    bought = conversions.where("customer_id IS NOT NULL").select("customer_id", day("converted_at"), F.col("converted_at").alias("at"), F.lit(1).alias("after"), F.col("conversion_id").alias("id"), F.lit(None).cast("long").alias("campaign_id"), F.col("value_cents").alias("value"))
    in_day = Window.partitionBy(*_DAY).orderBy("at", "after", "id")
    events = touched.unionByName(bought).select(
        "*",
        F.count("campaign_id").over(in_day).alias("today"),
        F.last("campaign_id", ignorenulls=True).over(in_day).alias("latest"),
        F.lead("after").over(in_day).isNull().alias("closing"),
        (F.max("after").over(Window.partitionBy(*_DAY)) == 1).alias("buying"),
    )
    events = written(events, "attribution")
    # The last event of a day has seen all its touches.
    days = events.where("closing").select(*_DAY, F.col("today").alias("touches"), F.col("latest").alias("last"), "buying")
    pairs = written(_looking_back(days, lookback_days, half_life_days), "attribution")
    earlier = pairs.groupBy("customer_id", F.col("of").alias("day")).agg(
        F.sum("touches").alias("touches"), F.sum(F.col("touches") * F.col("decay")).alias("decayed"), F.max_by("last", "day").alias("last")
    )
    # What one touch of the conversion's own day gets under each model.
    share = lambda name: F.try_divide(F.lit(1.0), F.col("today") + F.coalesce(name, F.lit(0)))
    split = written(
        events.where("after = 1").join(earlier, _DAY, "left").select(
            *_DAY, "at", "after", "id", F.coalesce("value", F.lit(0)).cast("double").alias("value"),
            F.coalesce("latest", "last").alias("last"), share("touches").alias("linear"), share("decayed").alias("time_decay"),
        ),
        "attribution",
    )
    # The models' credits stand side by side until they are summed up per campaign.
    credit = lambda model, part: [part.alias(f"{model}_conversions"), (part * F.col("value")).alias(f"{model}_value_cents")]
    shared = [f"{model}_{amount}" for model in MODELS[1:] for amount in ("conversions", "value_cents")]
    latest = split.select(F.col("last").alias("campaign_id"), *credit("last_touch", F.lit(1.0)))
    missing = [c for model in MODELS[1:] for c in credit(model, F.when(F.col(model).isNull(), 1.0))]
    nobody = split.where("linear IS NULL OR time_decay IS NULL").select(F.lit(None).cast("long").alias("campaign_id"), *missing)
    worth = split.select(*_DAY, "at", "after", "id", *[c for model in MODELS[1:] for c in credit(model, F.col(model))])
    onward = Window.partitionBy(*_DAY).orderBy(F.col("at").desc(), F.col("after").desc(), F.col("id").desc())
    same_day = worth.unionByName(events.where("after = 0 AND buying").select(*_DAY, "at", "after", "id", "campaign_id"), allowMissingColumns=True)
    same_day = same_day.select("after", "campaign_id", *[F.sum(c).over(onward).alias(c) for c in shared]).where("after = 0").drop("after")
    per_day = worth.groupBy("customer_id", F.col("day").alias("of")).agg(*[F.sum(c).alias(c) for c in shared])
    weight = lambda amount: F.col("decay") if amount.startswith("time_decay") else F.lit(1.0)
    back = pairs.join(per_day, ["customer_id", "of"]).groupBy(*_DAY).agg(*[F.sum(F.col(c) * weight(c)).alias(c) for c in shared])
    other_days = events.where("after = 0").select(*_DAY, "campaign_id").join(back, _DAY).drop(*_DAY)
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [latest, nobody, same_day, other_days])
    summed = every.groupBy("campaign_id").agg(*[F.sum(c).alias(c) for c in every.columns if c != "campaign_id"])
    models = [F.struct(F.lit(m).alias("model"), F.col(f"{m}_conversions").alias("conversions"), F.col(f"{m}_value_cents").alias("value_cents")) for m in MODELS]
    return summed.select("campaign_id", F.inline(F.array(*models))).where("conversions IS NOT NULL").select("model", "campaign_id", "conversions", "value_cents")


def attribution_roi_dashboard(clean: DataFrame, credits: DataFrame) -> DataFrame:
    """What the campaigns of each channel and month cost and earned under every model of `credits`.

    Credit to no campaign, or to one that the clean table lacks, is in no row; see `credit_without_campaign`.
    """
    campaigns = clean.select("campaign_id", "channel_used", P.month_label("campaign_date").alias("campaign_month"), "roi", "acquisition_cost")
    keys = ["channel_used", "campaign_month"]
    cost = campaigns.groupBy(*keys).agg(M.num_campaigns(), M.avg_roi(), M.total_acquisition_cost())
    earned = campaigns.join(credits.where("campaign_id IS NOT NULL"), "campaign_id").groupBy("model", *keys)
    earned = earned.agg(F.sum("conversions").alias("conversions"), F.sum("value_cents").alias("value_cents")).withColumnsRenamed({k: f"_{k}" for k in ["model", *keys]})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in ["model", *keys]])
    every = cost.withColumn("model", F.explode(F.array(*map(F.lit, MODELS)))).join(earned, same, "left")
    spent, revenue = F.col("total_acquisition_cost").cast("double"), F.coalesce("value_cents", F.lit(0.0)) / 100
    conversions = F.coalesce("conversions", F.lit(0.0))
    return every.select(
        "model",
        *keys,
        "num_campaigns",
        "avg_roi",
        "total_acquisition_cost",
        conversions.alias("conversions"),
        revenue.alias("revenue"),
        F.try_divide(spent, conversions).alias("cost_per_conversion"),
        F.try_divide(revenue - spent, spent).alias("attributed_roi"),
    )


def credit_without_campaign(clean: DataFrame, credits: DataFrame) -> DataFrame:
    """Per model the credit that no campaign of the clean table gets: model, conversions, value_cents."""
    lost = credits.join(clean.select("campaign_id"), "campaign_id", "left_anti")
    return lost.groupBy("model").agg(F.sum("conversions").alias("conversions"), F.sum("value_cents").alias("value_cents"))
