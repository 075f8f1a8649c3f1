"""Shares, ranks, running totals and top-k over the clean campaign table.

Windows here always run over already-aggregated rows (one per type, month or
channel-month), never over raw campaigns, except the per-channel top ROI,
which Spark plans with a partial WindowGroupLimit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import measures as M
from adlens.functions import parsing as P


def campaign_type_share(clean: DataFrame) -> DataFrame:
    """Each campaign type's count and percentage of all campaigns, largest first."""
    per = clean.groupBy("campaign_type").agg(F.count(F.lit(1)).alias("campaign_count"))
    # One row per type, so the total over them is a small window.
    total = F.sum("campaign_count").over(Window.partitionBy())
    share = M.share_pct(F.col("campaign_count"), total).alias("pct_share")
    return per.select("campaign_type", "campaign_count", share).orderBy(F.desc("campaign_count"))


def campaign_type_roi_rank(clean: DataFrame) -> DataFrame:
    """Campaign types ranked by their exact mean ROI, showing the rounded mean."""
    per = clean.groupBy("campaign_type").agg(
        M.avg_roi(), M.mean_order_key("roi", M.ROI_SCALE).alias("_roi_key")
    )
    # One row per type: a low-cardinality category, so a plain window suffices.
    rank = F.rank().over(Window.orderBy(F.col("_roi_key").desc_nulls_last()))
    return per.select("campaign_type", "avg_roi", rank.cast("int").alias("roi_rank")).orderBy("roi_rank")


def _dated_months(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("campaign_date").isNotNull()).withColumn(
        "campaign_month", P.month_label("campaign_date")
    )


def running_clicks(clean: DataFrame) -> DataFrame:
    """Monthly clicks, their never-resetting running total, and the month's mean ROI."""
    monthly = _dated_months(clean).groupBy("campaign_month").agg(
        F.sum("clicks").cast("bigint").alias("monthly_clicks"), M.avg_roi("monthly_avg_roi")
    )
    upto = Window.orderBy("campaign_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "campaign_month",
        "monthly_clicks",
        F.sum(F.coalesce("monthly_clicks", F.lit(0))).over(upto).cast("bigint").alias("running_total_clicks"),
        "monthly_avg_roi",
    ).orderBy("campaign_month")


def roi_month_over_month(clean: DataFrame) -> DataFrame:
    """Percentage change of the rounded monthly mean ROI against the previous month present."""
    monthly = _dated_months(clean).groupBy("campaign_month").agg(M.avg_roi())
    prev = F.lag("avg_roi").over(Window.orderBy("campaign_month"))
    with_prev = monthly.withColumn("prev_month_roi", prev)
    change = M.round_ratio(
        (F.col("avg_roi") - F.col("prev_month_roi")) * 100 * 100, F.col("prev_month_roi") * 100, 2
    )
    return with_prev.select(
        "campaign_month",
        "avg_roi",
        "prev_month_roi",
        change.cast("decimal(16,2)").alias("mom_pct_change"),
    ).orderBy("campaign_month")


def top_campaign_per_channel(clean: DataFrame) -> DataFrame:
    """Every campaign tied for the highest ROI in its channel."""
    # Ties grow with the data, so they are found by a join on the best ROI, not ranked in one task per channel.
    best = clean.groupBy(F.col("channel_used").alias("_channel")).agg(F.max("roi").alias("_best"))
    tied = F.col("channel_used").eqNullSafe(F.col("_channel")) & F.col("roi").eqNullSafe(F.col("_best"))
    return clean.join(best, tied).select("campaign_id", "company", "channel_used", "roi", F.lit(1).alias("roi_rank_in_channel"))


def top_campaigns(clean: DataFrame, n: int = 10) -> DataFrame:
    """The n campaigns with the highest ROI, ties broken by lower campaign_id.

    orderBy + limit is planned as a distributed top-k (TakeOrderedAndProject),
    not a full sort.
    """
    return (
        clean.select(
            "campaign_id", "company", "campaign_type", "channel_used", "roi", "clicks", "acquisition_cost"
        )
        .orderBy(F.desc("roi"), F.asc("campaign_id"))
        .limit(n)
    )


def top_companies(clean: DataFrame, n: int = 10) -> DataFrame:
    """The n companies with the highest rounded mean ROI, ties by name (NULL last)."""
    return (
        clean.groupBy("company")
        .agg(M.avg_roi(), M.num_campaigns())
        .orderBy(F.desc("avg_roi"), F.asc_nulls_last("company"))
        .limit(n)
    )


def rolling_three_month_roi(clean: DataFrame) -> DataFrame:
    """Mean ROI over each month and the two calendar months before it.

    Months are aggregated first (exact ROI sums and counts), then a RANGE
    window of two calendar months is applied to the monthly rows.
    """
    dated = _dated_months(clean).withColumn(
        "_month_index", F.year("campaign_date") * 12 + F.month("campaign_date") - 1
    )
    monthly = dated.groupBy("campaign_month", "_month_index").agg(
        F.count(F.lit(1)).alias("_rows"),
        M.scaled(F.sum("roi"), M.ROI_SCALE).alias("_roi_units"),
        F.count("roi").alias("_roi_rows"),
    )
    span = Window.orderBy("_month_index").rangeBetween(-2, 0)
    return monthly.select(
        "campaign_month",
        F.sum("_rows").over(span).cast("bigint").alias("num_campaigns_3m"),
        M.round_ratio(
            F.sum("_roi_units").over(span), F.sum("_roi_rows").over(span) * 10**M.ROI_SCALE, 2
        )
        .cast("decimal(12,2)")
        .alias("rolling_avg_roi"),
    ).orderBy("campaign_month")


def channel_monthly_share(clean: DataFrame) -> DataFrame:
    """Each channel's share of its month's clicks."""
    per = _dated_months(clean).groupBy("campaign_month", "channel_used").agg(
        F.sum("clicks").cast("bigint").alias("channel_clicks")
    )
    month_total = F.sum("channel_clicks").over(Window.partitionBy("campaign_month"))
    return per.withColumn("month_clicks", month_total.cast("bigint")).select(
        "campaign_month",
        "channel_used",
        "channel_clicks",
        "month_clicks",
        M.share_pct(F.col("channel_clicks"), F.col("month_clicks")).alias("click_share_pct"),
    )


def channel_month_kpis(clean: DataFrame) -> DataFrame:
    """KPIs per channel and month, with clicks accumulated month by month within each channel."""
    per = _dated_months(clean).groupBy("channel_used", "campaign_month").agg(
        M.num_campaigns(),
        M.total_clicks(),
        M.total_impressions(),
        M.overall_ctr(),
        M.avg_roi(),
        M.total_acquisition_cost(),
    )
    upto = (
        Window.partitionBy("channel_used")
        .orderBy("campaign_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per.withColumn(
        "running_clicks", F.sum(F.coalesce("total_clicks", F.lit(0))).over(upto).cast("bigint")
    )
