"""KPI reports over the clean campaign table.

Every report is one grouped aggregation with the shared measures of
`adlens.functions.measures`, so Spark plans a partial aggregation before the
shuffle: a hot group (one company with a tenth of all rows) is pre-summed on
each input partition and never concentrates raw rows in one task. Reports whose
windows run over all groups (shares, ranks, running totals) apply the window
to the already-aggregated rows only, which are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import measures as M
from adlens.functions import parsing as P
from adlens.operators.ordering import rank_by


def breakdown(df: DataFrame, by: list[str | Column], measures: list[Column]) -> DataFrame:
    """Group `df` by `by` (NULL is its own group) and compute `measures`."""
    return df.groupBy(*by).agg(*measures)


def overall_kpis(clean: DataFrame) -> DataFrame:
    """One row of headline KPIs over all campaigns."""
    return clean.agg(
        M.total_clicks(),
        M.total_impressions(),
        M.avg_roi(),
        M.total_acquisition_cost(),
        M.avg_conversion_rate_pct(),
        M.overall_ctr(),
    )


def channel_performance(clean: DataFrame) -> DataFrame:
    """Per channel: clicks, impressions, mean ROI, conversion and cost; best mean ROI first."""
    return breakdown(
        clean,
        ["channel_used"],
        [
            M.total_clicks(),
            M.total_impressions(),
            M.avg_roi(),
            M.avg_conversion_rate_pct(),
            M.total_acquisition_cost(),
        ],
    ).orderBy(F.desc("avg_roi"))


def campaign_type_performance(clean: DataFrame) -> DataFrame:
    """Per campaign type: mean ROI, clicks and campaign count; best mean ROI first."""
    return breakdown(
        clean, ["campaign_type"], [M.avg_roi(), M.total_clicks(), M.num_campaigns()]
    ).orderBy(F.desc("avg_roi"))


# Acquisition-cost bands: (upper bound, exclusive, label), then the open top band.
COST_BANDS = [(5000, "Low (<5K)"), (10000, "Medium (5K-10K)"), (15000, "High (10K-15K)")]
TOP_COST_BAND = "Very High (15K+)"


def cost_bucket(cost: Column | str = "acquisition_cost", bands=COST_BANDS, top: str = TOP_COST_BAND) -> Column:
    """Band label of a cost; NULL cost gives a NULL band."""
    c = F.col(cost) if isinstance(cost, str) else cost
    expr = None
    for bound, label in bands:
        expr = F.when(c < bound, label) if expr is None else expr.when(c < bound, label)
    return F.when(c.isNotNull(), expr.otherwise(top))


def roi_by_cost_bucket(clean: DataFrame) -> DataFrame:
    """Campaign count and mean ROI per acquisition-cost band; best mean ROI first."""
    return breakdown(
        clean, [cost_bucket().alias("cost_bucket")], [M.num_campaigns(), M.avg_roi()]
    ).orderBy(F.desc("avg_roi"))


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Clicks, mean ROI and campaign count per calendar month, ascending."""
    return breakdown(
        clean,
        [P.month_label("campaign_date").alias("campaign_month")],
        [
            F.sum("clicks").cast("bigint").alias("monthly_clicks"),
            M.avg_roi("monthly_avg_roi"),
            M.num_campaigns(),
        ],
    ).orderBy(F.asc_nulls_last("campaign_month"))


def segment_performance(clean: DataFrame) -> DataFrame:
    """Per customer segment: mean ROI, conversion rate and clicks; best mean ROI first."""
    return breakdown(
        clean, ["customer_segment"], [M.avg_roi(), M.avg_conversion_rate_pct(), M.total_clicks()]
    ).orderBy(F.desc("avg_roi"))


def location_performance(clean: DataFrame) -> DataFrame:
    """Per location: mean ROI and total cost; best mean ROI first."""
    return breakdown(clean, ["location"], [M.avg_roi(), M.total_acquisition_cost()]).orderBy(
        F.desc("avg_roi")
    )


def engagement_by_channel(clean: DataFrame) -> DataFrame:
    """Per channel: mean engagement score and mean ROI; most engaging first."""
    return breakdown(clean, ["channel_used"], [M.avg_engagement_score(), M.avg_roi()]).orderBy(
        F.desc("avg_engagement_score")
    )


def engagement_by_type(clean: DataFrame) -> DataFrame:
    """Per campaign type: mean engagement score; most engaging first."""
    return breakdown(clean, ["campaign_type"], [M.avg_engagement_score()]).orderBy(
        F.desc("avg_engagement_score")
    )


def engagement_distribution(clean: DataFrame) -> DataFrame:
    """Campaign count and mean ROI for each engagement score value, ascending."""
    return breakdown(clean, ["engagement_score"], [M.num_campaigns(), M.avg_roi()]).orderBy(
        F.asc_nulls_last("engagement_score")
    )


def audience_performance(clean: DataFrame) -> DataFrame:
    """Per target audience: campaigns, mean ROI, conversion and clicks; best mean ROI first."""
    return breakdown(
        clean,
        ["target_audience"],
        [M.num_campaigns(), M.avg_roi(), M.avg_conversion_rate_pct(), M.total_clicks()],
    ).orderBy(F.desc("avg_roi"))


def language_performance(clean: DataFrame) -> DataFrame:
    """Per language: campaigns, mean ROI and impressions; best mean ROI first."""
    return breakdown(
        clean, ["language"], [M.num_campaigns(), M.avg_roi(), M.total_impressions()]
    ).orderBy(F.desc("avg_roi"))


def roi_by_duration(clean: DataFrame) -> DataFrame:
    """Campaign count, mean ROI and conversion by campaign length in days, ascending."""
    return breakdown(
        clean,
        [P.duration_days("duration").alias("duration_days")],
        [M.num_campaigns(), M.avg_roi(), M.avg_conversion_rate_pct()],
    ).orderBy(F.asc_nulls_last("duration_days"))


def weekday_performance(clean: DataFrame) -> DataFrame:
    """Campaign count, clicks and mean ROI per weekday of the campaign date."""
    dated = clean.where(F.col("campaign_date").isNotNull())
    return breakdown(
        dated,
        [F.date_format("campaign_date", "EEEE").alias("weekday_name")],
        [M.num_campaigns(), M.total_clicks(), M.avg_roi()],
    )


def conversion_trend(clean: DataFrame) -> DataFrame:
    """Monthly conversion rate and click-through rate, ascending by month."""
    return breakdown(
        clean,
        [P.month_label("campaign_date").alias("campaign_month")],
        [M.avg_conversion_rate_pct(), M.overall_ctr(), M.num_campaigns()],
    ).orderBy(F.asc_nulls_last("campaign_month"))


def channel_type_matrix(clean: DataFrame) -> DataFrame:
    """Mean ROI, clicks and campaign count for every channel and campaign type pair."""
    return breakdown(
        clean, ["channel_used", "campaign_type"], [M.num_campaigns(), M.avg_roi(), M.total_clicks()]
    )


def audience_channel_breakdown(clean: DataFrame) -> DataFrame:
    """Campaigns, mean ROI, conversion and click-through rate per audience and channel."""
    return breakdown(
        clean,
        ["target_audience", "channel_used"],
        [M.num_campaigns(), M.avg_roi(), M.avg_conversion_rate_pct(), M.overall_ctr()],
    )


def cost_roi_density(clean: DataFrame, cost_step: float = 1000, roi_step: float = 0.5) -> DataFrame:
    """Campaign counts on a grid of acquisition cost against ROI (the scatter-plot data).

    The output grows with the number of occupied cells, not with row count.
    """
    both = clean.where(F.col("acquisition_cost").isNotNull() & F.col("roi").isNotNull())
    return breakdown(
        both,
        [
            F.floor(F.col("acquisition_cost") / F.lit(cost_step)).cast("bigint").alias("cost_bin"),
            F.floor(F.col("roi") / F.lit(roi_step)).cast("bigint").alias("roi_bin"),
        ],
        [M.num_campaigns()],
    )


def roi_histogram(clean: DataFrame, bin_width: float = 0.5) -> DataFrame:
    """ROI distribution in half-unit bins with each bin's share of all campaigns.

    The share's denominator is a one-row aggregate joined by broadcast, so the
    job needs no window over all bins.
    """
    width = F.lit(bin_width).cast("decimal(12,1)")
    start = (F.floor(F.col("roi") / width) * width).cast("decimal(12,1)")
    bins = breakdown(
        clean.where(F.col("roi").isNotNull()), [start.alias("roi_bin_start")], [M.num_campaigns()]
    )
    total = clean.agg(F.count(F.lit(1)).alias("_total"))
    return bins.crossJoin(F.broadcast(total)).select(
        "roi_bin_start",
        "num_campaigns",
        M.share_pct(F.col("num_campaigns"), F.col("_total")).alias("pct_of_campaigns"),
    )


def company_scorecard(clean: DataFrame) -> DataFrame:
    """Per company: volume, clicks, CTR, mean ROI, cost, share of campaigns and ROI rank.

    Company count grows with the data, so the rank is computed with the
    range-partitioned `rank_by`, never a single-task window.
    """
    per = breakdown(
        clean,
        ["company"],
        [
            M.num_campaigns(),
            M.total_clicks(),
            M.total_impressions(),
            M.overall_ctr(),
            M.avg_roi(),
            M.total_acquisition_cost(),
            M.mean_order_key("roi", M.ROI_SCALE).alias("_roi_key"),
        ],
    )
    total = clean.agg(F.count(F.lit(1)).alias("_total"))
    ranked = rank_by(per, F.col("_roi_key"), "roi_rank")
    return ranked.crossJoin(F.broadcast(total)).select(
        "company",
        "num_campaigns",
        "total_clicks",
        "total_impressions",
        "overall_ctr",
        "avg_roi",
        "total_acquisition_cost",
        M.share_pct(F.col("num_campaigns"), F.col("_total")).alias("pct_of_campaigns"),
        "roi_rank",
    )


def channel_cost_efficiency(clean: DataFrame) -> DataFrame:
    """Per channel: spend, volume and unit costs, cheapest cost per conversion first.

    estimated_conversions is the exact sum of clicks x conversion rate over
    rows with both values. Unit costs are ratios of group totals, rounded half
    away from zero to cents: cost per click, cost per thousand impressions
    (cpm) and cost per estimated conversion; NULL when the divisor is 0.
    """
    cents = "CAST(sum(acquisition_cost) * 100 AS DECIMAL(38,0))"
    conv_units = "CAST(sum(clicks * conversion_rate) * 10000 AS DECIMAL(38,0))"
    return breakdown(
        clean,
        ["channel_used"],
        [
            M.num_campaigns(),
            M.total_acquisition_cost(),
            M.total_clicks(),
            M.total_impressions(),
            F.expr("CAST(sum(clicks * conversion_rate) AS DECIMAL(30,4))").alias("estimated_conversions"),
            F.expr(f"CAST({M.round_ratio_sql(cents, 'sum(clicks) * 100', 2)} AS DECIMAL(16,2))").alias(
                "cost_per_click"
            ),
            F.expr(f"CAST({M.round_ratio_sql(f'{cents} * 10', 'sum(impressions)', 2)} AS DECIMAL(16,2))").alias(
                "cpm"
            ),
            F.expr(f"CAST({M.round_ratio_sql(f'{cents} * 100', conv_units, 2)} AS DECIMAL(16,2))").alias(
                "cost_per_conversion"
            ),
        ],
    ).orderBy(F.asc_nulls_last("cost_per_conversion"))


#: The dashboard's filters, in the order in which `filtered_by` lists them.
DASHBOARD_FILTERS = ["campaign_month", "channel_used", "campaign_type", "location", "customer_segment"]


SUMMED_COLUMNS = ["clicks", "impressions", "roi", "acquisition_cost", "conversion_rate"]


def kpi_cells(clean: DataFrame) -> DataFrame:
    """Row counts and sums for each combination of all dashboard filters, from which the cube is made."""
    return clean.withColumn("campaign_month", P.month_label("campaign_date")).groupBy(*DASHBOARD_FILTERS).agg(
        F.count(F.lit(1)).alias("campaigns"),
        *[F.sum(c).alias(c) for c in SUMMED_COLUMNS],
        *[F.count(c).alias(f"{c}_rows") for c in SUMMED_COLUMNS],
    )


def update_kpi_cells(cells: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """`cells` after clean rows have gone and others have come; the rows that stay are not read again.

    All sums are exact, so the result equals that of summing every row anew. A
    cell without rows disappears, and a sum without values is NULL.
    """
    sums = [c for c in cells.columns if c not in DASHBOARD_FILTERS]
    less = kpi_cells(removed).select(*DASHBOARD_FILTERS, *[(-F.col(c)).alias(c) for c in sums])
    moved = cells.unionByName(less).unionByName(kpi_cells(added)).groupBy(*DASHBOARD_FILTERS)
    total = moved.agg(*[F.sum(c).cast(cells.schema[c].dataType).alias(c) for c in sums]).where("campaigns > 0")
    return total.withColumns({c: F.when(F.col(f"{c}_rows") > 0, F.col(c)) for c in SUMMED_COLUMNS})


def dashboard_kpi_cube(clean: DataFrame) -> DataFrame:
    """Headline KPIs for every combination of dashboard filters, one row per group present.

    Rows are summed per combination of all filters first, so only those sums,
    not the campaigns, are repeated for the 32 subsets.
    """
    return cube_of_cells(kpi_cells(clean))


def cube_of_cells(cells: DataFrame) -> DataFrame:
    """The KPI cube of summed cells. `filtered_by` names the filters in use; the others' columns are NULL."""

    def mean(column: str, scale: int, factor: int, name: str) -> Column:
        unit = 10**scale
        ratio = M.round_ratio_sql(f"sum({column}) * {unit * factor}", f"sum({column}_rows) * {unit}", 2)
        return F.expr(ratio).cast("decimal(12,2)").alias(name)

    used = [F.when(F.grouping(c) == 0, F.lit(c)) for c in DASHBOARD_FILTERS]
    return cells.cube(*DASHBOARD_FILTERS).agg(
        F.concat_ws(",", *used).alias("filtered_by"),
        F.sum("campaigns").alias("num_campaigns"),
        M.total_clicks(),
        M.total_impressions(),
        mean("roi", M.ROI_SCALE, 1, "avg_roi"),
        M.total_acquisition_cost(),
        mean("conversion_rate", M.RATE_SCALE, 100, "avg_conversion_rate_pct"),
        M.overall_ctr(),
    ).select(
        "filtered_by", *DASHBOARD_FILTERS, "num_campaigns", "total_clicks", "total_impressions", "avg_roi",
        "total_acquisition_cost", "avg_conversion_rate_pct", "overall_ctr",
    )
