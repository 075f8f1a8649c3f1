"""Report jobs over the clean table derived from staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import attribution as A
from adlens.operators import journeys as J
from adlens.operators import reports as R
from adlens.operators import statistics as S
from adlens.operators import windows as W
from adlens.plans import inputs
from adlens.plans.duckdb_sql import (
    AVG_CONVERSION_PCT,
    AVG_ENGAGEMENT,
    AVG_ROI,
    MONTH,
    OVERALL_CTR,
    ROI_MEAN_KEY,
    TOTAL_COST,
    round_ratio_sql,
    share_sql,
    with_clean,
)
from adlens.sources.tables import read_table


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline KPIs over all campaigns."""
    return R.overall_kpis(inputs.clean(spark, data_dir))


def dashboard_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs for every combination of month, channel, type, location and segment filters."""
    return R.dashboard_kpi_cube(inputs.clean(spark, data_dir))


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: touches, and the share of conversions that would be lost without the channel."""
    touches, conversions = (read_table(spark, data_dir, t) for t in ("customer_touches", "customer_conversions"))
    return J.channel_removal_effect(inputs.clean(spark, data_dir), touches, conversions)


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: clicks, impressions, mean ROI, conversion and cost; best mean ROI first."""
    return R.channel_performance(inputs.clean(spark, data_dir))


def campaign_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign type: mean ROI, clicks and campaign count; best mean ROI first."""
    return R.campaign_type_performance(inputs.clean(spark, data_dir))


def roi_by_cost_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign count and mean ROI per acquisition-cost band; best mean ROI first."""
    return R.roi_by_cost_bucket(inputs.clean(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, mean ROI and campaign count per calendar month, ascending."""
    return R.monthly_trend(inputs.clean(spark, data_dir))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer segment: mean ROI, conversion rate and clicks; best mean ROI first."""
    return R.segment_performance(inputs.clean(spark, data_dir))


def location_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: mean ROI and total cost; best mean ROI first."""
    return R.location_performance(inputs.clean(spark, data_dir))


def engagement_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: mean engagement score and mean ROI; most engaging first."""
    return R.engagement_by_channel(inputs.clean(spark, data_dir))


def engagement_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign type: mean engagement score; most engaging first."""
    return R.engagement_by_type(inputs.clean(spark, data_dir))


def engagement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign count and mean ROI for each engagement score value, ascending."""
    return R.engagement_distribution(inputs.clean(spark, data_dir))


def audience_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target audience: campaigns, mean ROI, conversion and clicks; best mean ROI first."""
    return R.audience_performance(inputs.clean(spark, data_dir))


def language_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: campaigns, mean ROI and impressions; best mean ROI first."""
    return R.language_performance(inputs.clean(spark, data_dir))


def roi_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign count, mean ROI and conversion by campaign length in days, ascending."""
    return R.roi_by_duration(inputs.clean(spark, data_dir))


def weekday_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign count, clicks and mean ROI per weekday of the campaign date."""
    return R.weekday_performance(inputs.clean(spark, data_dir))


def conversion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly conversion rate and click-through rate, ascending by month."""
    return R.conversion_trend(inputs.clean(spark, data_dir))


def channel_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ROI, clicks and campaign count for every channel and campaign type pair."""
    return R.channel_type_matrix(inputs.clean(spark, data_dir))


def audience_channel_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns, mean ROI, conversion and click-through rate per audience and channel."""
    return R.audience_channel_breakdown(inputs.clean(spark, data_dir))


def cost_roi_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign counts on a grid of acquisition cost against ROI (the scatter-plot data)."""
    return R.cost_roi_density(inputs.clean(spark, data_dir))


def roi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROI distribution in half-unit bins with each bin's share of all campaigns."""
    return R.roi_histogram(inputs.clean(spark, data_dir))


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: volume, clicks, CTR, mean ROI, cost, share of campaigns and ROI rank."""
    return R.company_scorecard(inputs.clean_once(spark, data_dir))


def campaign_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign type's count and percentage of all campaigns, largest first."""
    return W.campaign_type_share(inputs.clean(spark, data_dir))


def campaign_type_roi_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign types ranked by their exact mean ROI, showing the rounded mean."""
    return W.campaign_type_roi_rank(inputs.clean(spark, data_dir))


def running_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly clicks, their never-resetting running total, and the month's mean ROI."""
    return W.running_clicks(inputs.clean(spark, data_dir))


def roi_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage change of the rounded monthly mean ROI against the previous month present."""
    return W.roi_month_over_month(inputs.clean(spark, data_dir))


def top_campaign_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every campaign tied for the highest ROI in its channel."""
    return W.top_campaign_per_channel(inputs.clean(spark, data_dir))


def top_campaigns(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n campaigns with the highest ROI, ties broken by lower campaign_id."""
    return W.top_campaigns(inputs.clean(spark, data_dir), n)


def top_companies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n companies with the highest rounded mean ROI, ties by name (NULL last)."""
    return W.top_companies(inputs.clean(spark, data_dir), n)


def rolling_three_month_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ROI over each month and the two calendar months before it."""
    return W.rolling_three_month_roi(inputs.clean(spark, data_dir))


def channel_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of its month's clicks."""
    return W.channel_monthly_share(inputs.clean(spark, data_dir))


def channel_month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per channel and month, with clicks accumulated month by month within each channel."""
    return W.channel_month_kpis(inputs.clean(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per numeric column."""
    return S.describe_numeric(inputs.clean_once(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """describe_numeric with approximate quartiles (percentile_approx), one pass, bounded memory."""
    return S.approx_describe_numeric(inputs.clean(spark, data_dir))


def kpi_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six Pearson coefficients between KPIs and ROI, rounded to 4 places."""
    return S.kpi_correlations(inputs.clean(spark, data_dir))


def pearson_from_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's r of cost and ROI from raw sums, as a cross-check of the built-in coefficient."""
    return S.pearson_from_moments(inputs.clean(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ordered pairs of `columns` with Pearson's r (25 rows for 5 columns), from one aggregation."""
    return S.correlation_matrix(inputs.clean(spark, data_dir))


def approx_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null companies per channel."""
    return S.approx_distinct_companies(inputs.clean(spark, data_dir))


def approx_heavy_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies holding at least `share` of all campaigns, with their counts."""
    return S.approx_heavy_companies(inputs.clean(spark, data_dir))


def approx_median_roi_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median ROI per channel (rank error at most 1/accuracy of the group)."""
    return S.approx_median_roi_by_channel(inputs.clean(spark, data_dir))


def roi_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of ROI on the given terms: (term, coefficient), intercept first."""
    return S.roi_linear_model(inputs.clean(spark, data_dir))


def campaign_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaigns into k performance segments on standardised cost, ROI, CTR and engagement."""
    return S.campaign_kmeans_segments(inputs.clean_once(spark, data_dir))


def conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dated campaign: its channel and the conversions credited by the last-touch, linear and time-decay models."""
    return A.conversion_attribution(inputs.clean(spark, data_dir))


def channel_cost_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: spend, volume and unit costs, cheapest cost per conversion first."""
    return R.channel_cost_efficiency(inputs.clean(spark, data_dir))


# ---- Reference SQL (DuckDB) stating what each report returns ----

OVERALL_KPIS_SQL = with_clean(f"""
SELECT sum(clicks)::BIGINT AS total_clicks, sum(impressions)::BIGINT AS total_impressions,
       {AVG_ROI} AS avg_roi, {TOTAL_COST} AS total_acquisition_cost,
       {AVG_CONVERSION_PCT} AS avg_conversion_rate_pct, {OVERALL_CTR} AS overall_ctr
FROM clean""")

_FILTERS = ["campaign_month", "channel_used", "campaign_type", "location", "customer_segment"]
_USED = ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in _FILTERS)
KPI_CUBE_OF_CLEAN_SQL = f"""
SELECT concat_ws(',', {_USED}) AS filtered_by, {", ".join(_FILTERS)}, count(*) AS num_campaigns,
       sum(clicks)::BIGINT AS total_clicks, sum(impressions)::BIGINT AS total_impressions,
       {AVG_ROI} AS avg_roi, {TOTAL_COST} AS total_acquisition_cost,
       {AVG_CONVERSION_PCT} AS avg_conversion_rate_pct, {OVERALL_CTR} AS overall_ctr
FROM (SELECT *, {MONTH} AS campaign_month FROM clean) GROUP BY CUBE ({", ".join(_FILTERS)})"""
DASHBOARD_KPI_CUBE_SQL = with_clean(KPI_CUBE_OF_CLEAN_SQL)

CHANNEL_PERFORMANCE_SQL = with_clean(f"""
SELECT channel_used, sum(clicks)::BIGINT AS total_clicks, sum(impressions)::BIGINT AS total_impressions,
       {AVG_ROI} AS avg_roi, {AVG_CONVERSION_PCT} AS avg_conversion_rate_pct,
       {TOTAL_COST} AS total_acquisition_cost
FROM clean GROUP BY channel_used ORDER BY avg_roi DESC""")

CAMPAIGN_TYPE_PERFORMANCE_SQL = with_clean(f"""
SELECT campaign_type, {AVG_ROI} AS avg_roi, sum(clicks)::BIGINT AS total_clicks, count(*) AS num_campaigns
FROM clean GROUP BY campaign_type ORDER BY avg_roi DESC""")

ROI_BY_COST_BUCKET_SQL = with_clean(f"""
SELECT CASE WHEN acquisition_cost < 5000 THEN 'Low (<5K)' WHEN acquisition_cost < 10000 THEN 'Medium (5K-10K)'
            WHEN acquisition_cost < 15000 THEN 'High (10K-15K)' ELSE 'Very High (15K+)' END AS cost_bucket,
       count(*) AS num_campaigns, {AVG_ROI} AS avg_roi
FROM clean GROUP BY 1 ORDER BY avg_roi DESC""")

MONTHLY_TREND_SQL = with_clean(f"""
SELECT {MONTH} AS campaign_month, sum(clicks)::BIGINT AS monthly_clicks, {AVG_ROI} AS monthly_avg_roi,
       count(*) AS num_campaigns
FROM clean GROUP BY 1 ORDER BY 1 NULLS LAST""")

SEGMENT_PERFORMANCE_SQL = with_clean(f"""
SELECT customer_segment, {AVG_ROI} AS avg_roi, {AVG_CONVERSION_PCT} AS avg_conversion_rate_pct,
       sum(clicks)::BIGINT AS total_clicks
FROM clean GROUP BY customer_segment ORDER BY avg_roi DESC""")

LOCATION_PERFORMANCE_SQL = with_clean(f"""
SELECT location, {AVG_ROI} AS avg_roi, {TOTAL_COST} AS total_acquisition_cost
FROM clean GROUP BY location ORDER BY avg_roi DESC""")

ENGAGEMENT_BY_CHANNEL_SQL = with_clean(f"""
SELECT channel_used, {AVG_ENGAGEMENT} AS avg_engagement_score, {AVG_ROI} AS avg_roi
FROM clean GROUP BY channel_used ORDER BY avg_engagement_score DESC""")

ENGAGEMENT_BY_TYPE_SQL = with_clean(f"""
SELECT campaign_type, {AVG_ENGAGEMENT} AS avg_engagement_score
FROM clean GROUP BY campaign_type ORDER BY avg_engagement_score DESC""")

ENGAGEMENT_DISTRIBUTION_SQL = with_clean(f"""
SELECT engagement_score, count(*) AS num_campaigns, {AVG_ROI} AS avg_roi
FROM clean GROUP BY engagement_score ORDER BY engagement_score""")

AUDIENCE_PERFORMANCE_SQL = with_clean(f"""
SELECT target_audience, count(*) AS num_campaigns, {AVG_ROI} AS avg_roi,
       {AVG_CONVERSION_PCT} AS avg_conversion_rate_pct, sum(clicks)::BIGINT AS total_clicks
FROM clean GROUP BY target_audience ORDER BY avg_roi DESC""")

LANGUAGE_PERFORMANCE_SQL = with_clean(f"""
SELECT language, count(*) AS num_campaigns, {AVG_ROI} AS avg_roi, sum(impressions)::BIGINT AS total_impressions
FROM clean GROUP BY language ORDER BY avg_roi DESC""")

ROI_BY_DURATION_SQL = with_clean(f"""
SELECT CASE WHEN regexp_matches(split_part(duration, ' ', 1), '^[+]?[0-9]+$')
            THEN TRY_CAST(split_part(duration, ' ', 1) AS INTEGER) END AS duration_days,
       count(*) AS num_campaigns, {AVG_ROI} AS avg_roi, {AVG_CONVERSION_PCT} AS avg_conversion_rate_pct
FROM clean GROUP BY 1 ORDER BY 1 NULLS LAST""")

WEEKDAY_PERFORMANCE_SQL = with_clean(f"""
SELECT dayname(campaign_date) AS weekday_name, count(*) AS num_campaigns, sum(clicks)::BIGINT AS total_clicks,
       {AVG_ROI} AS avg_roi
FROM clean WHERE campaign_date IS NOT NULL GROUP BY 1""")

CONVERSION_TREND_SQL = with_clean(f"""
SELECT {MONTH} AS campaign_month, {AVG_CONVERSION_PCT} AS avg_conversion_rate_pct, {OVERALL_CTR} AS overall_ctr,
       count(*) AS num_campaigns
FROM clean GROUP BY 1 ORDER BY 1 NULLS LAST""")

CHANNEL_TYPE_MATRIX_SQL = with_clean(f"""
SELECT channel_used, campaign_type, count(*) AS num_campaigns, {AVG_ROI} AS avg_roi,
       sum(clicks)::BIGINT AS total_clicks
FROM clean GROUP BY channel_used, campaign_type""")

AUDIENCE_CHANNEL_BREAKDOWN_SQL = with_clean(f"""
SELECT target_audience, channel_used, count(*) AS num_campaigns, {AVG_ROI} AS avg_roi,
       {AVG_CONVERSION_PCT} AS avg_conversion_rate_pct, {OVERALL_CTR} AS overall_ctr
FROM clean GROUP BY target_audience, channel_used""")

COST_ROI_DENSITY_SQL = with_clean("""
SELECT floor(acquisition_cost / 1000)::BIGINT AS cost_bin, floor(roi / 0.5)::BIGINT AS roi_bin,
       count(*) AS num_campaigns
FROM clean WHERE acquisition_cost IS NOT NULL AND roi IS NOT NULL GROUP BY 1, 2""")

ROI_HISTOGRAM_SQL = with_clean(f"""
SELECT (floor(roi * 2) / 2)::DECIMAL(12,1) AS roi_bin_start, count(*) AS num_campaigns,
       {share_sql('count(*)', '(SELECT count(*) FROM clean)')} AS pct_of_campaigns
FROM clean WHERE roi IS NOT NULL GROUP BY 1""")

CAMPAIGN_TYPE_SHARE_SQL = with_clean(f"""
SELECT campaign_type, count(*) AS campaign_count,
       {share_sql('count(*)', '(SELECT count(*) FROM clean)')} AS pct_share
FROM clean GROUP BY campaign_type ORDER BY campaign_count DESC""")

CAMPAIGN_TYPE_ROI_RANK_SQL = with_clean(f"""
SELECT campaign_type, avg_roi, (rank() OVER (ORDER BY k DESC))::INTEGER AS roi_rank FROM (
  SELECT campaign_type, {AVG_ROI} AS avg_roi, {ROI_MEAN_KEY} AS k
  FROM clean GROUP BY campaign_type)
ORDER BY roi_rank""")

RUNNING_CLICKS_SQL = with_clean(f"""
SELECT campaign_month, monthly_clicks,
       sum(coalesce(monthly_clicks, 0)) OVER (ORDER BY campaign_month ROWS UNBOUNDED PRECEDING)::BIGINT
         AS running_total_clicks, monthly_avg_roi
FROM (SELECT {MONTH} AS campaign_month, sum(clicks)::BIGINT AS monthly_clicks, {AVG_ROI} AS monthly_avg_roi
      FROM clean WHERE campaign_date IS NOT NULL GROUP BY 1)
ORDER BY campaign_month""")

ROI_MONTH_OVER_MONTH_SQL = with_clean(f"""
SELECT campaign_month, avg_roi, prev_month_roi,
       CAST({round_ratio_sql('(avg_roi - prev_month_roi) * 10000', 'prev_month_roi * 100')} AS DECIMAL(16,2)) AS mom_pct_change
FROM (SELECT campaign_month, avg_roi, lag(avg_roi) OVER (ORDER BY campaign_month) AS prev_month_roi
      FROM (SELECT {MONTH} AS campaign_month, {AVG_ROI} AS avg_roi
            FROM clean WHERE campaign_date IS NOT NULL GROUP BY 1))
ORDER BY campaign_month""")

TOP_CAMPAIGN_PER_CHANNEL_SQL = with_clean("""
SELECT campaign_id, company, channel_used, roi, 1::INTEGER AS roi_rank_in_channel FROM (
  SELECT *, rank() OVER (PARTITION BY channel_used ORDER BY roi DESC) AS r FROM clean)
WHERE r = 1""")

TOP_CAMPAIGNS_SQL = with_clean("""
SELECT campaign_id, company, campaign_type, channel_used, roi, clicks, acquisition_cost
FROM clean ORDER BY roi DESC, campaign_id ASC LIMIT 10""")

TOP_COMPANIES_SQL = with_clean(f"""
SELECT company, {AVG_ROI} AS avg_roi, count(*) AS num_campaigns
FROM clean GROUP BY company ORDER BY avg_roi DESC, company ASC NULLS LAST LIMIT 10""")

ROLLING_THREE_MONTH_ROI_SQL = with_clean(f"""
SELECT m.campaign_month, count(*) AS num_campaigns_3m,
       CAST({round_ratio_sql('sum(c.roi) * 10000', 'count(c.roi) * 10000')} AS DECIMAL(12,2)) AS rolling_avg_roi
FROM (SELECT {MONTH} AS campaign_month, year(campaign_date) * 12 + month(campaign_date) AS idx
      FROM clean WHERE campaign_date IS NOT NULL GROUP BY 1, 2) m
JOIN clean c ON year(c.campaign_date) * 12 + month(c.campaign_date) BETWEEN m.idx - 2 AND m.idx
GROUP BY m.campaign_month ORDER BY m.campaign_month""")

CHANNEL_MONTHLY_SHARE_SQL = with_clean(f"""
SELECT campaign_month, channel_used, channel_clicks, month_clicks,
       {share_sql('channel_clicks', 'month_clicks')} AS click_share_pct
FROM (SELECT campaign_month, channel_used, channel_clicks,
             (sum(channel_clicks) OVER (PARTITION BY campaign_month))::BIGINT AS month_clicks
      FROM (SELECT {MONTH} AS campaign_month, channel_used, sum(clicks)::BIGINT AS channel_clicks
            FROM clean WHERE campaign_date IS NOT NULL GROUP BY 1, 2))""")

CHANNEL_MONTH_KPIS_SQL = with_clean(f"""
SELECT *, (sum(coalesce(total_clicks, 0)) OVER (PARTITION BY channel_used ORDER BY campaign_month
          ROWS UNBOUNDED PRECEDING))::BIGINT AS running_clicks
FROM (SELECT channel_used, {MONTH} AS campaign_month, count(*) AS num_campaigns,
             sum(clicks)::BIGINT AS total_clicks, sum(impressions)::BIGINT AS total_impressions,
             {OVERALL_CTR} AS overall_ctr, {AVG_ROI} AS avg_roi, {TOTAL_COST} AS total_acquisition_cost
      FROM clean WHERE campaign_date IS NOT NULL GROUP BY 1, 2)""")

COMPANY_SCORECARD_SQL = with_clean(f"""
SELECT company, num_campaigns, total_clicks, total_impressions, overall_ctr, avg_roi, total_acquisition_cost,
       {share_sql('num_campaigns', '(SELECT count(*) FROM clean)')} AS pct_of_campaigns,
       (rank() OVER (ORDER BY k DESC))::INTEGER AS roi_rank
FROM (SELECT company, count(*) AS num_campaigns, sum(clicks)::BIGINT AS total_clicks,
             sum(impressions)::BIGINT AS total_impressions, {OVERALL_CTR} AS overall_ctr, {AVG_ROI} AS avg_roi,
             {TOTAL_COST} AS total_acquisition_cost,
             {ROI_MEAN_KEY} AS k
      FROM clean GROUP BY company)""")

PEARSON_FROM_MOMENTS_SQL = with_clean("""
SELECT CASE WHEN n >= 2 AND dx > 0 AND dy > 0 THEN num::DOUBLE / (sqrt(dx::DOUBLE) * sqrt(dy::DOUBLE)) END
       AS corr_cost_roi_manual
FROM (SELECT n, n * sxy - sx * sy AS num, n * sxx - sx * sx AS dx, n * syy - sy * sy AS dy
      FROM (SELECT count(*)::HUGEINT AS n, sum(acquisition_cost * 100)::HUGEINT AS sx,
                   sum(roi * 10000)::HUGEINT AS sy, sum((acquisition_cost * 100)::HUGEINT * (roi * 10000)::HUGEINT) AS sxy,
                   sum((acquisition_cost * 100)::HUGEINT * (acquisition_cost * 100)::HUGEINT) AS sxx,
                   sum((roi * 10000)::HUGEINT * (roi * 10000)::HUGEINT) AS syy
            FROM clean WHERE acquisition_cost IS NOT NULL AND roi IS NOT NULL))""")

_KPI_PAIRS = [
    ("corr_clicks_impressions", "clicks", "impressions"),
    ("corr_clicks_roi", "clicks", "roi"),
    ("corr_impressions_roi", "impressions", "roi"),
    ("corr_conversionrate_roi", "conversion_rate", "roi"),
    ("corr_cost_roi", "acquisition_cost", "roi"),
    ("corr_engagement_roi", "engagement_score", "roi"),
]


def _corr_sql(x: str, y: str) -> str:
    r = f"corr({x}::DOUBLE, {y}::DOUBLE)"
    return f"(CASE WHEN count({x} + {y}) >= 2 AND NOT isnan({r}) THEN {r} END)"


KPI_CORRELATIONS_SQL = with_clean(
    "SELECT " + ", ".join(f"round({_corr_sql(x, y)}, 4) AS {n}" for n, x, y in _KPI_PAIRS) + " FROM clean"
)

_MATRIX = ["clicks", "impressions", "roi", "acquisition_cost", "ctr"]
CORRELATION_MATRIX_SQL = with_clean(
    " UNION ALL ".join(
        f"SELECT '{a}' AS column_x, '{b}' AS column_y, {_corr_sql(a, b)} AS correlation "
        "FROM (SELECT clicks, impressions, roi, acquisition_cost, "
        "clicks * 100.0 / nullif(impressions, 0) AS ctr FROM clean)"
        for a in _MATRIX
        for b in _MATRIX
    )
)

_DESCRIBED = {
    "campaign_id": "campaign_id",
    "conversion_rate": "conversion_rate",
    "acquisition_cost": "acquisition_cost",
    "roi": "roi",
    "clicks": "clicks",
    "impressions": "impressions",
    "engagement_score": "engagement_score",
    "ctr": "clicks * 100.0 / nullif(impressions, 0)",
    "campaign_date": "date_diff('day', DATE '1970-01-01', campaign_date)",
}
DESCRIBE_NUMERIC_SQL = with_clean(
    " UNION ALL ".join(
        f"SELECT '{n}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
        "quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max "
        f"FROM (SELECT ({e})::DOUBLE AS v FROM clean)"
        for n, e in _DESCRIBED.items()
    )
)

_CENTS = "(sum(acquisition_cost) * 100)::HUGEINT"
_CONV_UNITS = "(sum(clicks * conversion_rate) * 10000)::HUGEINT"
CHANNEL_COST_EFFICIENCY_SQL = with_clean(f"""
SELECT channel_used, count(*) AS num_campaigns, {TOTAL_COST} AS total_acquisition_cost,
       sum(clicks)::BIGINT AS total_clicks, sum(impressions)::BIGINT AS total_impressions,
       CAST(sum(clicks * conversion_rate) AS DECIMAL(30,4)) AS estimated_conversions,
       CAST({round_ratio_sql(_CENTS, 'sum(clicks) * 100')} AS DECIMAL(16,2)) AS cost_per_click,
       CAST({round_ratio_sql(f'{_CENTS} * 10', 'sum(impressions)')} AS DECIMAL(16,2)) AS cpm,
       CAST({round_ratio_sql(f'{_CENTS} * 100', _CONV_UNITS)} AS DECIMAL(16,2)) AS cost_per_conversion
FROM clean GROUP BY channel_used ORDER BY cost_per_conversion NULLS LAST""")
