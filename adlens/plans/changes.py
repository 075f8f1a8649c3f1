"""Change-feed jobs: merge, history, quarantine and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import changes as CH
from adlens.operators import reports as R
from adlens.plans import inputs
from adlens.plans.duckdb_sql import (
    AVG_CONVERSION_PCT,
    AVG_ROI,
    CLEAN_CAMPAIGNS_SQL,
    TOTAL_COST,
    cost_sql,
    decimal_sql,
    typed_columns_sql,
    utc,
)
from adlens.plans.reports import KPI_CUBE_OF_CLEAN_SQL
from adlens.sources.warehouse import replace_tables

CURRENT_TABLE = "campaign_current"
HISTORY_TABLE = "campaign_history"
CHANGE_QUARANTINE_TABLE = "change_quarantine"


def upsert_campaign_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole feed into the clean table; write it with the invalid changes; return it."""
    clean = inputs.clean(spark, data_dir)
    feed = inputs.deliveries(spark, data_dir)
    written = replace_tables(
        spark,
        {
            CURRENT_TABLE: CH.upsert_campaign_deliveries(clean, feed),
            CHANGE_QUARANTINE_TABLE: CH.quarantine_invalid_changes(feed),
        },
    )
    return written[CURRENT_TABLE]


def channel_performance_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel KPIs on the clean table after the whole change feed is merged."""
    merged = CH.upsert_campaign_deliveries(inputs.clean(spark, data_dir), inputs.deliveries(spark, data_dir))
    return R.channel_performance(merged)


def kpi_cube_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's KPI cube brought up to date with the change feed.

    The sums behind the cube are corrected by the rows that the feed replaces,
    deletes and adds. The merged campaign table is never built.
    """
    clean = inputs.clean_once(spark, data_dir)
    removed, added = CH.replaced_rows(clean, inputs.deliveries(spark, data_dir))
    return R.cube_of_cells(R.update_kpi_cells(R.kpi_cells(clean), removed, added))


def campaign_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dated version history of every campaign and return it."""
    history = CH.campaign_version_history(inputs.clean(spark, data_dir), inputs.deliveries(spark, data_dir))
    return replace_tables(spark, {HISTORY_TABLE: history})[HISTORY_TABLE]


def quarantine_invalid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct upserts whose cost or ROI does not parse, with the reason."""
    return CH.quarantine_invalid_changes(inputs.deliveries(spark, data_dir))


def delivery_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows, distinct deliveries, replays, late changes, deletes and time range."""
    return CH.delivery_batch_audit(inputs.deliveries(spark, data_dir))


# ---- Reference SQL (DuckDB) stating what each change-feed job returns ----

_DISTINCT_CHANGES = "SELECT DISTINCT ON (delivery_id) * FROM campaign_deliveries"
_INVALID = f"op = 'U' AND ({cost_sql()} IS NULL OR {decimal_sql('roi', 8, 4)} IS NULL)"

QUARANTINE_INVALID_CHANGES_SQL = f"""
SELECT delivery_id, campaign_id, {utc('delivered_at')} AS delivered_at,
       CASE WHEN {cost_sql()} IS NULL THEN 'bad_cost' ELSE 'bad_roi' END AS reason
FROM ({_DISTINCT_CHANGES}) WHERE {_INVALID}"""

_MERGE_ROWS = f"""
SELECT *, NULL::TIMESTAMPTZ AS ts, NULL::BIGINT AS seq, false AS deleted FROM ({CLEAN_CAMPAIGNS_SQL})
UNION ALL
SELECT {typed_columns_sql()}, delivered_at AS ts, delivery_id AS seq, op = 'D' AS deleted
FROM ({_DISTINCT_CHANGES}) WHERE NOT ({_INVALID})"""

_CLEAN_NAMES = (
    "campaign_id, company, campaign_type, target_audience, duration, channel_used, conversion_rate, "
    "acquisition_cost, roi, location, language, clicks, impressions, engagement_score, customer_segment, "
    "campaign_date"
)

UPSERT_CAMPAIGN_DELIVERIES_SQL = f"""
SELECT {_CLEAN_NAMES} FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST) AS rn
  FROM ({_MERGE_ROWS}))
WHERE rn = 1 AND NOT deleted"""

CHANNEL_PERFORMANCE_AFTER_FEED_SQL = f"""
SELECT channel_used, sum(clicks)::BIGINT AS total_clicks, sum(impressions)::BIGINT AS total_impressions,
       {AVG_ROI} AS avg_roi, {AVG_CONVERSION_PCT} AS avg_conversion_rate_pct,
       {TOTAL_COST} AS total_acquisition_cost
FROM ({UPSERT_CAMPAIGN_DELIVERIES_SQL}) GROUP BY channel_used ORDER BY avg_roi DESC"""

KPI_CUBE_AFTER_FEED_SQL = f"WITH clean AS ({UPSERT_CAMPAIGN_DELIVERIES_SQL})\n{KPI_CUBE_OF_CLEAN_SQL}"

CAMPAIGN_VERSION_HISTORY_SQL = f"""
SELECT campaign_id, (row_number() OVER (PARTITION BY campaign_id ORDER BY ts ASC NULLS FIRST, seq ASC NULLS FIRST))::INTEGER
         AS version,
       {utc('ts')} AS valid_from, {utc('valid_to')} AS valid_to, valid_to IS NULL AS is_current,
       company, campaign_type, target_audience, duration, channel_used, conversion_rate, acquisition_cost, roi,
       location, language, clicks, impressions, engagement_score, customer_segment, campaign_date
FROM (SELECT *, lead(ts) OVER (PARTITION BY campaign_id ORDER BY ts ASC NULLS FIRST, seq ASC NULLS FIRST) AS valid_to
      FROM ({_MERGE_ROWS}))
WHERE NOT deleted"""

DELIVERY_BATCH_AUDIT_SQL = f"""
WITH raw AS (
  SELECT batch_no, count(*) AS row_count, min(delivered_at) AS min_delivered_at, max(delivered_at) AS max_delivered_at
  FROM campaign_deliveries GROUP BY batch_no),
bounds AS (
  SELECT batch_no, max(max_delivered_at) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS earlier_max FROM raw),
d AS (SELECT DISTINCT delivery_id, batch_no, delivered_at, op FROM campaign_deliveries)
SELECT r.batch_no, r.row_count, count(*) AS distinct_deliveries, r.row_count - count(*) AS replayed_rows,
       count(*) FILTER (WHERE d.delivered_at < b.earlier_max) AS late_deliveries,
       count(*) FILTER (WHERE d.op = 'D') AS deletes, {utc('r.min_delivered_at')} AS min_delivered_at,
       {utc('r.max_delivered_at')} AS max_delivered_at
FROM raw r JOIN bounds b USING (batch_no) JOIN d USING (batch_no)
GROUP BY r.batch_no, r.row_count, r.min_delivered_at, r.max_delivered_at ORDER BY r.batch_no"""
