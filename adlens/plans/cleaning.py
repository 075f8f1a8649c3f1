"""Cleaning jobs: staging rows to the clean table, quarantine, and the exploratory export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import cleaning as C
from adlens.plans import inputs
from adlens.plans.duckdb_sql import (
    CLEAN_CAMPAIGNS_SQL,
    TEXT_ORDER_NULLS_LAST,
    cost_sql,
    date_sql,
    decimal_sql,
    round_ratio_sql,
    typed_columns_sql,
    with_clean,
)
from adlens.sources.csv import write_csv
from adlens.sources.warehouse import new_run_folder, replace_table, written

log = logging.getLogger(__name__)

CLEAN_TABLE = "campaign_clean"
QUARANTINE_TABLE = "campaign_quarantine"


def clean_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed clean campaign table, replacing any earlier version, and return it."""
    return replace_table(spark, CLEAN_TABLE, inputs.clean(spark, data_dir))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected staging row with its reason to the quarantine table and return it."""
    rejected = C.quarantine_rejected_rows(inputs.staging(spark, data_dir))
    return replace_table(spark, QUARANTINE_TABLE, rejected)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One staging row per non-null campaign id; rows without an id pass unchanged."""
    return C.dedup_by_key(inputs.staging(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct staging row (all 16 columns, NULL equal to NULL)."""
    return C.drop_duplicate_rows(inputs.staging(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows with a value in every column; empty text counts as a value."""
    return C.drop_incomplete_rows(inputs.staging(spark, data_dir))


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """campaign_id and the currency text of `column` read as decimal(12,2)."""
    return C.parse_currency(inputs.staging(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """campaign_id and the date text of `column` read with pattern `fmt`."""
    return C.parse_dates(inputs.staging(spark, data_dir), fmt)


def add_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """campaign_id, company, clicks, impressions and ctr = 100 x clicks / impressions."""
    return C.add_ctr(inputs.clean(spark, data_dir))


def add_duration_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """campaign_id, duration and the day count read from it."""
    return C.add_duration_days(inputs.clean(spark, data_dir))


def add_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """campaign_id and the 'yyyy-MM' month of campaign_date."""
    return C.add_month(inputs.clean(spark, data_dir))


def notebook_clean_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct, complete, typed rows plus ctr, exported as CSV; returns the exported rows."""
    rows = written(C.notebook_clean(inputs.staging(spark, data_dir)), "notebook_clean")
    path = out_dir or new_run_folder(spark, "notebook_clean_export")
    write_csv(rows, path)
    log.info("exported notebook-cleaned campaigns to %s", path)
    return rows


# ---- Reference SQL (DuckDB) stating what each cleaning job returns ----

STAGING_COLUMNS_SQL = (
    "campaign_id, company, campaign_type, target_audience, duration, channel_used, conversion_rate, "
    "acquisition_cost, roi, location, language, clicks, impressions, engagement_score, customer_segment, "
    "campaign_date"
)

CLEAN_CAMPAIGNS_TABLE_SQL = CLEAN_CAMPAIGNS_SQL

DEDUP_BY_KEY_SQL = f"""
SELECT {STAGING_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY {TEXT_ORDER_NULLS_LAST}) AS rn
  FROM campaign_staging WHERE campaign_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT {STAGING_COLUMNS_SQL} FROM campaign_staging WHERE campaign_id IS NULL"""

DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT {STAGING_COLUMNS_SQL} FROM campaign_staging"

DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT {STAGING_COLUMNS_SQL} FROM campaign_staging
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in STAGING_COLUMNS_SQL.split(", "))}"""

PARSE_CURRENCY_SQL = f"SELECT campaign_id, {cost_sql()} AS acquisition_cost FROM campaign_staging"

PARSE_DATES_SQL = f"SELECT campaign_id, {date_sql()} AS campaign_date FROM campaign_staging"

ADD_CTR_SQL = with_clean(f"""
SELECT campaign_id, company, clicks, impressions,
       CAST({round_ratio_sql('clicks * 100', 'impressions')} AS DECIMAL(16,2)) AS ctr
FROM clean""")

DURATION_DAYS_SQL = (
    "CASE WHEN regexp_matches(split_part(duration, ' ', 1), '^[+]?[0-9]+$') "
    "THEN TRY_CAST(split_part(duration, ' ', 1) AS INTEGER) END"
)

ADD_DURATION_DAYS_SQL = with_clean(f"SELECT campaign_id, duration, {DURATION_DAYS_SQL} AS duration_days FROM clean")

ADD_MONTH_SQL = with_clean("SELECT campaign_id, strftime(campaign_date, '%Y-%m') AS campaign_month FROM clean")

QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT {STAGING_COLUMNS_SQL}, reason FROM (
  SELECT *, CASE WHEN campaign_id IS NULL THEN 'null_id'
                 WHEN rn > 1 THEN 'duplicate_id'
                 WHEN {cost_sql()} IS NULL THEN 'bad_cost'
                 WHEN {decimal_sql('roi', 8, 4)} IS NULL THEN 'bad_roi' END AS reason
  FROM (SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY {TEXT_ORDER_NULLS_LAST}) AS rn
        FROM campaign_staging))
WHERE reason IS NOT NULL"""

NOTEBOOK_CLEAN_EXPORT_SQL = f"""
SELECT *, CAST({round_ratio_sql('clicks * 100', 'impressions')} AS DECIMAL(16,2)) AS ctr FROM (
  SELECT {typed_columns_sql()} FROM (SELECT DISTINCT * FROM campaign_staging))
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in STAGING_COLUMNS_SQL.split(", "))}"""
