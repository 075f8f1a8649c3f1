"""Jobs on customers' touches and conversions: attribution, paths, reach and time to conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import credits as A
from adlens.operators import intervals as I
from adlens.operators import paths as J
from adlens.operators import reach as R
from adlens.plans import inputs
from adlens.sources.tables import read_table
from adlens.sources.warehouse import replace_table, replace_tables

CREDITS_TABLE = "campaign_credits"
DASHBOARD_TABLE = "attribution_dashboard"
UNPLACED_CREDIT_TABLE = "credit_without_campaign"
REACH_TABLE = "channel_reach_by_month"


def _customers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The clean table, touches and conversions."""
    tables = [read_table(spark, data_dir, name) for name in ("customer_touches", "customer_conversions")]
    return inputs.clean_once(spark, data_dir), *tables


def attribution_roi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and attributed revenue per model, channel and month.

    Published with it are the credits per campaign and the credit that is in no row.
    """
    clean, touches, conversions = _customers(spark, data_dir)
    credits = replace_table(spark, CREDITS_TABLE, A.customer_attribution(touches, conversions))
    tables = {DASHBOARD_TABLE: A.attribution_roi_dashboard(clean, credits), UNPLACED_CREDIT_TABLE: A.credit_without_campaign(clean, credits)}
    return replace_tables(spark, tables)[DASHBOARD_TABLE]


def channel_shapley_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's fair share of all conversions, by what it adds to every combination of the others."""
    return J.channel_shapley_value(*_customers(spark, data_dir))


def frequent_channel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of channels in at least 5% of all customer paths, and how often these convert."""
    return J.frequent_channel_paths(*_customers(spark, data_dir))


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first channel and day, how many customers are still to convert, those observed so far included."""
    return R.time_to_conversion(*_customers(spark, data_dir))


def channel_reach_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that two channels reach, alone and in common, from monthly summaries published as a table."""
    clean, touches, _ = _customers(spark, data_dir)
    return R.channel_reach_overlap(replace_table(spark, REACH_TABLE, R.reach_summaries(clean, touches)))


def kpi_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three KPIs of every channel with 95% confidence intervals."""
    return I.kpi_confidence_intervals(inputs.clean(spark, data_dir))
