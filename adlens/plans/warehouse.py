"""Star-schema, reporting-view and full warehouse refresh jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import changes as CH
from adlens.operators import cleaning as C
from adlens.operators import star as ST
from adlens.plans import inputs
from adlens.plans.cleaning import CLEAN_TABLE, QUARANTINE_TABLE
from adlens.plans.duckdb_sql import with_star
from adlens.schema import STAGING_COLUMNS
from adlens.sources import exports as X
from adlens.sources.tables import table_path, table_state
from adlens.sources.warehouse import published_together, replace_tables, show_published, written

LOAD_REPORT_TABLE = "star_load_report"
MALFORMED_TABLE = "campaign_malformed_exports"


def write_star(spark: SparkSession, clean: DataFrame, extra: dict[str, DataFrame] | None = None, source: str | None = None) -> ST.Star:
    """Build the star schema from `clean`, write its six tables (and `extra` ones) together.

    The table `star_load_report` is written with them: how many clean rows were
    left out of the fact for a NULL name.
    """
    return publish_star(spark, ST.build_star_schema(clean), clean, extra, source)


def publish_star(
    spark: SparkSession, star: ST.Star, clean: DataFrame, extra: dict[str, DataFrame] | None = None, source: str | None = None
) -> ST.Star:
    """Write the tables of `star`, built from the campaigns `clean`, with their load report and `extra` tables."""
    tables = {**(extra or {}), **star.tables(), LOAD_REPORT_TABLE: ST.lost_to_null_names(clean)}
    return ST.Star.from_tables(replace_tables(spark, tables, source))


def _staging_source(data_dir: str, state: str) -> str:
    """How publications name a star built from the staging table of `data_dir` in a given state."""
    return f"{table_path(data_dir, 'campaign_staging')} {state}"


def _published_star(spark: SparkSession, data_dir: str, state: str = "") -> ST.Star | None:
    """The published star if it was built from this staging table (in this state, where one is given)."""
    found = published_together(spark, list(ST.Star.__dataclass_fields__))
    if found and (found[1] or "").startswith(_staging_source(data_dir, state)):
        return ST.Star.from_tables(found[0])
    return None


def current_star(spark: SparkSession, data_dir: str) -> ST.Star:
    """The published star of the staging table as it is now; built and published first unless that was done before."""
    state = table_state(spark, data_dir, "campaign_staging")
    return _published_star(spark, data_dir, state) or _build_star(spark, data_dir, state)


def _build_star(spark: SparkSession, data_dir: str, state: str | None = None) -> ST.Star:
    state = state or table_state(spark, data_dir, "campaign_staging")
    return write_star(spark, inputs.clean_once(spark, data_dir), source=_staging_source(data_dir, state))


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the three reporting views over the published star tables; returns each view's row count.

    Later sessions read the views by name without running this job again.
    """
    current_star(spark, data_dir)
    show_published(spark, list(ST.Star.__dataclass_fields__))
    ST.store_views(spark)
    return _row_counts(spark, list(ST.VIEWS), "view_name")


def _row_counts(spark: SparkSession, names: list[str], label: str) -> DataFrame:
    counted = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(label), "row_count") for n in names]
    return reduce(DataFrame.unionByName, counted)


def update_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry the star schema forward after the change feed; returns the new fact.

    Names keep the surrogate keys of the published star, and new ones are
    numbered after them, so reports stored with keys stay valid. That also holds
    when campaigns were added to the staging table since. All six tables are
    replaced together.
    """
    clean = inputs.clean_once(spark, data_dir)
    star = _published_star(spark, data_dir) or _build_star(spark, data_dir)
    campaigns = written(CH.upsert_campaign_deliveries(clean, inputs.deliveries(spark, data_dir)), "campaigns")
    return publish_star(spark, ST.updated_star(star, campaigns), campaigns, source=_staging_source(data_dir, "after feed")).fact_campaign_performance


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five dimensions and the fact table together; returns the written fact."""
    return _build_star(spark, data_dir).fact_campaign_performance


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company dimension: gap-free keys 1..n in code-point order of the name, NULL last."""
    return ST.dim_company(inputs.clean(spark, data_dir))


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel dimension: gap-free keys 1..n in code-point order of the name, NULL last."""
    return ST.dim_channel(inputs.clean(spark, data_dir))


def dim_campaign_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign type dimension: gap-free keys 1..n in code-point order of the name, NULL last."""
    return ST.dim_campaign_type(inputs.clean(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension: gap-free keys 1..n in code-point order of the name, NULL last."""
    return ST.dim_location(inputs.clean(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every observed campaign date, with full English names."""
    return ST.dim_date(inputs.clean(spark, data_dir))


def vw_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel KPIs from the star schema (no order promised)."""
    return ST.vw_channel_performance(current_star(spark, data_dir))


def vw_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly clicks and mean ROI from the star schema, by year and month."""
    return ST.vw_monthly_trend(current_star(spark, data_dir))


def vw_top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact campaign with its names, best ROI first (no limit)."""
    return ST.vw_top_campaigns(current_star(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null fact keys of the published star with no dimension row, per foreign key, with fact row counts."""
    return ST.orphan_keys(current_star(spark, data_dir))


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging plus exported files -> clean table, quarantine, star schema and reporting views.

    All tables (including the quarantined staging rows and the malformed export
    records) are written first and published together. Returns one row per
    written clean, dimension and fact table with its row count.
    """
    exported = X.parse_lines(written(X.file_lines(inputs.export_listing(spark, data_dir)), "export-lines"))
    delivered = X.records_to_staging(exported).select(*STAGING_COLUMNS)
    staging = written(inputs.staging(spark, data_dir).select(*STAGING_COLUMNS).unionByName(delivered), "staging")
    clean = written(C.clean_campaigns(staging), "clean")
    quarantine = C.quarantine_rejected_rows(staging)
    write_star(spark, clean, extra={CLEAN_TABLE: clean, QUARANTINE_TABLE: quarantine, MALFORMED_TABLE: X.rejected_records(exported)})
    ST.store_views(spark)
    return _row_counts(spark, [CLEAN_TABLE, *ST.Star.__dataclass_fields__], "table_name")


# ---- Reference SQL (DuckDB) stating what the dimensions hold ----

DIM_COMPANY_SQL = with_star("SELECT * FROM dim_company")
DIM_CHANNEL_SQL = with_star("SELECT * FROM dim_channel")
DIM_CAMPAIGN_TYPE_SQL = with_star("SELECT * FROM dim_campaign_type")
DIM_LOCATION_SQL = with_star("SELECT * FROM dim_location")
DIM_DATE_SQL = with_star("SELECT * FROM dim_date")
