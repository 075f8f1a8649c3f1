"""Star schema: four name dimensions, a date dimension, the fact table and reporting views.

Dimension keys are numbered 1..n in code-point order of the name (NULL last)
with the range-partitioned numbering of `ordering.dense_keys`, so a dimension
of any size is numbered without a single-task sort. Fact lookups are plain
equi-joins; Spark's adaptive execution turns them into broadcast joins at run
time when a dimension turns out small, and keeps shuffle joins otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import measures as M
from adlens.functions import parsing as P
from adlens.operators.ordering import dense_keys, dense_keys_many, rows_before
from adlens.sources.warehouse import written

# Name dimensions: table -> (clean column, key column, name column).
NAME_DIMENSIONS = {
    "dim_company": ("company", "company_id", "company_name"),
    "dim_channel": ("channel_used", "channel_id", "channel_name"),
    "dim_campaign_type": ("campaign_type", "campaign_type_id", "campaign_type_name"),
    "dim_location": ("location", "location_id", "location_name"),
}
FACT_COLUMNS = [
    "campaign_id",
    "company_id",
    "channel_id",
    "campaign_type_id",
    "location_id",
    "date_id",
    "target_audience",
    "customer_segment",
    "language",
    "duration_days",
    "clicks",
    "impressions",
    "conversion_rate",
    "acquisition_cost",
    "roi",
    "engagement_score",
    "ctr",
]


def name_dimension(clean: DataFrame, table: str) -> DataFrame:
    column, key, name = NAME_DIMENSIONS[table]
    return dense_keys(clean, column, key, name)


def dim_company(clean: DataFrame) -> DataFrame:
    return name_dimension(clean, "dim_company")


def dim_channel(clean: DataFrame) -> DataFrame:
    return name_dimension(clean, "dim_channel")


def dim_campaign_type(clean: DataFrame) -> DataFrame:
    return name_dimension(clean, "dim_campaign_type")


def dim_location(clean: DataFrame) -> DataFrame:
    return name_dimension(clean, "dim_location")


def dim_date(clean: DataFrame) -> DataFrame:
    """Calendar attributes of every observed campaign date, with full English names."""
    d = F.col("date_id")
    return (
        clean.select(F.col("campaign_date").alias("date_id"))
        .where(d.isNotNull())
        .distinct()
        .select(
            "date_id",
            F.year(d).alias("year_num"),
            F.month(d).alias("month_num"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.dayofmonth(d).alias("day_num"),
            F.date_format(d, "EEEE").alias("weekday_name"),
        )
    )


def fact_campaign_performance(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per campaign whose four names all have a dimension row.

    A NULL name never equals a dimension name, so such campaigns leave the fact
    (counted by `lost_to_null_names`).
    """
    fact = clean
    for table, (column, key, name) in NAME_DIMENSIONS.items():
        dim = dims[table].select(key, name)
        fact = fact.join(dim, fact[column] == dim[name], "inner")
    return fact.select(
        "campaign_id",
        "company_id",
        "channel_id",
        "campaign_type_id",
        "location_id",
        F.col("campaign_date").alias("date_id"),
        "target_audience",
        "customer_segment",
        "language",
        P.duration_days("duration").alias("duration_days"),
        "clicks",
        "impressions",
        "conversion_rate",
        "acquisition_cost",
        "roi",
        "engagement_score",
        M.row_ctr().try_cast("decimal(6,2)").alias("ctr"),
    )


@dataclass
class Star:
    """The six tables of the campaign star schema."""

    dim_company: DataFrame
    dim_channel: DataFrame
    dim_campaign_type: DataFrame
    dim_location: DataFrame
    dim_date: DataFrame
    fact_campaign_performance: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_company": self.dim_company,
            "dim_channel": self.dim_channel,
            "dim_campaign_type": self.dim_campaign_type,
            "dim_location": self.dim_location,
            "dim_date": self.dim_date,
            "fact_campaign_performance": self.fact_campaign_performance,
        }

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Star":
        return cls(**{k: tables[k] for k in cls.__dataclass_fields__})


def build_star_schema(clean: DataFrame) -> Star:
    """All six star tables from the clean table (lazy; write them with `replace_tables`)."""
    keyed = dense_keys_many(clean, {column: (key, name) for column, key, name in NAME_DIMENSIONS.values()})
    dims = {t: keyed[column] for t, (column, _, _) in NAME_DIMENSIONS.items()}
    return Star(
        dim_company=dims["dim_company"],
        dim_channel=dims["dim_channel"],
        dim_campaign_type=dims["dim_campaign_type"],
        dim_location=dims["dim_location"],
        dim_date=dim_date(clean),
        fact_campaign_performance=fact_campaign_performance(clean, dims),
    )


def null_name_condition():
    """True for clean rows with a NULL company, channel, type or location."""
    return (
        F.col("company").isNull()
        | F.col("channel_used").isNull()
        | F.col("campaign_type").isNull()
        | F.col("location").isNull()
    )


def lost_to_null_names(clean: DataFrame) -> DataFrame:
    """One row: clean campaigns that cannot enter the fact because a name is NULL."""
    return clean.agg(F.count_if(null_name_condition()).cast("bigint").alias("lost_to_null_names"))


def _cast(sql: str, places: str, name: str) -> str:
    return f"CAST({sql} AS DECIMAL({places})) AS {name}"


# The reporting views, as SQL over star tables named in braces. Stored views need
# SQL; the same text also serves star tables that are not published.
VIEWS = {
    "vw_channel_performance": f"""
        SELECT channel_name, sum(clicks) AS total_clicks, sum(impressions) AS total_impressions,
               {_cast(M.exact_mean_sql("roi", M.ROI_SCALE), "12,2", "avg_roi")},
               {_cast(M.exact_mean_sql("conversion_rate", M.RATE_SCALE, factor=100), "12,2", "avg_conversion_rate_pct")}
        FROM {{fact_campaign_performance}} JOIN {{dim_channel}} USING (channel_id)
        GROUP BY channel_name""",
    "vw_monthly_trend": f"""
        SELECT year_num, month_num, month_name, sum(clicks) AS monthly_clicks,
               {_cast(M.exact_mean_sql("roi", M.ROI_SCALE), "12,2", "monthly_avg_roi")}
        FROM {{fact_campaign_performance}} JOIN {{dim_date}} USING (date_id)
        GROUP BY ALL ORDER BY year_num, month_num""",
    "vw_top_campaigns": """
        SELECT campaign_id, company_name, campaign_type_name, channel_name, roi, clicks, acquisition_cost
        FROM {fact_campaign_performance} JOIN {dim_company} USING (company_id)
             JOIN {dim_campaign_type} USING (campaign_type_id) JOIN {dim_channel} USING (channel_id)
        ORDER BY roi DESC, campaign_id""",
}


def _view(star: Star, name: str) -> DataFrame:
    return star.dim_date.sparkSession.sql(VIEWS[name], **star.tables())


def vw_channel_performance(star: Star) -> DataFrame:
    """Channel KPIs from the star schema (no order promised)."""
    return _view(star, "vw_channel_performance")


def vw_monthly_trend(star: Star) -> DataFrame:
    """Monthly clicks and mean ROI from the star schema, by year and month."""
    return _view(star, "vw_monthly_trend")


def vw_top_campaigns(star: Star) -> DataFrame:
    """Every fact campaign with its names, best ROI first (no limit)."""
    return _view(star, "vw_top_campaigns")


def store_views(spark: SparkSession) -> None:
    """Store the reporting views over the published star tables, replacing earlier ones.

    They belong to the catalog, not to this session, and show the tables as they are when read.
    """
    names = {name: name for name in Star.__dataclass_fields__}
    for view, sql in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {sql.format(**names)}")


def _with_new_names(dim: DataFrame, names: DataFrame) -> DataFrame:
    """A (key, name) dimension with the names it lacks added after its highest key, in name order, NULL last."""
    key, name = dim.columns
    fresh = names.toDF("_name").distinct().join(dim, F.col("_name").eqNullSafe(dim[name]), "left_anti")
    highest = dim.agg(F.coalesce(F.max(key), F.lit(0)).alias("_highest"))
    numbered = rows_before(fresh, [F.col("_name").asc_nulls_last()], out="_before").crossJoin(F.broadcast(highest))
    return dim.unionByName(numbered.select((F.col("_highest") + F.col("_before") + 1).cast("int").alias(key), F.col("_name").alias(name)))


def updated_star(star: Star, campaigns: DataFrame) -> Star:
    """The star schema for the present `campaigns`, with every key of the earlier `star` kept.

    New names and dates are added to the dimensions; those no longer used stay,
    so that stored reports keep their meaning. The fact holds `campaigns` alone.
    """
    earlier = star.tables()
    dims = {
        table: written(_with_new_names(earlier[table], campaigns.select(column)), "dimensions")
        for table, (column, _, _) in NAME_DIMENSIONS.items()
    }
    dates = star.dim_date.unionByName(dim_date(campaigns).join(star.dim_date, "date_id", "left_anti"))
    return Star(**dims, dim_date=dates, fact_campaign_performance=fact_campaign_performance(campaigns, dims))


# Foreign keys of the fact: (fact column, dimension table, dimension key).
FOREIGN_KEYS = [
    ("company_id", "dim_company", "company_id"),
    ("channel_id", "dim_channel", "channel_id"),
    ("campaign_type_id", "dim_campaign_type", "campaign_type_id"),
    ("location_id", "dim_location", "location_id"),
    ("date_id", "dim_date", "date_id"),
]


def orphan_keys(star: Star) -> DataFrame:
    """Non-null fact keys with no dimension row, per foreign key, with fact row counts."""
    tables = star.tables()
    fact = star.fact_campaign_performance
    parts = []
    for column, table, key in FOREIGN_KEYS:
        counts = fact.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
        dim = tables[table].select(F.col(key).alias(column))
        missing = counts.join(dim, column, "left_anti")
        parts.append(
            missing.select(
                F.lit(column).alias("foreign_key"),
                F.col(column).cast("string").alias("key_value"),
                "row_count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
