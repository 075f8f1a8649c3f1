"""Profiling, data-quality and reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import cleaning as C
from adlens.operators import quality as Q
from adlens.operators import reports as R
from adlens.operators import star as ST
from adlens.operators import windows as W
from adlens.plans import inputs
from adlens.plans.duckdb_sql import (
    CLEAN_COLUMN_TYPES,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    cost_sql,
    date_sql,
    decimal_sql,
    integer_sql,
    with_clean,
)
from adlens.schema import TEXT_LIMITS


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """column_name and missing (rows where it is NULL) for every column, in table order."""
    return Q.null_counts(inputs.clean(spark, data_dir))


def staging_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw staging column: NULL rows and blank rows (empty or white space only)."""
    return Q.staging_null_counts(inputs.staging(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """total_rows and total_columns."""
    return Q.table_shape(inputs.clean(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """position, column_name, data_type and non_null count of every column."""
    return Q.column_profile(inputs.clean(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows minus distinct rows, all columns compared with NULL equal to NULL."""
    return Q.duplicate_row_count(inputs.staging(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that break a primary key: repeated non-null values and NULL, with row counts."""
    return Q.key_violations(inputs.staging(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of values too long for their column, unparsable, or overflowing their type."""
    return Q.domain_violations(inputs.staging(spark, data_dir))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised company names shared by two or more distinct raw names."""
    return Q.company_name_variants(inputs.clean(spark, data_dir))


def _check_rows(rows: list[tuple[str, Column]], source: DataFrame) -> DataFrame:
    return source.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), v.cast("bigint").alias("value")) for n, v in rows]))
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per check: staging, duplicate, NULL-id, repeated-id, rejected, clean, fact and lost rows."""
    staging = inputs.staging(spark, data_dir)
    classified = C.classify_staging_rows(staging)
    counts = classified.agg(
        F.count(F.lit(1)).alias("staging_rows"),
        F.count_if(F.col("campaign_id").isNull()).alias("null_id_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"),
        F.count_if(F.col("reason").isNull()).alias("clean_rows"),
        # Every name that is not NULL has a dimension row, so only NULL names keep a campaign out of the fact.
        F.count_if(F.col("reason").isNull() & ST.null_name_condition()).alias("lost_to_null_names"),
    )
    dups = Q.duplicate_row_count(staging)
    repeated = Q.key_violations(staging).agg(
        F.count_if(F.col("campaign_id").isNotNull()).alias("repeated_ids")
    )
    one = counts.crossJoin(dups).crossJoin(repeated)
    return _check_rows(
        [
            ("staging_rows", F.col("staging_rows")),
            ("exact_duplicate_rows", F.col("duplicate_rows")),
            ("null_id_rows", F.col("null_id_rows")),
            ("repeated_ids", F.col("repeated_ids")),
            ("rejected_rows", F.col("rejected_rows")),
            ("clean_rows", F.col("clean_rows")),
            ("fact_rows", F.col("clean_rows") - F.col("lost_to_null_names")),
            ("lost_to_null_names", F.col("lost_to_null_names")),
        ],
        one,
    )


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-checks between reports; every check passes on consistent data."""
    staging = inputs.staging(spark, data_dir)
    clean = inputs.clean_once(spark, data_dir)
    z = lambda c: F.coalesce(c, F.lit(0))  # NULL sums count as 0
    channel = R.channel_performance(clean).agg(z(F.sum("total_clicks")).alias("channel_clicks_l"))
    overall = R.overall_kpis(clean).select(z(F.col("total_clicks")).alias("channel_clicks_r"))
    running = W.running_clicks(clean).agg(
        z(F.max_by("running_total_clicks", "campaign_month")).alias("running_clicks_l")
    )
    dated = clean.agg(
        z(F.sum(F.when(F.col("campaign_date").isNotNull(), F.col("clicks")))).alias("running_clicks_r"),
        F.count(F.lit(1)).alias("clean_rows"),
    )
    types = W.campaign_type_share(clean).agg(z(F.sum("campaign_count")).alias("type_counts_l"))
    star = ST.build_star_schema(clean)
    fact = star.fact_campaign_performance.agg(F.count(F.lit(1)).alias("fact_rows"))
    lost = ST.lost_to_null_names(clean)
    quarantine = C.quarantine_rejected_rows(staging).agg(F.count(F.lit(1)).alias("quarantine_rows"))
    staged = staging.agg(F.count(F.lit(1)).alias("staging_rows"))
    one = (
        channel.crossJoin(overall)
        .crossJoin(running)
        .crossJoin(dated)
        .crossJoin(types)
        .crossJoin(fact)
        .crossJoin(lost)
        .crossJoin(quarantine)
        .crossJoin(staged)
    )
    checks = [
        ("channel_clicks", F.col("channel_clicks_l"), F.col("channel_clicks_r")),
        ("running_clicks", F.col("running_clicks_l"), F.col("running_clicks_r")),
        ("type_counts", F.col("type_counts_l"), F.col("clean_rows")),
        ("fact_rows", F.col("fact_rows") + F.col("lost_to_null_names"), F.col("clean_rows")),
        ("staging_rows", F.col("clean_rows") + F.col("quarantine_rows"), F.col("staging_rows")),
    ]
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("check_name"),
                        lv.cast("bigint").alias("left_value"),
                        rv.cast("bigint").alias("right_value"),
                        (lv == rv).alias("passed"),
                    )
                    for n, lv, rv in checks
                ]
            )
        )
    )


# ---- Reference SQL (DuckDB) stating what each check returns ----

_CLEAN_NAMES = [c for c, _ in CLEAN_COLUMN_TYPES]

NULL_COUNTS_SQL = with_clean(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing FROM clean" for c in _CLEAN_NAMES
))

STAGING_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing, "
    + ("0::BIGINT" if c == "campaign_id" else f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))")
    + " AS blank FROM campaign_staging"
    for c in _CLEAN_NAMES
)

TABLE_SHAPE_SQL = with_clean("SELECT count(*) AS total_rows, 16::INTEGER AS total_columns FROM clean")

COLUMN_PROFILE_SQL = with_clean(" UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null FROM clean"
    for i, (c, t) in enumerate(CLEAN_COLUMN_TYPES)
))

DUPLICATE_ROW_COUNT_SQL = (
    "SELECT (SELECT count(*) FROM campaign_staging) - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_staging))"
    " AS duplicate_rows"
)

KEY_VIOLATIONS_SQL = """
SELECT campaign_id, count(*) AS row_count FROM campaign_staging GROUP BY campaign_id
HAVING campaign_id IS NULL OR count(*) > 1"""

COMPANY_NAME_VARIANTS_SQL = with_clean("""
SELECT normalized_name, list_sort(list(DISTINCT company)) AS variants, count(*) AS num_campaigns
FROM (SELECT company, lower(regexp_replace(company, '^\\s+|\\s+$', '', 'g')) AS normalized_name
      FROM clean WHERE company IS NOT NULL)
GROUP BY normalized_name HAVING count(DISTINCT company) >= 2""")


def _domain_rows_sql() -> list[str]:
    rows = [
        f"SELECT '{c}' AS column_name, 'too_long' AS rule, count(*) FILTER (WHERE length({c}) > {n}) AS row_count "
        "FROM campaign_staging"
        for c, n in TEXT_LIMITS.items()
    ]
    parsed = {
        "conversion_rate": ("conversion_rate", decimal_sql("conversion_rate", 6, 4), DECIMAL_PATTERN),
        "acquisition_cost": ("replace(replace(acquisition_cost, '$', ''), ',', '')", cost_sql(), DECIMAL_PATTERN),
        "roi": ("roi", decimal_sql("roi", 8, 4), DECIMAL_PATTERN),
        "clicks": ("clicks", integer_sql("clicks"), INTEGER_PATTERN),
        "impressions": ("impressions", integer_sql("impressions"), INTEGER_PATTERN),
        "engagement_score": ("engagement_score", integer_sql("engagement_score"), INTEGER_PATTERN),
    }
    for c, (text, value, pattern) in parsed.items():
        valid = f"regexp_matches({text}, '{pattern}')"
        rows.append(
            f"SELECT '{c}', 'overflow', count(*) FILTER (WHERE {valid} AND {value} IS NULL) FROM campaign_staging"
        )
        rows.append(
            f"SELECT '{c}', 'unparsable', count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {valid}) FROM campaign_staging"
        )
    rows.append(
        "SELECT 'campaign_date', 'unparsable', count(*) FILTER (WHERE campaign_date IS NOT NULL AND "
        f"{date_sql()} IS NULL) FROM campaign_staging"
    )
    return rows


DOMAIN_VIOLATIONS_SQL = "SELECT * FROM (" + " UNION ALL ".join(_domain_rows_sql()) + ") WHERE row_count > 0"
