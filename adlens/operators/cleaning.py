"""Cleaning: raw staging rows to the typed clean campaign table.

The clean table keeps one row per campaign id. Which raw row survives is fixed
by the raw text itself (the smallest row by the 15 text columns, by code point,
NULL last), so the result does not depend on file order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import measures as M
from adlens.functions import parsing as P
from adlens.operators.id_filter import split_repeated
from adlens.schema import CLEAN_COLUMNS, DECIMAL_COLUMNS, INTEGER_COLUMNS, STAGING_COLUMNS, TEXT_COLUMNS
from adlens.sources.warehouse import written

_ROW = "_row_uid"


def _text_order(columns: list[str] = TEXT_COLUMNS) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def parsed_columns(df: DataFrame, date_format: str = "yyyy-MM-dd") -> list[Column]:
    """The 16 clean-table columns parsed from staging text, in table order."""
    cols: list[Column] = []
    for name in CLEAN_COLUMNS:
        if name == "acquisition_cost":
            p, s = DECIMAL_COLUMNS[name]
            cols.append(P.parse_currency(name, p, s).alias(name))
        elif name in DECIMAL_COLUMNS:
            p, s = DECIMAL_COLUMNS[name]
            cols.append(P.parse_decimal(name, p, s).alias(name))
        elif name in INTEGER_COLUMNS:
            cols.append(P.parse_int(name).alias(name))
        elif name == "campaign_date":
            cols.append(P.parse_date(name, date_format).alias(name))
        elif name == "campaign_id":
            cols.append(F.col(name).cast("bigint").alias(name))
        else:
            cols.append(F.col(name))
    return cols


def parse_record(df: DataFrame) -> DataFrame:
    """Type every column of staging rows as in the clean table, without filtering."""
    return df.select(*parsed_columns(df))


def _first_per_id(staging: DataFrame) -> DataFrame:
    """The chosen row of every non-null campaign id.

    Only rows whose id may be repeated are shuffled and compared. A
    row_number() = 1 filter lets Spark insert a partial WindowGroupLimit before
    the shuffle, so a heavily repeated id is cut to one row per input partition
    before it moves.
    """
    single, repeated = split_repeated(staging.where(F.col("campaign_id").isNotNull()))
    w = Window.partitionBy("campaign_id").orderBy(*_text_order())
    chosen = repeated.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return single.unionByName(chosen)


def dedup_by_key(staging: DataFrame) -> DataFrame:
    """One staging row per non-null campaign id; rows without an id pass unchanged."""
    rows = staging.select(*STAGING_COLUMNS)
    return _first_per_id(rows).unionByName(rows.where(F.col("campaign_id").isNull()))


def drop_duplicate_rows(staging: DataFrame) -> DataFrame:
    """One row per distinct staging row (all 16 columns, NULL equal to NULL)."""
    return staging.select(*STAGING_COLUMNS).dropDuplicates()


def drop_incomplete_rows(staging: DataFrame) -> DataFrame:
    """Staging rows with a value in every column; empty text counts as a value."""
    return staging.select(*STAGING_COLUMNS).dropna(how="any")


def parse_currency(staging: DataFrame, column: str = "acquisition_cost") -> DataFrame:
    """campaign_id and the currency text of `column` read as decimal(12,2)."""
    return staging.select("campaign_id", P.parse_currency(column).alias("acquisition_cost"))


def parse_dates(staging: DataFrame, fmt: str = "yyyy-MM-dd", column: str = "campaign_date") -> DataFrame:
    """campaign_id and the date text of `column` read with pattern `fmt`."""
    return staging.select("campaign_id", P.parse_date(column, fmt).alias("campaign_date"))


# Columns a clean campaign must have.
REQUIRED_COLUMNS = ["campaign_id", "acquisition_cost", "roi"]


def require_columns(df: DataFrame, columns: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rows in which every one of `columns` is non-null."""
    return df.dropna(how="any", subset=columns)


def clean_campaigns(staging: DataFrame) -> DataFrame:
    """The typed clean campaign table, one row per campaign id.

    Dedup on raw text first, then parse, then drop rows whose id, cost or ROI
    is NULL after parsing.
    """
    return require_columns(parse_record(_first_per_id(staging)))


def classify_staging_rows(staging: DataFrame) -> DataFrame:
    """Every staging row with its rejection reason, NULL for rows that reach the clean table.

    Reasons, first that applies: null_id, duplicate_id, bad_cost, bad_roi.
    Only rows whose id may be repeated are compared. The chosen row of each such
    id is found with a group-limited window, then joined back on a unique row
    number, so a heavily repeated id never has to be sorted whole in one task.
    The numbered rows are written first: both sides of the join must see the
    same numbers.
    """
    single, repeated = split_repeated(staging.select(*STAGING_COLUMNS))
    rows = written(repeated.withColumn(_ROW, F.monotonically_increasing_id()), "numbered-rows")
    w = Window.partitionBy("campaign_id").orderBy(*_text_order(), F.col(_ROW))
    chosen = (
        rows.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(_ROW, F.lit(True).alias("_chosen"))
    )
    tagged = rows.join(chosen, _ROW, "left").drop(_ROW).unionByName(single.withColumn("_chosen", F.lit(True)))
    reason = (
        F.when(F.col("campaign_id").isNull(), "null_id")
        .when(F.col("_chosen").isNull(), "duplicate_id")
        .when(P.parse_currency("acquisition_cost").isNull(), "bad_cost")
        .when(P.parse_decimal("roi", *DECIMAL_COLUMNS["roi"]).isNull(), "bad_roi")
    )
    return tagged.select(*STAGING_COLUMNS, reason.alias("reason"))


def quarantine_rejected_rows(staging: DataFrame) -> DataFrame:
    """Every staging row that does not reach the clean table, with its reason."""
    return classify_staging_rows(staging).where(F.col("reason").isNotNull())


def add_ctr(clean: DataFrame) -> DataFrame:
    """campaign_id, company, clicks, impressions and ctr = 100 x clicks / impressions."""
    return clean.select(
        "campaign_id", "company", "clicks", "impressions", M.row_ctr().cast("decimal(16,2)").alias("ctr")
    )


def add_duration_days(clean: DataFrame) -> DataFrame:
    """campaign_id, duration and the day count read from it."""
    return clean.select("campaign_id", "duration", P.duration_days("duration").alias("duration_days"))


def add_month(clean: DataFrame) -> DataFrame:
    """campaign_id and the 'yyyy-MM' month of campaign_date."""
    return clean.select("campaign_id", P.month_label("campaign_date").alias("campaign_month"))


def notebook_clean(staging: DataFrame) -> DataFrame:
    """The exploratory cleaning path: distinct raw rows, typed, complete rows only, plus ctr.

    Unlike clean_campaigns there is no per-id deduplication, so an id repeats
    when its raw rows differ.
    """
    typed = parse_record(drop_duplicate_rows(staging)).dropna(how="any")
    return typed.withColumn("ctr", M.row_ctr().cast("decimal(16,2)"))
