"""Profiling and data-quality checks of the staging and clean tables.

Each check is a single aggregation (or a grouped count) over the whole table,
turned into one row per column or rule at the end, so a check costs one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import parsing as P
from adlens.schema import DECIMAL_COLUMNS, INTEGER_COLUMNS, STAGING_COLUMNS, TEXT_LIMITS

# Text without anything but white space of any script.
BLANK_TEXT = r"(?U)^\s*$"


def _unpivot(one_row: DataFrame, keys: list[str], fields: dict[str, list[str]]) -> DataFrame:
    """Turn a one-row aggregate into one row per key; `fields` maps output column -> source columns."""
    structs = [
        F.struct(F.lit(k).alias("column_name"), *[F.col(src[i]).alias(out) for out, src in fields.items()])
        for i, k in enumerate(keys)
    ]
    return one_row.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame) -> DataFrame:
    """column_name and missing (rows where it is NULL) for every column, in table order."""
    cols = df.columns
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    return _unpivot(one, cols, {"missing": [f"_m{i}" for i in range(len(cols))]}).select(
        "column_name", F.col("missing").cast("bigint")
    )


def staging_null_counts(staging: DataFrame) -> DataFrame:
    """Per raw staging column: NULL rows and blank rows (empty or white space only)."""
    cols = STAGING_COLUMNS
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_m{i}"))
        if c == "campaign_id":
            aggs.append(F.lit(0).cast("bigint").alias(f"_b{i}"))
        else:
            aggs.append(F.count_if(F.col(c).rlike(BLANK_TEXT)).alias(f"_b{i}"))
    one = staging.agg(*aggs)
    return _unpivot(
        one,
        cols,
        {"missing": [f"_m{i}" for i in range(len(cols))], "blank": [f"_b{i}" for i in range(len(cols))]},
    ).select("column_name", F.col("missing").cast("bigint"), F.col("blank").cast("bigint"))


def table_shape(df: DataFrame) -> DataFrame:
    """total_rows and total_columns."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"), F.lit(len(df.columns)).cast("int").alias("total_columns")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """position, column_name, data_type and non_null count of every column."""
    fields = df.schema.fields
    one = df.agg(*[F.count(F.col(f.name)).alias(f"_n{i}") for i, f in enumerate(fields)])
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_n{i}").cast("bigint").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return one.select(F.inline(F.array(*structs)))


def duplicate_row_count(staging: DataFrame) -> DataFrame:
    """Rows minus distinct rows, all columns compared with NULL equal to NULL.

    Rows are compared by the SHA-256 of their values, each with its length before
    it, so that only 32 bytes a row are shuffled.
    """
    text = [F.col(c).cast("string") for c in STAGING_COLUMNS]
    values = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    copies = staging.groupBy(F.unhex(F.sha2(F.concat(*values), 256))).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def key_violations(staging: DataFrame, key: str = "campaign_id") -> DataFrame:
    """Key values that break a primary key: repeated non-null values and NULL, with row counts."""
    counts = staging.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1))


# Staging columns that are parsed into typed clean columns.
PARSED_COLUMNS = ["conversion_rate", "acquisition_cost", "roi", "clicks", "impressions", "engagement_score", "campaign_date"]


def _parse_checks(column: str) -> tuple[Column | None, Column]:
    """(overflow condition or None, unparsable condition) for one parsed staging column."""
    raw = F.col(column)
    if column in DECIMAL_COLUMNS:
        p, s = DECIMAL_COLUMNS[column]
        text = P.strip_currency(raw) if column == "acquisition_cost" else raw
        valid = P.is_decimal_text(text)
        parsed = P.parse_decimal(text, p, s)
    elif column in INTEGER_COLUMNS:
        valid = P.is_integer_text(raw)
        parsed = P.parse_int(raw)
    else:
        return None, raw.isNotNull() & P.parse_date(raw).isNull()
    overflow = valid & parsed.isNull()
    unparsable = raw.isNotNull() & parsed.isNull() & ~valid
    return overflow, unparsable


def domain_violations(staging: DataFrame) -> DataFrame:
    """Counts of values too long for their column, unparsable, or overflowing their type."""
    checks: list[tuple[str, str, Column]] = []
    for column, limit in TEXT_LIMITS.items():
        checks.append((column, "too_long", F.length(F.col(column)) > limit))
    for column in PARSED_COLUMNS:
        overflow, unparsable = _parse_checks(column)
        if overflow is not None:
            checks.append((column, "overflow", overflow))
        checks.append((column, "unparsable", unparsable))
    one = staging.agg(*[F.count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(checks)])
    structs = [
        F.struct(
            F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"_c{i}").cast("bigint").alias("row_count")
        )
        for i, (col, rule, _) in enumerate(checks)
    ]
    return one.select(F.inline(F.array(*structs))).where(F.col("row_count") > 0)


def normalized_company() -> Column:
    """Company name without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(F.col("company"), r"(?U)^\s+|\s+$", ""))


def company_name_variants(clean: DataFrame) -> DataFrame:
    """Normalised company names shared by two or more distinct raw names.

    collect_set is partially aggregated, so each task ships one set of
    distinct raw names per normalised name, however many campaigns it has.
    """
    named = clean.where(F.col("company").isNotNull()).withColumn("normalized_name", normalized_company())
    groups = named.groupBy("normalized_name").agg(
        F.sort_array(F.collect_set("company")).alias("variants"),
        F.count(F.lit(1)).alias("num_campaigns"),
    )
    return groups.where(F.size("variants") >= 2)
