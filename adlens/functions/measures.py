"""Exact KPI measures shared by every report.

Means and ratios are computed from exact decimal sums and counts and rounded
half away from zero with integer arithmetic, so a rounded mean never depends
on an intermediate binary or decimal rounding step. Each measure is an
aggregate expression, so Spark computes it with partial (map-side)
aggregation. Measures are written as SQL expression text and wrapped once,
which keeps plan construction to one call per measure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "DECIMAL(38,0)"
# Decimal places of the parsed clean-table columns.
ROI_SCALE = 4
RATE_SCALE = 4


def round_ratio_sql(num: str, den: str, places: int) -> str:
    """SQL text of num / den rounded half away from zero to `places` decimals, exactly.

    num and den must be integral expressions. NULL when den is 0 or either is NULL.
    The result is DECIMAL(38, places).
    """
    n = f"(CAST(CAST({num} AS {_INT}) * {10 ** places} AS {_INT}))"
    d = f"(CAST({den} AS {_INT}))"
    top = f"(abs({n}) * 2 + abs({d}))"
    bottom = f"(abs({d}) * 2)"
    q = f"CAST(({top} - pmod({top}, {bottom})) / {bottom} AS {_INT})"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    return f"(CASE WHEN {d} <> 0 THEN CAST({signed} / {10 ** places} AS DECIMAL(38,{places})) END)"


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """Column version of `round_ratio_sql` for expressions that are not plain SQL text (e.g. windows)."""
    n = (num.cast(_INT) * F.lit(10**places)).cast(_INT)
    d = den.cast(_INT)
    top = F.abs(n) * 2 + F.abs(d)
    bottom = F.abs(d) * 2
    q = ((top - F.pmod(top, bottom)) / bottom).cast(_INT)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, (signed / F.lit(10**places)).cast(f"decimal(38,{places})"))


def scaled(c: Column, scale: int) -> Column:
    """An exact decimal with `scale` places as a whole number of its last unit."""
    return (c * F.lit(10**scale)).cast(_INT)


def exact_mean_sql(col: str, scale: int, places: int = 2, factor: int = 1) -> str:
    """SQL text of factor x mean(col) over non-null values, rounded to `places`, exactly."""
    unit = 10**scale
    return round_ratio_sql(f"sum(`{col}`) * {unit * factor}", f"count(`{col}`) * {unit}", places)


def ratio_order_sql(total: str, rows: str) -> str:
    """SQL text of total / rows, two whole numbers, as a struct that compares like the exact fraction.

    Its fields are the whole part and 36 decimal places, found by long division.
    Unequal fractions differ within those while both row counts are below 10^18.
    NULL when there are no rows.
    """
    n, step = f"CAST({rows} AS {_INT})", f"CAST(1000000000000000000 AS {_INT})"
    digits, rest = [], f"CAST({total} AS {_INT})"
    for _ in range(3):
        left = f"pmod({rest}, {n})"
        digits.append(f"({rest} - {left}) div {n}")
        rest = f"CAST({left} * {step} AS {_INT})"
    return f"(CASE WHEN {rows} > 0 THEN struct({', '.join(digits)}) END)"


def mean_order_key(col: str, scale: int) -> Column:
    """An aggregate that compares like the exact mean of a decimal column, whatever the number of rows."""
    return F.expr(ratio_order_sql(f"sum(`{col}`) * {10**scale}", f"count(`{col}`)"))


def _measure(sql: str, type_: str, name: str) -> Column:
    return F.expr(f"CAST({sql} AS {type_})").alias(name)


# ---- KPI definitions, each an aggregate Column over clean-table rows ----

def total_clicks() -> Column:
    return _measure("sum(clicks)", "BIGINT", "total_clicks")


def total_impressions() -> Column:
    return _measure("sum(impressions)", "BIGINT", "total_impressions")


def total_acquisition_cost() -> Column:
    return _measure("sum(acquisition_cost)", "DECIMAL(22,2)", "total_acquisition_cost")


def avg_roi(name: str = "avg_roi") -> Column:
    return _measure(exact_mean_sql("roi", ROI_SCALE), "DECIMAL(12,2)", name)


def avg_conversion_rate_pct() -> Column:
    return _measure(exact_mean_sql("conversion_rate", RATE_SCALE, factor=100), "DECIMAL(12,2)", "avg_conversion_rate_pct")


def avg_engagement_score() -> Column:
    return _measure(exact_mean_sql("engagement_score", 0), "DECIMAL(12,2)", "avg_engagement_score")


def overall_ctr() -> Column:
    """100 x total clicks / total impressions; NULL when there are no impressions."""
    return _measure(round_ratio_sql("sum(clicks) * 100", "sum(impressions)", 2), "DECIMAL(16,2)", "overall_ctr")


def num_campaigns() -> Column:
    return F.count(F.lit(1)).alias("num_campaigns")


def row_ctr_sql(clicks: str = "clicks", impressions: str = "impressions") -> str:
    return round_ratio_sql(f"CAST(`{clicks}` AS BIGINT) * 100", f"`{impressions}`", 2)


def row_ctr(clicks: str = "clicks", impressions: str = "impressions") -> Column:
    """Per-row click-through rate, 100 x clicks / impressions to 2 places, exact."""
    return F.expr(row_ctr_sql(clicks, impressions))


def share_pct(part: Column, whole: Column) -> Column:
    """100 x part / whole to 2 places as decimal(7,2); NULL when whole is 0."""
    return round_ratio(part * 100, whole, 2).cast("decimal(7,2)")
