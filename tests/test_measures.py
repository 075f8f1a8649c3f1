"""Exact rounding of means and ratios."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from adlens.functions import measures as M


def _ratio(spark, num, den, places=2):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    return df.select(M.round_ratio(F.col("n"), F.col("d"), places).alias("r")).first()["r"]


def test_half_away_from_zero(spark):
    assert _ratio(spark, 2300, 160) == Decimal("14.38")
    assert _ratio(spark, -2300, 160) == Decimal("-14.38")
    assert _ratio(spark, 1, 8) == Decimal("0.13")
    assert _ratio(spark, -1, 8) == Decimal("-0.13")
    assert _ratio(spark, 5, 0) is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-80000, max_value=80000), min_size=1, max_size=30))
def test_mean_matches_decimal_arithmetic(spark, units):
    values = [Decimal(u).scaleb(-4) for u in units]
    df = spark.createDataFrame([(v,) for v in values], "roi decimal(8,4)")
    got = df.agg(M.avg_roi()).first()[0]
    exact = sum(values) / Decimal(len(values))
    want = abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(exact)
    assert got == want


def test_mean_order_key_ties_only_equal_fractions(spark):
    df = spark.createDataFrame(
        [("a", Decimal("54.35")), ("a", Decimal("0")), ("b", Decimal("10.87")), ("c", Decimal("10.8701"))],
        "g string, roi decimal(8,4)",
    )
    # a: 54.35/2 = 27.175, b: 10.87/1, c: 10.8701/1
    keys = {r["g"]: r["k"] for r in df.groupBy("g").agg(M.mean_order_key("roi", 4).alias("k")).collect()}
    assert keys["a"] > keys["c"] > keys["b"]


def test_order_of_means_is_exact_for_very_large_groups(spark):
    # (sum, count) of groups whose means differ by less than 10^-33, and one of them again with everything doubled.
    n = 4 * 10**17
    groups = [("low", n, n - 1), ("high", n - 1, n - 2), ("twin", 2 * n, 2 * (n - 1)), ("minus", -n, n - 1), ("none", None, 0)]
    df = spark.createDataFrame(groups, "g string, total long, n long")
    keys = {r["g"]: r["k"] for r in df.select("g", F.expr(M.ratio_order_sql("total", "n")).alias("k")).collect()}
    assert keys["minus"] < keys["low"] == keys["twin"] < keys["high"] and keys["none"] is None
    ranks = df.select("g", F.rank().over(Window.orderBy(F.expr(M.ratio_order_sql("total", "n")).desc_nulls_last())).alias("r"))
    assert {r["g"]: r["r"] for r in ranks.collect()} == {"high": 1, "low": 2, "twin": 2, "minus": 4, "none": 5}
