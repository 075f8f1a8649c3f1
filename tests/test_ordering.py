"""Range-partitioned orderings agree with single-partition window functions."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from adlens.operators.ordering import dense_keys_many, rank_by, rows_before

values = st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=40)), min_size=1, max_size=120)


@settings(max_examples=6, deadline=None)
@given(values)
def test_rank_by_matches_rank(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id int, v int")
    got = {r["id"]: r["r"] for r in rank_by(df, F.col("v"), "r").collect()}
    want = {
        r["id"]: r["r"]
        for r in df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()
    }
    assert got == want


@settings(max_examples=6, deadline=None)
@given(values)
def test_rows_before_counts_smaller_keys(spark, xs):
    counts = {}
    for x in xs:
        counts[x] = counts.get(x, 0) + 1
    df = spark.createDataFrame(list(counts.items()), "v int, n long")
    got = {r["v"]: r["b"] for r in rows_before(df, [F.col("v").asc_nulls_last()], weight="n", out="b", partitions=5).collect()}
    for v, b in got.items():
        assert b == sum(n for w, n in counts.items() if w is not None and (v is None or w < v))


def test_dense_keys_many_restart_per_column(spark):
    df = spark.createDataFrame(
        [("b", "x"), ("a", None), ("a", "y"), (None, "x"), ("é", "x")], "c1 string, c2 string"
    )
    keyed = dense_keys_many(df, {"c1": ("k1", "n1"), "c2": ("k2", "n2")})
    assert sorted(map(tuple, keyed["c1"].collect())) == [(1, "a"), (2, "b"), (3, "é"), (4, None)]
    assert sorted(map(tuple, keyed["c2"].collect())) == [(1, "x"), (2, "y"), (3, None)]
