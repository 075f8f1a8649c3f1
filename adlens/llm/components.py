"""Connected components of links between ids, by iterated joins."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.sources.warehouse import written


def part(value: str, rows: int) -> Column:
    """Deals the rows of a key to about sqrt(rows) parts by `value`.

    Of `rows` rows, a part of even the most frequent key then holds about
    sqrt(rows) at most, and so does the list of a key's parts.
    """
    return F.pmod(F.xxhash64(value), F.lit(math.isqrt(rows) + 1))


def with_lowest(rows: DataFrame, key: str, value: str, n: int) -> DataFrame:
    """Adds the smallest `value` of each `key` as `lowest` to `rows`, about `n` of them. No task gets all rows of a frequent key.

    Both sides of the join grow with `rows`, so neither is broadcast, however small its compressed files are.
    """
    dealt = rows.withColumn("dealt", part(value, n))
    lowest = F.min(F.min(value)).over(Window.partitionBy(key))
    return dealt.join(dealt.groupBy(key, "dealt").agg(lowest.alias("lowest")).hint("merge"), [key, "dealt"]).drop("dealt")


def _large_star(edges: DataFrame, links: int) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node around it."""
    both = edges.select("node", "low").union(edges.select(F.col("low"), F.col("node")))
    larger = with_lowest(both, "node", "low", links).where("low > node")
    return larger.select(F.col("low").alias("node"), F.least("node", "lowest").alias("low"))


def _small_star(edges: DataFrame, links: int) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    tied = F.when(F.col("low") > F.col("lowest"), F.col("low")).otherwise(F.col("node"))
    return with_lowest(edges, "node", "low", links).select(tied.alias("node"), F.col("lowest").alias("low")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each linked node reaches: columns node and component.

    Components' smallest nodes, and nodes without links, have no row. Each pass
    ties nodes to smaller ones until every component is a star; passes grow with
    the logarithm of the longest chain.
    """
    edges = written(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(),
        "components",
    )
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)")))
    before = edges.select(state).first()[0]
    while before[0]:
        edges = written(_small_star(_large_star(edges, before[0]), before[0]), "components")
        now = edges.select(state).first()[0]
        if now == before:
            break
        before = now
    return edges.select("node", F.col("low").alias("component"))
