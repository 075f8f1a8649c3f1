"""Tell apart rows that a set of ids concerns without moving the others.

Where few campaigns have repeated rows or changes, most rows need no comparing,
and shuffling and sorting them only fills disks. The ids that matter are noted in
a filter of fixed size, one bit per hash, which every task gets. A row whose bit is
not set is certainly not concerned and stays where it is. Other ids can share a bit,
so the remaining rows still have to be compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A power of two. The filter takes at most one row of two numbers per 64 bits.
FILTER_BITS = 1 << 26
_WORD, _BITS = "_filter_word", "_filter_bits"


def split_by_ids(rows: DataFrame, ids: DataFrame, key: str = "campaign_id") -> tuple[DataFrame, DataFrame]:
    """`rows` in two parts: those whose `key` is certainly not in the `key` column of `ids`, and all others.

    Rows with a NULL key are in the first part.
    """
    bit = f"(xxhash64({key}) & {FILTER_BITS - 1}L)"
    word, place = f"shiftright({bit}, 6)", f"CAST({bit} & 63 AS INT)"
    noted = ids.where(F.col(key).isNotNull()).groupBy(F.expr(word).alias(_WORD)).agg(F.expr(f"bit_or(shiftleft(1L, {place}))").alias(_BITS))
    marked = rows.join(F.broadcast(noted), F.expr(f"IF({key} IS NULL, NULL, {word})") == F.col(_WORD), "left")
    concerned = F.expr(f"coalesce(getbit({_BITS}, {place}), 0) = 1")
    return marked.where(~concerned).select(*rows.columns), marked.where(concerned).select(*rows.columns)


def split_repeated(rows: DataFrame, key: str = "campaign_id") -> tuple[DataFrame, DataFrame]:
    """`rows` in two parts: those whose `key` no other row has or is NULL, and all others, which hold every repeated key."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return split_by_ids(rows, counts.where("_rows > 1"), key)
