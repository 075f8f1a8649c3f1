"""Global orderings computed without funnelling rows into one task.

Ranks, gap-free surrogate keys and exact quantiles all need, for each key, how
many rows sort before it. A window without PARTITION BY would sort everything
in a single task. Instead the keys are range-partitioned, each partition's
total is summed, the partition totals (one row per partition) are turned into
offsets, and each row adds its offset to a running sum inside its own
partition. Equal keys always land in the same range partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.sources.warehouse import checkpointed, written

_PID = "_range_part"
_OFFSET = "_range_offset"


def rows_before(
    keys: DataFrame,
    order: list[Column],
    weight: str | None = None,
    out: str = "rows_before",
    partitions: int | None = None,
) -> DataFrame:
    """Add `out`: the total `weight` (1 per row when None) of rows sorting strictly before each row.

    `keys` should hold distinct sort keys (pre-aggregate ties into a weight
    column first), so that ties never pile up in one range partition.
    """
    spark = keys.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = F.col(weight) if weight else F.lit(1)
    # Freeze the partition number of every row: later branches must agree on it
    # even if a stage is recomputed after a lost executor.
    ranged = checkpointed(keys.repartitionByRange(n, *order).withColumn(_PID, F.spark_partition_id()))
    totals = ranged.groupBy(_PID).agg(F.sum(w).alias("_part_total"))
    offsets = totals.select(
        _PID,
        (F.sum("_part_total").over(Window.orderBy(_PID)) - F.col("_part_total")).alias(_OFFSET),
    )
    inside = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(out, (F.coalesce(F.sum(w).over(inside), F.lit(0)) + F.col(_OFFSET)).cast("bigint"))
        .drop(_PID, _OFFSET)
    )


def dense_keys(df: DataFrame, column: str, key: str, name: str) -> DataFrame:
    """Number the distinct values of `column` 1..n in code-point order, NULL last.

    Returns (key int, name string).
    """
    return dense_keys_many(df, {column: (key, name)})[column]


def dense_keys_many(df: DataFrame, columns: dict[str, tuple[str, str]]) -> dict[str, DataFrame]:
    """`dense_keys` for several columns of `df` in one ranged pass.

    The distinct values of all columns are tagged with their column and
    numbered together; each column's numbers then restart at 1.
    """
    tagged = None
    for column in columns:
        part = df.select(F.lit(column).alias("_column"), F.col(column).cast("string").alias("_name"))
        tagged = part if tagged is None else tagged.unionByName(part)
    distinct = tagged.distinct()
    numbered = rows_before(distinct, [F.col("_column").asc(), F.col("_name").asc_nulls_last()], out="_before")
    starts = numbered.groupBy("_column").agg(F.min("_before").alias("_start"))
    keyed = numbered.join(F.broadcast(starts), "_column").select(
        "_column", (F.col("_before") - F.col("_start") + 1).cast("int").alias("_key"), "_name"
    )
    keyed = written(keyed, "dense-keys")
    return {
        column: keyed.where(F.col("_column") == column).select(F.col("_key").alias(key), F.col("_name").alias(name))
        for column, (key, name) in columns.items()
    }


def rank_by(df: DataFrame, key: Column, out: str, descending: bool = True) -> DataFrame:
    """Add `out` = 1 + the number of rows whose `key` is greater (or smaller when ascending).

    Ties share a rank and the next rank is skipped, as SQL RANK() does.
    """
    # Materialise once: the keyed rows feed both the tie counts and the final join.
    keyed = checkpointed(df.withColumn("_rank_key", key))
    counts = keyed.groupBy("_rank_key").agg(F.count(F.lit(1)).alias("_key_rows"))
    order = F.col("_rank_key").desc_nulls_last() if descending else F.col("_rank_key").asc_nulls_last()
    ranked = rows_before(counts, [order], weight="_key_rows", out="_before").select(
        "_rank_key", (F.col("_before") + 1).cast("int").alias(out)
    )
    return keyed.join(ranked, keyed["_rank_key"].eqNullSafe(ranked["_rank_key"])).drop("_rank_key")


def sequence_within(
    df: DataFrame,
    key: str,
    order: list[Column],
    carry: str,
    position: str = "position",
    following: str = "following",
    weight: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add, per row, `position`: the running total of `weight` (1 per row when None) over
    the rows of its `key` up to and including it in `order`, and `following`: the
    `carry` value of the next row of the same key (NULL for the last).

    With unit weights this is row_number() and lead() over PARTITION BY key,
    computed so that one key holding a large share of the rows is spread across
    range partitions instead of being sorted in one task: running totals and
    next values are found inside each range partition, and a per-(partition,
    key) summary -- at most one row per key and partition -- supplies the total
    of the same key in earlier partitions and the first value of the next one.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(key).asc_nulls_last(), *order]
    w = (weight if weight is not None else F.lit(1)).cast("bigint")
    ranged = checkpointed(
        df.withColumn("_weight", w).repartitionByRange(n, *ordered).withColumn(_PID, F.spark_partition_id())
    )
    local_order = Window.partitionBy(_PID, key).orderBy(*order)
    upto = local_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (
        ranged.withColumn("_local_pos", F.row_number().over(local_order))
        .withColumn("_local_sum", F.sum("_weight").over(upto))
        .withColumn("_local_next", F.lead(carry).over(local_order))
    )
    first_of_part = local.where(F.col("_local_pos") == 1).select(_PID, key, F.col(carry).alias("_part_first"))
    sizes = ranged.groupBy(_PID, key).agg(
        F.count(F.lit(1)).alias("_part_rows"), F.sum("_weight").alias("_part_weight")
    )
    parts = sizes.join(first_of_part, [_PID, key])
    across = Window.partitionBy(key).orderBy(_PID)
    summary = parts.select(
        _PID,
        key,
        F.coalesce(
            F.sum("_part_weight").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_weight_before"),
        F.lead("_part_first").over(across).alias("_next_part_first"),
        "_part_rows",
    )
    joined = local.join(summary, [_PID, key])
    return (
        joined.withColumn(position, F.col("_weight_before") + F.col("_local_sum"))
        .withColumn(
            following,
            F.when(F.col("_local_pos") == F.col("_part_rows"), F.col("_next_part_first")).otherwise(
                F.col("_local_next")
            ),
        )
        .drop(_PID, "_weight", "_local_pos", "_local_sum", "_local_next", "_weight_before", "_next_part_first", "_part_rows")
    )
