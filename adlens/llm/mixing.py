"""Mixing sources to target weights by pivotal dependent rounding.

A source whose target is 1.3 times its size should contribute every document
once and three in ten a second time. Drawing each document on its own would miss
the target by chance. Instead two documents at a time settle their fractions:
the words that one gains the other loses, at random, until one of the two has a
whole number of copies. The source's expected words stay the same to the end,
where at most one document is left with a fraction. That one is often long; other
documents of the last few then make up for its rounding.

Documents are dealt to small groups, each settled in one task. The one document
that each group leaves over goes on to the next level, where 64 groups meet, and
so on up a tree, so even a source with most of the corpus is settled in parallel.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.ordering import rows_before
from adlens.sources.warehouse import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_COPIES = 2
GROUP_ROWS = 10_000
FAN_IN = 64


def source_targets(
    sizes: DataFrame, source_column: str = "source", weights: Sequence[int] = WEIGHTS, budget: float = BUDGET, max_copies: int = MAX_COPIES
) -> DataFrame:
    """Target size of every source: columns source, source_size and target.

    `sizes` has a row per document with `size`. Sources in code-point order, null
    last, get the weights in turn and share `budget` times the total size by
    weight. None gets more than `max_copies` times its own size; what is left
    over is shared again among the others by weight.
    """
    per_source = sizes.groupBy(F.col(source_column).alias("source")).agg(F.sum("size").alias("source_size"))
    ranked = rows_before(per_source, [F.col("source").asc_nulls_last()], out="_place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_place") % len(weights) + 1).cast("int"))
    sources = written(ranked.select("source", "source_size", weight.cast("long").alias("weight")), "mixing")
    share, full = 0.0, F.col("source_size") * max_copies
    while True:
        # Every pass fills up the sources that the present share would overfill; the others share what remains.
        capped = F.col("weight") * F.lit(share) > full
        total, taken, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(capped, full).otherwise(0)), F.sum(F.when(capped, 0).otherwise(F.col("weight")))
        ).first()
        if not open_weight or share == (share := (budget * total - taken) / open_weight):
            return sources.select("source", "source_size", F.least(full.cast("double"), F.col("weight") * F.lit(share)).alias("target"))


def _settle(rows: pa.Table, seed: int) -> pa.Table:
    """Round all but at most one `part` of a group to 0 or 1, keeping the sum of size x part."""
    # Sorted, so that the same rows settle alike in whatever order they arrive.
    rows = rows.sort_by([("size", "descending"), ("id", "ascending")])
    sizes, parts = rows["size"].to_pylist(), rows["part"].to_pylist()
    draw = random.Random(f"{seed}:{rows['id'][0]}:{len(rows)}").random
    held = None
    for i, part in enumerate(parts):
        if part in (0.0, 1.0):
            continue
        if held is None:
            held = i
            continue
        a, b = sizes[held], sizes[i]
        mass, other = a * parts[held], b * part
        up = min(a - mass, other)  # words that the held document can still gain from this one
        down = min(mass, b - other)
        if draw() * (up + down) < down:
            filled, mass, other = (a - mass <= other), mass + up, other - up
            parts[held], parts[i] = (1.0, other / b) if filled else (mass / a, 0.0)
        else:
            emptied, mass, other = (mass <= b - other), mass - down, other + down
            parts[held], parts[i] = (0.0, other / b) if emptied else (mass / a, 1.0)
        if parts[held] in (0.0, 1.0):
            held = None if parts[i] in (0.0, 1.0) else i
    return rows.set_column(rows.column_names.index("part"), "part", pa.array(parts, pa.float64()))


def _made_up(sizes: list[int], parts: list[float], missing: float) -> tuple[float, list[float]]:
    """From long to short, let documents change sides where that brings the source nearer to its target."""
    parts = parts.copy()
    for i, size in enumerate(sizes):
        gain = size * (1 - 2 * parts[i])
        if abs(missing - gain) < abs(missing):
            parts[i], missing = 1 - parts[i], missing - gain
    return abs(missing), parts


def _finish(rows: pa.Table, seed: int) -> pa.Table:
    """Settle a source's last documents, round the fraction left over and let the others make up for it.

    If they can't, one of the longest documents changes sides first: that which leaves the source nearest to its target.
    """
    wanted = math.fsum(size * part for size, part in zip(rows["size"].to_pylist(), rows["part"].to_pylist()))
    rows = _settle(rows, seed)
    sizes, parts = rows["size"].to_pylist(), [float(round(part)) for part in rows["part"].to_pylist()]
    missing = wanted - math.fsum(size * part for size, part in zip(sizes, parts))
    best = _made_up(sizes, parts, missing)
    for i, size in enumerate(sizes[:FAN_IN]):
        if best[0] <= sizes[-1]:
            break
        changed = [*parts[:i], 1 - parts[i], *parts[i + 1 :]]
        off, rest = _made_up(sizes[i + 1 :], changed[i + 1 :], missing - size * (1 - 2 * parts[i]))
        best = min(best, (off, changed[: i + 1] + rest))
    return rows.set_column(rows.column_names.index("part"), "part", pa.array(best[1], pa.float64()))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[int] = WEIGHTS,
    budget: float = BUDGET,
    max_copies: int = MAX_COPIES,
    seed: int = 7,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """How many copies of every row a mix of sources takes.

    Returns the id, size (words), source_size, target (both of its source) and
    copies. Each source's copies add up to its target to within one document.
    Rows without words, null texts too, always have one copy: they weigh nothing.
    A null source is a source of its own. The same rows give the same mix; rows
    that share an id are told apart only by size. An empty table gives no rows.
    """
    sized = written(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mixing",
    )
    targets = written(source_targets(sized, "source", weights, budget, max_copies), "mixing")
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    groups = FAN_IN ** math.ceil(math.log(max(1, sized.count() / group_rows), FAN_IN))
    rows = (
        sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
        .select("id", sized["source"], "size", "source_size", "target", copies.alias("copies"))
        .select("*", F.floor("copies").alias("whole"), (F.col("copies") - F.floor("copies")).alias("part"))
        .withColumn("group", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(groups)))
        .drop("copies")
    )
    settled = None
    while True:
        settle = _settle if groups > 1 else _finish
        rows = written(rows.groupBy("source", "group").applyInArrow(lambda table: settle(table, seed), rows.schema), "mixing")
        fraction = (F.col("part") > 0) & (F.col("part") < 1)
        done = rows.where(~fraction if groups > 1 else F.lit(True))
        settled = done if settled is None else settled.unionByName(done)
        if groups == 1:
            break
        groups //= FAN_IN
        rows = rows.where(fraction).withColumn("group", F.pmod("group", F.lit(groups)))
    return settled.select(
        F.col("id").alias(id_column), "size", "source_size", "target", (F.col("whole") + F.col("part")).cast("long").alias("copies")
    )
