"""Dealing documents to shards so that linked ones stay together and shards stay even.

Balanced label propagation: documents start in shards chosen by hash. In every
pass each document asks to move to the shard that holds most of its neighbours.
Quotas admit what the opposite flow makes room for, and what a shard has free, so
shards stay about even. Passes go on until no fewer links are cut.

What is left is evened out by moving the borders between neighbouring shards: the
documents stand in a row, group by group, and each shard gets an equal stretch.
Only a group that stands on a border is cut.

Documents of a group have the same neighbours, so a group is counted in pieces by
hash of the ids, never row by row. Groups too large for a shard, of which there
can be few, are given whole shards first, and all others start in the room left.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.ordering import rows_before
from adlens.sources.warehouse import written

#: Pieces that a group is counted in at most.
PIECES = 1024
#: A shard may hold so many linked rows, and a part of a large group so many at most, in proportion to an even share.
ROOM, PART = 1.02, 0.9


def _admitted(flows: np.ndarray, limit: float) -> np.ndarray:
    """Which share of the rows that ask to move from one shard (row) to another (column) may do so.

    The diagonal holds the rows that stay.
    """
    asked = flows * (1 - np.eye(len(flows)))
    swapped = np.minimum(asked, asked.T)
    others = asked - swapped
    free = np.maximum(0, limit - flows.sum(axis=1))
    room = np.minimum(1, free / np.maximum(1, others.sum(axis=0)))
    return (swapped + others * room) / np.maximum(1, asked)


def propagate(chunks: DataFrame, shards: int, limit: float) -> DataFrame:
    """Move the pieces of groups (link, piece, shard, rows) between shards until no fewer links are cut."""
    before = None
    for number in itertools.count():
        held = chunks.groupBy("link", "shard").agg(F.sum("rows").alias("rows"))
        most = held.groupBy("link").agg(F.max_by("shard", F.struct("rows", F.xxhash64("link", "shard", F.lit(number)))).alias("wish"))
        asking = written(chunks.join(most, "link"), "sharding")
        flows = np.zeros((shards, shards))
        for shard, wish, rows in asking.groupBy("shard", "wish").agg(F.sum("rows")).collect():  # a row per pair of shards
            flows[shard, wish] = rows
        apart = flows.sum() - np.trace(flows)
        if not apart or (before is not None and apart >= before):
            # The few that found no room move all the same; the borders make up for it.
            return asking.select("link", "piece", F.col("wish").alias("shard"), "rows")
        before = apart
        shares = F.lit(_admitted(flows, limit).ravel().tolist())
        chance = F.pmod(F.xxhash64("link", F.lit(number)), F.lit(1 << 20)) / F.lit(1 << 20)
        moves = chance < F.element_at(shares, F.col("shard") * shards + F.col("wish") + 1)
        chunks = asking.select("link", "piece", F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard"), "rows")


def _whole_shards(totals: list[int], size: int, shards: int) -> tuple[list[list[int]], list[int]]:
    """The shard of every piece of groups with more rows than fit a shard, and that of every piece of the others."""
    load = np.zeros(shards)
    large = []
    for total in totals:
        parts = int(np.ceil(total / (PART * (size + 1))))
        places = []
        for _ in range(parts):
            places.append(int(load.argmin()))
            load[places[-1]] += total / parts
        large.append([places[piece * parts // PIECES] for piece in range(PIECES)])
    room = np.maximum(0, size - load)
    upto = np.cumsum(room if room.sum() else np.ones(shards))
    return large, np.searchsorted(upto / upto[-1], (np.arange(PIECES) + 0.5) / PIECES).tolist()


def assign_shards(docs: DataFrame, link: Column, shards: int = 8, id_column: str = "doc_id", carry: Sequence[str] = ()) -> DataFrame:
    """The id of every row, its `carry` columns, shard (0 to shards - 1) and slot (0, 1, 2, ... within the shard).

    Rows with the same `link` are kept together, but for one group at each of the
    shards - 1 borders and those too large for a shard; a null link ties a row to
    no other. Row counts of any two shards differ by one at most. Ids should be
    unique; rows that share an id may change places between runs. An empty table
    gives no rows.
    """
    carried = F.struct(*carry) if carry else F.lit(None).cast("boolean")
    piece = F.pmod(F.xxhash64(id_column, F.lit("start")), F.lit(PIECES)).cast("int")
    keyed = docs.select(F.col(id_column).alias("id"), link.alias("link"), carried.alias("carried"), piece.alias("piece"))
    size, larger = divmod(keyed.count(), shards)
    held = written(keyed.where("link IS NOT NULL").groupBy("link", "piece").agg(F.count(F.lit(1)).alias("rows")), "sharding")
    groups = held.groupBy("link").agg(F.sum("rows").alias("total")).where("total > 1")
    fits = F.col("total") <= PART * (size + 1)
    large = groups.where(~fits).orderBy(F.col("total").desc(), "link").collect()  # hardly more than there are shards
    places, others = _whole_shards([g["total"] for g in large], size, shards)
    start = F.element_at(F.lit(others), F.col("piece") + 1)
    chunks = held.join(groups.where(fits), "link").select("link", "piece", start.alias("shard"), "rows")
    small = propagate(chunks, shards, ROOM * size + 1).select("link", "piece", "shard", F.lit(False).alias("large"))
    whole = [(g["link"], piece, shard, True) for g, own in zip(large, places) for piece, shard in enumerate(own)]
    labels = small.unionByName(docs.sparkSession.createDataFrame(whole, small.schema))
    linked = keyed.join(labels, ["link", "piece"], "left")
    # A border that moves a little meets rows without links first, then small groups, and large ones last.
    tier = F.when(F.col("shard").isNull(), 3).when(F.col("large"), 1).otherwise(F.pmod(F.xxhash64("link"), F.lit(2)) * 2)
    placed = written(linked.select("id", "link", "carried", tier.alias("tier"), F.coalesce("shard", start).alias("label")), "sharding")
    starts = F.array(*[F.lit(s * size + min(s, larger)).cast("long") for s in range(shards)])
    ranked = rows_before(placed, [F.col("label"), F.col("tier"), F.col("link"), F.col("id")], out="before")
    located = ranked.withColumn("shard", F.size(F.filter(starts, lambda s: s <= F.col("before"))) - 1)
    return located.select(
        F.col("id").alias(id_column),
        *[F.col("carried")[c].alias(c) for c in carry],
        F.col("shard").cast("int").alias("shard"),
        (F.col("before") - F.element_at(starts, F.col("shard") + 1)).cast("long").alias("slot"),
    )
