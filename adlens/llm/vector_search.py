"""Exact top-k search by inner product with MaxScore.

Every component of a vector is a term, and the vectors' values in it are its
posting list. Bounds on what each term can add split the terms of a block of
queries in two: essential ones, without which no vector can reach the current
k-th best score, and the rest. The essential postings are traversed in full; the
others are only probed for vectors that can still compete. Nothing is lost: a
vector is dropped only when its upper bound is below a score already reached.

Vectors are dealt to shards and queries to blocks, every pair of the two is one
small task, and the shards' lists are merged by query.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.sources.warehouse import written

SHARD_ROWS = 16_384
BLOCK_ROWS = 16_384
#: Queries that are searched at once.
QUERY_TILE = 1_024
FIRST_ROWS = 128
TILE_ROWS = 2_048
PROBE_TERMS = 8
RESULT = "query_id {id}, of long, vec_id {id}, score long"


def _matrix(column: pa.ChunkedArray, terms: int) -> np.ndarray:
    """Vectors as rows of integers; missing components count as zero."""
    rows = np.zeros((len(column), terms), dtype=np.int64)
    for i, vector in enumerate(column):
        values = vector.values.to_numpy(zero_copy_only=False)
        rows[i, : len(values)] = values
    return rows


def _best(k: int, query: np.ndarray, place: np.ndarray, score: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """The k best (query, place, score) of every query, ties to smaller ids."""
    order = np.lexsort((ids[place], -score, query))
    query, place, score = query[order], place[order], score[order]
    first = np.searchsorted(query, query)  # where each query's rows start
    keep = np.arange(len(query)) - first < k
    return query[keep], place[keep], score[keep]


def max_score(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """For each query (row of `queries`) its k best vectors as arrays (query, place, score)."""
    # Sums of products are exact in double precision below 2^53, and much faster there.
    size = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float64 if size < 2**53 else np.int64
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    order = np.argsort(-(np.abs(queries).sum(axis=0).astype(float) * (high - low)), kind="stable")
    q, postings = queries[:, order].astype(kind), np.ascontiguousarray(vectors[:, order].T.astype(kind))
    at_low, at_high = q * low[order].astype(kind), q * high[order].astype(kind)
    # After the first e terms: the most that the others can add, and the least that those first terms add.
    most = np.hstack([np.cumsum(np.maximum(at_low, at_high)[:, ::-1], axis=1)[:, ::-1], np.zeros((len(q), 1), kind)])
    least = np.hstack([np.zeros((len(q), 1), kind), np.cumsum(np.minimum(at_low, at_high), axis=1)])
    found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, kind))
    reached = np.full(len(q), -np.inf if kind is np.float64 else np.iinfo(np.int64).min, kind)
    # A first small tile gives every query scores to beat.
    for start, end in itertools.pairwise([0, *range(FIRST_ROWS, len(ids), TILE_ROWS), len(ids)]):
        tile = slice(start, end)
        hopeless = (least + most < reached[:, None]).all(axis=0)
        essential = int(np.argmax(hopeless)) if hopeless.any() else q.shape[1]
        partial = q[:, :essential] @ postings[:essential, tile]
        query, place = np.nonzero((partial + most[:, essential, None] >= reached[:, None]) & (query_ids[:, None] != ids[None, tile]))
        score, place = partial[query, place], place + start
        for term in range(essential, q.shape[1], PROBE_TERMS):
            terms = slice(term, term + PROBE_TERMS)
            score = score + (q[query, terms] * postings[terms, place].T).sum(axis=1)
            able = score + most[query, min(term + PROBE_TERMS, q.shape[1])] >= reached[query]
            query, place, score = query[able], place[able], score[able]
        found = _best(k, *map(np.concatenate, zip(found, (query, place, score))), ids)
        counts = np.bincount(found[0], minlength=len(q))
        full = counts == k
        reached[full] = found[2][np.cumsum(counts)[full] - 1]
    return found


def top_by_inner_product(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 256,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The k rows with the highest inner product for every row where `is_query` holds, its own row excepted.

    Components x count as floor(scale * x), so scores are whole numbers. Returns
    query_id, rank (from 1), the vector's id as vec_id, and score; ties go to
    smaller ids. Vectors that are null or hold null, infinite or undefined
    components take no part, nor do rows without an id; components that a
    shorter vector lacks count as zero. Where an id has several vectors, each has a
    list of its own, without rows of that id; rows that repeat id and vector count
    once. An empty table gives no rows.
    """
    value = F.col("vector")
    usable = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    usable = usable.where("id IS NOT NULL AND vector IS NOT NULL").where(
        F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.coalesce(F.isnan(x), F.lit(True)))
    )
    usable = usable.select("id", F.transform(value, lambda x: F.floor(x * scale).cast("long")).alias("vector"), "asks")
    usable = written(usable.groupBy("id", "vector").agg(F.max("asks").alias("asks")), "vector-search")
    rows, asking, terms = usable.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector"))).first()
    shards, blocks = max(1, -(-rows // shard_rows)), max(1, -(-asking // block_rows))
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))
    everywhere = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    held = usable.select("id", "vector", deal(shards, 1).alias("shard"), everywhere(blocks).alias("block"))
    # New names for old columns keep the two sides of the cogroup apart.
    asked = usable.where("asks").select(F.col("id").alias("id"), F.col("vector").alias("vector"), F.xxhash64("vector").alias("of"), everywhere(shards).alias("shard"), deal(blocks, 2).alias("block"))

    def search(these: pa.Table, queries: pa.Table) -> pa.Table:
        ids, query_ids = (t["id"].to_numpy() for t in (these, queries))
        lists = [(np.empty(0, np.int64),) * 3]
        if len(ids):
            held = _matrix(these["vector"], terms)
            for at in range(0, len(query_ids), QUERY_TILE):
                tile = slice(at, at + QUERY_TILE)
                query, place, score = max_score(_matrix(queries["vector"].slice(at, QUERY_TILE), terms), query_ids[tile], held, ids, k)
                lists.append((query + at, place, score))
        query, place, score = map(np.concatenate, zip(*lists))
        columns = [queries["id"].take(pa.array(query)), queries["of"].take(pa.array(query)), these["id"].take(pa.array(place)), pa.chunked_array([pa.array(score.astype(np.int64))])]
        return pa.table(columns, names=["query_id", "of", "vec_id", "score"])

    schema = RESULT.format(id=usable.schema["id"].dataType.simpleString())
    lists = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id", "of").orderBy(F.col("score").desc(), "vec_id"))
    return lists.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
