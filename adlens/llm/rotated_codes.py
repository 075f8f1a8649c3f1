"""Approximate nearest neighbours by randomly rotated one-bit codes.

Vectors are taken relative to a centre, rotated at random into a space of more
dimensions, and stored as the signs found there: one bit each, with two numbers
that correct for the vector's length and for what the signs lose. From these a
distance can be estimated together with a bound on its error. Only vectors whose
lower bound can compete with the best distances so far are compared in full, so
the results carry exact distances, and a neighbour is missed only where its error
exceeds the bound.

Vectors are dealt to shards and queries to blocks; every pair of the two is one
task with bounded memory, and the shards' lists are merged by query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.sources.warehouse import written

NEIGHBOURS = 10
#: Bits of a code for each dimension of the vectors.
BITS_PER_DIMENSION = 2
#: Half the width of the error bound in standard deviations.
DEVIATIONS = 3.0
#: Components of all vectors in a shard, and of all queries in a block.
SHARD_VALUES = 1 << 22
BLOCK_VALUES = 1 << 21
#: Small tables are dealt to as many shards as there are shuffle partitions, but to none of fewer rows than this.
LEAST_SHARD_ROWS = 2_048
#: The centre is the mean of about so many vectors.
CENTRE_ROWS = 1_000
SEED = 7
#: Queries and vectors that are estimated at once, and pairs that are compared in full at once.
QUERY_TILE, VECTOR_TILE, PAIR_TILE = 512, 8_192, 65_536


def rotation(dimensions: int, bits: int) -> np.ndarray:
    """A random rotation of `dimensions` into `bits` dimensions, always the same."""
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(bits, dimensions)))[0]


def matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors as rows; components that a shorter one lacks are zero."""
    rows = np.zeros((len(vectors), dimensions))
    for i, vector in enumerate(vectors):
        values = vector.values.to_numpy(zero_copy_only=False)
        rows[i, : len(values)] = values
    return rows


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, length and correction of every vector.

    The correction is the cosine between a vector and the direction its signs stand for.
    """
    rest = vectors - centre
    turned = rest @ turn.T
    length = np.linalg.norm(rest, axis=1)
    agreement = np.abs(turned).sum(axis=1) / np.sqrt(len(turn))
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, agreement / np.where(length > 0, length, 1), 1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(axis=1))


def _best(k: int, query: np.ndarray, place: np.ndarray, score: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest (query, place, score) of every query, ties to smaller ids."""
    order = np.lexsort((ids[place], score, query))
    query, place, score = query[order], place[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], place[keep], score[keep]


def nearest(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, codes: tuple[np.ndarray, ...], centre: np.ndarray, turn: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query (row of `queries`) its k nearest vectors, none with its own id, as arrays (query, place, distance)."""
    signs, length, correction = codes
    bits = len(turn)
    rest = queries - centre
    turned = (rest @ turn.T).astype(np.float32)
    query_length = np.linalg.norm(rest, axis=1)
    # Of a product with a query of length one. The last term covers rounding.
    error = length * (DEVIATIONS * np.sqrt(1 - np.minimum(correction, 1) ** 2) / correction / np.sqrt(max(1, bits - 1)) + 1e-5)
    found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    reached = np.full(len(queries), np.inf)

    def compare(query: np.ndarray, place: np.ndarray) -> None:
        """Take in the true distances of these pairs."""
        nonlocal found
        other = query_ids[query] != ids[place]
        query, place = query[other], place[other]
        tiles = [slice(at, at + PAIR_TILE) for at in range(0, len(query), PAIR_TILE)]
        score = np.concatenate([np.empty(0), *[_distances(queries[query[t]], vectors[place[t]]) for t in tiles]])
        found = _best(k, *map(np.concatenate, zip(found, (query, place, score))), ids)
        counts = np.bincount(found[0], minlength=len(queries))
        full = counts == k
        reached[full] = found[2][np.cumsum(counts)[full] - 1]

    for start in range(0, len(ids), VECTOR_TILE):
        tile = slice(start, start + VECTOR_TILE)
        plus = np.unpackbits(signs[tile], axis=1, count=bits).astype(np.float32) * 2 - 1
        scale = (length[tile] / correction[tile] / np.sqrt(bits)).astype(np.float32)
        squared = query_length[:, None] ** 2 + length[tile] ** 2 - 2.0 * (turned @ plus.T) * scale
        if not start:  # the most promising vectors give every query distances to beat
            likely = np.argpartition(squared, min(k, squared.shape[1] - 1), axis=1)[:, : k + 1]
            compare(np.repeat(np.arange(len(queries)), likely.shape[1]), likely.ravel())
            np.put_along_axis(squared, likely, np.nan, axis=1)
        able = squared - 2 * query_length[:, None] * error[tile] <= (reached**2 * (1 + 1e-9))[:, None]
        query, place = np.nonzero(able)
        compare(query, place + start)
    return found


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k nearest rows by Euclidean distance for every row where `is_query` holds: query_id, rank (from 1), vec_id and score.

    Nearly all true neighbours are found, and their distances are exact; ties go
    to smaller ids. Vectors that are null, zero or hold null, infinite or undefined
    components take no part, nor do rows without an id; components that a shorter
    vector lacks count as zero. Rows that repeat id and vector count once. Where an
    id has several vectors, each has a list of its own, without rows of that id.
    An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.coalesce(F.isnan(x), F.lit(True)))
    usable = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usable = written(usable.groupBy("id", "vector").agg(F.max("asks").alias("asks")), "rotated-codes")
    total, asking, dimensions = usable.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector"))).first()
    dimensions = dimensions or 1
    one_in = max(1, total // CENTRE_ROWS)
    sample = usable.where(F.pmod(F.xxhash64("id", "vector"), F.lit(one_in)) == 0).select("vector").toArrow()
    centre = matrix(sample["vector"], dimensions).mean(axis=0) if len(sample) else np.zeros(dimensions)
    turn = rotation(dimensions, BITS_PER_DIMENSION * dimensions)

    @F.arrow_udf("signs binary, length double, correction double")
    def coded(these: pa.Array) -> pa.Array:
        signs, length, correction = encode(matrix(these, dimensions), centre, turn)
        return pa.StructArray.from_arrays([pa.array([s.tobytes() for s in signs], pa.binary()), pa.array(length), pa.array(correction)], ["signs", "length", "correction"])

    # Of equal vectors only the k + 1 with the smallest ids can be among anyone's k nearest.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    index = written(usable.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("id", "vector", coded("vector").alias("code")), "rotated-codes")
    least = min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // LEAST_SHARD_ROWS))
    shards = max(1, least, -(-total * dimensions // SHARD_VALUES))
    blocks = max(1, -(-asking * dimensions // BLOCK_VALUES))
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))
    everywhere = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    held = index.select("id", "vector", "code.*", deal(shards, 1).alias("shard"), everywhere(blocks).alias("block"))
    asked = usable.where("asks").select("id", "vector", F.xxhash64("vector").alias("of"), everywhere(shards).alias("shard"), deal(blocks, 2).alias("block"))

    def search(these: pa.Table, queries: pa.Table) -> pa.Table:
        ids = these["id"].to_numpy()
        lists = []
        if len(ids):
            held = matrix(these["vector"], dimensions)
            signs = np.frombuffer(b"".join(these["signs"].to_pylist()), np.uint8).reshape(len(ids), -1)
            codes = signs, these["length"].to_numpy(), these["correction"].to_numpy()
            for at in range(0, len(queries), QUERY_TILE):
                some = queries.slice(at, QUERY_TILE)
                query, place, score = nearest(matrix(some["vector"], dimensions), some["id"].to_numpy(), held, ids, codes, centre, turn, k)
                lists.append((query + at, place, score))
        query, place, score = map(np.concatenate, zip((np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)), *lists))
        columns = [queries["id"].take(pa.array(query)), queries["of"].take(pa.array(query)), these["id"].take(pa.array(place)), pa.chunked_array([score])]
        return pa.table(columns, names=["query_id", "of", "vec_id", "score"])

    key = usable.schema["id"].dataType.simpleString()
    lists = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, f"query_id {key}, of long, vec_id {key}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id", "of").orderBy("score", "vec_id"))
    return lists.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
