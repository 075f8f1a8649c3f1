"""Exact deduplication of texts by Grace hashing.

Texts are dealt to buckets by hash, and each bucket is grouped in a hash table
that compares complete contents (a Python dict: open addressing over whole
keys). When a bucket's distinct texts exceed the memory allowed for the table,
the texts that found no room are passed on, and the next pass deals them again
by another hash, until every bucket fits. The shuffle and the shared folder
hold what is passed on, so no executor keeps spill files of its own.

Before the first deal every task merges the copies among its own rows, so a
text that makes up a third of the corpus arrives a few times per task, not once
per row.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.sources.warehouse import written


WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Memory for the distinct texts of one table, and the rows and bytes of one outgoing batch.
TABLE_BYTES = 32 << 20
BATCH_BYTES = 8 << 20
#: Buckets of one deal; what doesn't fit them goes through further deals.
MOST_BUCKETS = 20_000
#: What a text takes in a table besides its content.
ENTRY_BYTES = 200


def _better(a: tuple, b: tuple) -> tuple:
    """Of two (characters, id) pairs the one to keep: more characters, then the smaller id, null last.

    An id of several fields arrives as a dict and is compared field by field.
    """

    def order(pair: tuple) -> tuple:
        characters, key = pair
        fields = key.values() if isinstance(key, dict) else (key,)
        return -characters, *((f is None, 0 if f is None else f) for f in fields)

    return min(a, b, key=order)


def _typed(batches: Iterator[pa.RecordBatch], place: int) -> tuple[pa.Schema, Iterator[pa.RecordBatch]]:
    """The schema of outgoing batches, with the id type of column `place`, and the incoming batches."""
    first = next(batches, None)
    key = first.schema.types[place] if first is not None else pa.int64()
    schema = pa.schema([("digest", pa.string()), ("characters", pa.int64()), ("id", key), ("copies", pa.int64()), ("content", pa.binary())])
    return schema, itertools.chain([] if first is None else [first], batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[-1] or b"")
        if size >= BATCH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _grouped(rows: Iterator[tuple], table_bytes: int, when_full: str) -> Iterator[tuple]:
    """Merge rows (digest, characters, id, copies, content) with equal content.

    A full table is either emptied (`emit`), or kept while new texts are passed
    on with their content (`pass on`). Finished groups carry no content then.
    """
    table: dict[bytes, tuple] = {}
    used = 0
    for digest, characters, key, copies, content in rows:
        known = table.get(content)
        if known is not None:
            table[content] = (*_better(known[:2], (characters, key)), known[2] + copies, digest)
            continue
        if table and used + len(content) > table_bytes:
            if when_full == "pass on":
                yield digest, characters, key, copies, content
                continue
            yield from ((d, c, k, n, text) for text, (c, k, n, d) in table.items())
            table, used = {}, 0
        table[content] = (characters, key, copies, digest)
        used += len(content) + ENTRY_BYTES
    for text, (c, k, n, d) in table.items():
        yield d, c, k, n, text if when_full == "emit" else None


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Groups of texts that are equal once white space is removed: text_sha256, keep_id, group_size.

    The row with the longest original text is kept, then the smallest id.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"digest string, characters long, id {id_type}, copies long, content binary"

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outgoing, batches = _typed(batches, 0)

        def rows():
            for batch in batches:
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    text = text.as_py() or ""
                    content = text.encode("utf-8", "replace").translate(None, WHITE_SPACE)
                    yield hashlib.sha256(content).hexdigest(), len(text), key, 1, content

        yield from _batches(_grouped(rows(), table_bytes, "emit"), outgoing)

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outgoing, batches = _typed(batches, 2)
        rows = (tuple(v.as_py() for v in row) for batch in batches for row in zip(*batch.columns))
        yield from _batches(_grouped(rows, table_bytes, "pass on"), outgoing)

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = source.mapInArrow(combined, schema)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    finished = None
    deal = 0
    while True:
        dealt = texts.repartition(buckets, F.xxhash64("digest", F.lit(deal)))
        done = written(dealt.mapInArrow(bucket, schema), "exact-dedup")
        groups = done.where("content IS NULL").select(
            F.col("digest").alias("text_sha256"), F.col("id").alias("keep_id"), F.col("copies").alias("group_size")
        )
        finished = groups if finished is None else finished.unionByName(groups)
        texts = done.where("content IS NOT NULL")
        # An empty text counts too: the sum is null only when no row is left.
        left = texts.agg(F.sum(F.octet_length("content") + ENTRY_BYTES)).first()[0]
        if left is None:
            return finished
        deal += 1
        buckets = min(MOST_BUCKETS, max(buckets, int(2 * left // table_bytes) + 1))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """For every row: its id, keep_id, group_size, kept and text_sha256.

    Texts are equal when nothing but ASCII white space tells them apart; a null
    text equals an empty one. Of each group the row with the longest original
    text stays, then the one with the smallest id, a null id last. Rows that
    repeat the kept id are all marked as kept. An empty table gives no rows.
    """
    groups = duplicate_groups(docs, id_column, text_column, table_bytes).where("group_size > 1")
    bare = F.regexp_replace(F.coalesce(text_column, F.lit("")), "[ \\t-\\r]+", "")
    rows = docs.select(F.col(id_column), F.sha2(bare, 256).alias("text_sha256"))
    keep = F.when(F.col("group_size").isNull(), F.col(id_column)).otherwise(F.col("keep_id"))
    return rows.join(groups, "text_sha256", "left").select(
        id_column,
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col(id_column).eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
