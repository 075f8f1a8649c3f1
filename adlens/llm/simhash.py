"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

Each fingerprint is cut into two 32-bit segments, and every segment has a table
of the fingerprints by its value. Fingerprints at most two bits apart differ in
at most one bit of some segment, so looking up the values within one bit of a
fingerprint's own segments finds every partner; complete distances are then
compared. Equal fingerprints are merged beforehand.

A table entry can hold many fingerprints when a large family of near copies
shares a segment. Fingerprints that meet in such an entry are not paired: each
is listed under itself and its 64 one-bit neighbours, and those listed together,
65 at most, are tied to the smallest of them. That links the same fingerprints
into the same components with work in proportion to their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.components import connected_components, part, with_lowest
from adlens.sources.warehouse import written

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Table entries with more fingerprints than this are not paired.
ENTRY_LIMIT = 64
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_PLACES = (np.arange(8) * 256).astype(np.int64)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text as a signed number."""
    words = text.lower().split()  # on bytes: A-Z only, and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    first = (ends - lengths)[:n].tolist()
    digest, set_bits = xxhash.xxh64_digest, np.zeros((8, 8), dtype=np.int64)
    for at in range(0, n, 1 << 16):
        hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(first[at : at + (1 << 16)], last[at : at + (1 << 16)])])
        places = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8) + _PLACES
        set_bits += np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(set_bits.ravel() * 2 > n).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column over word shingles, as a long. A null text has fingerprint 0, as has one without words."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash((t.as_py() or "").encode("utf-8", "replace"), shingle_words) for t in texts], pa.int64())

    return hashed(text)


def _segments(prints: DataFrame, value: str) -> DataFrame:
    """(segment, value, print) for both halves; `value` is SQL giving the looked-up values of a half `h`."""
    halves = "array(named_struct('segment', 0, 'h', print & 4294967295L), named_struct('segment', 1, 'h', shiftrightunsigned(print, 32)))"
    split = prints.select("print", F.expr(f"inline({halves})"))
    return split.select("segment", F.explode(F.expr(value)).alias("value"), "print", "h")


def _looked_up(listed: DataFrame, table: DataFrame) -> DataFrame:
    """The values of `listed` that have an entry in `table` besides the fingerprint itself, with the entry's size."""
    sizes = table.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("entry")).hint("merge")
    return listed.join(sizes, ["segment", "value"]).where("value != h OR entry > 1").select("segment", "value", "print", "entry")


def links_within(prints: DataFrame, max_bits: int = MAX_BITS, entry_limit: int = ENTRY_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct `print` values at most `max_bits` (1 or 2) bits apart.

    All direct links are returned, except within crowded table entries, where
    links through a common neighbour connect the same fingerprints.

    Fingerprints are listed under up to 65 values each, which Spark does not
    count when it judges by file sizes what to broadcast. The joins are
    therefore told to shuffle.
    """
    if max_bits not in (1, 2):
        raise ValueError("fingerprints can be linked at 1 or 2 differing bits")
    table = _segments(prints, "array(h)").select("segment", "value", F.col("print").alias("other"))
    # Of two segments one bit apart, one has that bit set: clearing set bits finds each such pair once.
    ball = "concat(array(h), transform(filter(sequence(0, 31), i -> (shiftright(h, i) & 1L) = 1L), i -> h ^ shiftleft(1L, i)))"
    met = written(_looked_up(_segments(prints, ball), table), "simhash")
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_bits
    pairs = met.where(F.col("entry") <= entry_limit).join(table.hint("merge"), ["segment", "value"]).where(near & (F.col("print") != F.col("other")))
    crowded = met.where(F.col("entry") > entry_limit).select("print")
    held = table.join(met.where(F.col("entry") > entry_limit).select("segment", "value").distinct().hint("merge"), ["segment", "value"], "left_semi")
    around = crowded.union(held.select("other")).distinct().select(
        "print", F.explode(F.expr("concat(array(print), transform(sequence(0, 63), i -> print ^ shiftleft(1L, i)))")).alias("near")
    )
    hub = F.min("print") if max_bits == 2 else F.max(F.when(F.col("print") == F.col("near"), F.col("print")))
    hubs = around.groupBy("near").agg(hub.alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1 AND hub IS NOT NULL")
    through = around.join(hubs.hint("merge"), "near").where("print != hub").select(F.col("print").alias("a"), F.col("hub").alias("b"))
    return pairs.select(F.col("print").alias("a"), F.col("other").alias("b")).union(through.distinct())


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """For every row: its id, fingerprint (16 hex digits) and component_id.

    Rows whose fingerprints differ in at most `max_bits` bits are linked;
    component_id is the smallest id that links reach from a row, itself
    included. Texts without words, null ones too, all have fingerprint zero and
    are linked like any others. An empty table gives no rows.
    """
    printed = written(docs.select(F.col(id_column).alias("id"), fingerprint(text_column, shingle_words).alias("print")), "simhash")
    # Copies share a fingerprint: their rows are dealt to parts, and each part looks up its component.
    n = printed.count()
    rows = printed.withColumn("part", part("id", n))
    parts = written(rows.groupBy("print", "part").agg(F.min("id").alias("first")), "simhash")
    reached = connected_components(links_within(parts.select("print").distinct(), max_bits))
    placed = parts.join(reached.hint("merge"), parts["print"] == reached["node"], "left").select(
        "print", "part", "first", F.coalesce("component", "print").alias("component")
    )
    known = with_lowest(placed, "component", "first", n).select("print", "part", F.col("lowest").alias("component_id"))
    return rows.join(known.hint("merge"), ["print", "part"]).select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
