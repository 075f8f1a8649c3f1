"""Drawing the documents that look most like a target corpus: importance resampling over hashed word runs.

Separators are collapsed to single spaces, so that one overlapping scan with a
look-ahead yields every run of words as a span of the text. The spans' CRCs deal
them to a fixed number of buckets. Comparing how often a bucket comes up in the
target and in the documents says what a run of words there gains; a document's
weight is its mean gain. Noise that depends on the id alone turns the highest
scores into a random draw by weight, without replacement.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.ordering import rows_before
from adlens.sources.warehouse import written

MAX_WORDS = 1
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
#: ASCII letters in lower case, digits, and all bytes beyond ASCII make up words; other bytes become spaces.
_WORD_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
_SPACES = re.compile(b"  +")


def word_runs(text: bytes, scans: list[regex.Pattern], buckets: int) -> list[np.ndarray]:
    """For each scan the buckets of all runs of words that it finds in a UTF-8 text, repeats included."""
    spaced = _SPACES.sub(b" ", b" " + text.translate(_WORD_BYTES))
    crcs = [np.fromiter((zlib.crc32(run[1]) for run in scan.finditer(spaced, overlapped=True)), np.uint32) for scan in scans]
    return [c % np.uint32(buckets) for c in crcs]


def hashed_runs(text: str, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> Column:
    """Of a text column: the number of words, and the buckets of all runs of 1 to `max_words` words as packed 32-bit numbers."""

    @F.arrow_udf("words long, runs binary")
    def hashed(texts: pa.Array) -> pa.Array:
        # A run starts after a space and is taken in a look-ahead, so the next one may overlap it.
        scans = [regex.compile(rb" (?=([^ ]++(?: [^ ]++){%d}))" % more) for more in range(max_words)]
        words, runs = [], []
        for text in texts:
            found = word_runs(text.as_py() or b"", scans, buckets)
            words.append(len(found[0]))
            runs.append(np.concatenate(found).tobytes())
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(runs, pa.binary())], ["words", "runs"])

    return hashed(F.col(text).cast("binary"))


def bucket_counts(runs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many of the packed `runs` of all rows fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_py(), np.uint32), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    summed = runs.select("runs").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in summed.collect():  # one row per bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in the target, rounded down; one is added to every count."""
    more, less = (target + 1.0) * (source.sum() + len(source)), (source + 1.0) * (target.sum() + len(target))
    return np.floor(1000 * np.log(more / less)).astype(np.int64)


def resample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_words: int = MAX_WORDS,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
    percent: int = PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """For every document: its id, n_features (word runs), weight, score, and rank in the draw (null if not drawn).

    Drawn are the `percent` % of the documents with at least `min_words` words
    that score highest, ties to smaller ids. Words are case-blind for A-Z. A
    document without words weighs 0; a null text has none. Rows that share an id
    are documents of their own with the same noise, as are rows without an id,
    which come last among ties. Both tables may be empty: without a target the
    weights favour rare words, and without documents there are no rows.
    """
    runs = hashed_runs(text_column, max_words, buckets).alias("found")
    read = written(docs.select(F.col(id_column).alias("id"), runs).select("id", "found.*"), "importance")
    gains = bucket_gains(bucket_counts(read, buckets), bucket_counts(target.select(runs).select("found.runs"), buckets))

    @F.arrow_udf("long")
    def mean_gain(packed: pa.Array) -> pa.Array:
        found = (np.frombuffer(p.as_py(), np.uint32) for p in packed)
        return pa.array([int(gains[f].sum()) // len(f) if len(f) else 0 for f in found], pa.int64())

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(drawn)))
    weighed = read.select("id", "words", (F.octet_length("runs") / 4).cast("long").alias("n_features"), mean_gain("runs").alias("weight"))
    scored = written(weighed.withColumn("score", F.col("weight") + noise), "importance")
    able = scored.where(F.col("words") >= min_words)
    draws = able.count() * percent // 100
    ranked = rows_before(able, [F.col("score").desc(), F.col("id").asc_nulls_last()], out="before")
    rank = F.when(F.col("before") < draws, F.col("before") + 1)
    others = scored.where(F.col("words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    every = ranked.withColumn("rank", rank).drop("before").unionByName(others)
    return every.select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
