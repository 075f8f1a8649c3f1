"""Removing lines that many documents repeat, such as menus, licences and boilerplate.

Every line is normalised and hashed, the hashes are counted by document, and
the lines of common hashes go. What stays is put together by position.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adlens.sources.warehouse import written


WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_CHARS = 40
MIN_DOCUMENTS = 5


def line_keys(text: Column | str, min_chars: int = MIN_CHARS) -> Column:
    """For each line of a text a 128-bit hash of its trimmed, lower-cased form; null for lines that are too short."""

    def key(line: str) -> str | None:
        line = line.strip(WHITE_SPACE)
        return hashlib.blake2b(line.encode("utf-8", "replace").lower(), digest_size=16).hexdigest() if len(line) >= min_chars else None

    @F.arrow_udf("array<string>")
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array([[key(line) for line in (t.as_py() or "").split("\n")] for t in texts], pa.list_(pa.string()))

    return keys(text)


@F.arrow_udf(StringType())
def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    out = []
    for text, gone in zip(texts.to_pylist(), dropped.to_pylist()):
        gone = set(gone or ())
        out.append("\n".join(line for i, line in enumerate((text or "").split("\n")) if i not in gone) if gone else text or "")
    return pa.array(out, pa.string())


def drop_common_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """For every row: its id, the text without common lines, n_lines before and n_dropped.

    A line of at least `min_chars` characters that occurs in `min_documents`
    documents or more is removed everywhere but in the document with the largest
    id. Blanks around a line and the case of A-Z make no difference. A null text
    is one empty line. Every row counts as a document, also where rows share an
    id; rows without an id keep all their lines. An empty table gives no rows.
    """
    text_hash = F.xxhash64(text_column).alias("text_hash")  # tells rows apart that share an id
    keyed = written(docs.select(F.col(id_column).alias("id"), text_hash, line_keys(text_column, min_chars).alias("keys")), "line-dedup")
    once = keyed.select("id", F.explode(F.array_distinct("keys")).alias("key")).where("key IS NOT NULL")
    common = written(
        once.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper")).where(F.col("documents") >= min_documents).drop("documents"),
        "line-dedup",
    )
    lines = keyed.select("id", "text_hash", F.posexplode("keys").alias("position", "key")).where("key IS NOT NULL")
    dropped = lines.join(common, "key").where("id != keeper").groupBy("id", "text_hash").agg(F.collect_set("position").alias("dropped"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), text_hash)
    found = texts.join(dropped.hint("shuffle_hash"), ["id", "text_hash"], "left")
    return found.select(
        F.col("id").alias(id_column),
        _without("text", "dropped").alias(text_column),
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    ).withColumn("n_lines", F.coalesce("n_lines", F.lit(1)).cast("long"))
