"""Secrets in texts, told from copied examples by how many owners share them.

A key that many unrelated owners have in their files was copied from a manual; a
key that only one owner has may well open a door. Candidates are found by
pattern, hashed, and counted over the whole corpus by distinct owners. A single
owner's key stays a secret however often that owner copied it; where a few owners
may share one, the number of repositories counts too. Patterns alone decide about the plain kinds (assignments, access
keys, hexadecimal keys). Long mixed strings of letters and digits are too common
to report by pattern; they count as secrets only where their ownership says so.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.sources.warehouse import written


ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that may be keys of any kind: long, with lower case, upper case and digits.
MIXED = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[a-z+/_-]*[A-Z0-9])[A-Za-z0-9+/_-]{24,}")
KINDS = ("assign", "access", "hex", "mixed")
MAX_OWNERS = 1
MAX_REPOSITORIES = 3
SPAN = "struct<start:int,kind:int,end:int,secret:string>"


def _spans(text: str) -> list[tuple[int, int, int, str]]:
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    plain = [(s, e) for s, _, e, _ in found]
    for m in MIXED.finditer(text):
        word = m[0]
        if re.search("[a-z]", word) and re.search("[A-Z]", word) and re.search("[0-9]", word):
            if not any(s < m.end() and m.start() < e for s, e in plain):
                found.append((m.start(), 3, m.end(), word))
    return sorted(found)


def candidates(text: Column | str) -> Column:
    """Candidate secrets of a text, by start and kind, with a hash in place of the secret itself."""

    @F.arrow_udf(f"array<{SPAN}>")
    def find(texts: pa.Array) -> pa.Array:
        rows = [
            [
                {"start": s, "kind": k, "end": e, "secret": hashlib.sha256(secret.encode("utf-8", "replace")).hexdigest()}
                for s, k, e, secret in _spans(t.as_py() or "")
            ]
            for t in texts
        ]
        kind = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("secret", pa.string())])
        return pa.array(rows, pa.list_(kind))

    return find(text)


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    repository_column: str = "doc_id",
    owner_column: str = "source",
    max_owners: int = MAX_OWNERS,
    max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """For every row: its id and `secrets`, an array of its secrets in order of their start.

    Each has start and end (code points, end exclusive), kind, owners and
    repositories that hold the same secret anywhere, and live: whether only one
    owner does, or no more than `max_owners` owners and `max_repositories`
    repositories. Of an owner's equal texts one repository counts. Plain kinds
    are always listed, mixed strings only if live. Null owners count as one
    owner. A null or empty text, and one without secrets, has an empty array.
    Rows that share an id, or have none, are looked at one by one. An empty
    table gives no rows.
    """
    rows = written(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("id"),
            F.xxhash64(F.col(repository_column), F.lit(1)).alias("repository"),
            F.xxhash64(F.col(owner_column), F.lit(2)).alias("owner"),
            F.xxhash64(F.col(text_column)).alias("content"),
            candidates(text_column).alias("found"),
        ),
        "secrets",
    )
    found = rows.select("row", "repository", "owner", "content", F.inline("found"))
    # In steps, so that a secret in a large part of the corpus is counted where it is read.
    texts = found.groupBy("secret", "owner", "content").agg(F.min("repository").alias("repository"))
    held = texts.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = held.groupBy("secret", "owner").agg(F.count("one").alias("repositories"))
    spread = by_owner.groupBy("secret").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    live = (F.col("owners") == 1) | (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    judged = found.join(spread, "secret").withColumn("live", live).where((F.col("kind") < KINDS.index("mixed")) | F.col("live"))
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("place") + 1)
    listed = judged.withColumnRenamed("kind", "place").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "place", "end", name.alias("kind"), "owners", "repositories", "live"))).alias("secrets")
    )
    return rows.select("row", "id").join(listed, "row", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("secrets", F.array().cast(listed.schema["secrets"].dataType)).alias("secrets"),
    )
