"""Exact, near and line deduplication against plain Python over all pairs of rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from adlens.llm import components, simhash
from adlens.llm.components import connected_components, part, with_lowest
from adlens.llm.exact_dedup import exact_duplicates
from adlens.llm.line_dedup import drop_common_lines
from adlens.llm.simhash import links_within, near_duplicates
from adlens.sources.warehouse import written
from tests.llm.rows import documents, frame

WHITE = re.compile(r"[\x20\x09-\x0D]")


@pytest.mark.parametrize("table_bytes", [64 << 20, 3000])
def test_exact_duplicates_match_a_full_comparison(spark, table_bytes):
    groups = defaultdict(list)
    for doc_id, text, *_ in documents():
        groups[WHITE.sub("", text or "")].append((-len(text or ""), doc_id))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(frame(spark), table_bytes=table_bytes).collect()}
    assert got == expected


def test_empty_texts_are_grouped_when_a_large_text_fills_their_table(spark):
    rows = [(i, text, None, None, None) for i, text in enumerate(["x" * 4000, "", None, " "])]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = exact_duplicates(frame(spark, rows, partitions=1), table_bytes=3000).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert {r.doc_id: (r.group_size, r.kept) for r in found} == {0: (1, True), 1: (3, False), 2: (3, False), 3: (3, True)}


def _simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes, linked) -> dict:
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    return smallest


def test_near_duplicates_match_all_pairs(spark):
    prints = {d[0]: _simhash(d[1]) for d in documents()}
    component = _components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(frame(spark)).collect()}
    assert got == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("entry_limit", [1, 1000])
def test_links_connect_the_same_fingerprints_in_crowded_entries(spark, max_bits, entry_limit):
    rng = random.Random(3)
    base = [rng.getrandbits(64) - (1 << 63) for _ in range(4)]
    signed = lambda v: v - (1 << 64) if v >= 1 << 63 else v
    near = [signed((b ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 4)))) & ((1 << 64) - 1)) for b in base for _ in range(40)]
    prints = sorted({*base, *near})
    expected = _components(prints, lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= max_bits)
    links = links_within(spark.createDataFrame([(p,) for p in prints], "print long"), max_bits, entry_limit)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {p: got.get(p, p) for p in prints} == expected


def test_joins_of_listed_fingerprints_are_not_broadcast(spark, tmp_path, monkeypatch):
    """Their files are small, but each fingerprint is listed many times over."""
    spark.range(100).selectExpr("xxhash64(id) AS print").write.parquet(str(tmp_path / "prints"))
    plans = []

    def noted(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, purpose)

    monkeypatch.setattr(simhash, "written", noted)
    monkeypatch.setattr(components, "written", noted)
    connected_components(links_within(spark.read.parquet(str(tmp_path / "prints")).union(spark.range(3).toDF("print"))))
    assert len(plans) > 2 and all("SortMergeJoin" in p or "Join" not in p for p in plans)
    assert not any("Broadcast" in p for p in plans)


def test_components_of_long_chains(spark):
    chain = [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame([*chain, (500, 501), (7, 7)], "a long, b long")).collect()}
    nodes = {n for e in chain for n in e}
    assert got == {n: min(nodes) for n in nodes if n != min(nodes)} | {501: 500}


def test_no_part_of_a_frequent_key_holds_many_rows(spark):
    rows = spark.range(10_000).select(F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key"), (F.col("id") + 5).alias("value"))
    sizes = rows.groupBy("key", part("value", 10_000).alias("part")).count()
    assert sizes.agg(F.max("count")).first()[0] < 150 and sizes.where("key = 0").count() <= 101
    lowest = with_lowest(rows, "key", "value", 10_000)
    assert lowest.count() == 10_000
    assert lowest.where(F.col("lowest") != F.when(F.col("key") == 0, 5).otherwise(F.col("key") + 5)).count() == 0


def test_components_of_a_node_with_many_links(spark):
    links = spark.range(1, 5001).select((F.col("id") + 7).alias("a"), F.lit(7).alias("b")).union(spark.createDataFrame([(3, 4000)], "a long, b long"))
    found = connected_components(links)
    assert found.count() == 5001 and found.where("component != 3").count() == 0


def test_common_lines_go_everywhere_but_in_the_last_document(spark):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc_id, text, *_ in documents():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    expected = {}
    for doc_id, text, *_ in documents():
        lines = (text or "").split("\n")
        gone = [len(k := key(x)) >= 40 and len(holders[k]) >= 5 and doc_id != max(holders[k]) for x in lines]
        expected[doc_id] = ("\n".join(x for x, g in zip(lines, gone) if not g), len(lines), sum(gone))
    assert sum(e[2] for e in expected.values()) > 10
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_common_lines(frame(spark)).collect()}
    assert got == expected


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, drop_common_lines])
def test_empty_tables_null_ids_and_extra_columns(spark, operator):
    assert operator(frame(spark, [])).count() == 0
    odd = frame(spark, [(None, "a b c", None, None, None), (1, "a b c", "id", "print", 3), (1, "a b c", "id", "print", 3)])
    odd = odd.withColumns({"id": F.lit("x"), "print": F.lit(1), "digest": F.lit(None).cast("string"), "keep_id": F.lit(2), "key": F.lit(0)})
    assert Counter(r.doc_id for r in operator(odd).collect()) == {None: 1, 1: 2}
