"""Importance resampling, phrase mining and nearest neighbours against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import phrases, rotated_codes
from adlens.llm.importance import resample_by_importance
from adlens.llm.phrases import set_phrases
from adlens.llm.rotated_codes import nearest_neighbours
from tests.llm.rows import documents, frame


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _drawn(rows, target, max_words, percent):
    """(doc_id, n_features, weight, score, rank) by the definition."""

    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        runs = [words[i : i + n] for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(" ".join(r).encode()) % 10_000 for r in runs]

    found = [(r[0], *buckets(r[1])) for r in rows]
    source, wanted = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in buckets(text)[1])
    ratio = lambda b: (wanted[b] + 1) * (source.total() + 10_000) / ((source[b] + 1) * (wanted.total() + 10_000))
    out, able = {}, []
    for key, words, runs in found:
        weight = sum(math.floor(1000 * math.log(ratio(b))) for b in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out[key] = (len(runs), weight, score, None)
        able += [(-score, key)] if words >= 20 else []
    for rank, (_, key) in enumerate(sorted(able)[: len(able) * percent // 100], 1):
        out[key] = (*out[key][:3], rank)
    return out


@pytest.mark.parametrize("max_words, percent", [(1, 10), (3, 50)])
def test_draw_matches_its_definition(spark, max_words, percent):
    rows, target = documents(n=150), ["the river of stone", None, "Stone-WINDOW over\nthe river é"]
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    odd = frame(spark, rows).withColumn("id", F.lit("x")).withColumn("score", F.lit(0)).withColumn("runs", F.lit(None).cast("int"))
    found = resample_by_importance(odd, targets, max_words=max_words, percent=percent).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == _drawn(rows, target, max_words, percent) and len(found) == len(rows)


def test_draw_with_empty_tables_and_odd_ids(spark):
    nothing = frame(spark, [])
    assert resample_by_importance(nothing, nothing).count() == 0
    rows = [(None, "a b " * 20, None, None, 0)] * 5 + [(1, "a b " * 20, None, None, 0)] * 5 + [(2, None, None, None, 0)]
    found = resample_by_importance(frame(spark, rows), nothing, percent=60).collect()
    assert len(found) == 11 and sorted(r.rank for r in found if r.rank) == list(range(1, 7))
    assert [tuple(r)[1:3] for r in found if r.doc_id == 2] == [(0, 0)]


def _phrases(rows, min_count, limit):
    """(lang, rank, phrase, a, l, r, n, score) by the definition, for phrases of 2 to 4 words."""
    f, n = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", _lower(text)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i : i + m])) for m in range(1, 5) for i in range(len(words) - m + 1))
    common = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= min_count}
    inside = {(lang, p[i : i + m]): 0 for lang, p in common for m in range(2, len(p)) for i in range(len(p) - m + 1)}
    for (lang, p), a in common.items():
        for part in [(lang, p[i : i + m]) for m in range(2, len(p)) for i in range(len(p) - m + 1)]:
            inside[part] = max(inside[part], a)
    best = defaultdict(list)
    for (lang, p), a in common.items():
        if 100 * inside.get((lang, p), 0) < 80 * a:
            score, k = min((2_000_000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k) for k in range(1, len(p)))
            best[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return sorted((lang, i, p.decode(), -a, l, r, n[lang], -s) for lang, found in best.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:limit], 1))


def test_phrases_match_counting_everything(spark):
    rows = [*documents(n=150), (500, "The end\tof the\x0bRiver of the end " * 30, "it's\todd", None, 0)]
    odd = frame(spark, rows).withColumn("phrase", F.lit(1)).withColumn("n", F.lit("x"))
    found = sorted(map(tuple, set_phrases(odd, min_count=6, limit=40).collect()))
    assert found == _phrases(rows, 6, 40) and len({r[0] for r in found}) == 4
    assert set_phrases(frame(spark, [])).count() == 0


@pytest.mark.parametrize("slice_bytes, longest", [(1 << 20, 4096), (50, 5)])
def test_chunks_hold_every_phrase_start_once(monkeypatch, slice_bytes, longest):
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(phrases, "LONGEST_CHUNK", longest)
    rng = random.Random(3)
    text = " ".join(rng.choices("a b c dd e. f", k=3000)).encode()
    parts = [c.split(b" ") for c in phrases.chunks(text, 3)]
    assert len(parts) > 20
    assert [w for part in parts for w in part[:-3]] == text.replace(b".", b" . ").split()
    assert all(a[-3:] == b[:3] for a, b in zip(parts, parts[1:]))
    assert max(map(len, parts)) <= longest + 3
    # More text in front changes no chunk but the first ones.
    moved = list(phrases.chunks(b"more words " + text, 3))
    assert longest == 5 or [b" ".join(part) for part in parts[1:]] == moved[-len(parts) + 1 :]


def test_neighbours_are_nearly_all_found_with_exact_distances(spark, monkeypatch):
    monkeypatch.setattr(rotated_codes, "LEAST_SHARD_ROWS", 300)
    monkeypatch.setattr(rotated_codes, "BLOCK_VALUES", 24 * 10)
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.normal(size=(1500, 24)) + 3, np.tile(rng.normal(size=24), (500, 1))])
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(2000), vectors)]
    odd = [(3000, None), (3100, [None] * 24), (3200, [float("nan")] * 24), (3300, [float("inf")] * 24), (3400, []), (3500, [0.0] * 24), (None, [1.0] * 24)]
    table = spark.createDataFrame([*rows, *rows[:50], *odd], "vec_id long, embedding array<double>").withColumn("code", F.lit(1)).withColumn("id", F.lit("x"))
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    ids = np.array([i for i, _ in rows])
    near = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        near[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for query in ids[ids % 50 == 0]:
        distance = np.sqrt(((vectors - vectors[ids == query]) ** 2).sum(axis=1))
        distance[ids == query] = np.inf
        true = [(ids[j], distance[j]) for j in np.lexsort((ids, distance))[:10]]
        hits += len(set(true) & set(near[query]))
        assert len(near[query]) == 10 and set(near[query]) <= set(zip(ids, distance))
    assert set(near) == set(ids[ids % 50 == 0]) and hits >= 0.97 * 400


def test_neighbours_across_tiles(monkeypatch):
    monkeypatch.setattr(rotated_codes, "VECTOR_TILE", 64)
    monkeypatch.setattr(rotated_codes, "PAIR_TILE", 50)
    vectors = np.random.default_rng(6).normal(size=(500, 16))
    ids, centre, turn = np.arange(500), np.zeros(16), rotated_codes.rotation(16, 64)
    query, place, score = rotated_codes.nearest(vectors[:20], ids[:20], vectors, ids, rotated_codes.encode(vectors, centre, turn), centre, turn, 5)
    distance = np.sqrt(((vectors[:20, None] - vectors) ** 2).sum(axis=2)) + np.where(ids == ids[:20, None], np.inf, 0)
    assert query.tolist() == np.repeat(np.arange(20), 5).tolist()
    assert (place.reshape(20, 5) == np.argsort(distance, axis=1)[:, :5]).mean() > 0.97


def test_neighbours_in_small_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest_neighbours(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    # Id 1 has two vectors, one of them twice; a shorter vector lacks components of zero.
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0]), (3, [4.0, 4.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, schema), F.col("vec_id") == 1).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 6)) for r in found) == [(1, 1, 2, 0.0), (1, 1, 2, 1.414214), (1, 2, 3, 5.0), (1, 2, 3, 5.0)]
    assert nearest_neighbours(spark.createDataFrame(rows[:1], schema), F.lit(True)).count() == 0


def test_rows_of_many_numbers_are_grouped_exactly():
    draw = np.random.default_rng(3)
    columns = [draw.integers(0, 3, 500) * (1 << 29) for _ in range(5)]  # products pass 63 bits
    first, group = phrases._alike(columns)
    rows = list(zip(*(c.tolist() for c in columns)))
    assert [rows[i] for i in first[group]] == rows
    assert len(first) == len(set(rows)) and all(rows.index(rows[i]) == i for i in first)
