"""Documents made up for the tests, odd ones included, as (doc_id, text, lang, source, n_chars)."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and river stone light window over under green paper small house story water morning".split()
FOOTER = "Copyright notice: all rights reserved by the example authors of this page"


def prose(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", ", ", "\n"]) for _ in range(words))


def documents(seed: int = 1, n: int = 120) -> list[tuple]:
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " ", "\n\n", "one", "Two  words", "\t\x0b", "é", "x" * 30_000, "a b c " * 4000]
    while len(texts) < n:
        kind = rng.random()
        text = prose(rng, rng.randint(1, 120))
        if kind < 0.2:
            text = rng.choice([t for t in texts if t])
        elif kind < 0.35:
            text = (rng.choice([t for t in texts if t]) + " ").replace("stone", "rock", 1)
        elif kind < 0.5:
            text = f"{text}\n  {FOOTER.upper() if kind < 0.42 else FOOTER}\t\n{text[:50]}"
        texts.append(text)
    rng.shuffle(texts)
    sources = ["alpha", "beta", "beta", "beta", None, "Ωmega"]
    return [(i * 7 % n, t, rng.choice(["en", "de", None]), rng.choice(sources), None if t is None else len(t)) for i, t in enumerate(texts)]


def frame(spark, rows: list[tuple] | None = None, partitions: int = 5):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA).repartition(partitions)
