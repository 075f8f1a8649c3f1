"""Language identification by nearest centroids of character n-grams.

A text becomes a vector of hashed character trigrams, weighted by TF-IDF and
normalised. Each language has several centroids, found by clustering a bounded
sample of its labelled texts, so that tables, headings and prose of one language
need not share one. A text gets the language of the centroid with the highest
cosine. How high a cosine can get depends on how much text there is, so every
language also learns what its own texts reach at each length; a text that stays
far below that is in none of the languages and is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.runs import worker_state
from adlens.sources.warehouse import written

FEATURES = 4096
#: Length classes of texts, from 1 different trigram to all of them.
LENGTHS = 13
CENTROIDS = 4
#: Labelled texts per language that the centroids are learned from, on average.
SAMPLE_PER_LANGUAGE = 400
#: Texts are rejected below this share of the cosine that texts of the language reach at their length.
LEAST_SHARE = 0.3
UNKNOWN = "und"
BLOCK_CHARS = 1 << 20


def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def trigrams(text: str) -> np.ndarray:
    """Counts of a text's hashed trigrams around each letter, in lower case; all other characters count as blanks."""
    counts, letters = np.zeros(FEATURES, dtype=np.float32), worker_state(_letters)
    padded = f" {text} "
    for at in range(0, len(text), BLOCK_CHARS):
        piece = padded[at : at + BLOCK_CHARS + 2].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), dtype=np.uint32)
        letter = letters[codes]
        codes = np.where(letter, codes, np.uint32(32))
        mixed = codes[:-2] * np.uint32(2654435761) ^ codes[1:-1] * np.uint32(2246822519) ^ codes[2:] * np.uint32(3266489917)
        mixed = (mixed * np.uint32(668265263))[letter[1:-1]] >> np.uint32(20)
        counts += np.bincount(mixed, minlength=FEATURES)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (a row each) with their languages and usual cosines by length, and the weight of each feature."""

    languages: list[str]
    centroids: np.ndarray
    usual: np.ndarray
    weights: np.ndarray

    def predict(self, text: str) -> tuple[str, float, float]:
        """The nearest language, the cosine to it, and the cosine that its own texts of this length usually reach."""
        counts = trigrams(text)
        if not counts.any() or not self.languages:
            return UNKNOWN, 0.0, 0.0
        vector = _vectors(counts[None], self.weights)[0]
        cosines = self.centroids @ vector
        best = int(np.argmax(cosines))
        return self.languages[best], float(min(1.0, max(0.0, cosines[best]))), float(self.usual[best, _lengths(counts[None])[0]])


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * weights
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def _lengths(counts: np.ndarray) -> np.ndarray:
    """The length class of each text: the power of two in its number of different trigrams, so repeated words add nothing."""
    return np.log2((counts > 0).sum(axis=1)).astype(int)


def _usual_cosines(counts: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Median cosine of texts to centroids learned without them, by length class; NaN if there is only one text.

    Random parts of the texts stand in for shorter ones, so that every length up to the longest is covered.
    """
    rng = np.random.default_rng(0)
    lengths, cosines = [], []
    for half in (0, 1) if len(counts) > 1 else ():
        centroids = _cluster(_vectors(counts[1 - half :: 2], weights), k)
        texts = counts[half::2].astype(np.int64)
        for size in [*(1 << np.arange(LENGTHS)), np.inf]:
            parts = rng.binomial(texts, np.minimum(1.0, size / texts.sum(axis=1, keepdims=True)))
            parts = parts[parts.any(axis=1)]
            lengths.append(_lengths(parts))
            cosines.append((_vectors(parts, weights) @ centroids.T).max(axis=1, initial=0.0))
    usual = np.full(LENGTHS, np.nan)
    for length in range(LENGTHS if lengths else 0):
        here = np.concatenate(cosines)[np.concatenate(lengths) == length]
        usual[length] = np.median(here) if len(here) else usual[length - 1]
    return usual


def _cluster(vectors: np.ndarray, k: int, passes: int = 12) -> np.ndarray:
    """Spherical k-means from mutually distant starting points."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(passes):
        own = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[own == c].sum(axis=0) if (own == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def fit_languages(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    centroids: int = CENTROIDS,
) -> LanguageModel:
    """Learn centroids from about `sample_per_language` texts of every label, picked by a hash of id and text.

    Rows without an id are thus picked as rarely as others, and rows that repeat count once.
    Rows without a label or without letters are left out. Each language is
    clustered in a task of its own; only weights and centroids reach the driver.
    """
    rows = labelled.select(F.xxhash64(id_column, text_column).alias("pick"), F.col(text_column).alias("body"), F.col(label_column).alias("label"))
    rows = rows.where("label IS NOT NULL AND body IS NOT NULL")
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), np.zeros((0, LENGTHS)), np.ones(FEATURES, np.float32))
    share = F.create_map(*[F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, sample_per_language / n))])
    picked = F.pmod("pick", F.lit(1 << 30)) < F.element_at(share, F.col("label")) * (1 << 30)

    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([trigrams(t.as_py()).astype(np.float32).tobytes() for t in texts], pa.binary())

    sample = written(rows.where(picked).dropDuplicates(["label", "pick"]).select("label", "pick", counted("body").alias("counts")), "language-id")

    def matrix(table: pa.Table) -> np.ndarray:
        rows = table.sort_by([("pick", "ascending"), ("counts", "ascending")])["counts"].to_pylist()
        counts = np.frombuffer(b"".join(rows), dtype=np.float32).reshape(-1, FEATURES)
        return counts[counts.any(axis=1)]

    def frequency(table: pa.Table) -> pa.Table:
        counts = matrix(table)
        return pa.table({"texts": [len(counts)], "holding": [(counts > 0).sum(axis=0).tolist()]})

    per_language = sample.groupBy("label").applyInArrow(frequency, "texts long, holding array<long>").collect()
    texts = sum(r["texts"] for r in per_language)
    holding = np.sum([r["holding"] for r in per_language], axis=0)
    weights = np.log((1 + texts) / (1 + holding)).astype(np.float32) + np.float32(0.1)

    def clustered(table: pa.Table) -> pa.Table:
        counts = matrix(table)
        found = _cluster(_vectors(counts, weights), centroids).astype(np.float32) if len(counts) else []
        usual = _usual_cosines(counts, weights, centroids).tobytes()
        return pa.table(
            {
                "label": pa.array([table["label"][0].as_py()] * len(found), pa.string()),
                "centroid": pa.array([c.tobytes() for c in found], pa.binary()),
                "usual": pa.array([usual] * len(found), pa.binary()),
            }
        )

    learned = sorted(map(tuple, sample.groupBy("label").applyInArrow(clustered, "label string, centroid binary, usual binary").collect()))
    matrix_of = lambda place, kind, width: np.frombuffer(b"".join(row[place] for row in learned), kind).reshape(-1, width)
    usual = matrix_of(2, np.float64, LENGTHS)
    # A language with a single text is judged as leniently as the most varied of the others.
    lenient = np.fmin.reduce(usual, axis=0, initial=np.nan)
    usual = np.nan_to_num(np.where(np.isnan(usual), lenient, usual))
    return LanguageModel([row[0] for row in learned], matrix_of(1, np.float32, FEATURES), usual, weights)


def language(text: Column | str, model: LanguageModel, least_share: float = LEAST_SHARE) -> Column:
    """struct<lang string, score double, accepted boolean>: the nearest language, its cosine, and whether that is near enough.

    Near enough is `least_share` of what texts of that language and length usually reach.
    A text that is null or has no letter gets the language `und`, score 0, and is not accepted.
    """

    @F.arrow_udf("lang string, score double, accepted boolean")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py() or "") for t in texts]
        languages, scores = [x for x, _, _ in found], [x for _, x, _ in found]
        accepted = [x != UNKNOWN and score >= least_share * usual for x, score, usual in found]
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())], ["lang", "score", "accepted"])

    return predict(text)
