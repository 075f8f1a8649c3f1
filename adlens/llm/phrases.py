"""Set phrases of each language: runs of words that occur together far more often than their parts suggest.

Words are counted by prefix-free parsing. A window of words whose hash is a
multiple of a fixed number ends one chunk and begins the next, so passages that
documents share fall into the same chunks wherever they stand. Distinct chunks
form a dictionary with their frequencies, and phrases are counted inside the
dictionary, weighted. Chunks overlap by the window; a phrase belongs to the chunk
in which it starts before that overlap, so none is counted twice.

Phrases are counted by length. A phrase cannot be frequent unless both phrases
one word shorter are, so longer ones are counted only where a Bloom filter of
fixed size lets both pass. The filter errs on one side alone: the counts of all
frequent phrases are exact.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.sources.warehouse import written

MAX_WORDS = 4
MIN_COUNT = 30
PHRASES_PER_LANGUAGE = 2000
#: A longer phrase with this share of a phrase's count, in percent, makes the shorter one redundant.
ABSORBED_PERCENT = 80
UNKNOWN_LANGUAGE = "und"
#: One window of words in so many ends a chunk, and so many words do if none does.
CHUNK_WORDS = 16
LONGEST_CHUNK = 4096
#: Texts are read in slices of this size.
SLICE_BYTES = 1 << 20
#: A power of two.
FILTER_BITS = 1 << 24
#: The end of a piece of text, which no phrase crosses. It is no part of a word.
END = b"."
_PLAIN = bytes(ord(END) if chr(c) in ".,;:!?\n\x0b\x0c\r" else ord(chr(c).lower()) if c < 128 else c for c in range(256))
_BETWEEN_WORDS = re.compile(rb"[ \t.]")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def _followed(start: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of all but their last word and of the last word."""
    mixed = (start * _MIX) ^ (word + (start >> np.uint64(7)))
    return (mixed ^ (mixed >> np.uint64(29))) * _MIX


def _slices(text: bytes) -> Iterator[bytes]:
    """A text in parts of about SLICE_BYTES that end between words."""
    start = 0
    while start < len(text):
        gap = _BETWEEN_WORDS.search(text, start + SLICE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def chunks(text: bytes, overlap: int) -> Iterator[bytes]:
    """The chunks of a UTF-8 text, words joined by spaces. Each ends with the `overlap` words that begin the next."""
    parts = (part.replace(END, b" . ").split() for part in _slices(text.translate(_PLAIN)))
    words: list[bytes] = []
    for more, last in itertools.chain(((part, False) for part in parts), [([END] * overlap, True)]):
        words += more
        known = len(words) - overlap  # chunks up to here are certain
        if known <= 0:
            continue
        hashes = _hashes(words)
        windows = reduce(_followed, [hashes[at : known + at] for at in range(max(1, overlap))])
        start = 0
        for cut in [*np.flatnonzero(windows % np.uint64(CHUNK_WORDS) == 0).tolist(), known]:
            while cut - start > LONGEST_CHUNK:
                yield b" ".join(words[start : start + LONGEST_CHUNK + overlap])
                start += LONGEST_CHUNK
            if start < cut and (cut < known or last):
                yield b" ".join(words[start : cut + overlap])
                start = cut
        words = words[start:]


def chunk_dictionary(texts: DataFrame, overlap: int) -> DataFrame:
    """Distinct chunks of each language in rows (lang, text), and how often they occur: lang, chunk, n."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found, size = [], [], 0
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for chunk in chunks(text.as_py() or b"", overlap):
                    langs.append(lang)
                    found.append(chunk)
                    size += len(chunk)
                    if size > SLICE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary())], ["lang", "chunk"])
                        langs, found, size = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary())], ["lang", "chunk"])

    return texts.mapInArrow(parsed, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count(F.lit(1)).alias("n"))


def _let_pass(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which hashes have both of their bits set."""
    places = [h & np.uint64(FILTER_BITS - 1) for h in (hashes, hashes >> np.uint64(32))]
    return np.logical_and(*[(bits[p >> np.uint64(6)] >> (p & np.uint64(63))) & np.uint64(1) for p in places])


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """The Bloom filter of the `hash` column, as 64-bit words."""
    places = phrases.select(F.explode(F.expr("array(hash, shiftrightunsigned(hash, 32))")).alias("h")).select(F.expr(f"h & {FILTER_BITS - 1}L").alias("place"))
    words = places.groupBy(F.expr("shiftright(place, 6)").alias("at")).agg(F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits"))
    held = words.toArrow()  # at most FILTER_BITS / 64 rows
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[held["at"].to_numpy()] = held["bits"].to_numpy()
    return bits.view(np.uint64)


def _split(chunks: pa.Array) -> tuple[bytes, np.ndarray, pa.DictionaryArray, np.ndarray]:
    """All chunks as one text, the bounds of its words, the words (each with the space after it), and how many there are up to each chunk's end."""
    parts = [chunk + b" " for chunk in chunks.to_pylist()]
    text = b"".join(parts)
    bounds = np.append(0, np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")) + 1)
    words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(text)])
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
    return text, bounds, words.dictionary_encode(), np.searchsorted(bounds, ends)


def _alike(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Group equal rows of small numbers: the first row of each group, and every row's group."""
    group, groups = np.zeros(len(columns[0]), np.int64), 1
    for last, column in enumerate(columns, 1 - len(columns)):
        values = int(column.max(initial=0)) + 1
        group, groups = group * values + column, groups * values
        if last == 0 or groups >> 31:  # numbered anew before the next product can pass 63 bits
            encoded = pa.array(group).dictionary_encode()
            group, groups = encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)
    first = np.zeros(groups, np.int64)
    first[group[::-1]] = np.arange(len(group))[::-1]
    return first, group


def phrase_counts(dictionary: DataFrame, size: int, overlap: int, shorter: np.ndarray | None = None) -> DataFrame:
    """How often phrases of `size` words occur: lang, phrase, f and hash. `shorter` filters phrases of one word less."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, bounds, words, chunk_ends = _split(batch.column(1))
            lengths = np.diff(chunk_ends, prepend=0)
            chunk = np.repeat(np.arange(len(lengths)), lengths)
            langs = batch.column(0).dictionary_encode()
            lang = langs.indices.to_numpy()[chunk].astype(np.int64)
            seeds = _hashes([name.encode() for name in langs.dictionary.to_pylist()])
            known = words.dictionary.to_pylist()
            number = words.indices.to_numpy().astype(np.int64)
            word = _hashes(known)[number]
            # Phrases start before their chunk's overlap, and hold no end of a piece.
            is_word = np.array([w != END + b" " for w in known], bool)[number]
            begins = is_word & (np.arange(len(number)) < (chunk_ends - overlap)[chunk])
            hashes = _followed(seeds[lang], word)
            seeded = hashes
            for after in range(1, size):
                if after == size - 1:
                    able = _let_pass(hashes, shorter)
                    begins &= able & np.roll(able, -1)
                hashes = _followed(hashes, np.roll(seeded, -after))
                begins &= np.roll(is_word, -after)
            at = np.flatnonzero(begins)
            first, group = _alike([lang[at], *(number[at + after] for after in range(size))])
            f = np.zeros(len(first), np.int64)
            np.add.at(f, group, batch.column(2).to_numpy()[chunk[at]])
            at = at[first]
            phrases = pa.array([text[start : end - 1] for start, end in zip(bounds[at].tolist(), bounds[at + size].tolist())], pa.binary())
            columns = [langs.dictionary.take(pa.array(lang[at])), phrases, pa.array(f), pa.array(hashes[at].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "f", "hash"])

    found = dictionary.mapInArrow(counted, "lang string, phrase binary, f long, hash long")
    return found.groupBy("lang", "phrase").agg(F.sum("f").alias("f"), F.min("hash").alias("hash"))


def set_phrases(
    docs: DataFrame,
    lang_column: str = "lang",
    text_column: str = "text",
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    limit: int = PHRASES_PER_LANGUAGE,
) -> DataFrame:
    """The `limit` best phrases of 2 to `max_words` words per language: lang, rank, phrase, a, l, r, n and score.

    A phrase occurs `a` times, at least `min_count`, within pieces of text that
    end at punctuation and line breaks; its two parts, where it is cut, occur l
    and r times, and n is the number of words in the language. The score is 2a /
    (l + r) in millionths at the cut that gives the lowest. Phrases inside a
    longer one that is nearly as frequent are left out. Ties go to higher counts,
    then to the smaller phrase by UTF-8 bytes.

    Words are case-blind for A-Z. A null language is `und`; null and empty texts
    have no words; rows that repeat count each time. Without frequent phrases
    there are no rows.
    """
    overlap = max_words - 1
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_column).cast("binary").alias("text"))
    dictionary = written(chunk_dictionary(texts, overlap), "phrases")
    words = written(phrase_counts(dictionary, 1, overlap), "phrases")
    by_size = [words.where(F.col("f") >= min_count)]
    for size in range(2, max_words + 1):
        counts = phrase_counts(dictionary, size, overlap, phrase_filter(by_size[-1]))
        by_size.append(written(counts.where(F.col("f") >= min_count), "phrases"))
    sized = [p.select("lang", F.col("phrase").cast("string").alias("phrase"), "f", F.lit(size).alias("size")) for size, p in enumerate(by_size, 1)]
    frequent = reduce(DataFrame.unionByName, sized)
    return _ranked(frequent, words.groupBy("lang").agg(F.sum("f").alias("n")), limit)


def _ranked(frequent: DataFrame, totals: DataFrame, limit: int) -> DataFrame:
    """Score the phrases of two and more words among `frequent` (lang, phrase, f, size) and rank the best."""
    candidates = frequent.where("size > 1")
    cuts = candidates.select("lang", "phrase", "f", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    first = frequent.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = frequent.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    # Decimals, since the product may pass 64 bits.
    score = F.expr("(CAST(f AS DECIMAL(38,0)) * 2000000) div (CAST(l AS DECIMAL(38,0)) + r)").alias("score")
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).select("lang", "phrase", "f", F.struct(score, "k", "l", "r").alias("cut"))
    lowest = scored.groupBy("lang", "phrase").agg(F.max("f").alias("a"), F.min("cut").alias("cut"))
    inner = "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), s -> array_join(slice(words, s, m), ' '))))"
    split = candidates.where("size > 2").withColumn("words", F.split("phrase", " "))
    within = split.select("lang", "f", F.explode(F.expr(inner)).alias("phrase"))
    longer = within.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    absorbed = F.expr(f"CAST(longer AS DECIMAL(38,0)) * 100 >= CAST(a AS DECIMAL(38,0)) * {ABSORBED_PERCENT}")
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    top = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
