"""Exact token counts of every prefix of a text, for truncation and budget questions.

Within a word, the tokens of a prefix are those of a shorter prefix plus one
last token. The last token is the one that byte-pair merging would leave beside
the shorter prefix's own last token, so going through the prefixes once gives
the count at each of them. Words follow one another independently, so a text's
counts are its words' counts on top of running totals. One array per text then
answers how many tokens any prefix has, and how much text a budget buys,
without encoding anything again.
"""

from __future__ import annotations

import itertools
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.llm.byte_bpe import ByteBpe, Stretches, read_vocabulary
from adlens.llm.runs import worker_state

#: Counting a word costs more than encoding it, so more of them are remembered.
CACHE_ENTRIES = 300_000
#: Two-letter contractions: the text up to their first letter is split differently.
LONG_CONTRACTIONS = {"'re", "'ve", "'ll"}


class PrefixCounter:
    """Counts the tokens of all prefixes of texts, by code points."""

    def __init__(self, vocabulary: str):
        self.bpe = ByteBpe(vocabulary)
        special = set(self.bpe.special.values())
        self.endings = ahocorasick.Automaton()
        for token, coded in self.bpe.bytes_of.items():
            if token not in special:
                self.endings.add_word(coded.decode("latin-1"), (token, len(coded)))
        self.endings.make_automaton()
        self._adjacent: dict[tuple[int, int], bool] = {}
        self.packed = Stretches(self.bpe.words, self._by_character, self._in_a_row, CACHE_ENTRIES)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two tokens (left -1: only the right one)."""
        known = self._adjacent.get((left, right))
        if known is None:
            if len(self._adjacent) >= 1_000_000:
                self._adjacent.clear()
            tokens = [right] if left < 0 else [left, right]
            known = self.bpe.merge(b"".join(map(self.bpe.bytes_of.__getitem__, tokens))) == tokens
            self._adjacent[left, right] = known
        return known

    def word_prefixes(self, word: bytes) -> list[int]:
        """Token counts of the first 0, 1, 2, ... bytes of a word."""
        counts, last = [0] * (len(word) + 1), [-1] * (len(word) + 1)
        apart = self._adjacent.get
        # All tokens that end at each byte; only one of them can end the prefix.
        for end, (token, size) in self.endings.iter(word.decode("latin-1")):
            end += 1
            if not counts[end]:
                before = last[end - size]
                known = apart((before, token))
                if known or known is None and self._stay_apart(before, token):
                    counts[end] = counts[end - size] + 1
                    last[end] = token
        return counts

    def _by_character(self, word: str) -> list[int]:
        """Token counts of the first 1, 2, ... code points of a word."""
        coded = word.encode("utf-8", "replace")
        counts = self.word_prefixes(coded)
        if len(coded) == len(word):
            return counts[1:]
        return [counts[end] for end in itertools.accumulate(len(c.encode("utf-8", "replace")) for c in word)]

    def _in_a_row(self, words: list[str]) -> bytes:
        """Token counts after each code point of several words."""
        out, total, before = [], 0, 0
        for i, word in enumerate(words):
            # Of white space before a word the last character is split off. A prefix
            # that ends with that character still has the white space in one piece.
            if i and word[0].isspace() and words[i - 1].isspace():
                joined = self.word_prefixes((words[i - 1] + word[0]).encode())[-1] + before
            else:
                joined = None
            here = [total + c for c in array("i", self.packed.word(word))]
            before, total = total, here[-1]
            if word in LONG_CONTRACTIONS:
                here[1] = before + 2
            if joined is not None and (len(word) > 1 or i + 1 < len(words)):
                here[0] = joined
            out += here
        return array("i", out).tobytes()

    def _plain(self, text: str) -> np.ndarray:
        packed = self.packed.of(text)
        within = np.frombuffer(b"".join(packed), dtype=np.int32)
        sizes = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4
        ends = np.cumsum(sizes)
        totals = np.where(sizes > 0, within[np.maximum(ends - 1, 0)] if len(within) else 0, 0)
        return within + np.repeat(np.cumsum(totals) - totals, sizes).astype(np.int32)

    def counts(self, text: str) -> np.ndarray:
        """Tokens of the first 1, 2, 3, ... code points of a text."""
        if not any(s in text for s in self.bpe.special):
            return self._plain(text)
        out, total = [], 0
        for i, piece in enumerate(self.bpe.special_split.split(text)):
            here = self._plain(piece) + total
            if i % 2:
                here[-1] = total + 1
            out.append(here)
            total = int(here[-1]) if len(here) else total
        return np.concatenate(out)


def prefix_token_counts(text: Column | str, path: str | None = None) -> Column:
    """array<int> whose element i is the token count of the text's first i + 1 code points.

    A null or empty text gives an empty array.
    """
    vocabulary = read_vocabulary(path)

    @F.arrow_udf("array<int>")
    def counts(texts: pa.Array) -> pa.Array:
        counter = worker_state(PrefixCounter, vocabulary)
        found = [counter.counts(t.as_py() or "") for t in texts]
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *found])))

    return counts(text)


def token_budget(text: Column | str, limit: int, path: str | None = None) -> Column:
    """struct<n_tokens long, fits_chars long>: a text's tokens, and its longest prefix of at most `limit` tokens.

    Both come from the counts at all prefixes, which are not returned. A null
    text counts as empty.
    """
    vocabulary = read_vocabulary(path)

    @F.arrow_udf("n_tokens long, fits_chars long")
    def budget(texts: pa.Array) -> pa.Array:
        counter = worker_state(PrefixCounter, vocabulary)
        totals, fits = [], []
        for t in texts:
            counts = counter.counts(t.as_py() or "")
            totals.append(int(counts[-1]) if len(counts) else 0)
            within = np.flatnonzero(counts <= limit)
            fits.append(int(within[-1]) + 1 if len(within) else 0)
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(fits, pa.int64())], ["n_tokens", "fits_chars"])

    return budget(text)
