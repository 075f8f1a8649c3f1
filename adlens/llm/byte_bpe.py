"""Byte-level BPE encoding and decoding.

A text is cut into words by the byte-level split pattern, and each word is
merged on its own: the ids of its parts and the ranks of all adjacent pairs lie
in two short contiguous lists, the lowest rank is found by scanning, its
boundary is deleted, and only the two neighbouring ranks are looked up again.
Words too long for repeated scans use a heap over the same ranks.

The vocabulary is a `tokenizers` JSON file. The caller's process reads it once
and Spark ships it with the tasks, so executors need no copy of the file.
"""

from __future__ import annotations

import heapq
import itertools
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.llm.runs import worker_state

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_MERGE = 1 << 60
#: Words of more bytes than this are merged with a heap instead of scans.
SCAN_BYTES = 200
#: Half the remembered results per Python worker, and the longest stretch of text remembered.
CACHE_ENTRIES = 100_000
SEEN_SLOTS = 1 << 22
#: Rows whose ids and decoded text are held at a time.
OUTPUT_ROWS = 200
CACHE_CHARS = 48

# A space with no other white space beside it always starts a new word, so a
# text can be cut at such spaces and every stretch encoded, and remembered, alone.
_CROWDED_SPACE = re.compile(r" (?:(?=\s)|(?<=\s.))", re.DOTALL)
_LONE_SPACE = re.compile(r"(?<!\s) (?!\s)")


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default `byte_bpe_50k.json` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class _Remembered(dict):
    """Results of `compute` for short strings that have come up before.

    Most strings of a corpus come up once, so a string is remembered from its
    second appearance on. When there are too many, those not used since the last
    time go.
    """

    def __init__(self, compute, entries: int):
        super().__init__()
        self.compute, self.entries, self.older = compute, entries, {}
        self.seen = bytearray(SEEN_SLOTS)

    def __missing__(self, text: str) -> bytes:
        value = self.older.get(text)
        if value is None:
            value = self.compute(text)
            slot = hash(text) % SEEN_SLOTS
            if not self.seen[slot]:
                self.seen[slot] = 1
                return value
        if len(text) <= CACHE_CHARS:
            if len(self) >= self.entries:
                self.older = {}  # freed before the copy is made
                self.older = dict(self)
                self.clear()
                self.seen = bytearray(SEEN_SLOTS)
            self[text] = value
        return value


class Stretches:
    """Cuts texts at their lone spaces and remembers an int32 list, as bytes, for every stretch.

    `of_word` gives the list of a single word; `of_words` joins those of several
    words in a row, by default end to end.
    """

    def __init__(self, words: regex.Pattern, of_word, of_words=None, entries: int = CACHE_ENTRIES):
        self.words, self.of_word, self.of_words = words, of_word, of_words or self._in_a_row
        self._first = _Remembered(self._compute, 20_000)
        self._spaced = _Remembered(lambda text: self._compute(" " + text), entries)

    def of(self, text: str) -> list[bytes]:
        """The lists of a text's stretches, in order. All stretches but the first start with a space."""
        first, *rest = text.split(" ") if _CROWDED_SPACE.search(text) is None else _LONE_SPACE.split(text)
        return [self._first[first], *map(self._spaced.__getitem__, rest)]

    def word(self, word: str) -> bytes:
        return self._spaced[word[1:]] if word[0] == " " else self._first[word]

    def _compute(self, text: str) -> bytes:
        words = [text] if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()) else self.words.findall(text)
        return array("i", self.of_word(words[0])).tobytes() if len(words) == 1 else self.of_words(words)

    def _in_a_row(self, words: list[str]) -> bytes:
        return b"".join(map(self.word, words))


class ByteBpe:
    """A byte-level BPE vocabulary: encodes text to ids and ids back to text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("not a byte-level BPE vocabulary")
        if spec["normalizer"] or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("vocabularies that change the text are not supported")
        # Printable bytes stand for themselves in the file, the others for code points from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in set(shown)]
        to_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that take in neighbouring text are not supported")
        self.bytes_of = {i: bytes(to_byte[c] for c in t) for t, i in ids.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [0] * 256
        for char, byte in to_byte.items():
            self.byte_ids[byte] = ids[char]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank_of = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.words = regex.compile(SPLIT_PATTERN)
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.packed = Stretches(self.words, lambda word: self.merge(word.encode("utf-8", "replace")))

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        if len(word) > SCAN_BYTES:
            return self._merge_long(word)
        rank_of, merged = self.rank_of, self.merged
        parts = [self.byte_ids[b] for b in word]
        ranks = list(map(rank_of.get, zip(parts, parts[1:]), itertools.repeat(NO_MERGE)))
        while ranks and (lowest := min(ranks)) != NO_MERGE:
            i = ranks.index(lowest)
            parts[i] = merged[lowest]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of.get((parts[i], parts[i + 1]), NO_MERGE)
            if i:
                ranks[i - 1] = rank_of.get((parts[i - 1], parts[i]), NO_MERGE)
        return parts

    def _merge_long(self, word: bytes) -> list[int]:
        """As `merge`, with the pairs in a heap and the parts linked to their neighbours."""
        n = len(word)
        parts: list[int | None] = [self.byte_ids[b] for b in word]
        before, after, heap = list(range(-1, n - 1)), list(range(1, n + 1)), []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < n and (rank := self.rank_of.get((parts[left], parts[right]))) is not None:
                heapq.heappush(heap, (rank, left, right, parts[left], parts[right]))

        for i in range(n - 1):
            offer(i, i + 1)
        while heap:
            rank, left, right, a, b = heapq.heappop(heap)
            if parts[left] != a or parts[right] != b or after[left] != right:
                continue
            parts[left], parts[right] = self.merged[rank], None
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the strings of special tokens become their ids."""
        if self.special_split is not None and any(s in text for s in self.special):
            pieces = self.special_split.split(text)
            return np.concatenate([
                np.array([self.special[p]], dtype=np.int32) if i % 2 else self._encode_plain(p)
                for i, p in enumerate(pieces)
            ])
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(self.packed.of(text)), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD, unknown ids nothing."""
        return b"".join([self.bytes_of.get(i, b"") for i in ids]).decode("utf-8", "replace")


def loaded(vocabulary: str) -> ByteBpe:
    """The vocabulary parsed once per Python worker."""
    return worker_state(ByteBpe, vocabulary)


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


def token_ids(text: Column | str, path: str | None = None) -> Column:
    """Token ids of a text column as array<int>. A null or empty text has no tokens."""
    vocabulary = read_vocabulary(path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = loaded(vocabulary)
        return _lists([bpe.encode(t.as_py() or "") for t in texts])

    return encode(text)


def round_trip(text: Column | str, path: str | None = None) -> Column:
    """struct<ids array<int>, text string>: a text's token ids, and the text that those ids stand for.

    A null text has no tokens, which stand for an empty text.
    """
    vocabulary = read_vocabulary(path)

    @F.arrow_udf("ids array<int>, text string")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = loaded(vocabulary)
        for texts in batches:
            for at in range(0, len(texts), OUTPUT_ROWS):
                ids = [bpe.encode(t.as_py() or "") for t in texts[at : at + OUTPUT_ROWS]]
                decoded = pa.array((bpe.decode(i.tolist()) for i in ids), type=pa.string())
                yield pa.StructArray.from_arrays([_lists(ids), decoded], ["ids", "text"])

    return there_and_back(text)


def token_text(ids: Column | str, path: str | None = None) -> Column:
    """The text that an array<int> column of token ids stands for; null becomes an empty text."""
    vocabulary = read_vocabulary(path)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        bpe = loaded(vocabulary)
        return pa.array([bpe.decode(i.values.to_numpy(zero_copy_only=False).tolist() if i.is_valid else []) for i in column], type=pa.string())

    return decode(ids)
