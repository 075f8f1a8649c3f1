"""Token ids and prefix counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from adlens.llm.byte_bpe import ByteBpe, read_vocabulary, round_trip, token_ids, token_text
from adlens.llm.token_counts import PrefixCounter, prefix_token_counts, token_budget
from tests.llm.rows import documents, frame

# Pieces that meet in odd ways; deliberately strange text made up for the test.
PIECES = ["a", "the", "'re", "'ll", "'", "r", " ", "  ", "\n", "\t", "é", "²", "½", "1", ".", "!!", "<|endoftext|>", "\x85", "\u3000", "中", "🙂", "e\u0301", "\0"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _ids(library: Tokenizer, text: str) -> list[int]:
    return library.encode(text, add_special_tokens=False).ids


def test_ids_and_decoded_text_match_the_library(library):
    bpe, rng = ByteBpe(read_vocabulary()), random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(4000)] + ["ab" * 300 + "thetion" * 100]
    for text in texts:
        ids = _ids(library, text)
        assert bpe.encode(text).tolist() == ids
        assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_every_prefix_has_the_count_of_encoding_it_alone(library):
    counter, rng = PrefixCounter(read_vocabulary()), random.Random(2)
    plain = [p for p in PIECES if p != "<|endoftext|>"]
    for _ in range(1000):
        text = "".join(rng.choices(plain, k=rng.randint(0, 12)))
        assert counter.counts(text).tolist() == [len(_ids(library, text[: i + 1])) for i in range(len(text))]


def test_columns(spark, library):
    docs = {d[0]: d[1] or "" for d in documents()}
    rows = frame(spark).select(
        "doc_id",
        token_ids("text").alias("ids"),
        round_trip("text").alias("both"),
        prefix_token_counts("text").alias("counts"),
        token_budget("text", 20).alias("budget"),
    )
    for r in rows.select("*", token_text("ids").alias("decoded")).collect():
        text, ids = docs[r.doc_id], _ids(library, docs[r.doc_id])
        assert r.ids == r.both.ids == ids and r.decoded == r.both.text == text
        assert len(r.counts) == len(text) and r.budget.n_tokens == len(ids)
        assert r.budget.fits_chars == max([i + 1 for i, n in enumerate(r.counts) if n <= 20], default=0)
