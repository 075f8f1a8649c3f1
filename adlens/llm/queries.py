"""Corpus jobs `(spark, data_dir) -> DataFrame`: each runs one operator over a whole table and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.byte_bpe import round_trip
from adlens.llm.exact_dedup import exact_duplicates
from adlens.llm.importance import resample_by_importance
from adlens.llm.language_id import fit_languages, language
from adlens.llm.line_dedup import drop_common_lines
from adlens.llm.mixing import mix_sources
from adlens.llm.phrases import set_phrases
from adlens.llm.rotated_codes import nearest_neighbours
from adlens.llm.secrets import find_secrets
from adlens.llm.sharding import assign_shards
from adlens.llm.simhash import near_duplicates
from adlens.llm.token_counts import token_budget
from adlens.llm.vector_search import top_by_inner_product
from adlens.sources.tables import read_table

CONTEXT_TOKENS = 512


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and how much of it fits a context window of 512 tokens.

    Returns doc_id, n_bytes (UTF-8), n_tokens, over_limit and fits_chars: the
    code points of the longest prefix within the window.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), token_budget("text", CONTEXT_TOKENS).alias("b")
    )
    return counted.select("doc_id", "n_bytes", "b.n_tokens", (F.col("b.n_tokens") > CONTEXT_TOKENS).alias("over_limit"), "b.fits_chars")


def document_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas)
    and decoded_sha256 (of the decoded text).
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", round_trip("text").alias("coded"))
    return docs.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def document_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies apart from white space, and which one of each group stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for every document.
    """
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of near-identical documents: SimHash over 3-word shingles, linked at 2 or fewer differing bits.

    Returns doc_id, fingerprint and component_id (the family's smallest doc_id) for every document.
    """
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that 5 or more documents share, and return a digest of what is left.

    Returns doc_id, n_lines, n_dropped and kept_sha256 for every document.
    """
    cleaned = drop_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by centroids learned from three quarters of the labelled ones.

    Returns doc_id, held_out (whether the document was kept from learning),
    lang_pred, score and accepted.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 most similar vectors, by inner product, of every 50th embedding: query_id, rank, vec_id and score."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_by_inner_product(vectors, F.col("vec_id") % 50 == 0)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 8 shards of equal row counts, equal texts together where possible.

    Returns doc_id, size (bytes and one for the row), text_crc32, law, shard,
    slot and grown_shard, which is null: adding a shard deals all rows anew.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select("doc_id", F.xxhash64("text").alias("hash"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    equal = F.concat_ws(":", F.hex("hash"), "text_crc32", "size")
    return assign_shards(rows, equal, carry=["size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a training mix takes every document so that sources reach their weights.

    Returns doc_id, size (words), source_size, target (words of its source) and taken (words, copies counted).
    """
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, told from examples that many sources share.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (a digest of those
    plain kinds' spans), spans (all of them as kind:start:end) and n_live.
    """
    found = find_secrets(read_table(spark, data_dir, "documents"))
    span = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    plain = F.filter("secrets", lambda s: s["kind"] != "mixed")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        of_kind("assign"),
        of_kind("access"),
        of_kind("hex"),
        F.sha2(F.array_join(F.transform(plain, span), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", span), ",").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def document_target_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the tenth of all documents of 20 words or more that is most like the benchmark texts.

    Returns doc_id, n_features, weight, score and rank (null if not drawn) for every document.
    """
    return resample_by_importance(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most tightly bound phrases of 2 to 4 words in each language: lang, rank, phrase, a, l, r, n and score."""
    return set_phrases(read_table(spark, data_dir, "documents"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors, by Euclidean distance, of every 100th embedding: query_id, rank, vec_id and score."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
