"""From raw documents to token ids for training: five stages, each working on all that the one before kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.byte_bpe import round_trip
from adlens.llm.exact_dedup import exact_duplicates
from adlens.llm.language_id import fit_languages, language
from adlens.llm.mixing import mix_sources
from adlens.llm.simhash import near_duplicates
from adlens.sources.warehouse import written
from adlens.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with a key that tells documents apart even where ids repeat or are missing; keys sort by id, missing ones last."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    return docs.select(key.alias("key"), "text")


def _among(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Documents whose key is among `keys` (left_semi) or is not (left_anti). Documents may have columns of any name."""
    named = keys.select(F.col("key.doc_id").alias("id"), F.col("key.text_hash").alias("hash"))
    return docs.join(named, docs["doc_id"].eqNullSafe(named["id"]) & (F.xxhash64(docs["text"]) == named["hash"]), how)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language; fill in the language of those that carry none."""
    known = docs.select(F.struct("*").alias("doc"), language("text", fit_languages(docs)).alias("found")).where("found.accepted")
    return known.select(F.col("doc").withField("lang", F.coalesce("doc.lang", "found.lang")).alias("doc")).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that differs in white space only, rows repeated with id and text included."""
    found = written(exact_duplicates(_keyed(docs), "key").where("group_size > 1").select("key", "kept"), "pipeline")
    repeated = written(found.where("kept").groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"), "pipeline")
    kept = _among(docs, written(found.where("NOT kept").select("key"), "pipeline"), "left_anti")
    return _among(kept, repeated, "left_anti").unionByName(_among(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each family of near copies."""
    found = near_duplicates(_keyed(docs), "key").where("component_id != key").select("key")
    return _among(docs, written(found, "pipeline"), "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out or repeat documents so that every source reaches its weight in the mix."""
    key = F.concat_ws(":", docs["doc_id"], F.hex(F.xxhash64(docs["text"])))
    mixed = mix_sources(docs.select(key.alias("key"), "text", "source"), "key")
    copies = written(mixed.select("key", "copies").where("copies != 1").dropDuplicates(["key"]), "pipeline").hint("shuffle_hash")
    times = F.coalesce(copies["copies"], F.lit(1)).cast("int")
    taken = docs.join(copies, key == copies["key"], "left").select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), times.alias("times"))
    return taken.where("times > 0").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; `lossless` says whether decoding them gives the text back."""
    coded = docs.select("doc_id", "lang", "source", "text", round_trip("text").alias("coded"))
    same = F.col("coded.text") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", F.col("coded.ids").alias("token_ids"), F.size("coded.ids").alias("n_tokens"), same.alias("lossless"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify language", identify_language),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix to weights", mix_to_weights),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`; every stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "pipeline")
    return docs
