"""Corpus jobs: each applies one operator to a whole table with production settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import exact_copies as exact
from starmart.llm import language, leaks, main_text, mixing, secrets, sharding, url_filter, vector_codes
from starmart.llm.common import read_table, stored, word_count
from starmart.llm.near_copies import near_copy_groups


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard (0 to 23), its slot there, and its shard once a 25th is added."""
    tree = sharding.shard_tree()
    return sharding.place_documents(read_table(spark, source_dir, "documents"), tree, sharding.with_one_more(tree))


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed by weight, in training order.

    Documents that the mix does not reach come first, without a position.
    """
    docs = read_table(spark, source_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("words")))
    mixed = mixing.mix(sized, mixing.cycling_schedule(sized), F.col("words"))
    return (mixed.select("row.doc_id", "size", "source_size", "target", "taken",
                         F.try_element_at("positions", F.lit(1)).alias("position"))
            .orderBy("position", "doc_id"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copy_groups(read_table(spark, source_dir, "documents"), width=3, percent=90)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which copy of its text stays and how many there are."""
    return exact.exact_copies(read_table(spark, source_dir, "documents"))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    The other third (``held_out``) shows how well it does on new documents.
    """
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and where it begins."""
    return leaks.find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secrets.find_secrets(read_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, source_dir, "pages")
    return main_text.extract(pages, main_text.fit(pages))


#: Verdicts for whole domains and parts of them.
URL_RULES = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to keep or block the address of every page."""
    return url_filter.judge(read_table(spark, source_dir, "pages"), URL_RULES)


def vector_codes_of(vectors: DataFrame, salts: int = 32) -> DataFrame:
    """Product codes of the vectors of a table, their errors, and the error of everything with the same label.

    Labels are compared as they are; rows without one belong together.  One
    label may be on any share of the rows, so they meet its total in ``salts`` parts.
    """
    kept = vector_codes.usable(vectors.select("vec_id", "embedding", "label"), "embedding", "vec_id")
    books = vector_codes.learn_codebooks(kept)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored(kept.select("vec_id", "label", vector_codes.code_of(F.col("_whole"), books).alias("found"))
                   .select("vec_id", F.coalesce(F.concat(F.lit("="), "label"), F.lit("")).alias("label"), "found.code", "found.error"))
    totals = (coded.groupBy("label").agg(F.sum("error").alias("label_error"))
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    return (coded.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int")).join(totals, ["label", "salt"])
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def encode_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """An eight-byte code for every embedding, from codebooks learned on all of them."""
    return vector_codes_of(read_table(spark, source_dir, "embeddings"))
