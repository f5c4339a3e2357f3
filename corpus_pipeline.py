"""The corpus pipeline: from raw documents to shards of training data.

Each stage takes the documents that the stage before it kept and returns those
that it keeps, with the same columns; the last one adds each document's shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import language, leaks, mixing, near_copies, sharding
from starmart.llm.common import read_table, shared_folder, word_count


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents written in some language; a text without a letter is in none.

    Where no document names its language, there is none to tell, and every text with a letter stays.
    """
    model = language.fit(docs)
    if not model.members:
        return docs.where(language.has_letter(F.col("text")))
    found = language.language_of(F.col("text"), model)
    return docs.where(found["lang_pred"] != language.UNKNOWN)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and any without an id."""
    copies = near_copies.near_copy_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = leaks.find_leaks(docs, read_table(spark, source_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents as the mix takes them: in training order, some again and some not at all."""
    return mixing.mixed_documents(mixing.mix(docs, mixing.cycling_schedule(docs), word_count("text")))


def assign_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), sharding.shard_tree()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages on the documents of a folder, each stage's result stored for the next."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
