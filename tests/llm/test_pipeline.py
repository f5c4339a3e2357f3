"""The corpus pipeline, stage by stage, on made-up documents."""

import random

import corpus_pipeline

VOCABULARY = [a + b + c for a in "abcdef" for b in "klmnop" for c in "uvwxyz"]


def test_documents_without_languages_stay(spark):
    rows = [(1, "some words", None), (2, "other words", "und"), (3, "12 34 !", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for labelled in (docs, docs.where("lang is null")):
        kept = corpus_pipeline.identify_language(spark, labelled, "")
        assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in labelled.collect()} - {3, 4}


def test_stages(spark, tmp_path):
    words = lambda k, n: " ".join(random.Random(k).choices(VOCABULARY, k=n))
    item = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(k, words(k, 60), "en", f"s{k % 2}", 1) for k in range(1, 30)]
    rows += [(100, words(5, 60), "en", "s1", 1), (101, words(6, 60) + " more", "en", None, 1), (102, words(99, 30) + " " + item, "en", "s0", 1),
             (103, None, "en", "s0", 0), (104, "12 34 !", None, "s0", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(1, 30))
    assert kept == [clean | {100, 101, 102}, clean | {102}, clean]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*columns, "shard"]
    assert {r.doc_id for r in result.collect()} <= clean and result.count() >= 15
