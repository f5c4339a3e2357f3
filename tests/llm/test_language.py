"""Language identification: accuracy on documents it has not seen, and odd texts."""

from pyspark.sql import functions as F

from starmart.llm.language import LanguageModel, family_of, fit, language_of, predict
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    model = fit(docs.where(~held_out), per_language=80)
    found = docs.where(held_out).select("lang", language_of(F.col("text"), model).alias("p")).collect()
    right = sum(r.lang == r.p.lang_pred for r in found)
    assert right >= 0.95 * len(found)
    assert all(0 <= r.p.score <= 1 for r in found)
    for text in (None, "", " 12 ### \n", "½ ² ① Ⅷ"):
        assert predict(text, model) == ("und", 0.0)
    assert predict("the and of that " * 100_000, model)[0] == "en"


def test_one_language_or_none(spark):
    docs = spark.createDataFrame([(1, "hallo", "de"), (2, None, "de"), (3, "x", None), (None, "y", "fr")],
                                 "doc_id long, text string, lang string").selectExpr("*", "1 as key", "2 as place")
    assert predict("anything", fit(docs))[0] == "de"
    assert fit(docs.limit(0)) == LanguageModel([], {}, {})
    assert predict("anything", LanguageModel([], {}, {})) == ("und", 0.0)
    assert family_of("de") == family_of("en") != family_of("fr") and family_of("xx") == "xx"
