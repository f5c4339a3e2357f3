"""Language identification in two steps: the family first, then the language in it.

Both steps are linear support vector machines on letter trigrams, one for each
pair of classes.  The machines of a family see only its own languages, so they
spend their weights on what tells close relatives apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored
from starmart.plans.parallel import run_all

#: Families of common written languages, by ISO 639-1 code.  Any other code is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}

#: Hash buckets of the trigram frequencies.
BUCKETS = 2048
UNKNOWN = "und"

_FOLD = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


def _is_written(text: str | None) -> bool:
    """Whether a text has a letter; digits, fractions and other numerals are none."""
    return any(map(str.isalpha, text or ""))


class Machine(NamedTuple):
    """A linear machine: positive scores speak for ``first``, negative ones for ``second``."""
    first: str
    second: str
    weights: np.ndarray
    intercept: float


class LanguageModel(NamedTuple):
    families: list[Machine]
    languages: dict[str, list[Machine]]
    members: dict[str, list[str]]


def family_of(language: str) -> str:
    return _FAMILY.get(language, language)


def trigram_frequencies(text: str) -> np.ndarray:
    """The text's letter trigrams, hashed to ``BUCKETS`` and scaled to length 1.

    Everything but letters counts as one space; case plays no part.
    """
    data = _FOLD[np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)]
    data = np.concatenate([[32], data, [32]]).astype(np.uint32)
    data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))]
    grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435769) >> np.uint32(32 - 11)
    counts = np.bincount(grams, minlength=BUCKETS).astype(float)
    return counts / max(np.sqrt((counts ** 2).sum()), 1.0)


def _fit(rows: DataFrame, column: str, classes: list[str]) -> list[Machine]:
    """One machine for each pair of classes, several trained at once."""
    def train(first: str, second: str) -> Machine:
        own = rows.where(F.col(column).isin(first, second)).select("features", (F.col(column) == first).cast("double").alias("label"))
        fitted = LinearSVC(maxIter=30, regParam=1e-3, standardization=False).fit(own)
        return Machine(first, second, fitted.coefficients.toArray(), fitted.intercept)

    return run_all([partial(train, *pair) for pair in combinations(classes, 2)])


def fit(docs: DataFrame, per_language: int = 1000, key: str = "doc_id", text: str = "text", lang: str = "lang",
        parts: int = 64) -> LanguageModel:
    """Learn from at most ``per_language`` documents of each language.

    They are the ones whose keys hash lowest, so they come from all over the
    table and are the same on every run.  Documents without a language (``und``
    names none), a key or a letter teach nothing.  The sample is small and passed over many times,
    so it is kept in few partitions.  It is drawn in two steps, from ``parts``
    parts of each language and then from their lowest, so that no task ranks a
    whole language.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.nullif(F.col(lang), F.lit(UNKNOWN)).alias("lang"))
    chosen = (docs.where("key is not null and lang is not null")
              .select("key", "lang", F.xxhash64("key").alias("rank"), F.pmod(F.crc32(F.col("key").cast("string").cast("binary")), F.lit(parts)).alias("part")))
    for group in (["lang", "part"], ["lang"]):
        lowest = Window.partitionBy(group).orderBy("rank", "key")
        chosen = chosen.withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= per_language)
    chosen = chosen.select("key")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows = rows[[_is_written(t) for t in rows["text"]]]
            yield pd.DataFrame({"lang": rows["lang"], "family": rows["lang"].map(family_of),
                                "grams": pd.Series([trigram_frequencies(t) for t in rows["text"]], rows.index, object)})

    rows = stored(docs.where("lang is not null").join(F.broadcast(chosen), "key", "left_semi").select("lang", "text")
                  .mapInPandas(features, "lang string, family string, grams array<double>")
                  .select("lang", "family", array_to_vector("grams").alias("features")).repartition(8))
    members: dict[str, list[str]] = {}
    for (language,) in sorted(rows.select("lang").distinct().collect()):
        members.setdefault(family_of(language), []).append(language)
    return LanguageModel(_fit(rows, "family", list(members)),
                         {f: _fit(rows.where(F.col("family") == f), "lang", own) for f, own in members.items()}, members)


def _decide(grams: np.ndarray, machines: list[Machine], classes: list[str]) -> tuple[str, float]:
    """The class that wins the most duels, and how sure its closest duel is (0.5 to 1)."""
    wins, closest = dict.fromkeys(classes, 0), dict.fromkeys(classes, 20.0)
    for m in machines:
        margin = float(grams @ m.weights) + m.intercept
        for name, own in ((m.first, margin), (m.second, -margin)):
            wins[name] += own > 0
            closest[name] = min(closest[name], own)
    best = max(classes, key=lambda c: (wins[c], closest[c]))
    return best, 1 / (1 + np.exp(-2 * closest[best]))


def predict(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The language of a text and a confidence from 0 to 1.

    They are ``und`` and 0 if it has no letter, or if the model knows no language.
    """
    if not model.members or not _is_written(text):
        return UNKNOWN, 0.0
    grams = trigram_frequencies(text)
    family, sure = _decide(grams, model.families, list(model.members))
    language, surer = _decide(grams, model.languages[family], model.members[family])
    return language, float(sure * surer)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter, and so is in some language."""
    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([_is_written(t) for t in texts], dtype=bool)
    return found(text)


def language_of(text: Column, model: LanguageModel) -> Column:
    """``predict`` as a column: a struct of lang_pred and score."""
    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(t, model) for t in texts], columns=["lang_pred", "score"])
    return identify(text)
