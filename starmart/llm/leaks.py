"""Benchmark passages in documents.

Only a stretch of text that shares a shingle with a benchmark item can contain
it, so each shared shingle proposes the window of the item's length in which it
would take the same place.  Shingles weigh the less the more items share them.
A window that holds enough of an item's weight holds one of its rarest shingles,
so the two meet on those.  Their SimHashes, in which the shingles vote by the
same weights, tell most chance meetings; the others are verified on the shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored

#: Fingerprint bits, and the most in which a window and its item may differ.  Unrelated ones differ in about 128;
#: those that share 0.8 of the item's weight in 40 to 75, give or take 7.
BITS, RADIUS = 256, 112


def words_of(text: Column) -> Column:
    """The words of a text in lower case; everything but letters, marks and digits parts them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def shingles_of(words: Column, width: int) -> Column:
    """The hash of the shingle that starts at each word; none if there are fewer than ``width`` words."""
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - (width - 1)))
    return F.coalesce(F.transform(starts, lambda at: F.xxhash64(*[F.get(words, at + (k - 1)) for k in range(width)])),
                      F.array().cast("array<long>"))


def simhash(shingles: Column) -> Column:
    """Each bit is the majority's among the hashes of weighted shingles (shingle, weight), as an array of 0 and 1.

    Votes count the root of the weight, so that the bits in which two sets differ follow the weight they share.
    """
    votes = F.transform(shingles, lambda s: F.struct(
        F.sqrt(s["weight"]).alias("vote"), F.array(*[F.xxhash64(s["shingle"], F.lit(k)) for k in range(BITS // 64)]).alias("bits")))
    return F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda bit: (F.aggregate(votes, F.lit(0.0), lambda n, v: n + v["vote"] * (
        2 * F.getbit(F.get(v["bits"], F.shiftright(bit, 6)), bit % 64).cast("int") - 1)) > 0).cast("int"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, similarity: float = 0.8, key: str = "doc_id",
               text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that contain benchmark items: doc_id, item_id, similarity, first_word.

    A document contains an item if some window of the item's length holds
    shingles of ``width`` words with at least ``similarity`` of the item's
    weight.  The best window counts, the first of several; ``first_word`` is
    its place, from 0.  Case and punctuation play no part.  An item of fewer
    than ``width`` words is too short to tell and never found, nor is one
    without text or id.  Rows without an id or text contain nothing, rows that
    repeat an id count as one document.
    """
    # The words are a column of their own, so that they are parted once and not for every shingle.
    items = stored(benchmark.where(F.col(item_key).isNotNull() & F.col(item_text).isNotNull())
                   .select(F.col(item_key).alias("item_id"), words_of(F.col(item_text)).alias("words"))
                   .select("item_id", F.monotonically_increasing_id().alias("row"), shingles_of(F.col("words"), width).alias("item"))
                   .withColumn("length", F.size("item"))).where("length > 0")
    wanted = (items.select("length", F.posexplode("item").alias("place", "shingle")).distinct())
    weights = (items.select("row", F.explode(F.array_distinct("item")).alias("shingle"))
               .groupBy("shingle").agg((1 / F.count("*")).alias("weight")))
    texts = (docs.where(F.col(key).isNotNull() & F.col(text).isNotNull())
             .select(F.col(key).alias("doc_id"), words_of(F.col(text)).alias("words"))
             .select("doc_id", shingles_of(F.col("words"), width).alias("own")))
    # Shared shingles, each with its place in the document.  (A plain explode would first filter on the
    # array's size, and so make it twice.)
    shared = stored(texts.select("doc_id", F.posexplode_outer("own").alias("at", "shingle"))
                    .join(weights, "shingle"))
    proposed = (shared.join(wanted, "shingle")
                .select("doc_id", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("first_word"), "length").distinct())
    # Only the benchmark's shingles count in a window: what was added to a passage doesn't hide it.
    # Windows meet their shingles by stretches of the document, however often it repeats one.
    stretch = lambda at: F.floor(at / 64)
    windows = (proposed.withColumn("stretch", F.explode(F.sequence(stretch(F.col("first_word")), stretch(F.col("first_word") + F.col("length") - 1))))
               .join(shared.withColumn("stretch", stretch(F.col("at"))), ["doc_id", "stretch"])
               .where("at >= first_word and at < first_word + length")
               .groupBy("doc_id", "first_word", "length").agg(F.collect_set(F.struct("shingle", "weight")).alias("window")))
    rated = stored(items.select("item_id", "row", "length", F.explode(F.array_distinct("item")).alias("shingle")).join(weights, "shingle"))
    own = Window.partitionBy("row")
    rarest = (rated.withColumn("total", F.sum("weight").over(own))
              .withColumn("rarer", F.sum("weight").over(own.orderBy(F.desc("weight"), "shingle").rowsBetween(Window.unboundedPreceding, 0)) - F.col("weight"))
              .where(F.col("rarer") <= (1 - similarity) * F.col("total") + 1e-9).select("row", "length", "shingle"))
    prints = (rated.groupBy("row").agg(F.collect_list(F.struct("shingle", "weight")).alias("item"))
              .select("row", simhash(F.col("item")).alias("item_print")))
    near = (windows.withColumn("print", simhash(F.col("window"))).withColumn("shingle", F.explode("window.shingle"))
            .join(rarest, ["length", "shingle"]).dropDuplicates(["doc_id", "row", "first_word"]).join(prints, "row")
            .where(F.aggregate(F.zip_with("print", "item_print", lambda a, b: F.abs(a - b)), F.lit(0), lambda n, x: n + x) <= RADIUS))
    each = near.select("doc_id", "row", "first_word", F.col("window.shingle").alias("window")).join(rated, "row")
    held = F.sum(F.when(F.array_contains("window", F.col("shingle")), F.col("weight")).otherwise(0.0))
    return (each.groupBy("doc_id", "item_id", "row", "first_word").agg((held / F.sum("weight")).alias("similarity"))
            .where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("back"))).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word")))
