"""Mixing of sources to target weights that change over the training run.

Each source has a weight at the start and at the end of training, and the
weight moves in a straight line between them.  Its integral is the source's
share of all words.  A source's documents stand in hash order, over and over;
the document that begins after ``n`` words of its source is due when the
source's cumulative demand reaches ``n``.  Solving for that time gives each
document its training position, and sorting by position gives the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import running_total


def _source_key(source: Column) -> Column:
    """A source name that is never null; the null source has a key of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def cycling_schedule(docs: DataFrame, source: str = "source") -> DataFrame:
    """A schedule for every source of ``docs``: source, start_weight, end_weight.

    In code point order, null last, the sources weigh 1, 2, 3 and again 1 on
    average.  The lightest fade out over the run and the heaviest grow.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = (place % 3 + 1).cast("double")
    lean = F.lit(2.0) - weight / 2
    return (docs.select(F.col(source).cast("string").alias("source")).distinct()
            .select("source", (weight * lean).alias("start_weight"), (weight * (2 - lean)).alias("end_weight")))


def source_targets(sizes: DataFrame, schedule: DataFrame, max_epochs: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has a row per source (_source, source_size).  The sources share
    the sum of all sizes by weight; none gets more than ``max_epochs`` times
    its size, and what it leaves goes to the others by weight.  In order of
    size per weight the full sources come first, so one pass of running sums
    over the few rows finds them.
    """
    weights = schedule.select(_source_key(F.col("source")).alias("_source"), "start_weight", "end_weight")
    everything = Window.partitionBy()
    before = Window.orderBy("_fill", "_source").rowsBetween(Window.unboundedPreceding, -1)
    rows = (sizes.join(weights, "_source")
            .withColumn("_weight", (F.col("start_weight") + F.col("end_weight")) / 2)
            .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("_fill", F.col("_cap") / F.col("_weight")))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    rows = rows.withColumn("_level", left / weight_left)
    level = F.max(F.when(F.col("_fill") > F.col("_level"), F.col("_level"))).over(everything)
    target = F.when(F.col("_fill") <= F.col("_level"), F.col("_cap")).otherwise(F.col("_weight") * level)
    return rows.select("_source", "source_size", "start_weight", "end_weight", target.alias("target"))


def _due(share: Column, start: Column, end: Column) -> Column:
    """When a linear weight from ``start`` to ``end`` has given ``share`` of its integral (both 0 to 1)."""
    need = share * (start + end) / 2
    return F.when(share <= 0, F.lit(0.0)).otherwise(
        2 * need / (start + F.sqrt(F.greatest(start * start + 2 * (end - start) * need, F.lit(0.0)))))


def mix(docs: DataFrame, schedule: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
        max_epochs: float = 3.0) -> DataFrame:
    """How much of each document the mix takes, and when.

    Returns every row of ``docs`` as the struct ``row`` with ``size``,
    ``source_size`` and ``target`` of its source, ``taken`` (words taken,
    repeats counted: the run may end within a document) and ``positions``, the
    times between 0 and 1 at which the document begins.  A document that is
    never reached, or has no words, has none.  Null sources form one source.
    Sources that ``schedule`` does not name are left out.
    """
    rows = docs.select(F.struct("*").alias("row"), size.alias("size"), _source_key(F.col(source)).alias("_source"),
                       F.xxhash64(F.lit("mix"), F.col(key)).alias("_order"))
    sizes = rows.groupBy("_source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, schedule, max_epochs)
    placed = running_total(rows, ["_source"], "_order", "size", "_offset", ties=("size",)).join(targets, "_source")
    wanted = F.round("target").cast("long")
    full = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0).cast("long")
    rest = wanted - F.col("_full") * F.col("source_size") - F.col("_offset")
    begins = F.when(F.col("size") > 0, F.col("_full") + (F.col("_rest") > 0).cast("long")).otherwise(0)
    position = lambda k: _due((F.col("_offset") + k * F.col("source_size")) / F.col("target"),
                              F.col("start_weight"), F.col("end_weight"))
    return (placed.withColumn("_full", full).withColumn("_rest", rest).withColumn("_begins", begins)
            .select("row", "size", "source_size", "target",
                    (F.col("_full") * F.col("size")
                     + F.greatest(F.lit(0), F.least(F.col("size"), F.col("_rest")))).alias("taken"),
                    F.when(F.col("_begins") > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.col("_begins") - 1),
                                                             position))
                    .otherwise(F.array().cast("array<double>")).alias("positions")))


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for each time a document begins, sorted by training position."""
    return (mixed.select("row", F.explode("positions").alias("_position"))
            .orderBy("_position", F.xxhash64("row")).select("row.*"))
