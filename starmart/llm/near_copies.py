"""Near copies: documents whose sets of word shingles are alike.

The join finds every pair whose Jaccard similarity reaches a threshold, and
returns groups, not pairs:

1. A document's shingles are cut into as many words as two alike documents of
   its size can differ in shingles, plus some.  Each shingle XORs its hash into
   its word.  One differing shingle changes one word at most, so alike
   documents have equal words; with the fewest-shingled and the most crowded
   words left out there is still one.  Documents meet on equal words, within a
   band of sizes.  So a passage that many documents quote brings few together.
2. Where many documents meet, one leads and the others are compared with it
   alone; documents that meet on many words follow one leader.  A link that this does not show joins two documents that differ from
   the leader in the same shingle.  Those meet again on the rarest such
   shingles, under a leader of lower rank, until few or none meet.
3. The links' connected components are the groups.

So a group of any size costs a few comparisons per document, not one per pair, and no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored_tidily as stored
from starmart.llm.components import component_roots
from starmart.llm.shingles import mixed, shingle_set

_U = np.uint64
#: The lowest bits of a key number its band.
_BAND_BITS = 6
#: As many documents on a key are compared with each other at first; more are a crowd.
_FEW = 8


def _bands(largest: int) -> list[int]:
    """The largest size of each band, up to the band of ``largest``; sizes grow by half per band."""
    tops, top = [], 0
    while top < largest:
        top = (top + 1) * 3 // 2
        tops.append(top)
    return tops


def _words(top: int, percent: int) -> tuple[int, int, int]:
    """For sets of at most ``top`` shingles: how many can differ, and how many words to leave out as small and as crowded."""
    most = 2 * top * (100 - percent) // (100 + percent)
    spare = (most + 1) * 3 // 10
    return most, spare // 2, spare - spare // 2


def sketch_words(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys on which a set meets every other set that is ``percent`` similar.

    Two such sets of at most ``top`` shingles differ in ``most`` shingles or
    fewer.  Their sketches have ``most + 1 + small + crowded`` words, so
    ``small + crowded + 1`` words are equal, and those with the most shingles
    among them stay when each side leaves out its ``small`` words with the
    fewest.  That leaves ``crowded + 1`` (see ``_without_crowds``).
    """
    n, keys = len(shingles), []
    tops = _bands(n * 100 // percent)
    for band, top in enumerate(tops):
        most, small, crowded = _words(top, percent)
        if top < n or not most:  # sets that differ in nothing are copies
            continue
        width = most + 1 + small + crowded
        cut = np.searchsorted(shingles, np.arange(1, width, dtype=_U) * _U(2 ** 64 // width))
        cut = np.concatenate([[0], cut, [n]])
        running = np.concatenate([np.zeros(1, _U), np.bitwise_xor.accumulate(shingles)])
        words = running[cut[1:]] ^ running[cut[:-1]]
        kept = np.argsort(np.diff(cut), kind="stable")[small:]
        key = mixed(mixed(words[kept]) + _U(band << 32) + kept.astype(_U))
        keys.append(key >> _U(_BAND_BITS) << _U(_BAND_BITS) | _U(band))
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def _without_crowds(met: DataFrame, percent: int) -> DataFrame:
    """``met`` (key, node) with each set's rank, less the keys on which it meets the largest crowds.

    Two alike sets share more keys of a band than either leaves out there, and
    both leave out the most crowded first, so the least crowded one stays.
    """
    tops = _bands(1 << 34)
    spare = F.element_at(F.array(*[F.lit(_words(top, percent)[2]) for top in tops]), F.col("band") + 1)
    crowds = met.groupBy("key").agg(F.count("*").alias("crowd"))
    place = F.row_number().over(Window.partitionBy("node", "band").orderBy(F.desc("crowd"), "key"))
    # A set that meets many others on many words is central to its group and leads it.
    return (met.join(crowds, "key").withColumn("band", F.col("key").bitwiseAND((1 << _BAND_BITS) - 1).cast("int"))
            .withColumn("rank", F.sum("crowd").over(Window.partitionBy("node"))).withColumn("place", place)
            .where((F.col("crowd") <= _FEW) | (F.col("place") > spare)).select("key", "node", "rank"))


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """1024 bits, each the parity of the shingles hashed to it; a differing shingle flips one at most."""
    parity = np.bincount((shingles >> _U(54)).astype(np.int64), minlength=1024) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit id of a set; null-like sets without shingles are 0."""
    return int(mixed(shingles).sum(dtype=_U).astype(np.int64)) if len(shingles) else 0


def _compare(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Whether each set is linked with its leader, and which shingles it has more and less."""
    for rows in batches:
        linked, more, less, none = [], [], [], np.zeros(0, np.int64)
        for a, b, led in zip(rows["own"], rows["led_by"], rows["led"]):
            a, b = np.frombuffer(a, _U), np.frombuffer(b, _U)
            extra = np.setdiff1d(a, b, assume_unique=True)
            linked.append(100 * (len(a) - len(extra)) >= percent * (len(b) + len(extra)))
            more.append(extra.view(np.int64) if led else none)
            # What a set lacks matters only to one that has little beyond its leader (see _meet_again).
            near = 100 * (100 * len(a) - (100 + percent) * len(extra)) >= percent * percent * len(a)
            less.append(np.setdiff1d(b, a, assume_unique=True).view(np.int64) if led and near else none)
        yield pd.DataFrame({"node": rows["node"], "leader": rows["leader"], "rank": rows["rank"],
                            "led": rows["led"], "size": rows["own"].str.len() // 8, "linked": linked, "more": more, "less": less})


def _meet_again(compared: DataFrame, percent: int) -> DataFrame:
    """Keys for the links that comparisons with the leaders leave open.

    Say ``b`` and ``c`` are alike, ``b`` has no more shingles than ``c``, and
    one of them isn't linked with their leader.  If either has more shingles
    beyond the leader's than it can have beyond the other's, they share one of
    these, and so one of the rarest.  Else ``b`` is small enough (``fits``)
    for ``c`` (``room``), and they share one of the rarest shingles in which
    they differ from the leader either way.
    """
    size, extra = F.col("size"), F.size("more")
    undecided = (compared.groupBy("leader").agg(F.count("*").alias("n"), F.bool_and("linked").alias("all"))
                 .where("n > 1 and not all"))
    each = (compared.join(undecided, "leader", "left_semi")
            .withColumn("fits", F.when(extra * (100 + percent) <= size * (100 - percent), size))
            .withColumn("room", (100 * size - (100 + percent) * extra) / percent)
            .select("leader", "node", "rank", "linked", "size", "fits", "room", F.explode(F.concat(
                F.transform("more", lambda x: F.struct(x.alias("shingle"), F.lit(True).alias("extra"))),
                F.transform("less", lambda x: F.struct(x.alias("shingle"), F.lit(False).alias("extra"))))).alias("d"))
            .select("*", "d.shingle", "d.extra"))
    holders = Window.partitionBy("leader", "shingle")
    own = Window.partitionBy("leader", "node")
    placed = (each.withColumn("holders", F.count("*").over(holders))
              .withColumn("place", F.row_number().over(own.orderBy("holders", "shingle")))
              .withColumn("extras", F.sum(F.col("extra").cast("int")).over(own.orderBy("holders", "shingle")))
              .where("holders > 1"))
    beyond = placed.where(F.col("extra") & (F.col("extras") <= size * (100 - percent) / 100 + 1))
    either = (placed.where(F.col("place") <= size * (100 - percent) / percent + 1)
              .withColumn("smallest", F.min("fits").over(holders)).withColumn("roomiest", F.max("room").over(holders))
              .where("fits <= roomiest or room >= smallest"))
    key = lambda kind: F.xxhash64("leader", "shingle", F.lit(kind)).alias("key")
    return beyond.select(key("beyond"), "node", "rank", "linked").union(either.select(key("either"), "node", "rank", "linked"))


def _unsettled(met: DataFrame, roots: DataFrame) -> DataFrame:
    """The sets on keys where several groups meet, each with its ``group`` so far; within a group no link is missing."""
    on_key = Window.partitionBy("key")
    return (met.join(roots, "node", "left").withColumn("group", F.coalesce("root", "node")).drop("root")
            .withColumn("lowest", F.min("group").over(on_key)).withColumn("highest", F.max("group").over(on_key))
            .where("lowest != highest").select("key", "node", "rank", "group"))


def _common_leaders(crowded: DataFrame) -> DataFrame:
    """``crowded`` with ``top`` replaced by the leader that most sets on the key have elsewhere, too.

    Two sets need one leader in common, not one for each key that they share.
    Each set names the highest ``top`` of its keys, and a key takes the one
    named most.  It ranks no lower than any set on the key, so those that meet
    again do so under lower leaders.
    """
    named = crowded.withColumn("named", F.max("top").over(Window.partitionBy("node")))
    return named.withColumn("top", F.mode("named", True).over(Window.partitionBy("key"))).drop("named")


def _pairs(met: DataFrame, sketches: DataFrame, few: int, percent: int, first: bool) -> DataFrame:
    """The sets to compare: each with the leader where many meet, and with those of other groups where few do.

    Two of the latter whose parity bits differ in more places than linked sets
    can differ in shingles are passed over.
    """
    on_key = Window.partitionBy("key")
    met = (met.withColumn("crowd", F.count("*").over(on_key))
           .withColumn("top", F.max(F.struct("rank", "node")).over(on_key)))
    crowded = met.where(F.col("crowd") > few)
    led = (_common_leaders(crowded) if first else crowded).select("node", "rank", F.col("top.node").alias("leader"), F.lit(True).alias("led"))
    each = met.where(F.col("crowd") <= few)
    paired = (each.join(each.select("key", F.col("node").alias("leader"), F.col("group").alias("other")), "key")
              .where("node < leader and group != other").select("node", "rank", "leader", F.lit(False).alias("led")))
    pairs = (led.where("node != leader").union(paired).groupBy("node", "rank", "leader").agg(F.bool_or("led").alias("led"))
             .join(sketches.select("node", "size", "bits"), "node")
             .join(sketches.select(F.col("node").alias("leader"), F.col("size").alias("size_2"), F.col("bits").alias("bits_2")), "leader"))
    apart = F.aggregate(F.zip_with("bits", "bits_2", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, x: n + x)
    close = (100 + percent) * apart <= (100 - percent) * (F.col("size") + F.col("size_2"))
    return pairs.where(F.col("led") | close).select("node", "rank", "leader", "led")


def _sides(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs with both sets' shingles."""
    return (pairs.join(sets.select("node", F.col("shingles").alias("own")), "node")
            .join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("led_by")), "leader"))


def _groups(met: DataFrame, sketches: DataFrame, gather: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame | None:
    """The groups of linked sets among those that met: node and root, as ``component_roots`` gives them.

    ``met`` has a row per key and set on it (key, node, rank); the rank is
    fixed, and the set of highest rank leads.  Few sets on a key are compared
    with each other and are then done.  After each round a key whose sets are
    all in one group is done too, and sets of one group are no longer compared.
    What is few grows fourfold per round: a key that stays full round after
    round would cost as many comparisons under one leader after another, in
    far more rounds.
    """
    few, roots, sets, met = _FEW, None, None, met.withColumn("group", F.col("node"))
    while not met.isEmpty():
        pairs = stored(_pairs(met, sketches, few, percent, sets is None))
        if sets is None:  # later rounds compare only sets of the first
            sets = gather(pairs.select("node").union(pairs.select("leader")).distinct())
        # The first round compares the most sets by far; in two halves their shingles take half the disk.
        halves = [pairs] if roots is not None else [pairs.where(F.col("node") % 2 == 0), pairs.where(F.col("node") % 2 != 0)]
        compared = reduce(DataFrame.union, [stored(_sides(half, sets).mapInPandas(
            lambda batches: _compare(batches, percent),
            "node long, leader long, rank long, led boolean, size long, linked boolean, more array<long>, less array<long>")
            .where("led or linked")) for half in halves])
        if roots is not None and compared.isEmpty():
            break
        links = compared.where("linked").select(F.col("node").alias("a"), F.col("leader").alias("b"))
        roots = component_roots(links if roots is None else links.union(roots))
        few *= 4
        met = stored(_unsettled(_meet_again(compared.where("led"), percent), roots))
    return roots


def _sketch(batches: Iterator[pd.DataFrame], width: int, percent: int) -> Iterator[pd.DataFrame]:
    """The keys of each set among a task's texts, once however many copies of a text the task has."""
    seen: set[int] = set()
    for rows in batches:
        sets = {_set_id(s): s for s in (shingle_set(t, width) for t in rows["text"])}
        new = [n for n in sets if n not in seen]
        seen.update(new)
        keys = [sketch_words(sets[n], percent) for n in new]
        yield pd.DataFrame({"key": np.concatenate([np.zeros(0, np.int64), *keys]),
                            "node": np.repeat(np.array(new, np.int64), [len(k) for k in keys])})


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents are linked when their sets of ``width``-word shingles have at
    least ``percent`` of their union in common; ``component_id`` is the
    smallest id in a document's group, its own if it has no link.  Texts that
    are null, empty or blank have no shingles and no link.  A row with a null
    id belongs to its text's group but never names or links one.  Rows that
    repeat an id keep their rows.  Other columns play no part.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [shingle_set(t, width) for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                                "node": [_set_id(s) for s in sets], "bits": [parity_bits(s) for s in sets]})

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [shingle_set(t, width) for t in rows["text"]]
            yield pd.DataFrame({"node": [_set_id(s) for s in sets], "shingles": [s.tobytes() for s in sets]})

    measured = stored(docs.mapInPandas(measure, "doc_id long, n_shingles long, node long, bits array<long>"))
    on_key = Window.partitionBy("key")
    # Rows without an id link nothing, so their texts must not lead others.
    met = stored(docs.where("doc_id is not null").select("text").mapInPandas(lambda batches: _sketch(batches, width, percent), "key long, node long")
                 .withColumn("lowest", F.min("node").over(on_key)).withColumn("highest", F.max("node").over(on_key))
                 .where("lowest != highest").select("key", "node").distinct())
    met = stored(_without_crowds(met, percent))
    firsts = measured.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    sketches = stored(measured.join(met, "node", "left_semi").groupBy("node")
                      .agg(F.any_value("n_shingles").alias("size"), F.any_value("bits").alias("bits")))

    def gather_sets(nodes: DataFrame) -> DataFrame:
        wanted = firsts.join(nodes, "node", "left_semi").select(F.col("first_id").alias("doc_id"))
        return stored(docs.join(wanted, "doc_id", "left_semi").select("text")
                      .mapInPandas(gather, "node long, shingles binary").dropDuplicates(["node"]))

    roots = _groups(met, sketches, gather_sets, percent)
    if roots is None:
        groups = firsts.select("node", F.col("first_id").alias("component_id"))
    else:
        rooted = firsts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
        groups = rooted.join(least, "root").select("node", "component_id")
    alone = F.col("n_shingles") == 0
    return (measured.join(groups, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
