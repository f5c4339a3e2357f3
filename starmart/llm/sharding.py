"""Placement of documents on shards by a weighted hash tree.

The shards hang in a tree of regions and racks.  A document descends it: at
each level every child draws ``-ln(u) / weight`` with ``u`` hashed from the
document's key and the child's name, and the smallest draw wins.  A child wins
in proportion to its weight, and a draw depends on nothing but the key, the
child and its weight.  So when a weight changes, documents move only into or
out of the subtree whose weight changed.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import running_total


class Shard(NamedTuple):
    """A leaf of the tree; ``weight`` is its share of the documents."""
    region: str
    rack: str
    number: int
    weight: float = 1.0


def shard_tree(regions: int = 2, racks: int = 3, shards: int = 4) -> list[Shard]:
    """Equal shards, numbered from 0: ``regions`` x ``racks`` x ``shards``."""
    return [Shard(f"r{r}", f"k{k}", (r * racks + k) * shards + s)
            for r in range(regions) for k in range(racks) for s in range(shards)]


def with_one_more(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with a further shard in a region of its own.

    No existing subtree changes its weight, so documents move only into the
    new shard.
    """
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(f"own{number}", "k0", number, weight)]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number of a document key; a null key is placed like any other value."""
    children: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for s in tree:
        if s.weight > 0:
            path = ["", s.region, f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.number}"]
            for parent, child in zip(path, path[1:]):
                children[parent][child] += s.weight
    if not children:
        raise ValueError("a tree needs a shard with a weight above 0")
    nodes = F.create_map(*[x for parent, own in children.items() for x in (
        F.lit(parent), F.array(*[F.struct(F.lit(c).alias("node"), F.lit(float(w)).alias("weight"))
                                 for c, w in own.items()]))])
    key = F.coalesce(key.cast("string"), F.lit("\0"))

    def draw(child: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, child["node"]), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        return F.struct((-F.log(u) / child["weight"]).alias("draw"), child["node"].alias("node"))

    at = F.lit("")
    for _ in ("region", "rack", "shard"):
        at = F.array_min(F.transform(F.element_at(nodes, at), draw))["node"]
    return F.element_at(F.split(at, "/"), -1).cast("int")


def place_documents(docs: DataFrame, tree: list[Shard], grown: list[Shard],
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its shard and its place in that shard.

    ``slot`` counts from 0 without gaps in each shard, in hash order of the
    keys; ``grown_shard`` is the shard under the tree ``grown``.  ``size`` is
    the text's UTF-8 bytes plus 8 for its key.  A null text has no bytes (size
    8, checksum 0); null and repeated keys are placed like any other, each row
    with a slot of its own.  Further columns of ``docs`` play no part.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), tree).alias("shard"),
        shard_of(F.col(key), grown).alias("grown_shard"),
        F.xxhash64(F.lit("slot"), F.col(key)).alias("_order"),
        F.lit(1).cast("long").alias("_one"))
    placed = running_total(rows, ["shard"], "_order", "_one", "slot", ties=("doc_id", "text_crc32", "size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
