"""Product codes for vectors: a byte per part of a vector names the nearest entry of the part's codebook.

The codebooks are learned by Lloyd's rounds over resident members.  Every part
of every vector is a member of one entry and lives in the partition of its
position, its entry and a salt, so no entry, however popular, is one task's
work.  In a round each partition sums the members that stay with their entry.
Only parts that change their entry travel, with those sums, to the partition
of their new entry, and the sums of what arrived give the new codebook.
Stored members are never rewritten: a part that has left is told by the
codebooks since, of which there is one small array per round.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import shared_folder
from starmart.sources.layers import FileSystem

#: Components are whole numbers of this part of one.
SCALE = 4096
#: Larger components are taken as this, so that squared distances fit into 64 bits.
LIMIT = 1 << 27
_MEMBERS = "position int, entry int, salt int, n long, part array<long>"


def whole(vector: Column) -> Column:
    """A vector in whole units of 1 / SCALE, rounded down; null if it is null or has a component that is no finite number."""
    value = lambda x: x.cast("double")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(value(x)) == float("inf")))
    limited = lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(value(x) * SCALE))).cast("long")
    return F.when(~bad, F.transform(vector, limited))


def nearest(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part its nearest entry (the first of equals) and the squared distance; ``books`` has each part's entries."""
    best = ((parts - books[..., 0, :]) ** 2).sum(-1)
    entry = np.zeros(best.shape, np.int64)
    for e in range(1, books.shape[-2]):
        distance = ((parts - books[..., e, :]) ** 2).sum(-1)
        closer = distance < best
        entry[closer], best[closer] = e, distance[closer]
    return entry, best


def _batch(position, entry, salt, n, parts: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.broadcast_to(x, len(parts)), t) for x, t in
         ((position, pa.int32()), (entry, pa.int32()), (salt, pa.int32()), (n, pa.int64()))]
        + [pa.ListArray.from_arrays(pa.array(offsets), pa.array(parts.reshape(-1), pa.int64()))],
        names=["position", "entry", "salt", "n", "part"])


def _split(batches: Iterator[pa.RecordBatch], book: np.ndarray, salts: int) -> Iterator[pa.RecordBatch]:
    """The parts of whole vectors as members of their nearest entries."""
    seen = 0
    for batch in batches:
        vectors = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, book.shape[0], -1)
        entries, _ = nearest(vectors, book[None])
        salt = (seen + np.arange(batch.num_rows)) % salts
        seen += batch.num_rows
        for p in range(book.shape[0]):
            yield _batch(p, entries[:, p], salt, 0, np.ascontiguousarray(vectors[:, p]))


def _visit(batches: Iterator[pa.RecordBatch], books: Sequence[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One round over stored members: those that change their entry, and the sums of those that stay.

    A member was stored under codebook number ``since``; one that a later
    codebook but the last put elsewhere has left before this round.
    """
    sums, counts = np.zeros(books[0].shape, np.int64), np.zeros(books[0].shape[:2], np.int64)
    for batch in batches:
        position, entry, salt, since = (batch.column(c).to_numpy() for c in ("position", "entry", "salt", "since"))
        parts = batch.column("part").flatten().to_numpy().reshape(batch.num_rows, -1)
        here = np.arange(batch.num_rows)
        for number, book in enumerate(books[:-1]):
            later = since[here] < number
            if later.any():
                stays = nearest(parts[here], book[position[here]])[0] == entry[here]
                here = here[stays | ~later]
        now, _ = nearest(parts[here], books[-1][position[here]])
        moves = now != entry[here]
        gone, kept = here[moves], here[~moves]
        yield _batch(position[gone], now[moves], salt[gone], 0, parts[gone])
        np.add.at(sums, (position[kept], entry[kept]), parts[kept])
        np.add.at(counts, (position[kept], entry[kept]), 1)
    position, entry = np.nonzero(counts)
    yield _batch(position, entry, 0, counts[position, entry], sums[position, entry])


def _updated(arrived: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebook of the means of what arrived, rounded down; entries without members stay.

    One row per entry comes to the driver.  A member has ``n`` 0 and counts once.
    """
    width = book.shape[2]
    sums = arrived.groupBy("position", "entry").agg(
        F.sum(F.greatest("n", F.lit(1))).alias("n"), F.array(*[F.sum(F.col("part")[i]) for i in range(width)]).alias("part"))
    book = book.copy()
    for row in sums.collect():
        book[row.position, row.entry] = [total // row.n for total in row.part]
    return book


def _first_entries(vectors: DataFrame, key: str, parts: int, entries: int) -> np.ndarray:
    """The first codebook: the parts of the vectors with the smallest ids, one per id.

    A scan keeps only the next few rows; further ones are needed only where ids repeat.
    """
    ids: list[int] = []
    while len(ids) < entries:
        rest = vectors.where(F.col(key) > ids[-1]) if ids else vectors.where(F.col(key).isNotNull())
        more = sorted({r[0] for r in rest.select(key).orderBy(key).limit(entries - len(ids)).collect()})
        if not more:
            break
        ids += more
    rows = vectors.where(F.col(key).isin(ids)).groupBy(key).agg(F.min("_whole").alias("v")).orderBy(key).collect()
    if not rows:
        return np.zeros((parts, 1, 0), np.int64)
    return np.array([r.v for r in rows], np.int64).reshape(len(rows), parts, -1).transpose(1, 0, 2)


def usable(vectors: DataFrame, vector: str, key: str, parts: int = 8) -> DataFrame:
    """The vectors that can be coded, with ``_whole``, their components as whole numbers.

    Null vectors and those with a null or non-finite component are dropped, as
    are vectors of another length than that of the smallest id, which no
    codebook fits.  That length must be a multiple of ``parts``.
    """
    kept = vectors.withColumn("_whole", whole(F.col(vector))).where("_whole is not null")
    length = kept.agg(F.min_by(F.size("_whole"), key), F.max(F.size("_whole"))).first()
    length = length[1] if length[0] is None else length[0]
    if length is not None and length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    return kept if length is None else kept.where(F.size("_whole") == length)


def learn_codebooks(vectors: DataFrame, key: str = "vec_id", parts: int = 8, entries: int = 16, rounds: int = 6,
                    salts: int = 256) -> np.ndarray:
    """Codebooks (part, entry, component) for ``vectors``, a result of ``usable``.

    They start from the ``entries`` smallest ids (fewer if there are fewer) and
    take ``rounds`` rounds of assigning every part to its nearest entry (the
    first of equals) and moving each entry to the mean of its parts, rounded
    down.  All arithmetic is in whole numbers, so every run gives the same
    codebooks.  Repeated rows count each time.  Rows without an id take part
    but start no entry; if no row has an id, the codebooks are empty.
    """
    spark = vectors.sparkSession
    book = _first_entries(vectors, key, parts, entries)
    if not book.size:
        return book
    folder = f"{shared_folder(spark)}/vector-codes-{uuid.uuid4().hex[:12]}"
    arriving = vectors.select("_whole").mapInArrow(lambda b, first=book: _split(b, first, salts), _MEMBERS)
    books = [book]
    for number in range(rounds):
        if number:
            stored = [spark.read.parquet(f"{folder}/{i}").where("n = 0").withColumn("since", F.lit(i)) for i in range(number)]
            arriving = reduce(DataFrame.union, stored).mapInArrow(lambda b, known=tuple(books): _visit(b, known), _MEMBERS)
        arriving.repartition("position", "entry", "salt").write.parquet(f"{folder}/{number}")
        books.append(_updated(spark.read.parquet(f"{folder}/{number}"), books[-1]))
    FileSystem(spark).remove_tree(folder)
    return books[-1]


def code_of(vector: Column, codebooks: np.ndarray) -> Column:
    """A struct for a vector in whole numbers: ``code``, two hexadecimal digits per part, and ``error``, its squared distance."""
    @F.pandas_udf("code string, error long")
    def encode(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors) or not codebooks.size:
            return pd.DataFrame({"code": ["00" * len(codebooks)] * len(vectors), "error": [0] * len(vectors)})
        entry, distance = nearest(np.stack(vectors.to_list()).reshape(len(vectors), len(codebooks), -1), codebooks[None])
        return pd.DataFrame({"code": [e.tobytes().hex() for e in entry.astype(np.uint8)], "error": distance.sum(1)})
    return encode(vector)
