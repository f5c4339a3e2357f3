"""Exact copies, found with counting quotient filters.

Every partition packs the fingerprints of its texts into filters, one per
slice of the hash space.  A filter splits a fingerprint into a quotient and a
remainder and stores only which quotients occur, where each one's run of
sorted remainders ends, the remainders, and a count for each.  The filters of
a slice merge without loss by merging their sorted remainders.  Fingerprints
counted once belong to unique texts; only the others are verified on the
digest of all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored

_U = np.uint64
_SCHEMA = "slice int, occupied binary, ends binary, remainders binary, counts binary"


def pack(fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> tuple[bytes, bytes, bytes, bytes]:
    """The filter of sorted distinct 64-bit fingerprints; the upper ``bits`` bits are the quotient."""
    quotients = fingerprints >> _U(64 - bits)
    occupied = np.zeros(1 << bits, bool)
    occupied[quotients.astype(np.int64)] = True
    ends = np.append(quotients[1:] != quotients[:-1], True)[:len(quotients)]
    remainders = fingerprints << _U(bits) >> _U(bits)
    return (np.packbits(occupied).tobytes(), np.packbits(ends).tobytes(), remainders.tobytes(),
            counts.astype(np.int64).tobytes())


def unpack(occupied: bytes, ends: bytes, remainders: bytes, counts: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a filter and their counts."""
    remainders, counts = np.frombuffer(remainders, _U), np.frombuffer(counts, np.int64)
    present = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, np.uint8), count=1 << bits)).astype(_U)
    ends = np.unpackbits(np.frombuffer(ends, np.uint8), count=len(remainders)).astype(np.int64)
    run = np.cumsum(ends) - ends
    return present[run] << _U(64 - bits) | remainders, counts


def summed(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, each with its total count."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1])[:len(fingerprints)])
    return fingerprints[first], np.add.reduceat(counts, first) if len(first) else counts


def _bits(n: int) -> int:
    """Quotient bits that leave about one fingerprint per quotient."""
    return min(max(n, 1).bit_length(), 28)


def repeated_fingerprints(rows: DataFrame, slices: int) -> DataFrame:
    """The values of ``rows.fingerprint`` that occur more than once: fingerprint, copies."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, counts = np.zeros(0, _U), np.zeros(0, np.int64)
        for batch in batches:
            new = batch["fingerprint"].to_numpy(np.int64).view(_U)
            held, counts = summed(np.concatenate([held, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
        part = (held % _U(slices)).astype(np.int64)
        for k in np.unique(part):
            own = held[part == k]
            yield pd.DataFrame([(int(k), *pack(own, counts[part == k], _bits(len(own))))],
                               columns=["slice", "occupied", "ends", "remainders", "counts"])

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        columns = zip(filters["occupied"], filters["ends"], filters["remainders"], filters["counts"])
        parts = [unpack(*f, _bits(len(f[2]) // 8)) for f in columns]
        held, counts = summed(*(np.concatenate(x) for x in zip(*parts)))
        return pd.DataFrame({"fingerprint": held[counts > 1].view(np.int64), "copies": counts[counts > 1]})

    return (rows.select("fingerprint").mapInPandas(build, _SCHEMA)
            .groupBy("slice").applyInPandas(merge, "fingerprint long, copies long"))


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", slice_rows: int = 1 << 20) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical once each run of ASCII white space
    is one space; a null text counts as empty.  The smallest id of a group
    stays.  Rows with a null id form groups like any other, but a null never
    names one unless its whole group has no id, and is kept only then.  Rows
    that repeat both id and text are all marked kept if their id is.  A filter
    slice holds about ``slice_rows`` fingerprints, so their number grows with
    the table and their size does not.
    """
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = stored(docs.select(F.col(key).alias("doc_id"), plain.alias("text"))
                  .select("doc_id", F.xxhash64("text").alias("fingerprint"), F.unhex(F.sha2("text", 256)).alias("digest")))
    repeated = repeated_fingerprints(rows, rows.count() // slice_rows + 1)
    suspects = rows.join(repeated, "fingerprint", "left_semi")
    groups = suspects.groupBy("digest").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    return (rows.join(groups, "digest", "left")
            .select("doc_id", F.coalesce("least", "doc_id").alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.coalesce("least", "doc_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
