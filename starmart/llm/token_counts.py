"""Token counts of the documents in flat token files.

Such a file is nothing but token ids, with a separator id after each document,
and has no index.  It is searched in blocks: each block finds its separators at
once, and a running maximum over the blocks' last separators tells where the
document that a block begins in started.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored


def file_system_of(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or address, and the path there."""
    local = path.removeprefix("file:")
    return FileSystem.from_uri(path) if "://" in local else (LocalFileSystem(), "/" + local.lstrip("/"))


def read_token_files(spark: SparkSession, path: str, id_bytes: int = 2, block_ids: int = 1 << 20,
                     task_bytes: int = 128 << 20) -> DataFrame:
    """Blocks of every file that ``path`` names: file, offset (in ids), ids.

    Files may have any size: only their lengths are listed, and each task
    reads about ``task_bytes`` of them, one block at a time.  A file of no ids
    has no blocks.  Tasks open the files themselves, so these must be in a
    store that Arrow reads (a shared disk, HDFS, S3, GCS).
    """
    size = id_bytes * block_ids
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(math.ceil(total / task_bytes), min(math.ceil(total / size), spark.sparkContext.defaultParallelism), 1)
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long"))).alias("at"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for file, at in zip(rows["path"], rows["at"]):
                system, place = file_system_of(file)
                with system.open_input_file(place) as f:
                    yield pd.DataFrame({"file": [file], "offset": [at // id_bytes], "ids": [f.read_at(size, at)]})

    return ranges.repartition(tasks).mapInPandas(read, "file string, offset long, ids binary")


def count_tokens(blocks: DataFrame, separator: int, id_bytes: int = 2) -> DataFrame:
    """One row per document: file, first_token, n_tokens, ended.

    ``blocks`` are the stretches of each file (file, offset, ids), cut anywhere
    and in any order; ids are little-endian and unsigned.  The separator does
    not count; between two there is a document of 0 tokens.  Tokens after a
    file's last separator are a document that has not ``ended``.  Null or empty
    blocks have no tokens.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for file, offset, ids in zip(rows["file"], rows["offset"], rows["ids"]):
                ids = np.frombuffer(ids or b"", f"<u{id_bytes}")
                ends = np.flatnonzero(ids == separator) + offset
                # The first row stands for the block: its document began earlier.
                first = pd.DataFrame({"file": [file], "begin": [None], "end": [ends[0] if len(ends) else None],
                                      "last": [ends[-1] if len(ends) else None], "stop": [offset + len(ids)]})
                within = pd.DataFrame({"file": file, "begin": ends[:-1] + 1, "end": ends[1:], "last": None, "stop": None})
                for part in (first, within):
                    yield part.astype({c: "Int64" for c in ("begin", "end", "last", "stop")})

    found = stored(blocks.select("file", "offset", "ids").mapInPandas(scan, "file string, begin long, end long, last long, stop long"))
    heads = found.where("stop is not null")
    before = Window.partitionBy("file").orderBy("stop").rowsBetween(Window.unboundedPreceding, -1)
    stitched = heads.withColumn("begin", F.coalesce(F.max("last").over(before) + 1, F.lit(0))).where("end is not null")
    rest = (heads.groupBy("file").agg(F.coalesce(F.max("last") + 1, F.lit(0)).alias("begin"), F.max("stop").alias("end"))
            .where("end > begin"))
    document = lambda rows, ended: rows.select("file", F.col("begin").alias("first_token"),
                                               (F.col("end") - F.col("begin")).alias("n_tokens"), F.lit(ended).alias("ended"))
    return document(found.where("begin is not null"), True).union(document(stitched, True)).union(document(rest, False))
