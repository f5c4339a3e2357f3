"""Token counts: an exact round trip through flat files, cut into blocks of any size."""

import random

import numpy as np
import pytest

from starmart.llm.token_counts import count_tokens, read_token_files


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_round_trip(spark, tmp_path, block):
    rng = random.Random(block)
    expected = []
    for name in "abc":
        sizes = [rng.choice([0, 0, 1, 5, 40]) for _ in range(30)]
        ids, at = [], 0
        for n in sizes:
            expected.append((name, at, n, True))
            ids += [rng.randrange(9) for _ in range(n)] + [9]
            at += n + 1
        if name == "b":
            ids += [1, 2]
            expected.append((name, at, 2, False))
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    (tmp_path / "empty").write_bytes(b"")
    got = count_tokens(read_token_files(spark, str(tmp_path), block_ids=block), separator=9).collect()
    assert sorted((r.file.rsplit("/", 1)[1], *r[1:]) for r in got) == sorted(expected)


def test_no_blocks(spark):
    blocks = spark.createDataFrame([("f", 0, None)], "file string, offset long, ids binary")
    assert count_tokens(blocks, 9).count() == 0 and count_tokens(blocks.limit(0), 9).count() == 0


def test_one_file_is_read_by_several_tasks(spark, tmp_path):
    ids = np.tile(np.array([1, 2, 3, 9], "<u2"), 5000)
    (tmp_path / "a b%20c").write_bytes(ids.tobytes())
    blocks = read_token_files(spark, str(tmp_path), block_ids=1000, task_bytes=4000)
    assert blocks.rdd.getNumPartitions() == 10 and blocks.count() == 20
    counted = count_tokens(blocks.selectExpr("*", "1 as begin", "2 as stop").union(blocks.selectExpr("'copy'", "offset", "ids", "1", "2")), 9)
    assert {tuple(r) for r in counted.groupBy("n_tokens", "ended").count().collect()} == {(3, True, 10_000)}
