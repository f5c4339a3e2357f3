"""Exact copies: the filters keep every count, and the groups match SQL."""

from pathlib import Path

import duckdb
import numpy as np

import starmart.llm
from starmart.llm.exact_copies import exact_copies, pack, summed, unpack
from tests.conftest import data_dir

SQL = (Path(starmart.llm.__file__).parent / "exact_copies.sql").read_text()


def test_filters_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 5, 3000):
        held, counts = summed(rng.integers(0, 2 ** 63, n, dtype=np.uint64) * np.uint64(2), rng.integers(1, 9, n))
        for bits in (1, 7, 12):
            back = unpack(*pack(held, counts, bits), bits)
            assert np.array_equal(back[0], held) and np.array_equal(back[1], counts)


def test_groups_match_sql(spark):
    path = data_dir("sf0.01") + "/documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    got = exact_copies(spark.read.parquet(path), slice_rows=100).collect()
    assert sorted(map(tuple, got)) == sorted(con.execute(SQL).fetchall())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(5, "a  b"), (2, "a\t\nb"), (7, "a b "), (None, "a b"), (8, None), (9, ""), (9, "")],
                                 "doc_id long, text string").selectExpr("*", "'x' digest")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(docs).collect()}
    assert got == {(5, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (7, 7, 1, True),
                   (8, 8, 3, True), (9, 8, 3, False)}
    assert exact_copies(docs.limit(0)).count() == 0
