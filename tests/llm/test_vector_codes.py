"""Vector codes against Lloyd's rounds over all parts in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starmart.llm.queries import vector_codes_of
from starmart.llm.vector_codes import learn_codebooks, usable

SCHEMA = "vec_id long, embedding array<float>, label int, part string"


def plain_rounds(vectors, parts, entries, rounds):
    """Codebooks, codes and errors of integer vectors in order of their ids."""
    books, codes, errors = [], [], 0
    for part in np.split(vectors, parts, axis=1):
        book = part[:entries].copy()
        for last in [False] * rounds + [True]:
            distance = ((part[:, None] - book[None]) ** 2).sum(2)
            nearest = distance.argmin(1)
            if not last:
                for e in set(nearest):
                    book[e] = part[nearest == e].sum(0) // (nearest == e).sum()
        books.append(book)
        codes.append(nearest)
        errors = errors + distance.min(1)
    return np.array(books), ["".join(f"{e:02x}" for e in c) for c in zip(*codes)], errors


def rows(n=600):
    dice = np.random.default_rng(5)
    centres = dice.normal(size=(9, 16))
    values = (centres[dice.integers(0, 9, n)] + dice.normal(size=(n, 16)) / 3).astype("float32")
    values[n // 3:n // 2] = values[1]  # many equal vectors
    return [(i * 3, [float(x) for x in v], int(i) % 4 if i % 5 else None, "x") for i, v in enumerate(values)]


def test_equals_plain_rounds(spark):
    good = rows()
    odd = [(1, None, 1, "x"), (2, [None] * 16, 1, "x"), (4, [float("nan")] * 16, 1, "x"), (5, [float("inf")] * 16, None, None),
           (7, [0.5] * 8, 1, "x"), (8, [], 1, "x")]
    table = spark.createDataFrame(good + odd, SCHEMA).repartition(5)
    found = {r.vec_id: r for r in vector_codes_of(table).collect()}
    whole = np.floor(np.array([r[1] for r in good]) * 4096).astype(np.int64)
    _, codes, errors = plain_rounds(whole, 8, 16, 6)
    assert {i: (r.code, r.error) for i, r in found.items()} == {r[0]: (c, e) for r, c, e in zip(good, codes, errors)}
    for label in (None, 0, 3):
        total = sum(e for r, e in zip(good, errors) if r[2] == label)
        assert {r.label_error for r, g in ((found[g[0]], g) for g in good) if g[2] == label} == {total}


def test_codebooks_of_few_and_repeated_ids(spark):
    good = rows(5)
    table = usable(spark.createDataFrame(good + good[:2], SCHEMA), "embedding", "vec_id", 4)
    whole = np.floor(np.array([r[1] for r in good + good[:2]]) * 4096).astype(np.int64)
    expected, _, _ = plain_rounds(whole, 4, 5, 3)
    assert (learn_codebooks(table, parts=4, rounds=3) == expected).all()


def test_without_usable_vectors(spark):
    assert vector_codes_of(spark.createDataFrame([], SCHEMA)).collect() == []
    assert vector_codes_of(spark.createDataFrame([(1, None, 1, "x")], SCHEMA)).collect() == []
    nameless = spark.createDataFrame([(None, [1.0] * 8, 1, "x")], SCHEMA)
    assert vector_codes_of(nameless).select("code", F.col("error")).collect() == [("00" * 8, 0)]
