"""Benchmark items planted in texts, whole and with a word changed."""

import random

from starmart.llm.leaks import find_leaks


def test_planted_items(spark):
    rng = random.Random(8)
    vocabulary = [f"w{k}é" for k in range(400)]
    say = lambda n: rng.choices(vocabulary, k=n)
    items = [(k, say(rng.randrange(12, 60))) for k in range(30)]
    benchmark = [(k, " ".join(w)) for k, w in items] + [(100, None), (101, ""), (102, "too short"), (None, "w1 w2 w3 w4 w5 w6")]
    docs, expected = [], set()
    for i in range(300):
        words = say(rng.randrange(0, 300))
        if i % 3 == 0:
            k, own = rng.choice(items)
            own = list(own)
            if i % 2 and len(own) > 35:
                own[len(own) // 2] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = own
            expected.add((i, k, at))
        docs.append((i, (", " if i % 4 else "\n").join(words).upper()))
    docs += [(900, None), (901, ""), (None, benchmark[0][1]), (902, " ".join([benchmark[1][1]] * 400)), (903, benchmark[2][1]), (903, "x")]
    expected |= {(902, 1, 0), (903, 2, 0)}
    rows = find_leaks(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as own"),
                      spark.createDataFrame(benchmark, "item_id long, text string"))
    got = rows.collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in got} == expected and len(got) == len(expected)
    assert all(0.8 <= r.similarity <= 1.0001 for r in got)
    assert rows.limit(0).count() == 0
    empty = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), empty).count() == 0


def test_own_part_of_items_with_a_common_template(spark):
    template = " ".join(f"t{k}" for k in range(40))
    own = {i: " ".join(f"i{i}w{k}" for k in range(44)) for i in range(60)}
    benchmark = spark.createDataFrame([(i, f"{template} {text}") for i, text in own.items()], "item_id long, text string")
    docs = spark.createDataFrame([*own.items(), (99, template)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(i, i) for i in own}
