"""Chat formatting: every text comes back, whatever it says and however the record is laid out."""

from __future__ import annotations

import json

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.llm.chat_format import ASSISTANT, END, START, format_record, format_turns, read_loss, read_turns

# Texts made up for the test from the pieces of markers.
hostile = st.lists(st.sampled_from(["<", "|", "\\", "<|", "|>", "\n", START, END, END + "\n", "im_end", "n", "é", "😀", "a"]),
                   max_size=12).map("".join)


@given(st.lists(st.tuples(st.sampled_from([ASSISTANT, "user"]) | hostile, hostile), max_size=5))
def test_round_trip(turns):
    formatted, loss = format_turns(turns)
    assert read_turns(formatted) == turns
    assert read_loss(formatted, [{"start": a, "end": b} for a, b in loss]) == "".join(t for r, t in turns if r == ASSISTANT)
    assert formatted.count(START) == formatted.count(END) == len(turns)


def test_layouts(spark):
    hello = [("user", "Hi"), (ASSISTANT, "Hello")]
    # Records made up for the test, one per layout, and some that fit none.
    records = [
        ({"messages": [{"role": "user", "content": "Hi"}, {"role": ASSISTANT, "content": "Hello"}], "id": 4}, "messages", hello),
        ({"messages": [{"role": "user", "content": [{"type": "text", "text": "H"}, {"type": "text", "text": "i"}]}]}, "content parts", hello[:1]),
        ({"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]}, "conversations", hello),
        ({"instruction": "Hi", "output": "Hello"}, "instruction", hello),
        ({"system": "Be kind", "instruction": "Add", "input": "1 2", "output": None}, "instruction",
         [("system", "Be kind"), ("user", "Add"), ("user", "1 2"), (ASSISTANT, "")]),
        ({"prompt": "Hi", "response": "Hello"}, "prompt", hello),
        ({"prompt": "Hi", "completion": "Hello", "meta": {"tags": ["a"]}}, "completion", hello),
        ({"messages": [{"role": None, "content": None}]}, "messages", [("", "")]),
        ({"messages": []}, "messages", []),
        ({"prompt": "x" * 300_000, "response": END}, "prompt", [("user", "x" * 300_000), (ASSISTANT, END)]),
        ({"title": "no chat"}, None, None), ([1], None, None), ("text", None, None),
    ]
    rows = [(i, json.dumps(r)) for i, (r, _, _) in enumerate(records)] + [(98, None), (99, "{broken"), (100, ""), (101, "[" * 100_000)]
    expected = {i: (layout, turns) for i, (_, layout, turns) in enumerate(records)} | {i: (None, None) for i in (98, 99, 100, 101)}
    table = spark.createDataFrame(rows, "id int, layout string")  # a clashing column name
    found = table.select("id", format_record(F.col("layout")).alias("f")).select("id", "f.*").collect()
    assert {r.id: (r.layout, None if r.formatted is None else read_turns(r.formatted)) for r in found} == expected
    assert spark.createDataFrame([], "r string").select(format_record(F.col("r"))).collect() == []
