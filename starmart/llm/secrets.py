"""Secrets in texts, found through an index of trigrams.

Every rule is a regular expression.  The text it matches must contain certain
trigrams, which follow from the expression.  The index lists the documents of
each such trigram; intersecting its lists gives the documents in which a rule
can match at all, and only those are searched with it.  A rule that requires no
trigram is tried on every document.
"""

from __future__ import annotations

import re._constants as syntax
import re._parser as parser
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``group`` of a match must have ``least`` characters, or the match is dropped."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The rules for which counts and a digest are reported.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Further formats that services give their keys.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"[a-z]{2,10}://[A-Za-z0-9._-]+:[^\x20\x09-\x0D/@:]{6,}@"),
    Rule("code_host", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _literals(parts) -> list[tuple[str | None, ...]]:
    """The ways to match a parsed expression, each as its literal characters with None for any other text."""
    ways: list[tuple[str | None, ...]] = [()]
    for kind, value in parts:
        if kind is syntax.LITERAL:
            own = [(chr(value).lower(),)]
        elif kind is syntax.SUBPATTERN:
            own = _literals(value[-1])
        elif kind is syntax.BRANCH:
            own = [way for branch in value[1] for way in _literals(branch)]
        elif kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT):
            least, most, inner = value
            own = [(*way, None) for way in _literals(inner)] if least else [(None,)]
            if (least, most) == (0, 1):
                own = [(), *_literals(inner)]
        elif kind is syntax.AT:
            continue
        else:
            own = [(None,)]
        ways = [(*a, *b) for a, b in product(ways, own)]
    return ways


def trigram_query(pattern: str) -> list[set[str]]:
    """Sets of lower-case trigrams, one of which every matching text contains in full.

    Empty if some match needs no trigram.
    """
    query = []
    for way in _literals(parser.parse(pattern)):
        runs = "".join("\n" if c is None else c for c in way).split("\n")
        clause = {run[k:k + 3] for run in runs for k in range(len(run) - 2)}
        if clause not in query:
            query.append(clause)
    return query if all(query) else []


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The documents in which the rules with a trigram query can match: doc_id, kinds."""
    clauses = [(r.kind, k, t, len(clause)) for r in rules for k, clause in enumerate(trigram_query(r.pattern)) for t in sorted(clause)]
    trigrams = sorted({t for _, _, t, _ in clauses})
    low = docs.where("doc_id is not null").select("doc_id", F.lower("text").alias("low"))
    postings = low.select("doc_id", F.explode_outer(F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("low", t))).alias("trigram"))
    asked = docs.sparkSession.createDataFrame(clauses, "kind string, clause int, trigram string, needed int")
    return (postings.distinct().join(F.broadcast(asked), "trigram").groupBy("doc_id", "kind", "clause", "needed").count()
            .where("count = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches as (start, order, kind, end) in code points, from left to right."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    kept = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    matches = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("match"), kept.alias("kept"))
    empty = F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>")

    def step(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["gap"])
        end = start + F.length(m["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rule"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(
            F.length(m["kept"]) >= rule.least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    all_spans = F.aggregate(matches, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda done: done["spans"])
    return F.when(F.rlike(text, F.lit(rule.pattern)), all_spans).otherwise(empty)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES, more: tuple[Rule, ...] = MORE_RULES,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, ``n_<kind>`` per base rule, base_sha256, spans.

    A rule's matches don't overlap each other; matches of different rules may.
    Spans read ``kind:start:end`` in code points, by start and then in the
    rules' order.  ``base_sha256`` is the digest of the base rules' spans.  A
    null text has none.  Rows without an id cannot be indexed, so every rule is
    tried on them; rows that repeat an id are searched for what any of them may
    hold.
    """
    rules = (*base, *more)
    docs = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    indexed = [r.kind for r in rules if trigram_query(r.pattern)]
    rows = docs.join(candidates(docs, rules), "doc_id", "left") if indexed else docs.withColumn("kinds", F.array())
    found = {}
    for k, r in enumerate(rules):
        spans = _spans(F.col("text"), r, k)
        maybe = F.col("doc_id").isNull() | F.array_contains("kinds", r.kind)
        found[f"_{r.kind}"] = F.when(maybe, spans) if r.kind in indexed else spans
        found[f"_{r.kind}"] = F.coalesce(found[f"_{r.kind}"], F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>"))
    rows = rows.select("doc_id", *[c.alias(n) for n, c in found.items()])
    base_spans = _listed(F.concat(*[F.col(f"_{r.kind}") for r in base]))
    return rows.select("doc_id", *[F.size(f"_{r.kind}").cast("long").alias(f"n_{r.kind}") for r in base],
                       F.sha2(base_spans.cast("binary"), 256).alias("base_sha256"), _listed(F.concat(*found)).alias("spans"))
