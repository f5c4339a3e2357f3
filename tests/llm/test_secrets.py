"""Secret spans against Python's regular expressions; all secrets here are made up."""

import hashlib
import random
import re

from starmart.llm.secrets import BASE_RULES, MORE_RULES, find_secrets, trigram_query


def _expected(text, rules):
    spans = []
    for k, r in enumerate(rules):
        spans += [(m.start(), k, r.kind, m.end()) for m in re.finditer(r.pattern, text) if len(m[r.group]) >= r.least]
    return ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))


def test_trigram_queries():
    assert trigram_query("abcd(xyz|q)?") == [{"abc", "bcd"}, {"abc", "bcd", "cdx", "dxy", "xyz"}, {"abc", "bcd", "cdq"}]
    assert trigram_query("(ab|[0-9]+)c*") == [] and trigram_query("Foo[a-z]+bar") == [{"foo", "bar"}]


def test_spans_match_python(spark):
    rng = random.Random(3)
    parts = ["password", "Token", "api_key", "apikey", "secret", "=", ": ", '"', "abc123", "AKIA", "ABCDEFGH12345678", "é", "🙂", " ",
             "0123456789abcdef01234567", "-----BEGIN RSA PRIVATE KEY-----", "https://", "me:hidden77@", "host", "xoxb-", "ghp_" + "a1" * 18, "\n"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(1, 25)))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (None, 'token="abcdefgh"'), (1002, "x" * 200_000 + " secret=abcdefg " + "y" * 1000),
             (1003, "password=token : abcdefgh"), (1004, "secret=abcdefg"), (1004, "nothing")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as kinds", "2 as low")
    got = find_secrets(docs).collect()
    assert len(got) == len(rows)
    spans = sorted((r.doc_id or -1, r.spans, r.base_sha256, r.n_assign, r.n_access, r.n_hex) for r in got)
    expected = []
    for i, t in rows:
        base = _expected(t or "", BASE_RULES)
        expected.append((i or -1, _expected(t or "", BASE_RULES + MORE_RULES), hashlib.sha256(base.encode()).hexdigest(),
                         *[len(re.findall(rf"\b{r.kind}:", base)) for r in BASE_RULES]))
    assert spans == sorted(expected)
    assert find_secrets(docs.limit(0)).count() == 0
