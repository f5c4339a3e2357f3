"""The main text of a web page.

A page is a row of words and tags.  Words score for being content and tags
against it; the contiguous stretch with the highest sum is the content, and one
pass finds it.  How much a word and each tag count is learned from pages that
mark their own content with ``<article>`` or ``<main>``.  Elements that are
never content (menus, forms) are left out wherever they are.  Those that only a
class, id or role calls an advert, comments or the like are judged apart, at a
tenth of the score: they are the content only where the rest has next to none.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<(/?)([a-z][a-z0-9:-]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.I | re.S)
_HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that hold the content where a page marks it.
CONTENT = {"article", "main"}
#: Elements that never hold content; a header within marked content holds its title and stays.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Names in a class, id or role that speak against any element.
ASIDE_HINTS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "notification", "pagination", "popup", "promo", "promotion",
    "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
}
#: Words that may stand beside these in a name: ``site-footer`` is a footer, but ``has-sidebar`` is no sidebar.
BESIDE_HINTS = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "inner", "item", "items", "left",
    "links", "list", "main", "page", "posts", "primary", "right", "secondary", "section", "site", "top", "widget", "wrap", "wrapper",
}
#: Words that tell an advert, comments or the like in any name (``user-comments``, ``adSlot``) ...
TELLING = {
    "ad", "ads", "adsbygoogle", "advert", "advertisement", "advertising", "adverts", "comment", "comments", "cookie", "cookies",
    "disqus", "newsletter", "promo", "promoted", "promotion", "replies", "sponsor", "sponsored", "subscribe",
}
#: ... unless the name states how something else looks or behaves: ``comments-open``, ``no-ads``.
STATES = {
    "active", "closed", "count", "disabled", "enabled", "free", "has", "hidden", "is", "no", "not", "off", "on", "open", "show",
    "supports", "with", "without",
}
#: What a score counts within an element with such a name.
HINTED = 0.1
#: Elements within a line of text; any other tag ends a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
WORD = "word"


def _is_aside(name: str, inside: int) -> bool:
    return name in ASIDE and not (name == "header" and inside)


def _is_hinted(attributes: str) -> bool:
    """Whether a name in a class, id or role has a telling word, or is a hint, alone or with words that change nothing."""
    for hint in _HINT.finditer(attributes):
        for name in "".join(hint.groups("")).split():
            words = {w for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if w}
            if words & TELLING and not words & STATES or words & ASIDE_HINTS and words <= ASIDE_HINTS | BESIDE_HINTS:
                return True
    return False


def _leveled_tokens(page: str | None) -> Iterator[tuple[str, str, bool, int]]:
    """As ``tokens``, with the number of hinted elements around each; the texts in these are returned too."""
    page = page or ""
    at, inside, aside, depth = 0, 0, "", 0
    hinted: list[list] = []  # the name of each open hinted element, and how many of that name are open in it
    for m in _TOKEN.finditer(page):
        if m.start() > at and not aside:
            yield page[at:m.start()], "", inside > 0, len(hinted)
        at = m.end()
        name = (m[3] or m[6] or "").lower()
        if not name:
            continue
        closing, attributes = bool(m[2] or m[5]), m[4] or m[7] or ""
        if aside:
            if name == aside and not attributes.endswith("/"):
                depth += -1 if closing else 1
            # Content or the body begins or ends: the element was never closed.
            if depth and not (name in CONTENT or name == "body"):
                continue
            aside = ""
            if not depth:
                continue
        if name in CONTENT or name in ("html", "body"):
            hinted.clear()  # never closed, or all around the content
        elif hinted and name == hinted[-1][0] and closing:
            hinted[-1][1] -= 1
            if not hinted[-1][1]:
                hinted.pop()
                continue
        if name in CONTENT:
            inside = max(0, inside + (-1 if closing else 1))
            yield "", name, False, 0
        elif not closing and name not in VOID and _is_aside(name, inside):
            aside, depth = name, 1
            yield "", "", inside > 0, len(hinted)
        elif not closing and name not in VOID and name not in ("html", "body") and attributes and _is_hinted(attributes):
            yield "", "", inside > 0, len(hinted)
            hinted.append([name, 1])
        else:
            if hinted and name == hinted[-1][0] and not closing and not attributes.endswith("/"):
                hinted[-1][1] += 1
            yield "", name, inside > 0, len(hinted)
    if at < len(page) and not aside:
        yield page[at:], "", inside > 0, len(hinted)


def tokens(page: str | None) -> Iterator[tuple[str, str, bool]]:
    """The page's texts and tags in order: (text, "", in content) or ("", tag name, in content).

    Nothing within an element that is or seems no content is returned.
    """
    return ((text, tag, inside) for text, tag, inside, level in _leveled_tokens(page) if not level)


def fit(pages: DataFrame, most_pages: int = 2000, key: str = "page_id", page: str = "html") -> dict[str, float]:
    """Weights of a word and of each tag, from at most ``most_pages`` pages that mark their content.

    They are the pages whose keys hash lowest.  A weight is the log odds of
    standing in content; a word's is at least 0.1, a tag's at most -0.01.
    """
    marked = pages.select(F.col(key).alias("key"), F.col(page).alias("page")).where(F.rlike("page", F.lit("(?i)<(article|main)\\b")))
    chosen = marked.select("key").where("key is not null").orderBy(F.xxhash64("key")).limit(most_pages)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            seen: Counter = Counter()
            for p in rows["page"]:
                for text, tag, inside in tokens(p):
                    if text or tag:
                        seen[tag or WORD, inside] += 1 if tag else len(text.split())
            yield pd.DataFrame([(k, i, n) for (k, i), n in seen.items()], columns=["kind", "inside", "n"])

    counted = (marked.join(F.broadcast(chosen), "key", "left_semi").mapInPandas(count, "kind string, inside boolean, n long")
               .groupBy("kind").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("within"), F.sum("n").alias("n"))
               .orderBy(F.desc("n"), "kind").limit(500).collect())
    odds = {r.kind: math.log((r.within + 0.5) / (r.n - r.within + 0.5)) for r in counted}
    return {k: min(-0.01, x) for k, x in odds.items() if k != WORD} | {WORD: max(0.1, odds.get(WORD, 1.0))}


class _Stretch:
    """The best stretch of the tokens seen so far."""

    def __init__(self, weights: dict[str, float]) -> None:
        self.weights, self.parts = weights, []
        self.best = self.total = 0.0
        self.start, self.span = 0, (0, 0)

    def begin(self) -> None:
        self.parts.append(" ")
        self.total, self.start = 0.0, len(self.parts)

    def add(self, text: str, tag: str) -> None:
        if text:
            text = html.unescape(text)
            self.parts.append(text)
            self.total += self.weights[WORD] * len(text.split())
            if self.total > self.best:
                self.best, self.span = self.total, (self.start, len(self.parts))
        else:
            if tag not in INLINE:
                self.parts.append(" ")
            self.total += self.weights.get(tag, -1.0) if tag else 0.0
            if self.total <= 0:
                self.begin()


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The words of the page's best stretch, one space between them; blocks never run together."""
    levels, last = [_Stretch(weights)], 0
    for text, tag, _, level in _leveled_tokens(page):
        if level == len(levels):
            levels.append(_Stretch(weights))
        if level > last:  # another hinted element begins
            levels[level].begin()
        levels[level].add(text, tag)
        last = level
    _, best = max(enumerate(levels), key=lambda x: x[1].best * HINTED ** x[0])
    return " ".join("".join(best.parts[slice(*best.span)]).split())


def extract(pages: DataFrame, weights: dict[str, float], key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row per page: page_id, url, text, n_chars.  A null page, or one without content, has an empty text."""
    @F.pandas_udf("string")
    def text_of(texts: pd.Series) -> pd.Series:
        return pd.Series([main_text(t, weights) for t in texts], dtype=object)

    return (pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), text_of(F.col(page)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
