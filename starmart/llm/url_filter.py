"""Allow or block web addresses, by rules and else by the words in them.

Host names often run words together.  A unigram model of the words in paths,
page titles and the labelled names splits them: of all ways to cut a name, the
Viterbi search takes the one whose words are likeliest.  A multinomial naive
Bayes classifier, trained on labelled names, then scores the words.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled names to learn from, by topic: what block lists usually name, and what they leave alone.
BLOCKED_NAMES = tuple(name.strip() for topic in (
    "online casino, casino bonus, royal casino, casino slots, slots jackpot, mega jackpot, jackpot party, poker room, online poker, poker stars",
    "sports betting, betting tips, betting odds, best odds, bet online, live bet, football bets, sure bets, bingo bonus, roulette wheel",
    "blackjack online, lucky slots, lucky spin, spin win, win prizes, lottery winner, lotto jackpot, gambling room, vegas gambling, free spins",
    "online pharmacy, discount pharmacy, pharmacy pills, diet pills, pills online, buy viagra, generic viagra, cialis online, generic cialis, cheap meds",
    "meds online, no prescription meds, buy steroids, steroids shop, weight loss pills, fat burner, miracle diet, male enhancement, enhancement pills, buy xanax",
    "adult dating, adult cams, live cams, sex cams, sex chat, free sex, sex videos, porn videos, free porn, porn tube, xxx tube, xxx videos, hot xxx",
    "hot girls, nude girls, naked girls, nude photos, escort girls, escort service, milf tube, hentai porn, erotic massage, erotic chat, hookup dating, adult toys",
    "ad server, ads server, ad tracker, ads network, click tracker, click ads, pixel tracker, tracking pixel, track clicks, popup ads, pop ads, banner ads",
    "banner exchange, traffic exchange, buy traffic, affiliate clicks, adware install, spyware install, toolbar install, malware host, trojan host, phishing kit",
    "spam mail, spam links, spam bot, bulk mail, mass mail, link farm, link exchange, buy backlinks, cheap backlinks, buy followers, cheap followers, buy likes",
    "payday loans, fast loans, instant loans, easy loans, bad credit loans, fast cash, instant cash, easy cash, cash advance, earn cash, easy money, fast money",
    "earn money, get rich, rich quick, crypto doubler, bitcoin doubler, free bitcoin, forex signals, binary options, forex profit, instant profit",
    "replica watches, cheap watches, replica handbags, cheap handbags, fake rolex, replica rolex, fake passport, fake diploma, buy diploma, buy essays",
    "warez download, warez forum, crack download, crack serial, serial keygen, free keygen, keygen crack, nulled scripts, nulled themes, torrent movies",
    "torrent download, pirate torrent, pirate movies, stolen cards, carding forum, hacked accounts, account hacks, cheat hacks, free gift cards, claim prizes",
) for name in topic.split(","))
ALLOWED_NAMES = tuple(name.strip() for topic in (
    "city library, public library, library catalog, state university, university press, university hospital, city college, college sports, high school, school board",
    "music school, language school, science journal, medical journal, law journal, science museum, history museum, art museum, art gallery, photo gallery",
    "local news, world news, daily news, news radio, public radio, radio station, evening post, daily post, weather report, weather station, weather map",
    "travel guide, city guide, travel blog, travel photos, hotel guide, city hotel, river hotel, train station, train travel, airport parking, bus travel",
    "recipe book, family recipes, easy recipes, kitchen recipes, kitchen garden, garden club, garden center, garden tools, flower shop, coffee shop, book shop",
    "book store, book club, book review, film review, film festival, music festival, music store, hardware store, online store, online shop, toy store",
    "health clinic, dental clinic, family clinic, family doctor, health center, public health, city hospital, animal hospital, animal shelter, dog training",
    "law office, family law, tax office, tax help, city council, state government, government data, open data, data center, data science, science center",
    "open source, source code, code review, developer guide, developer forum, web developer, web design, web hosting, mail server, software center, software help",
    "help desk, help center, support forum, community forum, community center, community church, church music, youth club, youth center, football club, tennis club",
    "sports club, sports news, chess club, running club, hiking trails, bike trails, bike shop, car repair, car rental, auto repair, phone repair, home repair",
    "home design, home insurance, car insurance, savings bank, credit union, bank, energy company, water company, building company, design studio, photo studio",
    "yoga studio, film studio, personal blog, photo blog, tech blog, tech news, blog, wiki, encyclopedia, dictionary, history wiki, game wiki, board games",
    "free software, free dictionary, free courses, online courses, language courses, online dictionary, math help, math games, school games, kids games, job center",
    "job board, wedding photos, family photos, family history, local history, nature photos, nature park, national park, city park, city map, street map",
) for name in topic.split(","))
#: Longer pieces of a name are not looked up.
LONGEST_WORD = 24


class UrlRule(NamedTuple):
    """A verdict for ``host`` and its subdomains where the path starts with ``path``."""
    verdict: str
    host: str
    path: str


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty without a ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", k), F.lit(""))
    return (pages.withColumn("host", F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase))
            .withColumn("path", part(2)))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*[
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest_first],
        F.lit(None).cast("struct<rule:string,verdict:string>"))


def words_in(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def best_cut(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words that make up ``name``; an unknown piece is the less likely the longer it is."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max(
            (best[start][0] + (math.log(counts[piece] / total) if piece in counts else math.log(0.1 / total) - 2.3 * (end - start)), start)
            for start in range(max(0, end - LONGEST_WORD), end) for piece in [name[start:end]]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def segment(names: DataFrame, words: DataFrame) -> DataFrame:
    """Cut each distinct ``name`` into words: name, words.

    ``words`` counts the model's words (word, n).  Each name looks up only its
    own pieces, so the model can be of any size.
    """
    total = words.agg(F.sum("n")).first()[0] or 1
    pieces = F.flatten(F.transform(F.sequence(F.lit(1), F.length("name")), lambda a: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - a + 1)), lambda n: F.substring("name", a, n))))
    known = (names.where("name != ''").select("name").distinct().withColumn("word", F.explode(F.array_distinct(pieces)))
             .join(words, "word", "left").groupBy("name")
             .agg(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known")))

    @F.pandas_udf("array<string>")
    def cut(names: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([best_cut(name, {k["word"]: k["n"] for k in own}, total) for name, own in zip(names, known)], dtype=object)

    return known.select("name", cut("name", "known").alias("words"))


def word_weights(blocked: tuple[str, ...] = BLOCKED_NAMES, allowed: tuple[str, ...] = ALLOWED_NAMES) -> dict[str, float]:
    """Log odds of each labelled word for being blocked; words never seen weigh nothing."""
    bad, good = (Counter(w for name in names for w in name.split()) for names in (blocked, allowed))
    size = len(bad | good)
    return {w: math.log((bad[w] + 1) / (bad.total() + size)) - math.log((good[w] + 1) / (good.total() + size)) for w in bad | good}


def judge(pages: DataFrame, rules: tuple[UrlRule, ...], key: str = "page_id", url: str = "url", page: str = "html",
          weights: dict[str, float] | None = None) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, score.

    The longest fitting rule decides.  Without one, ``score`` does: the log
    odds of the words in host and path for being blocked, which blocks above 0.
    An address without known words, or none at all, is allowed.
    """
    weights = word_weights() if weights is None else weights
    rows = with_parts(pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.col(page).alias("page")))
    title = F.regexp_extract("page", r"(?is)<title\b[^>]*>([^<]*)", 1)
    labelled = pages.sparkSession.createDataFrame([(w,) for w in sorted(weights)] or [("",)], "word string")
    words = (rows.select(F.explode(F.concat(*[F.coalesce(words_in(c), F.array().cast("array<string>"))
                                              for c in (F.col("path"), title)])).alias("word"))
             .union(labelled).groupBy("word").agg(F.count("*").alias("n")))
    hosts = rows.select("host").distinct().withColumn("name", F.explode(words_in(F.col("host"))))
    host_words = (hosts.join(segment(hosts, words), "name").groupBy("host")
                  .agg(F.flatten(F.collect_list("words")).alias("host_words")))
    odds = F.create_map(*[F.lit(x) for item in (weights or {"": 0.0}).items() for x in item])
    score = F.aggregate(F.concat(F.coalesce("host_words", F.array().cast("array<string>")), words_in(F.col("path"))), F.lit(0.0),
                        lambda total, w: total + F.coalesce(F.try_element_at(odds, w), F.lit(0.0)))
    return (rows.select("page_id", "host", "path").join(host_words, "host", "left")
            .withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("score", score)
            .select("page_id", "host", "path", F.col("hit.rule").alias("rule"),
                    F.coalesce(F.col("hit.verdict"), F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score"))
