"""URL filter: listed rules first, and for all other URLs a classifier that reads their words.

Host names run words together, as in ``dailyweather``. They are split into the words
of the page texts by the likeliest sequence under single-word frequencies (Viterbi).
A multinomial naive Bayes classifier then learns from the URLs that a rule decides
which words of hosts and paths are blocked or allowed, and judges the others.

Frequencies are looked up by joins over distinct host names, so no word list has to
fit into memory. Words of URLs are counted in a fixed number of buckets, which bounds
the classifier that is sent to all tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import free_name

ALLOW, BLOCK = "allow", "block"
LONGEST = 24  # letters of a word in a host name, at most
BUCKETS = 1 << 16  # of words, in the classifier
SPREAD = 64  # copies of a looked-up row, so that a frequent key is shared among tasks
SMALL = 100_000  # rows of a table that every task may get whole


@dataclass(frozen=True)
class Rule:
    """What happens to URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def parse_rule(verdict: str, text: str) -> Rule:
    """A rule written like ``example.com/de/``."""
    host, slash, path = text.partition("/")
    return Rule(verdict, host, slash + path)


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, A to Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Text and verdict of the longest rule that fits, the first of equally long ones; null if none does."""
    found = None
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return F.lit(None).cast("struct<rule: string, verdict: string>") if found is None else found


def looked_up(rows: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join rows with a table that has each key once; a key of many rows doesn't burden one task."""
    if table.limit(SMALL + 1).count() <= SMALL:
        return rows.join(F.broadcast(table), key, how)
    copy = free_name(rows, "copy")
    spread = rows.withColumn(copy, F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int"))
    copies = table.withColumn(copy, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return spread.join(copies, [key, copy], how).drop(copy)


def word_frequencies(text: Column, df: DataFrame) -> DataFrame:
    """How often each lower-case run of letters, up to the longest allowed, occurs in the texts: (word, times)."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))
    return df.select(F.explode(words).alias("word")).where(F.length("word") <= LONGEST).groupBy("word").agg(F.count("*").alias("times"))


def split_name(name: str, known: dict[tuple[int, int], int], total: int) -> list[str]:
    """The likeliest words of a name; ``known`` has the frequency of the words that start and end at given places.

    Any other piece may be a word as well, ten times less likely for each of its letters.
    """
    cost, back = [0.0] + [math.inf] * len(name), [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        for start in range(max(0, end - LONGEST), end):
            times = known.get((start, end))
            price = math.log(total / times) if times else math.log(total + 1) + (end - start) * math.log(10)
            if cost[start] + price < cost[end]:
                cost[end], back[end] = cost[start] + price, start
    words, end = [], len(name)
    while end:
        words.append(name[back[end] : end])
        end = back[end]
    return words[::-1]


def segmented(names: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Split each distinct ``name`` into words: (name, words)."""
    total = frequencies.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    starts = names.select("name", F.explode(F.sequence(F.lit(0), F.length("name") - 1)).alias("start"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.length("name") - F.col("start")))
    pieces = starts.select("name", "start", F.explode(lengths).alias("n")).withColumn("word", F.substring("name", F.col("start") + 1, F.col("n")))
    wanted = frequencies.join(pieces.select("word").distinct(), "word", "left_semi")
    found = looked_up(pieces, wanted, "word", "inner").groupBy("name").agg(
        F.collect_list(F.struct("start", (F.col("start") + F.col("n")).alias("end"), "times")).alias("known")
    )

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, known: pd.Series) -> pd.Series:
        places = [{(k["start"], k["end"]): k["times"] for k in found} if found is not None else {} for found in known]
        return pd.Series([split_name(n, p, total) for n, p in zip(name, places)])

    return names.join(found, "name", "left").select("name", split("name", "known").alias("words"))


def _pieces(text: Column) -> Column:
    """Runs of letters, and runs of digits as a single ``0``."""
    return F.regexp_extract_all(F.regexp_replace(F.lower(text), r"\p{N}+", " 0 "), F.lit(r"\p{L}+|0"), F.lit(0))


def url_words(urls: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Add ``words`` to rows with ``host`` and ``path``: those of the segmented host, then those of the path."""
    hosts = urls.select("host").distinct()
    names = hosts.select("host", F.posexplode(_pieces(F.col("host"))).alias("place", "name"))
    split = looked_up(names, segmented(names.select("name").distinct(), frequencies), "name")
    per_host = split.groupBy("host").agg(F.array_sort(F.collect_list(F.struct("place", "words"))).alias("parts"))
    per_host = per_host.select("host", F.flatten("parts.words").alias("host_words"))
    tagged = lambda tag, words: F.transform(words, lambda word: F.concat(F.lit(tag), word))
    words = F.concat(tagged("host:", F.coalesce("host_words", F.array().cast("array<string>"))), tagged("path:", _pieces(F.col("path"))))
    return looked_up(urls, per_host, "host").withColumn("words", words).drop("host_words")


@dataclass
class WordClassifier:
    """Multinomial naive Bayes: how much each bucket of words speaks for blocking."""

    start: float
    weights: np.ndarray

    def score(self, buckets: Column) -> Column:
        """Log odds that a URL is to be blocked."""
        start, weights = self.start, self.weights

        @F.pandas_udf("double")
        def total(found: pd.Series) -> pd.Series:
            return pd.Series([start + float(weights[np.asarray(b, dtype=np.int64)].sum()) for b in found])

        return total(buckets)


def buckets_of(words: Column) -> Column:
    """The classifier's bucket of each word."""
    return F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int"))


def fit_classifier(labelled: DataFrame) -> WordClassifier:
    """Learn from rows with ``buckets`` and ``blocked``; each class and each word counts once more than seen."""
    blocked, allowed = F.count_if("blocked"), F.count_if(~F.col("blocked"))
    n_blocked, n_allowed = labelled.agg(blocked, allowed).first()
    counts = np.zeros((2, BUCKETS))
    seen = labelled.select("blocked", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(blocked, allowed)
    for bucket, *times in seen.collect():  # at most one row for each bucket
        counts[:, bucket] = times
    kinds = max(1, int((counts.sum(axis=0) > 0).sum()))
    shares = np.log((counts + 1) / (counts.sum(axis=1, keepdims=True) + kinds))
    return WordClassifier(math.log((n_blocked + 1) / (n_allowed + 1)), shares[0] - shares[1])


def judge_urls(pages: DataFrame, rules: list[Rule], frequencies: DataFrame) -> DataFrame:
    """Judge every row's ``url``: adds the struct ``judged`` of host, path, rule, verdict and score.

    ``score`` is the log odds for blocking, by the words alone; a URL that no rule fits
    is blocked if it is above 0. Null URLs and those without ``://`` have empty hosts and
    paths and are judged by how many URLs the rules block. Other columns stay as they are.
    """
    at = free_name(pages, "judged")
    row = free_name(pages, "row")
    urls = pages.select(F.struct(*pages.columns).alias(row), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = urls.withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules))
    read = url_words(ruled, frequencies).withColumn("buckets", buckets_of(F.col("words"))).drop("words")
    model = fit_classifier(read.where("ruled IS NOT NULL").select("buckets", (F.col("ruled.verdict") == BLOCK).alias("blocked")))
    scored = read.withColumn("score", model.score(F.col("buckets")))
    verdict = F.coalesce("ruled.verdict", F.when(F.col("score") > 0, BLOCK).otherwise(ALLOW))
    judged = F.struct("host", "path", F.col("ruled.rule").alias("rule"), verdict.alias("verdict"), "score")
    return scored.select(*[F.col(row)[c].alias(c) for c in pages.columns], judged.alias(at))
