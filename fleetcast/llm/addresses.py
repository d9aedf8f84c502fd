"""Which web addresses to keep out: rules by host and path first, then a naive Bayes score of the words in an address.

Host names are written without blanks (``cheappills``), so they are split into words first.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import common
from fleetcast.session import broadcast_if_small, ship_to_workers

# Each rule fits its host and all subdomains, for paths that start like its own. The longest fitting rule decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# A host that has one of these words is an example of what to block.
UNWANTED = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "malware", "pills", "poker", "porn", "sex",
            "slots", "spam", "tracker", "viagra", "warez", "xxx")
# An unwanted word counts as at least this share of all words when names are split, also if no page has it.
UNWANTED_SHARE = 1e-5
# A label of a host name has at most 63 characters. Longer ones are no names and stay whole.
LONGEST_LABEL = 63
LONGEST_WORD = 24
# Addresses that the classifier learns from, at most.
TRAINING_ADDRESSES = 100_000
# Added to every word's count in each class.
SMOOTHING = 0.1
NO_LETTERS = r"[^\p{L}]+"


def host_and_path() -> dict[str, Column]:
    """``host`` and ``path`` of ``url``: what follows ``://``, with A to Z lower-cased in the host. Empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return {"host": F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), "path": part(2)}


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null. Of equally long ones the one with the longer host counts."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), -r.index("/"), r)):
        host, path = rule[: rule.index("/")], rule[rule.index("/") :]
        fits.append(F.when(((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most likely words that make up ``name``, by a Viterbi search over how often each word occurs among ``total`` words.

    A piece that is no known word gets less likely tenfold with every letter.
    """
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            piece = name[start:end]
            count = counts.get(piece, 0)
            if piece in UNWANTED:
                count = max(count, total * UNWANTED_SHARE)
            chance = math.log(count / total) if count else math.log(10 / total) - len(piece) * math.log(10)
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def host_words(hosts: DataFrame, texts: DataFrame) -> DataFrame:
    """Words of each distinct ``host``, in any order: host, words. ``texts`` (text) tells how common each word is.

    All texts are counted. Of their words only those that occur within a host name are looked up, so the vocabulary is never gathered.
    """
    names = common.save(hosts.select("host", F.explode(F.split("host", NO_LETTERS)).alias("name")).filter("name != ''"), "addresses")
    distinct = names.select("name").distinct()
    short = F.length("name") <= LONGEST_LABEL
    pieces = (distinct.filter(short).select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
              .select("name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))).alias("length"))
              .select("name", F.substring("name", F.col("start"), F.col("length")).alias("word")).distinct())
    pieces = common.save(pieces, "addresses")
    counts = texts.select(F.explode(F.split(F.lower("text"), NO_LETTERS)).alias("word")).groupBy("word").count()
    wanted = broadcast_if_small(pieces.select(F.col("word").alias("piece")).distinct())
    counts = common.save(counts.join(wanted, F.col("word") == F.col("piece"), "left").groupBy("piece").agg(F.sum("count").alias("count")), "addresses")
    total = max(10, counts.agg(F.sum("count")).first()[0] or 0)
    known = pieces.join(counts, F.col("word") == F.col("piece")).groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("counts"))

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([split_name(n, dict(c) if c is not None else {}, total) if len(n) <= LONGEST_LABEL else [n] for n, c in zip(name, counts)])

    words = common.save(distinct.join(known, "name", "left").select("name", split("name", "counts").alias("words")), "addresses")
    found = names.join(words, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))
    return hosts.select("host").distinct().join(found, "host", "left").select("host", F.coalesce("words", F.array().cast("array<string>")).alias("words"))


def path_words() -> Column:
    """Words of ``path`` in lower case, with every number read as 0."""
    return F.array_remove(F.split(F.lower(F.regexp_replace("path", "[0-9]+", "0")), r"[^\p{L}0]+"), "")


@dataclass
class AddressModel:
    """Log odds of being blocked: of any address, and what each word adds."""

    start: float
    weights: dict[str, float]

    def score(self, words: list[str]) -> float:
        odds = self.start + sum(self.weights.get(w, 0.0) for w in words)
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))


def learn_addresses(addresses: DataFrame) -> AddressModel:
    """Multinomial naive Bayes over addresses (host, words, path_words), learned from hosts with an unwanted word and all others.

    It learns from ``TRAINING_ADDRESSES`` different addresses at most. Each host counts a word once, so a host with most of the
    addresses weighs no more than others.
    """
    distinct = common.save(addresses.distinct(), "addresses")
    share = min(1.0, TRAINING_ADDRESSES / max(1, distinct.count()))
    sample = distinct.filter(F.pmod(F.xxhash64("host", "path_words"), F.lit(1_000_000)) < int(share * 1_000_000)).withColumn(
        "unwanted", F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED))))
    hosts = sample.select("host", "unwanted").distinct().agg(F.count_if("unwanted"), F.count_if(~F.col("unwanted"))).first()
    tokens = sample.select("host", "unwanted", F.explode(F.concat("words", "path_words")).alias("word")).distinct()
    counts = tokens.groupBy("word").agg(F.count_if("unwanted").alias("bad"), F.count_if(~F.col("unwanted")).alias("good")).collect()
    bad, good = (sum(r[side] for r in counts) + SMOOTHING * len(counts) for side in ("bad", "good"))
    weights = {r["word"]: math.log((r["bad"] + SMOOTHING) / bad) - math.log((r["good"] + SMOOTHING) / good) for r in counts}
    return AddressModel(math.log((hosts[0] + SMOOTHING) / (hosts[1] + SMOOTHING)), weights)


def judge_addresses(pages: DataFrame, texts: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Verdict on every page (page_id, url): page_id, host, path, rule, verdict, score.

    ``rule`` is the fitting rule, or null; then the address is blocked if its ``score``, the chance that it is unwanted,
    is at least one half. ``texts`` (text) are running texts that tell which words are common. Null addresses and those without
    ``://`` have an empty host and path. Repeated rows all count; other columns are ignored.
    """
    ship_to_workers(pages.sparkSession)
    parts = pages.select("page_id", "url").withColumns(host_and_path()).withColumn("rule", fitting_rule(rules))
    hosts = common.save(host_words(parts.select("host").distinct(), texts), "addresses")
    addresses = parts.join(broadcast_if_small(hosts), "host").withColumn("path_words", path_words())
    model = learn_addresses(addresses.select("host", "words", "path_words"))

    @F.pandas_udf("double")
    def score(words: pd.Series, more: pd.Series) -> pd.Series:
        return pd.Series([model.score([*a, *b]) for a, b in zip(words, more)], dtype=float)

    scored = addresses.withColumn("score", score("words", "path_words"))
    named = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", named.alias("verdict"), "score")


def address_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every row of ``pages``; their texts tell which words are common."""
    pages = common.read(spark, folder, "pages")
    return judge_addresses(pages, pages.select(F.col("html").alias("text")))
