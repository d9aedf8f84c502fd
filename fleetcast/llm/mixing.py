"""Mixing documents to target weights of domains that they belong to in part, in DataFrame functions only."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import common

# Labelled documents that the classifier is fitted to, at most.
TRAINING_DOCUMENTS = 5_000
# Words are counted in this many hashed cells.
CELLS = 4_096
# A document's words count as this many independent ones at most.
TEXT_EVIDENCE = 30
# Memberships are kept in steps of this size.
MEMBERSHIP_STEP = 0.01
MAX_PASSES = 400
TOLERANCE = 1e-3


def word_cells(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per word of each text: the columns in ``keep`` and the word's hashed cell."""
    plain = F.col("text")
    for blank in "\n\t\r":
        plain = F.replace(plain, F.lit(blank), F.lit(" "))
    # A single character splits several times faster than a pattern; empty words go afterwards.
    words = F.explode(F.split(plain, " "))
    return docs.select(*keep, words.alias("word")).filter("word != ''").select(
        *keep, F.pmod(F.xxhash64("word"), F.lit(CELLS)).cast("int").alias("cell"))


def fit_domains(sample: DataFrame) -> tuple[list[str], DataFrame | None]:
    """Naive Bayes model of a labelled sample (text, label): the domains, and per cell the log likelihood in each.

    The table has one row per cell, so its size is fixed.
    """
    counts = word_cells(sample, "label").groupBy("cell", "label").count()
    domains = sorted(r[0] for r in counts.select("label").distinct().collect())
    if not domains:
        return [], None
    table = np.full((CELLS, len(domains)), 0.5)
    for row in counts.collect():
        table[row["cell"], domains.index(row["label"])] += row["count"]
    logs = np.log(table / table.sum(axis=0))
    rows = [(cell, *map(float, values)) for cell, values in enumerate(logs)]
    return domains, sample.sparkSession.createDataFrame(rows, ["cell", *(f"l{k}" for k in range(len(domains)))])


def memberships(docs: DataFrame, domains: list[str], likelihoods: DataFrame) -> DataFrame:
    """Words and domain posteriors of every document with words: doc_id, n_words, membership (array, in the order of ``domains``)."""
    sums = word_cells(docs, "doc_id").join(F.broadcast(likelihoods), "cell").groupBy("doc_id").agg(
        F.count("*").alias("n_words"), *[F.sum(f"l{k}").alias(f"l{k}") for k in range(len(domains))])
    best = F.greatest(*[F.col(f"l{k}") for k in range(len(domains))]) if len(domains) > 1 else F.col("l0")
    damping = F.least(F.lit(1.0), F.lit(float(TEXT_EVIDENCE)) / F.col("n_words"))
    chances = sums.select("doc_id", "n_words", *[F.exp((F.col(f"l{k}") - best) * damping).alias(f"p{k}") for k in range(len(domains))])
    total = sum((F.col(f"p{k}") for k in range(1, len(domains))), F.col("p0"))
    return chances.select("doc_id", "n_words", F.array(
        *[F.round(F.col(f"p{k}") / total / MEMBERSHIP_STEP) * MEMBERSHIP_STEP for k in range(len(domains))]).alias("membership"))


def _rate(pull: list[float], start: float, least: float) -> Column:
    """Rate of a document: its start, moved by the pull of its domains, but never below ``least``."""
    return F.greatest(F.lit(least), sum((F.col("membership")[k] * F.lit(p) for k, p in enumerate(pull)), F.lit(start)))


def fit_pull(members: DataFrame, weights: list[float], least: float, total: float | None = None) -> list[float]:
    """Fit document rates whose expected domain totals are ``weights`` of ``total`` words, by projected gradient descent.

    The squared misses of the domain totals are lowered step by step; each pass sums the totals at the current rates, and
    rates below ``least`` are set to it. A document's gradient depends on its memberships alone, so the state is one
    number per domain, and documents of equal membership are summed before the first pass. ``total`` defaults to
    the present number of words, or to as many as the targets need if no rate may fall below 1.
    """
    groups = members.groupBy("membership").agg(F.sum("n_words").alias("n_words")).checkpoint()
    n = len(weights)

    def totals(pull: list[float]) -> list[float]:
        rated = F.col("n_words") * _rate(pull, 1.0, least)
        return [float(v or 0) for v in groups.agg(*[F.sum(rated * F.col("membership")[k]) for k in range(n)]).first()]

    pull = [0.0] * n
    present = totals(pull)
    if total is None:
        total = sum(present) if least < 1 else max((p / w for p, w in zip(present, weights) if w > 0), default=0.0)
    for _ in range(MAX_PASSES):
        reached = totals(pull)
        misses = [w * total - r for w, r in zip(weights, reached)]
        if max(map(abs, misses)) <= TOLERANCE * max(total, 1.0):
            break
        pull = [p + (miss / size if size > 0 else 0.0) for p, miss, size in zip(pull, misses, present)]
    return pull


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None, least: float = 0.0,
                 flattening: float = 0.0) -> DataFrame:
    """Rate at which each document enters the mix: doc_id, n_words, memberships (map of domain to share), rate, copies.

    ``labelled`` (doc_id, text, label) teaches the domains. ``targets`` are their wanted shares of all words; without it,
    present shares are taken to the power of ``flattening`` (0: equal shares, 1: as they are). ``copies`` is the
    rate rounded up or down by a hash of the doc_id, so that its mean is the rate.

    Documents without words, and all documents if nothing is labelled, have rate 1 and no memberships. Rows that
    repeat a doc_id are one document. Rows with a null doc_id are left out.
    """
    ids = docs.filter("doc_id IS NOT NULL").select("doc_id").distinct()
    nothing = F.lit(None).cast("map<string,double>")
    domains, likelihoods = fit_domains(labelled)
    if not domains:
        return ids.select("doc_id", F.lit(0).cast("long").alias("n_words"), nothing.alias("memberships"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    members = common.save(memberships(docs.filter("doc_id IS NOT NULL"), domains, likelihoods), "mixing")
    if targets is None:
        present = members.agg(*[F.sum(F.col("n_words") * F.col("membership")[k]) for k in range(len(domains))]).first()
        shares = [math.pow(v, flattening) if v else 0.0 for v in present]
    else:
        shares = [max(0.0, targets.get(d, 0.0)) for d in domains]
    shares = [s / (sum(shares) or 1.0) for s in shares]
    pull = fit_pull(members, shares, least)
    chance = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1_000_000)) / 1_000_000
    rated = ids.join(members, "doc_id", "left").withColumn(
        "rate", F.when(F.col("n_words").isNull(), 1.0).otherwise(_rate(pull, 1.0, least)))
    return rated.select(
        "doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.when(F.col("n_words").isNotNull(), F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("membership"))).alias("memberships"),
        "rate", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int").alias("copies"))


def labelled_by(docs: DataFrame, column: str) -> DataFrame:
    """A bounded sample of ``docs`` labelled by one of their columns (doc_id, text, label)."""
    known = docs.select("doc_id", F.col(column).cast("string").alias("__label")).filter("__label IS NOT NULL")
    return common.labelled_sample(docs.select("doc_id", "text"), known, "__label", TRAINING_DOCUMENTS, each_label=True)


def repeat_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None, flattening: float = 0.7) -> DataFrame:
    """``docs`` with rows repeated so that the domains near their target shares; every document stays at least once."""
    rates = mixing_rates(docs, labelled, targets, least=1.0, flattening=flattening)
    more = rates.filter("copies > 1").select(F.col("doc_id").alias("__id"), F.col("copies").alias("__copies"))
    matched = docs.join(more, docs["doc_id"] == more["__id"], "left")
    repeated = matched.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.coalesce("__copies", F.lit(1)))))
    return repeated.drop("__id", "__copies", "__copy")


def domain_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that give every language of ``documents`` the same share of words."""
    docs = common.read(spark, folder, "documents")
    return mixing_rates(docs, labelled_by(docs, "lang"))
