"""Quality, toxicity, language, mixing and search: held-out accuracy, brute force and odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from fleetcast.llm import common, language, mixing, quality, toxicity
from tests.conftest import data_root


def _accuracy(spark, scores, label):
    labels = common.read(spark, os.path.join(data_root(), "sf0.01"), "labels")
    return scores.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_held_out_accuracy(spark, sf001):
    assert _accuracy(spark, quality.document_quality(spark, sf001), "quality") > 0.95
    assert _accuracy(spark, toxicity.document_toxicity(spark, sf001), "toxic") > 0.9


def test_marginals_match_enumeration():
    scores, same = np.array([0.3, -1.2, 2.0, 0.5]), 0.7
    good, _ = quality.marginals(scores, np.array([0, 3, 3, 4]), same)
    weights = {}
    for labels in np.ndindex(2, 2, 2):
        weights[labels] = np.exp(sum(s * y for s, y in zip(scores, labels)) + same * sum(a == b for a, b in zip(labels, labels[1:])))
    total = sum(weights.values())
    assert np.allclose(good[:3], [sum(w for y, w in weights.items() if y[k]) / total for k in range(3)])
    assert np.isclose(good[3], 1 / (1 + np.exp(-0.5)))


def test_quality_of_odd_rows(odd_docs, no_docs):
    model = quality.fit_line_model(["a fine line of words", "!!! ### $$$", None, ""], [1, 0, 1, 0], steps=20)
    scores = quality.quality_scores(odd_docs, model)
    assert scores.count() == odd_docs.count() and scores.filter("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert quality.quality_scores(no_docs, model).count() == 0


def test_folded_lexicon_with_exceptions():
    # Made-up insults, written with look-alike letters and digits.
    lexicon = toxicity.Lexicon({"blorp": 2.0, "zwick*": 1.0}, frozenset({"blorp fish"}))
    found = lexicon.automaton()
    for text in ("you BL0RP", "you blоrp!", "ein Zwickler"):
        assert toxicity.density(text, lexicon, found) > 0
    for text in ("a blorp fish swims", "blorps", "azwick", "", None):
        assert toxicity.density(text, lexicon, found) == 0


def test_folds_runs_of_digits_and_reads_whole_neighbours():
    assert [toxicity.fold(t) for t in ("a55hole", "b00b", "m0r0n5", "you idiot!", "in 2005")] == ["asshole", "boob", "morons", "you idiot!", "in 2005"]
    long = "donau" + "dampf" * 12
    lexicon = toxicity.Lexicon({"blorp": 2.0, "дурак": 1.0}, frozenset({f"{long} blorp", f"blorp {long}"}))
    found = lexicon.automaton()
    assert toxicity.density(f"{long} ,  blorp", lexicon, found) == toxicity.density(f"blorp {long} x", lexicon, found) == 0
    assert toxicity.density("ты blorp", lexicon, found) > 0


def test_letters_of_any_script_are_letters():
    plain, russian = quality.line_features("a plain line of words"), quality.line_features("и ясная строка из слов")
    assert np.allclose(plain[0][:4], russian[0][:4])


def test_toxicity_of_odd_rows(odd_docs, no_docs):
    lexicon = toxicity.Lexicon({"owls": 2.0}, tipping_density=0.01)
    assert toxicity.toxicity_scores(odd_docs, lexicon).count() == odd_docs.count()
    kept = toxicity.drop_toxic(odd_docs, lexicon)
    assert kept.columns == odd_docs.columns and kept.filter("text LIKE '%owls%'").count() == 0 and kept.count() == 6
    assert toxicity.drop_toxic(no_docs, lexicon).count() == 0


def test_languages_of_pages(spark, sf001):
    got = language.web_page_languages(spark, sf001)
    paths = common.read(spark, sf001, "pages").select("page_id", F.regexp_extract("url", r"/(en|de|fr|es)(?:/|$)", 1).alias("path"))
    same = got.join(paths, "page_id").filter("path != ''").agg(F.avg((F.col("lang") == F.col("path")).cast("int"))).first()[0]
    assert same > 0.8


def test_languages_of_odd_pages(spark):
    table = np.log(np.full((language.CELLS, 2), 1 / language.CELLS))
    rows = [(1, None, None), (None, "", ""), (1, "http://a.de/de/", "<html lang=de><p>x"), (2, "no address", "<p>" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert language.page_languages(pages, ["de", "en"], table).count() == 4
    assert language.page_languages(pages.limit(0), ["de", "en"], table).count() == 0
    late = spark.createDataFrame([(1, "http://a.de/", f"<!-- {'x' * 5_000} --><HTML lang='de-AT'><p>x"), (2, None, None)], "page_id bigint, url string, html string")
    assert {r.page_id: r.declared_lang for r in language.page_languages(late, ["de", "en"], table).collect()} == {1: "de", 2: None}
    assert {r.page_id: r.lang for r in language.page_languages(late, [], table[:, :0]).collect()} == {1: "de", 2: None}


def test_rare_labels_stay_in_the_sample(spark):
    rows = [(k, "text", "common" if k < 3_000 else "rare") for k in range(3_005)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    sample = {r.label: r["count"] for r in common.labelled_sample(docs, docs, "lang", 100, each_label=True).groupBy("label").count().collect()}
    assert sample["rare"] >= 2 and 20 < sample["common"] < 100


def test_mixing_reaches_its_targets(spark, sf001):
    docs = common.read(spark, sf001, "documents")
    targets = {"en": 0.4, "de": 0.3, "fr": 0.2, "es": 0.1}
    rates = mixing.mixing_rates(docs, mixing.labelled_by(docs, "lang"), targets)
    totals = rates.agg(*[F.sum(F.col("rate") * F.col("n_words") * F.col("memberships")[d]) for d in targets]).first()
    assert np.allclose(np.array(totals) / sum(totals), list(targets.values()), atol=0.005)
    assert rates.filter("rate < 0").count() == 0
    best = rates.select("doc_id", *[F.col("memberships")[d].alias(d) for d in targets]).join(docs, "doc_id")
    right = F.coalesce(*[F.when((F.col("lang") == d) & (F.col(d) > 0.5), 1) for d in targets], F.lit(0))
    assert best.agg(F.avg(right)).first()[0] > 0.9


def test_mixing_of_odd_rows(odd_docs, no_docs):
    mixed = mixing.repeat_to_targets(odd_docs, mixing.labelled_by(odd_docs, "lang"))
    assert mixed.columns == odd_docs.columns and mixed.distinct().count() == odd_docs.distinct().count()
    assert mixing.repeat_to_targets(no_docs, mixing.labelled_by(no_docs, "lang")).count() == 0
