"""Near-duplicates, similar lines and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from fleetcast.llm import fingerprints, near_duplicates


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def _classes(n, linked):
    root = list(range(n))
    for _ in range(n):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def _edited_texts(seed, count):
    """Made-up texts with groups of edited copies."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(count)]
    for _ in range(count):
        copy = draw.choice(texts).split()
        for _ in range(draw.randint(0, 3)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        texts.append(" ".join(copy))
    return texts


def test_near_duplicate_classes_match_brute_force(spark):
    texts = _edited_texts(1, 60)
    sets = [_shingles(t) for t in texts]
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if _jaccard(sets[a], sets[b]) >= 0.8]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(enumerate(texts), "doc_id bigint, text string"))
    assert [r.class_id for r in got.orderBy("doc_id").collect()] == _classes(len(texts), linked)


def test_copies_of_copies_stay_in_one_class(spark):
    """Made-up texts: an original, and copies edited from it or from an earlier copy, to which each is similar enough."""
    draw = random.Random(5)
    texts = [[f"w{draw.randrange(10_000)}" for _ in range(150)]]
    for _ in range(500):
        copy = list(draw.choice(texts))
        for _ in range(draw.randint(1, 3)):
            copy[draw.randrange(len(copy))] = f"w{draw.randrange(10_000)}"
        texts.append(copy)
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.class_id for r in got.collect()} == {0}


def test_repeats_of_a_passage_do_not_part_near_duplicates(spark):
    """Made-up texts in pairs that differ in how often a footer follows."""
    draw = random.Random(6)
    rows = []
    for k in range(0, 20, 2):
        body, footer = ([f"w{draw.randrange(10_000)}" for _ in range(n)] for n in (100, 30))
        rows += [(k, " ".join(body + footer)), (k + 1, " ".join(body + footer * 50))]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.class_id for r in got.collect()} == {k: k - k % 2 for k in range(20)}


def test_signatures_estimate_probability_jaccard():
    size = 20_000
    a, b = {1: 3.0, 2: 1.0, 3: 2.0}, {1: 1.0, 3: 2.0, 4: 1.0}
    elements = np.array([*a, *b], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    got = near_duplicates.signatures(elements, np.array([*a.values(), *b.values()]), np.repeat([0, 1], 3), 2, size)
    expected = sum(1 / sum(max(a.get(k, 0) / a[i], b.get(k, 0) / b[i]) for k in a | b) for i in a.keys() & b.keys())
    assert abs((got[0] == got[1]).mean() - expected) < 0.02


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(odd_docs).collect()}
    assert [got[i].class_id for i in range(10)] == [0, 0, 2, 3, 4, 4, 4, 7, 8, 9]
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id IS NOT NULL").collect()) == [0, 2, 3, 4, 7, 8, 9]
    assert kept.filter("doc_id IS NULL").count() == 1
    assert near_duplicates.near_duplicate_classes(no_docs).count() == near_duplicates.drop_near_duplicates(no_docs).count() == 0


def test_different_texts_under_one_id_both_stay(spark):
    texts = [" ".join(f"{c}{k}" for k in range(30)) for c in "abc"]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (3, texts[2]), (4, texts[0] + " x")], "doc_id bigint, text string")
    kept = [r.text for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert len(kept) == 3 and {t[0] for t in kept} == {"a", "b", "c"}


def test_fingerprints_of_edited_texts(spark):
    texts = _edited_texts(3, 40)
    ids = [k * 7 for k in range(len(texts))]
    got = fingerprints.edited_fingerprints(spark.createDataFrame(zip(ids, texts), "doc_id bigint, text string"))
    for k, row in enumerate(got.orderBy("doc_id").collect()):
        after, half = texts[(k + 1) % len(texts)], len(texts[k]) // 2
        edited = texts[k][: len(texts[k]) - half] + after[:half]
        assert row.doc_id == ids[k] and row.n_chars == len(texts[k])
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(row.near_edited - _jaccard(_shingles(texts[k]), _shingles(edited))) < 0.2
        assert abs(row.near_next - _jaccard(_shingles(texts[k]), _shingles(after))) < 0.2


def test_sketches_merge_and_estimate(spark):
    words = [f"w{k}" for k in range(6_000)]
    a, b = " ".join(words[:4_000]), " ".join(words[1_000:])
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        fingerprints.sketch(F.col("a"), 1024).alias("a"), fingerprints.sketch(F.col("b"), 1024).alias("b")).select(
        fingerprints.resemblance(F.col("a"), F.col("b"), 1024), fingerprints.containment(F.col("a"), F.col("b"), 1024),
        fingerprints.distinct_shingles(fingerprints.merged(F.col("a"), F.col("b"), 1024), 1024)).first()
    assert abs(row[0] - 0.5) < 0.06 and abs(row[1] - 0.75) < 0.1 and abs(row[2] / 5_992 - 1) < 0.12


def test_fingerprints_of_odd_rows(odd_docs, no_docs):
    got = fingerprints.edited_fingerprints(odd_docs).collect()
    prints = {r.doc_id: r.fingerprint for r in got}
    assert len(got) == 11 and prints[0] == prints[1] == prints[2] == "" and prints[4] == prints[5] != prints[6]
    assert fingerprints.edited_fingerprints(no_docs).count() == 0
