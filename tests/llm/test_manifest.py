"""The manifest against one that is built in plain Python, document by document."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetcast.llm import manifest


def _h(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return _h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def _ways(nodes):
    """Root of the nodes, and per node the digests before and after it on each level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, k in zip(ways, at):
            first = k // 16 * 16
            way.append(("".join(nodes[first:k]), "".join(nodes[k + 1 : first + 16])))
        nodes = [_h(nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
        at = [k // 16 for k in at]
    return nodes[0], ways


def _expected(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row.source].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in order:
        sources[s].sort(key=lambda r: ((r.doc_id is not None, r.doc_id or 0), _leaf(r, r.text)))
        trees.append(_ways([_leaf(r, r.text) for r in sources[s]]))
    root, tops = _ways([t[0] for t in trees])
    for s, (subroot, ways), top in zip(order, trees, tops):
        for row, way in zip(sources[s], ways):
            folded = _leaf(row, row.received)
            for before, after in way + top:
                folded = _h((before, folded, after))
            yield (row.doc_id, _leaf(row, row.text), subroot, root, _h(b + a for b, a in way + top), folded, folded == root)


@pytest.mark.parametrize("counts", [{"a": 700, None: 17, "ä": 1, "": 16, "b": 257}, {"a": 1}, {"a": 2}, {str(k): 1 for k in range(20)}])
def test_matches_plain_python(spark, counts):
    rows = [(k * 7 % 1009, s, None if k % 3 else "de", k, None if k % 11 == 5 else f"Text {k} ü", "x", "y") for s, n in counts.items() for k in range(n)]
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string, place string, digest string").withColumn(
        "received", F.when(F.col("doc_id") % 4 == 0, F.lower("text")).otherwise(F.col("text")))
    got = manifest.verified_documents(docs.repartition(5), "received").collect()
    assert sorted(map(tuple, got), key=str) == sorted(_expected(docs.collect()), key=str)


def test_odd_rows(odd_docs, no_docs):
    got = manifest.verified_documents(odd_docs)
    assert got.count() == got.filter("verified").count() == odd_docs.count()
    assert manifest.verified_documents(no_docs).count() == 0
