"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import os

import corpus_pipeline
from fleetcast.llm import common
from tests.conftest import data_root


def test_stages_keep_the_columns_and_pack_every_document(spark, monkeypatch):
    # Smaller tables have too few toxic documents to learn a lexicon from.
    folder, kept = os.path.join(data_root(), "sf0.01"), {}
    save = common.save

    def remember(df, job):
        kept[job] = save(df, job)
        return kept[job]

    monkeypatch.setattr(common, "save", remember)
    packed = corpus_pipeline.run(spark, folder)
    docs = common.read(spark, folder, "documents")
    stages = [kept[f"pipeline_{name}"] for name, _ in corpus_pipeline.STAGES]
    assert all(stage.columns == docs.columns for stage in stages[:-1])
    sizes = [docs.count(), *(stage.select("doc_id").distinct().count() for stage in stages)]
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] == sizes[4] == sizes[5] > 0
    assert packed.groupBy("sequence_id", "doc_id").count().filter("count > 1").isEmpty()
