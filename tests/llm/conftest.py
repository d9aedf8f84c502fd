"""Small odd tables that every text operator must handle."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, word string, copies int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls, empty and blank texts, repeated rows, one long text, and extra columns."""
    story = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree tonight"
    texts = [None, "", "  \n ", "one", story, story, story + " again", "Ünïcode 日本語 😀 <|endoftext|> text",
             "word " * 30_000, f"a first line of its own here\n{story}\n\nlast"]
    rows = [(i, t, "en" if i % 2 else None, None, None, "x", "y", 3) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, story, "en", "s", 5, None, None, None)], COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
