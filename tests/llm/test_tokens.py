"""Token counts at every prefix, and packing: exact against the tokenizer."""

from __future__ import annotations

import copy
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from fleetcast.llm import packing, tokens

PARTS = ["'re", "'r", "it's", "  ", "\n\n", " \n ", "word", "Wörter", "日本語", "😀👍", "123", "½", "!!", "<|endoftext|>", "<|end", "\t",
         " ", "　x", "\x1c", "\u0085", "é", "   '", "tion"]


def test_every_prefix_counts_as_the_tokenizer_does():
    path = tokens.tokenizer_path()
    counter, tokenizer, draw = tokens.PrefixCounter(tokens.vocabulary(path)), Tokenizer.from_file(path), random.Random(4)
    for _ in range(400):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 8)))
        steps = counter.prefix_steps(text)
        expected = [len(tokenizer.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert [tokens.tokens_up_to(steps, n) for n in range(len(text) + 1)] == expected, text
        assert tokens.longest_prefix_within(steps, 3) == max(n for n, count in enumerate(expected) if count <= 3)


def test_long_words_are_searched_once():
    """Entries of made-up words without spaces come from one search, not from a lookup for every part of the word."""
    path, draw = tokens.tokenizer_path(), random.Random(6)
    counter, tokenizer = tokens.PrefixCounter(tokens.vocabulary(path)), Tokenizer.from_file(path)
    looked_up = []

    class Watched(dict):
        def __contains__(self, token):
            looked_up.append(token)
            return super().__contains__(token)

    counter.vocabulary = copy.copy(counter.vocabulary)
    counter.vocabulary.ids = Watched(counter.vocabulary.ids)
    for letters in ("的一是不了人我在有他这中大来上国", "etaoinshrdlu", "ааоеинтсрв", "=-_*"):
        word = "".join(draw.choices(letters, k=300))
        steps = counter.prefix_steps(word)
        for n in range(0, 301, 7):
            assert tokens.tokens_up_to(steps, n) == len(tokenizer.encode(word[:n], add_special_tokens=False).ids)
        assert len(looked_up) <= len(word.encode())


def test_counts_of_odd_rows(odd_docs, no_docs):
    got = {r.doc_id: r.n_tokens for r in tokens.prefix_token_counts(odd_docs).collect()}
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    for row in odd_docs.collect():
        assert got[row.doc_id] == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)
    assert tokens.prefix_token_counts(no_docs).count() == 0


def test_packing_loses_no_token(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    whole = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in odd_docs.distinct().collect()}
    pieces = packing.pack_documents(odd_docs.distinct(), keep_ids=True).collect()
    found, sequences = {k: {} for k in whole}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u2")
        assert len(ids) == p.length and p.doc_tokens == len(whole[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids.astype("<u4").tobytes())
        found[p.doc_id][p.start] = ids.tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {k: [i for start in sorted(v) for i in v[start]] for k, v in found.items()} == whole
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= packing.WINDOW
    assert sum(sum(n for _, n in parts) < packing.WINDOW for parts in sequences.values()) <= 1
    assert packing.pack_documents(no_docs).count() == 0


def test_neighbours_share_words():
    draw = np.random.default_rng(5)
    topics = [draw.integers(1_000 * k, 1_000 * k + 300, size=(12, 250)) for k in range(4)]
    texts = [t for topic in topics for t in topic]
    found_in = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=5_000)
    windows = list(packing.fill_windows(texts, packing.Index(texts, found_in, len(texts)), np.arange(len(texts))))
    pure = sum(len({text // 12 for text, _, _ in window}) == 1 for window in windows)
    assert pure >= 0.6 * len(windows)


def test_copies_of_a_document_never_share_a_window(spark):
    rows = [(k % 12, f"made-up text number {k % 12} " * 20) for k in range(48)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len({(p.sequence_id, p.doc_id) for p in pieces}) == len(pieces) >= 48
