"""Byte-level BPE token counts at every prefix of a text, found by dynamic programming."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import SparkFiles
from tokenizers import Token, Tokenizer

from fleetcast.llm import common
from fleetcast.session import ship_to_workers

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
# Words whose counts a worker remembers; beyond that it starts over, to bound its memory.
REMEMBERED_WORDS = 400_000
# The split pattern of byte-level BPE: letters, digits and signs each with one leading space.
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
SPLIT = CONTRACTIONS + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# What the tokenizer's patterns take for white space; Python's own classes hold a few more characters.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _white_space_spelled_out(pattern: str) -> str:
    """``pattern`` with its white-space classes written as character lists."""
    within = re.sub(r"\[\^\\S \]", lambda _: "[" + WHITE_SPACE.replace(" ", "") + "]", pattern).replace(r"[^\s", "[^" + WHITE_SPACE)
    return within.replace(r"\s", f"[{WHITE_SPACE}]").replace(r"\S", f"[^{WHITE_SPACE}]")


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the standard vocabulary file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def ship_tokenizer(spark: SparkSession, path: str | None) -> str:
    """Send the vocabulary file to all executors and return its name there."""
    path = tokenizer_path(path)
    spark.sparkContext.addFile(path)
    ship_to_workers(spark)
    return os.path.basename(path)


def _byte_of_letter() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones as they are, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters = _byte_of_letter()
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.ids = {bytes(letters[c] for c in token): number
                    for token, number in stored["model"]["vocab"].items() if token not in self.special}
        self.letters = {b: letter for letter, b in letters.items()}
        self.model = Tokenizer.from_file(path).model
        self.encoding = tiktoken.Encoding("shared", pat_str=SPLIT, mergeable_ranks=self.ids, special_tokens=self.special)
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def merge(self, word: bytes) -> list[Token]:
        """BPE tokens of the bytes of one word or a part of it."""
        return self.model.tokenize(word.decode("latin-1").translate(self.letters))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special strings inside it become their special tokens."""
        return self.encoding.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class PrefixCounter:
    """Exact token count of every prefix of a text, in code points, without encoding each prefix.

    Within one word, the encoding of a prefix ends in one token, and what precedes that
    token is the encoding of a shorter prefix. Going through the prefixes in order, the
    last token is the vocabulary entry that ends there and that BPE keeps apart from the
    last token before it. One pass over the word finds all entries in it, however long it is.
    Words are encoded independently, so their counts add up, and the steps from one prefix to
    the next are remembered by word as signed bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.steps: dict[str, bytes] = {}
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.entries = ahocorasick.Automaton()
        for token in vocabulary.ids:
            self.entries.add_word(token.decode("latin-1"), token)
        self.entries.make_automaton()
        # White space of two or more characters goes with the word after it: a prefix that
        # ends inside it is split differently from the whole text.
        word = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"
        units = rf"\s+ (?:{word})|\s+[^\S ](?:{CONTRACTIONS}|{word})|{SPLIT}"
        self.exact = regex.compile(_white_space_spelled_out(units))
        self.split = regex.compile(_white_space_spelled_out(SPLIT))
        letters = "".join(chr(c) for c in range(256) if regex.match(r"\p{L}", chr(c)))
        digits = "".join(chr(c) for c in range(256) if regex.match(r"\p{N}", chr(c)))
        # The same units with all classes written out, for texts of the first 256 characters.
        latin = units.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{letters}{digits}]")
        latin = latin.replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{digits}]")
        self.latin = re.compile(_white_space_spelled_out(latin))

    def _kept_apart(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves these two neighbouring tokens as they are."""
        tokens = self.vocabulary.merge(left + right)
        apart = len(tokens) == 2 and len(tokens[0].value) == len(left)
        if len(self.apart) >= REMEMBERED_WORDS:
            self.apart.clear()
        self.apart[left, right] = apart
        return apart

    def _word_counts(self, word: str) -> list[int]:
        """Token counts of the prefixes of one word."""
        data, known = word.encode(), self.apart.get
        last, counts, done = [b""], [0], 0
        # Entries come in the order of their ends, and of equal ends the longest first.
        for place, token in self.entries.iter(data.decode("latin-1")):
            if place < done:  # the prefix has its last token already
                continue
            start = place + 1 - len(token)
            if start:
                left = last[start]
                apart = known((left, token))
                if not (self._kept_apart(left, token) if apart is None else apart):
                    continue
            last.append(token)
            counts.append(counts[start] + 1)
            done = place + 1
        if len(data) == len(word):
            return counts[1:]
        ends = accumulate(len(c.encode()) for c in word)
        return [counts[e] for e in ends]

    def _unit_counts(self, unit: str) -> list[int]:
        """Token counts of the prefixes of a word with its leading white space, or of a contraction."""
        blank = len(unit) - len(unit.lstrip(WHITE_SPACE))
        if blank > 1:  # a prefix within the white space is one word
            counts = self._word_counts(unit[:blank])
            if blank < len(unit):
                *spaces, word = self.split.findall(unit)
                before = sum(self._word_counts(s)[-1] for s in spaces)
                counts += [before + c for c in self._unit_counts(word)[word[0] == " " :]]
            return counts
        if len(unit) == 3 and unit[0] == "'" and unit[1].isalpha():  # 're, 've, 'll: cut short, they are two words
            return [1, 2, self._word_counts(unit)[-1]]
        return self._word_counts(unit)

    def _unit_steps(self, unit: str) -> bytes:
        if len(self.steps) >= REMEMBERED_WORDS:
            self.steps.clear()
        counts = self._unit_counts(unit)
        self.steps[unit] = steps = bytes([(now - before) & 255 for before, now in zip([0, *counts], counts)])
        return steps

    def _plain_steps(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
            units = self.latin.findall(text)
        except UnicodeEncodeError:
            units = self.exact.findall(text)
        known = self.steps.get
        return b"".join([known(u) or self._unit_steps(u) for u in units])

    def prefix_steps(self, text: str) -> bytes:
        """One signed byte per code point: the change of the token count from the prefix before it."""
        special = self.vocabulary.special_split
        if special is None or not special.search(text):
            return self._plain_steps(text)
        pieces, steps = special.split(text), []
        for k in range(0, len(pieces), 2):
            if k + 1 == len(pieces):
                steps.append(self._plain_steps(pieces[k]))
                break
            # Cut short, a special string is plain text after the piece before it.
            run = self._plain_steps(pieces[k] + pieces[k + 1][:-1])
            before = int(np.frombuffer(run[: len(pieces[k])], np.int8).sum(dtype=np.int64))
            now = int(np.frombuffer(run, np.int8).sum(dtype=np.int64))
            steps += [run, np.int8(before + 1 - now).tobytes()]
        return b"".join(steps)


@lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(vocabulary(path))


def prefix_token_counts(docs: DataFrame, tokenizer: str | None = None, *keep: str) -> DataFrame:
    """Token count of every prefix of each text: doc_id, n_tokens, steps, and the columns named in ``keep``.

    ``steps`` holds one signed byte per code point, the change of the token count; the
    running sum up to ``n`` is the exact number of tokens of the first ``n`` characters.
    ``tokens_up_to`` and ``longest_prefix_within`` answer questions from it. ``tokenizer`` is
    the path of a byte-level BPE vocabulary in JSON.

    Null texts count as empty and have no tokens. Null and repeated ids are kept as they are,
    one row for each input row.
    """
    name = ship_tokenizer(docs.sparkSession, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(SparkFiles.get(name))
        for batch in batches:
            # A few hundred texts at a time, so that long texts do not pile up.
            for first in range(0, max(1, batch.num_rows), 256):
                part = batch.slice(first, 256)
                steps = [counter.prefix_steps(t or "") for t in part.column("__text").to_pylist()]
                totals = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
                others = [part.column(i) for i in range(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(
                    [*others, pa.array(totals, pa.int64()), pa.array(steps, pa.binary())],
                    names=[*part.schema.names[:-1], "n_tokens", "steps"])

    source = docs.select("doc_id", *keep, F.col("text").alias("__text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    return source.mapInArrow(count, f"{kept}, n_tokens long, steps binary")


def tokens_up_to(steps: bytes, n_chars: int) -> int:
    """Tokens of the first ``n_chars`` characters of a text, from its stored steps."""
    return int(np.frombuffer(steps, np.int8)[:n_chars].sum(dtype=np.int64))


def longest_prefix_within(steps: bytes, budget: int) -> int:
    """Most characters of a text that encode to at most ``budget`` tokens, from its stored steps."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
    fitting = np.flatnonzero(counts <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0


def n_bytes(text: Column) -> Column:
    """UTF-8 length of a text, 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def document_token_counts(spark: SparkSession, folder: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = common.read(spark, folder, "documents").select("doc_id", "text", n_bytes(F.col("text")).alias("n_bytes"))
    return prefix_token_counts(docs, None, "n_bytes").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
