"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton on folded text."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import common
from fleetcast.session import ship_to_workers

# Labelled documents that the lexicon is learned from, at most.
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.5
# Shortest and longest word beginning that can be an entry.
STEMS = range(4, 9)

# Letters of other scripts that look like Latin ones.
HOMOGLYPHS = str.maketrans(
    "авекмнорстухіјѕԁɡοαενικρτυχßłøđħı",
    "abekmhopctyxijsdgoaevikptuxslodhi")
# Digits and signs that stand for letters when a letter follows; most digits also do at a word's end.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}
_substituted = re.compile(r"[0134578@$!]+(?=[a-z])|(?<=[a-z])[03457$]+(?!\w)")
_word = re.compile(r"[^\W\d_]+")


def _base_letter(code: int) -> int:
    """The byte of a Latin-1 letter without its accent."""
    base = unicodedata.normalize("NFKD", chr(code))[0]
    return ord(base) if ord(base) < 256 else code


_LATIN = bytes(_base_letter(c) for c in range(256))


def fold(text: str) -> str:
    """Lower case without accents, with look-alike letters, digits and signs read as letters; same length."""
    text = text.lower()
    try:
        text = text.encode("latin-1").translate(_LATIN).decode("latin-1")
    except UnicodeEncodeError:
        text = "".join(unicodedata.normalize("NFKD", c)[0] if ord(c) > 127 else c for c in text.translate(HOMOGLYPHS))
    if _substituted.search(text):
        text = _substituted.sub(lambda m: "".join(SUBSTITUTES[c] for c in m[0]), text)
    return text


@dataclass
class Lexicon:
    """Weights of words (``idiot``) and of word beginnings (``idiot*``), phrases that are harmless, and the
    weight per word at which a text is as likely toxic as not."""

    weights: dict[str, float]
    exceptions: frozenset[str] = field(default_factory=frozenset)
    tipping_density: float = 0.001

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry in self.weights:
            stem = entry.rstrip("*")
            found.add_word(stem, (*found.get(stem, ()), entry))
        found.make_automaton()
        return found


def _word_before(text: str, place: int) -> str:
    """The last whole word before a place in a text."""
    while place and not text[place - 1].isalpha():
        place -= 1
    end = place
    while place and text[place - 1].isalpha():
        place -= 1
    return text[place:end]


def matches(text: str, lexicon: Lexicon, automaton: ahocorasick.Automaton) -> list[tuple[str, str, str]]:
    """Lexicon entries in a folded text with the phrases they form with the word before and after."""
    found = []
    if not lexicon.weights:
        return found
    for end, entries in automaton.iter(text):
        for entry in entries:
            stem = entry.rstrip("*")
            start = end - len(stem) + 1
            if start and text[start - 1].isalpha():
                continue
            if entry == stem and text[end + 1 : end + 2].isalpha():
                continue
            own = _word.match(text, start)
            word, after = own[0], _word.search(text, own.end())
            found.append((entry, f"{_word_before(text, start)} {word}", f"{word} {after[0] if after else ''}"))
    return found


def density(text: str | None, lexicon: Lexicon, automaton: ahocorasick.Automaton) -> float:
    """Summed weight of the matches outside exception phrases, per word of the text."""
    folded = fold(text or "")
    total = sum(lexicon.weights[entry] for entry, before, after in matches(folded, lexicon, automaton)
                if before not in lexicon.exceptions and after not in lexicon.exceptions)
    return total / (folded.count(" ") + folded.count("\n") + 1) if total else 0.0


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and of other documents with each word and word beginning, per task."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            words = set(_word.findall(fold(text or "")))
            counts[int(label)].update(words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n})
    terms = [*(counts[0].keys() | counts[1].keys())]
    for first in range(0, len(terms), 100_000):
        part = terms[first : first + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.string()), pa.array([counts[1][t] for t in part], pa.int64()),
             pa.array([counts[0][t] for t in part], pa.int64())], names=["term", "toxic", "clean"])


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Learn the lexicon from a bounded sample of labelled documents (doc_id, text, label).

    An entry must occur in so many toxic documents that chance does not explain it, and
    mostly in toxic ones; its weight is its log odds. Of nested word beginnings the
    shortest stays. Copies of a text count once.
    """
    ship_to_workers(sample.sparkSession)
    sample = common.save(sample.dropDuplicates(["text", "label"]), "toxicity")
    sizes = {int(r.label): r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    share = toxic / (toxic + clean)
    counts = common.save(sample.mapInArrow(_term_counts, "term string, toxic long, clean long"), "toxicity")
    terms = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    least = max(3, math.ceil(0.01 * toxic), math.ceil((math.log(max(2, terms.count())) + 2) / -math.log(share)))
    # At most (terms of a document) / 1 % rows pass, whatever the size of the sample.
    likely = terms.filter((F.col("toxic") >= least) & (F.col("toxic") / toxic > 10 * F.col("clean") / clean)).collect()
    weights: dict[str, float] = {}
    for row in sorted(likely, key=lambda r: (not r.term.endswith("*"), len(r.term), r.term)):
        word = row.term.rstrip("*")
        if not any(word[:n] + "*" in weights for n in STEMS if n <= len(word)):
            weights[row.term] = math.log((row.toxic + 0.5) / toxic) - math.log((row.clean + 0.5) / clean)
    lexicon = Lexicon(weights)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            rows = [(label, phrase) for text, label in zip(batch["text"], batch["label"])
                    for phrase in {p for _, *both in matches(fold(text or ""), lexicon, automaton) for p in both}]
            yield pd.DataFrame(rows, columns=["label", "phrase"])

    phrases = sample.mapInPandas(find, "label int, phrase string").groupBy("phrase").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("all"))
    # Phrases around matches in a bounded sample are few.
    harmless = phrases.filter("all >= 3 AND toxic = 0").collect()
    lexicon.exceptions = frozenset(r.phrase for r in harmless)
    densities = _densities(sample, lexicon, "label").toPandas()
    lexicon.tipping_density = _tipping_point(densities)
    return lexicon


def _tipping_point(rows: pd.DataFrame) -> float:
    """The density that best parts toxic from other documents, halfway to the next lower one on a log scale."""
    rows = rows.sort_values("density", ascending=False)
    errors = (rows["label"] == 0).cumsum() - (rows["label"] == 1).cumsum()
    errors = errors[(rows["density"] > 0) & (rows["density"] != rows["density"].shift(-1))]
    if errors.empty:
        return 0.001
    best = rows["density"][errors.idxmin()]
    lower = rows["density"][rows["density"] < best].max()
    return float(math.sqrt(best * lower) if lower > 0 else best / 4)


def _densities(docs: DataFrame, lexicon: Lexicon, *keep: str) -> DataFrame:
    source = docs.select(*keep, F.col("text").alias("__text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            values = [density(t.as_py(), lexicon, automaton) for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values, pa.float64())],
                                             names=[*batch.schema.names[:-1], "density"])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields[:-1])
    return source.mapInArrow(weigh, f"{kept}density double")


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Toxicity of every text: doc_id, score from 0 to 1. 0.5 is the lexicon's tipping density.

    Null and empty texts score 0. One row for each input row, repeated or not.
    """
    ship_to_workers(docs.sparkSession)
    return _densities(docs, lexicon, "doc_id").select(
        "doc_id", (F.col("density") / (F.col("density") + lexicon.tipping_density)).alias("score"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    ship_to_workers(docs.sparkSession)
    limit = lexicon.tipping_density * threshold / (1 - threshold)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield batch.filter(pa.array([density(t.as_py(), lexicon, automaton) < limit for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def lexicon_of(spark: SparkSession, folder: str) -> Lexicon:
    """The lexicon learned from the labelled documents of ``folder``."""
    docs, labels = common.read(spark, folder, "documents"), common.read(spark, folder, "labels")
    return learn_lexicon(common.labelled_sample(docs, labels, "toxic", TRAINING_DOCUMENTS))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, with the held-out ones marked."""
    scores = toxicity_scores(common.read(spark, folder, "documents"), lexicon_of(spark, folder))
    return scores.select("doc_id", common.is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
