"""Document quality by a linear-chain conditional random field over lines."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import common
from fleetcast.session import ship_to_workers

# Labelled documents that the model is fitted to, at most.
TRAINING_DOCUMENTS = 6_000
FITTING_STEPS = 150
THRESHOLD = 0.3


def _character_class(code: int) -> str:
    character = chr(code)
    if character == "\n":
        return "n"
    if character.isspace():
        return "w"
    if character.isalpha():
        return "u" if character.isupper() else "l"
    if character.isdigit():
        return "d"
    return "p" if character in ".,;:'\"-?!()" else "s"


_CLASSES = "".join(map(_character_class, range(256))).encode()


def _latin(line: str) -> bytes:
    """The line in Latin-1, with a character of the same kind in place of each that it lacks."""
    try:
        return line.encode("latin-1")
    except UnicodeEncodeError:
        kinds = {"L": "x", "M": "x", "N": "0", "Z": " "}
        return "".join(c if c < "\u0100" else "X" if c.isupper() else kinds.get(unicodedata.category(c)[0], "#") for c in line).encode("latin-1")


def line_features(text: str | None) -> np.ndarray:
    """One row per non-blank line: shares of character classes, repetition, word length and the line's length."""
    rows, blank = [], True
    for line in (text or "").split("\n"):
        words = line.split()
        if not words:
            continue
        blank = False
        n = len(line)
        kinds = _latin(line).translate(_CLASSES)
        letters = n - kinds.count(b"w")
        rows.append((kinds.count(b"u") / letters, kinds.count(b"d") / letters, kinds.count(b"s") / letters,
                     kinds.count(b"p") / letters, 1 - len(set(words)) / len(words), sum(len(w) == 1 for w in words) / len(words),
                     letters / len(words) / 10, float(len(words) < 4), n))
    return np.array(rows, np.float64) if not blank else np.zeros((0, 9))


def _chain(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with those of the lines before and after, line lengths, and each text's first line."""
    each = [line_features(t) for t in texts]
    starts = np.concatenate(([0], np.cumsum([len(e) for e in each]))).astype(np.int64)
    own = np.concatenate(each) if each else np.zeros((0, 9))
    lengths, own = own[:, -1], np.column_stack([own[:, :-1], np.minimum(own[:, :-1] * 8, 1), np.log1p(own[:, -1]) / 5])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[starts[:-1][starts[:-1] < len(own)]] = 0
    after[starts[1:][starts[1:] > 0] - 1] = 0
    return np.column_stack([np.ones(len(own)), own, before, after]), lengths, starts


@dataclass
class LineModel:
    """Score weights of a good line, the gain of equal neighbouring labels, and the calibration of documents."""

    weights: np.ndarray
    same: float = 0.5
    slope: float = 1.0
    intercept: float = 0.0


def marginals(scores: np.ndarray, starts: np.ndarray, same: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once.

    Returns each line's probability of being good, and the probability that it has
    the label of the line before it (0 for a first line).
    """
    good = np.zeros(len(scores))
    agree = np.zeros(len(scores))
    if not len(scores):
        return good, agree
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    firsts, sizes = starts[:-1][order], sizes[order]
    bonus = np.exp(same)
    emit = np.stack([1 / (1 + np.exp(scores)), 1 / (1 + np.exp(-scores))], axis=1)
    forward, backward = emit.copy(), np.ones((len(scores), 2))
    active = [firsts[: np.searchsorted(-sizes, -t, "left")] + t for t in range(int(sizes.max()))]
    for rows in active[1:]:
        last = forward[rows - 1]
        here = emit[rows] * (last * (bonus - 1) + last.sum(axis=1, keepdims=True))
        forward[rows] = here / here.sum(axis=1, keepdims=True)
    forward /= forward.sum(axis=1, keepdims=True)
    for rows in active[:0:-1]:
        after = emit[rows] * backward[rows]
        here = after * (bonus - 1) + after.sum(axis=1, keepdims=True)
        backward[rows - 1] = here / here.sum(axis=1, keepdims=True)
    both = forward * backward
    good = both[:, 1] / both.sum(axis=1)
    for rows in active[1:]:
        pair = forward[rows - 1][:, :, None] * (emit[rows] * backward[rows])[:, None, :]
        equal = bonus * (pair[:, 0, 0] + pair[:, 1, 1])
        agree[rows] = equal / (equal + pair[:, 0, 1] + pair[:, 1, 0])
    return good, agree


def _document_logits(good: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log odds of the length-weighted mean of the line marginals; 0 for a text without lines."""
    sums = np.concatenate(([0.0], np.cumsum(good * lengths))), np.concatenate(([0.0], np.cumsum(lengths)))
    total = sums[1][starts[1:]] - sums[1][starts[:-1]]
    mean = np.where(total > 0, (sums[0][starts[1:]] - sums[0][starts[:-1]]) / np.maximum(total, 1), 0.5)
    mean = np.clip(mean, 1e-4, 1 - 1e-4)
    return np.log(mean / (1 - mean))


def fit_line_model(texts: list[str | None], labels: list[int], steps: int = FITTING_STEPS) -> LineModel:
    """Fit the chain by gradient ascent on the likelihood that all lines carry their document's label.

    The documents' calibration is a logistic fit of the label on the document's log odds.
    """
    inputs, lengths, starts = _chain(texts)
    labels = np.asarray(labels, np.float64)
    target = np.repeat(labels, np.diff(starts))
    # Each document counts once, and both labels count the same.
    sizes = np.maximum(1, np.diff(starts))
    balance = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    importance = np.repeat(balance / sizes, np.diff(starts))
    follows = np.ones(len(target))
    follows[starts[:-1][starts[:-1] < len(target)]] = 0
    values = np.zeros(inputs.shape[1] + 1)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        good, agree = marginals(inputs @ values[:-1], starts, values[-1])
        slope = np.append(((target - good) * importance) @ inputs, ((1 - agree) * follows * importance).sum()) - 1e-4 * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
        values[-1] = np.clip(values[-1], 0, 2)
    model = LineModel(values[:-1], float(values[-1]))
    logits = _document_logits(marginals(inputs @ model.weights, starts, model.same)[0], lengths, starts)
    design, fit = np.column_stack([logits, np.ones(len(logits))]), np.zeros(2)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-design @ fit))
        curve = design.T @ (design * (chance * (1 - chance))[:, None]) + np.diag([1e-2, 1e-2])
        fit = fit + np.linalg.solve(curve, design.T @ (labels - chance) - 1e-2 * fit)
    model.slope, model.intercept = map(float, fit)
    return model


def quality_scores(docs: DataFrame, model: LineModel) -> DataFrame:
    """Quality of every text: doc_id, score from 0 to 1.

    Null texts, empty ones and those of blank lines get the score of a document about
    which nothing is known. One row for each input row, repeated or not.
    """
    ship_to_workers(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, max(1, batch.num_rows), 512):
                part = batch.slice(first, 512)
                inputs, lengths, starts = _chain(part.column("text").to_pylist())
                good, _ = marginals(inputs @ model.weights, starts, model.same)
                logits = _document_logits(good, lengths, starts)
                values = 1 / (1 + np.exp(-(model.slope * logits + model.intercept)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values, pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, with the held-out ones marked.

    The model is fitted on the driver to at most ``TRAINING_DOCUMENTS`` labelled documents.
    """
    docs, labels = common.read(spark, folder, "documents"), common.read(spark, folder, "labels")
    sample = common.labelled_sample(docs, labels, "quality", TRAINING_DOCUMENTS).toPandas().sort_values("doc_id")
    model = fit_line_model(list(sample["text"]), list(sample["label"]))
    return quality_scores(docs, model).select(
        "doc_id", common.is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
