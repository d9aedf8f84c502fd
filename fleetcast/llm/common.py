"""Helpers shared by the text operators: reading tables, saving intermediate tables, hashing shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.session import new_run_dir

# Text is hashed in slices of about this many bytes, which bounds the memory of one step.
SLICE_BYTES = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Table ``table`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def save(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so later steps don't repeat its work."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_held_out(doc_id: Column) -> Column:
    """Whether a labelled document is kept out of training: a fifth of all, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow_powers(n: int) -> None:
    """Keep the powers of the base and of its inverse modulo 2**64 up to exponent ``n``."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        steps = np.full(size, _BASE)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = np.uint64(pow(int(_BASE), -1, 2**64))
        _inverses = np.multiply.accumulate(steps)


def slices(texts: pa.Array):
    """Split a text column into (first row, byte buffer, row offsets), each of bounded size.

    Nulls count as empty. A single text larger than a slice stays whole.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and the row it lies in. Words are runs without ASCII white space.

    A word's hash is a polynomial over its bytes, taken as the difference of two
    running sums, so all words of a slice are hashed at once.
    """
    n = len(data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    _grow_powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _inverses[starts])
    return hashes, np.searchsorted(offsets, starts, "right") - 1


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``words`` words and its row; a shorter text is one shingle of all its words."""
    hashes, rows = word_hashes(data, offsets)
    n = len(hashes)
    total = np.zeros(n, np.uint64)
    padded = np.concatenate((rows, np.full(words, -1)))
    shifted = np.concatenate((hashes, np.zeros(words, np.uint64)))
    for k in range(words):
        same = padded[k : k + n] == rows
        total = mix(total + np.where(same, shifted[k : k + n], np.uint64(0)) + np.uint64(k))
    whole = padded[words - 1 : words - 1 + n] == rows
    first = np.concatenate(([True], rows[1:] != rows[:-1])) if n else np.zeros(0, bool)
    keep = whole | first
    return total[keep], rows[keep]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, each_label: bool = False) -> DataFrame:
    """About ``limit`` labelled training documents at most, spread evenly by hash: doc_id, text, label.

    With ``each_label`` every label gets an equal part of ``limit``, so that rare ones don't vanish from a large table.

    Held-out documents and null labels are left out. The sampled labels are few by
    construction, so they are broadcast and ``docs`` is read where it lies.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    known = known.groupBy(F.col("doc_id").alias("__id")).agg(F.max(label).alias("label"))
    sizes = known.groupBy("label").count()
    part = F.lit(float(limit)) / (sizes.count() or 1) if each_label else F.lit(float(limit))
    whole = F.col("count") if each_label else F.lit(max(1, known.count()))
    known = known.join(F.broadcast(sizes), "label").filter(
        F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) < part / whole * 1_000_000).drop("count")
    return docs.join(F.broadcast(known), docs["doc_id"] == known["__id"]).select(docs["doc_id"], docs["text"], "label")
