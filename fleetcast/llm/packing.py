"""Packing documents into fixed windows with lexically related neighbours, found by BM25."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import common
from fleetcast.llm.tokens import ship_tokenizer, vocabulary

WINDOW = 1024
SEPARATOR = 0
# Tokens of an index shard: each shard is packed by one task.
SHARD_TOKENS = 1_000_000
# Neighbours that may fill a window whole before one is cut.
TRIED_NEIGHBOURS = 16
K1, B = 1.2, 0.75


def _crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


class Index:
    """BM25 inverted index over the token ids of a shard's texts.

    ``found_in`` is the number of texts of the whole collection that hold each token, and
    ``total`` their number. Tokens in half of all texts or more carry no weight.
    """

    def __init__(self, texts: list[np.ndarray], found_in: np.ndarray, total: int):
        self.size = len(texts)
        lengths = np.array([len(t) for t in texts])
        terms = len(found_in)
        keys = np.sort(np.concatenate(texts).astype(np.int64) * self.size + np.repeat(np.arange(self.size), lengths))
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        counts = np.diff(np.append(first, len(keys)))
        term, self.rows = np.divmod(keys[first], self.size)
        rarity = np.maximum(0, np.log((total - found_in + 0.5) / (found_in + 0.5)))
        spread = K1 * (1 - B + B * lengths / lengths.mean())
        self.weights = rarity[term] * counts * (K1 + 1) / (counts + spread[self.rows])
        self.starts = np.searchsorted(term, np.arange(terms + 1))
        self.useful = rarity > 0

    def scores(self, text: np.ndarray) -> np.ndarray:
        """Score of every text of the shard for a text as query."""
        terms = np.unique(text)
        terms = terms[self.useful[terms]]
        starts, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.rows[places], self.weights[places], self.size)


def fill_windows(texts: list[np.ndarray], index: Index, owners: np.ndarray, window: int = WINDOW) -> Iterator[list[tuple[int, int, int]]]:
    """Pack texts of fewer than ``window`` tokens: yields each window's pieces as (text, start, length).

    The longest unused text is the seed. Its unused neighbours follow by score, whole while they
    fit; then the best one left is cut to fill the window, and its rest waits for another. Copies of a document, which have the
    same number in ``owners``, never share a window. Only a window for which nothing else is left can have room.
    """
    start = np.zeros(len(texts), np.int64)
    left = np.array([len(t) for t in texts])
    for seed in np.argsort(-left, kind="stable"):
        if not left[seed]:
            continue
        scores = index.scores(texts[seed])
        pieces = [(int(seed), int(start[seed]), int(left[seed]))]
        room = window - int(left[seed])
        left[seed] = 0
        while room:
            unused = np.flatnonzero(left)
            unused = unused[~np.isin(owners[unused], owners[[text for text, *_ in pieces]])]
            if not len(unused):
                break
            best = unused
            if len(unused) > TRIED_NEIGHBOURS:
                best = unused[np.argpartition(-scores[unused], TRIED_NEIGHBOURS - 1)[:TRIED_NEIGHBOURS]]
            best = best[np.argsort(-scores[best], kind="stable")]
            taken = False
            for near in best[left[best] <= room]:
                if left[near] <= room and owners[near] not in owners[[text for text, *_ in pieces]]:
                    pieces.append((int(near), int(start[near]), int(left[near])))
                    room -= int(left[near])
                    left[near] = 0
                    taken = True
            if room and not taken:
                near = best[0]
                pieces.append((int(near), int(start[near]), room))
                start[near] += room
                left[near] -= room
                room = 0
        yield pieces


def pack_documents(docs: DataFrame, tokenizer: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Pack all texts into sequences of at most 1024 tokens, one row per piece of a document.

    Returns doc_id, start (tokens of its document before the piece), length, ids_crc32, doc_tokens, sequence_id and
    offset (in the sequence); with ``keep_ids`` also ids, as little-endian 16-bit numbers. A document's tokens end
    with a separator. Full windows of long documents are sequences of their own. What is left of each document goes to a shard by hash, where related
    texts are packed together.

    Null and empty texts are a lone separator. Null and repeated ids are packed row by row. ``tokenizer`` is the path of a
    byte-level BPE vocabulary of at most 65,536 entries.
    """
    spark = docs.sparkSession
    name = ship_tokenizer(spark, tokenizer)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(SparkFiles.get(name))
        for batch in batches:
            for first in range(0, max(1, batch.num_rows), 1024):
                part = batch.slice(first, 1024)
                totals, sums, fulls, rests = [], [], [], []
                for text in part.column("text"):
                    ids = np.append(known.encode(text.as_py() or ""), SEPARATOR).astype("<u2")
                    cut = len(ids) - len(ids) % WINDOW
                    totals.append(len(ids))
                    sums.append([_crc32(ids[k : k + WINDOW]) for k in range(0, cut, WINDOW)])
                    fulls.append([ids[k : k + WINDOW].tobytes() for k in range(0, cut, WINDOW)] if keep_ids else None)
                    rests.append(ids[cut:].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(totals, pa.int64()), pa.array(sums, pa.list_(pa.int64())),
                     pa.array(fulls, pa.list_(pa.binary())), pa.array(rests, pa.binary())],
                    names=["doc_id", "doc_tokens", "sums", "fulls", "rest"])

    encoded = common.save(docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, doc_tokens long, sums array<long>, fulls array<binary>, rest binary"), "packing")
    full = encoded.select("doc_id", "doc_tokens", "fulls", F.posexplode("sums").alias("k", "ids_crc32")).select(
        "doc_id", (F.col("k") * WINDOW).cast("long").alias("start"), F.lit(WINDOW).cast("long").alias("length"), "ids_crc32", "doc_tokens",
        (F.monotonically_increasing_id() * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.try_element_at("fulls", F.col("k") + 1).alias("ids"))
    rests = encoded.filter(F.length("rest") > 0).select("doc_id", "doc_tokens", "rest")
    packed = full.unionByName(_pack_rests(rests, kind, keep_ids))
    return packed if keep_ids else packed.drop("ids")


def _pack_rests(rests: DataFrame, kind: str, keep_ids: bool) -> DataFrame:
    """Pack the texts' remains, each shorter than a window, shard by shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_in, size, total = np.zeros(2**16, np.int64), 0, 0
        for batch in batches:
            for rest in batch.column("rest"):
                ids = np.frombuffer(rest.as_buffer(), "<u2")
                found_in[np.unique(ids)] += 1
                size, total = size + len(ids), total + 1
        used = np.flatnonzero(found_in)
        # Two rows with negative tokens carry the number of tokens and of texts.
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, [-1, -2])), pa.array(np.append(found_in[used], [size, total]))],
                                         names=["token", "n"])

    # At most one row per vocabulary entry reaches the driver.
    counts = dict(rests.select("rest").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n")).collect())
    size, total = counts.pop(-1, 0), counts.pop(-2, 0)
    found_in = np.zeros(2**16, np.int64)
    found_in[list(counts)] = list(counts.values())
    shards = max(1, -(-size // SHARD_TOKENS))

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        texts = [np.frombuffer(r.as_buffer(), "<u2") for r in table.column("rest")]
        shard, tokens = table.column("shard")[0].as_py(), table.column("doc_tokens").to_pylist()
        rows = []
        owners = np.unique([str(i) if i is not None else f"row {k}" for k, i in enumerate(table.column("doc_id").to_pylist())], return_inverse=True)[1]
        for k, pieces in enumerate(fill_windows(texts, Index(texts, found_in, total), owners)):
            offset = 0
            for text, start, length in pieces:
                ids = texts[text][start : start + length]
                rows.append((text, tokens[text] - len(texts[text]) + start, length, _crc32(ids), tokens[text],
                             ((shard << 32) + k) * 2 + 1, offset, ids.tobytes() if keep_ids else None))
                offset += length
        text, *columns, ids = zip(*rows)
        return pa.table([table.column("doc_id").take(pa.array(text)), *(pa.array(c, pa.int64()) for c in columns), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    # The text takes part in the hash, so rows that share an id do not share a shard.
    return rests.withColumn("shard", F.pmod(F.xxhash64("doc_id", "rest"), F.lit(shards))).groupBy("shard").applyInArrow(
        pack, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum of every piece."""
    return pack_documents(common.read(spark, folder, "documents"))
