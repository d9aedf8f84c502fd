"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import common
from fleetcast.session import broadcast_if_small, checkpoint_root, ship_to_workers

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
ROWS_PER_BAND = 5
# 64-bit numbers of the marks that tell most dissimilar sets apart before they are compared.
MARKS = 8
# Links that one task handles when connected classes are sought, and the fewest tasks.
LINKS_PER_TASK = 500_000
MIN_TASKS = 8


def signatures(elements: np.ndarray, weights: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """ProbMinHash signature of each row's weighted elements, as an ``n_rows`` x ``size`` array.

    Every element sends points into the registers as a Poisson process whose rate
    is its weight. A register keeps the element of its earliest point, so two rows
    agree in a register with the probability Jaccard similarity of their weights.
    An element stops as soon as its next point comes later than every register of
    its row. Rows without elements keep zeros.
    """
    time = np.full(n_rows * size, np.inf)
    owner = np.zeros(n_rows * size, np.uint64)
    clock = np.zeros(len(elements))
    turn = 0
    while len(elements):
        turn += 1
        draw = common.mix(elements + np.uint64(turn * 0xD1342543DE82EF95 % 2**64))
        clock = clock - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights
        register = rows * size + (common.mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(time, register, clock)
        won = time[register] == clock
        owner[register[won]] = elements[won]
        alive = clock < time.reshape(n_rows, size).max(axis=1)[rows]
        elements, weights, rows, clock = elements[alive], weights[alive], rows[alive], clock[alive]
    return owner.reshape(n_rows, size)


def _distinct(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, shingle); 40 bits of the hash remain."""
    keys = np.unique((rows.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    return keys & np.uint64(2**40 - 1), (keys >> np.uint64(40)).astype(np.int64)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = BANDS * ROWS_PER_BAND
    for batch in batches:
        for first, data, offsets in common.slices(batch.column("text")):
            n = len(offsets) - 1
            elements, rows = _distinct(*common.shingle_hashes(data, offsets, SHINGLE_WORDS))
            # Texts are verified as sets, so repeats carry no weight here either.
            owners = signatures(elements, np.ones(len(elements)), rows, n, size).reshape(n, BANDS, ROWS_PER_BAND)
            bands = np.zeros((n, BANDS), np.uint64)
            for k in range(ROWS_PER_BAND):
                bands = common.mix(bands + owners[:, :, k] + np.uint64(k + 1))
            ends = np.searchsorted(rows, np.arange(n + 1))
            short = elements.astype(np.uint32)
            sets = [np.unique(short[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            marks = np.array([np.packbits(np.bincount(s % (64 * MARKS), minlength=64 * MARKS) % 2) for s in sets]).view(np.int64)
            keys = batch.slice(first, n)
            yield pa.RecordBatch.from_arrays(
                [keys.column("doc_id"), keys.column("h1"), keys.column("h2"),
                 pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32),
                                          pa.array(bands.view(np.int64).ravel())),
                 pa.ListArray.from_arrays(np.arange(0, n * MARKS + 1, MARKS, dtype=np.int32), pa.array(marks.ravel())),
                 pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["doc_id", "h1", "h2", "bands", "marks", "shingles"])


def _verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = []
        for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            a, b = np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)
            both = 0
            if min(len(a), len(b)) >= SIMILARITY * max(len(a), len(b)):
                both = len(np.intersect1d(a, b, assume_unique=True))
            near.append(both > 0 and both >= SIMILARITY * (len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(near, pa.bool_()))


def _shared_buckets(bands: DataFrame) -> DataFrame:
    """The rows of ``bands`` (id, size, band, value) whose bucket has several members, with their number."""
    sizes = bands.groupBy("band", "value").agg(F.count("*").alias("members")).filter("members > 1")
    return common.save(bands.join(sizes, ["band", "value"]), "near_duplicates")


def _centre_pairs(shared: DataFrame) -> DataFrame:
    """First pairs to verify: each member of a band's bucket with two centres of the bucket.

    The centres are the member that shares buckets with most others, which is the
    likely original of a group of edited copies, and the smallest id. The number of
    pairs grows with the members of a bucket, not with their square.
    """
    reach = shared.groupBy("id").agg(F.sum("members").alias("reach"))
    centres = shared.join(reach, "id").groupBy("band", "value").agg(
        F.max(F.struct("reach", "id"))["id"].alias("dense"), F.min("id").alias("least"))
    linked = shared.join(centres, ["band", "value"]).select("id", F.explode(F.array("dense", "least")).alias("centre"))
    return (linked.filter("id != centre")
            .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct())


def _pairs_between(shared: DataFrame, classes: DataFrame, tried: DataFrame, marks: DataFrame) -> DataFrame:
    """All pairs that share a bucket but no class yet and can be similar, without those in ``tried``.

    One side of such a pair lies outside the bucket's largest class, so the members of that class are never
    paired with each other. Each shingle of a set flips one bit of its ``marks`` (id, marks), so two sets differ in at
    least as many shingles as bits; pairs that differ in too many are not similar.
    """
    rooted = shared.join(classes, "id", "left").select("band", "value", "id", "size", F.coalesce("root", "id").alias("root"))
    largest = rooted.groupBy("band", "value", "root").count().groupBy("band", "value").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"), F.count("*").alias("classes")).filter("classes > 1")
    mixed = common.save(rooted.join(largest.drop("classes"), ["band", "value"]).join(marks, "id"), "near_duplicates")
    side = lambda rows, name: rows.select("band", "value", *(F.col(c).alias(f"{c}_{name}") for c in ("id", "size", "root", "marks")))
    differing = sum((F.bit_count(F.col("marks_a")[k].bitwiseXOR(F.col("marks_b")[k])) for k in range(1, MARKS)),
                    F.bit_count(F.col("marks_a")[0].bitwiseXOR(F.col("marks_b")[0])))
    allowed = (F.col("size_a") + F.col("size_b")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    pairs = side(mixed.filter("root != largest"), "a").join(side(mixed, "b"), ["band", "value"]).filter(
        (F.col("root_a") != F.col("root_b")) & (F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * SIMILARITY)
        & (differing <= allowed))
    return pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets of shingles are similar enough."""
    joined = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
              .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("shingles_b")), "b"))
    return common.save(joined.mapInArrow(_verify_batches, "a long, b long"), "near_duplicates").distinct()


def connected_classes(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row per linked ``id`` with its smallest member ``root``.

    First each link's larger end moves to the smallest neighbour of its smaller end. This keeps the components, and the
    many links of a dense group fall together. Then labels spread to neighbours and jump to their label's label, so the
    number of passes grows with the logarithm of the longest chain. Every pass is checkpointed to the shared folder.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b")
    ends = links.select("a", F.col("b").alias("other")).union(links.select("b", "a"))
    lowest = ends.groupBy("a").agg(F.least(F.min("other"), F.col("a")).alias("low"))
    links = links.join(lowest, "a").select(F.col("low").alias("a"), "b").distinct().checkpoint()
    # A pass has several shuffles. With tasks for its rows alone, small link tables don't leave thousands of tiny files.
    tasks = MIN_TASKS + links.count() // LINKS_PER_TASK
    both = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a")).coalesce(tasks)
    labels = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("root")).coalesce(tasks).checkpoint()
    while True:
        root_of = labels.select(F.col("id").alias("other"), F.col("root").alias("near_root"))
        spread = both.join(root_of, "other").coalesce(tasks).groupBy("id").agg(F.min("near_root").alias("near_root"))
        moved = labels.join(spread, "id").select("id", F.col("root").alias("old"), F.least("root", "near_root").alias("other")).coalesce(tasks)
        following = moved.join(root_of, "other").select(
            "id", "old", F.least("other", "near_root").alias("root")).coalesce(tasks).checkpoint()
        labels = following.select("id", "root")
        if following.filter("old != root").isEmpty():
            return labels


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Class of near-duplicates of every document: doc_id, class_id, n_links, is_kept.

    Two texts are near-duplicates if the sets of their five-word runs have a Jaccard
    similarity of at least 0.8. A class is a connected group; its smallest doc_id is
    its ``class_id`` and the document to keep.

    Texts that share a band are first compared with two centres of their bucket. Then all pairs that share a
    band are compared, but for those already in one class. So no link between classes is lost, and a large group of
    near copies does not give all its pairs. ``n_links`` counts the links of the document's text that were
    verified on the way; similar texts of one class that were not compared are not in it.

    Null texts count as empty, and empty texts as copies of each other. Texts of
    fewer than five words are one run of all their words. Rows that repeat a doc_id are one
    document and give one row. Rows with a null doc_id take no part. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_to_workers(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    source = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
        F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))
    sketches = common.save(source.mapInArrow(
        _sketch_batches, "doc_id long, h1 long, h2 long, bands array<long>, marks array<long>, shingles binary"), "near_duplicates")
    firsts = sketches.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "bands", (F.length("shingles") / 4).cast("int").alias("size"))).alias("first"))
    bands = firsts.filter("first.size > 0").select(F.col("first.doc_id").alias("id"), "first.size", F.posexplode("first.bands").alias("band", "value"))
    shared = _shared_buckets(bands)
    pairs = common.save(_centre_pairs(shared), "near_duplicates")
    sets = sketches.select("doc_id", "shingles")
    marks = sketches.select(F.col("doc_id").alias("id"), "marks")
    near = _verified(pairs, sets)
    classes = connected_classes(near)
    more = _verified(common.save(_pairs_between(shared, classes, pairs, marks), "near_duplicates"), sets)
    # Identical texts join their first document's class, also when a doc_id has several texts.
    members = sketches.select("doc_id", "h1", "h2").join(
        firsts.select("h1", "h2", F.col("first.doc_id").alias("id")), ["h1", "h2"]).groupBy("doc_id").agg(F.min("id").alias("id"))
    degree = near.union(more).select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n_links"))
    classes = connected_classes(classes.toDF("a", "b").union(more)).join(degree, "id")
    return members.join(classes, "id", "left").select(
        "doc_id", F.coalesce("root", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("doc_id") == F.coalesce("root", "id")).alias("is_kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each class of near-duplicates, with all columns of ``docs``.

    Rows with a null doc_id stay. Of rows that repeat a doc_id and text, one stays; different texts under one doc_id are
    documents of their own.
    """
    named = docs.filter("doc_id IS NOT NULL").withColumn("__text", F.xxhash64(F.coalesce("text", F.lit(""))))
    shared = named.groupBy(F.col("doc_id").alias("__id")).agg(F.min("__text").alias("__first"), F.max("__text").alias("__last")).filter("__first != __last")
    shared = broadcast_if_small(shared.drop("__last"))
    own = F.when(F.col("__first").isNull() | (F.col("__first") == F.col("__text")), F.col("doc_id").cast("long")).otherwise(F.xxhash64("doc_id", "__text"))
    keyed = named.join(shared, named["doc_id"] == shared["__id"], "left").withColumn("__key", own)
    kept = near_duplicate_classes(keyed.select(F.col("__key").alias("doc_id"), "text")).filter("is_kept").select(F.col("doc_id").alias("__kept"))
    return (keyed.join(kept, F.col("__key") == F.col("__kept"), "left_semi").dropDuplicates(["__key"]).select(docs.columns)
            .unionByName(docs.filter("doc_id IS NULL")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every row of ``documents``."""
    return near_duplicate_classes(common.read(spark, folder, "documents"))
