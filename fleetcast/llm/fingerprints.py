"""Document fingerprints: bottom-k sketches of shingle hashes, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm import common

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def sketch(text: Column, size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The ``size`` smallest distinct hashes of the runs of ``words`` words of a text, ascending.

    Words are parted by ASCII white space. A shorter text is one run of all its words; null, empty and blank
    texts have an empty sketch.
    """
    blank = " \t\n\v\f\r"
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(blank))
    # The one-element array binds the words to a name, so they are split once and not once per shingle.
    hashes = F.transform(F.array(F.split(trimmed, r"\s+")), lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (words - 1), F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, words))))[0]
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(
        F.slice(F.sort_array(F.array_distinct(hashes)), 1, size))


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Sketch of two parts together, from the sketches of the parts."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets behind two sketches; 1 for two empty ones.

    The smallest hashes of the union are a fair sample of it. The estimate is the share of the sample that
    both sketches hold, and exact if neither text has more than ``size`` shingles in the union.
    """
    union = merged(a, b, size)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles behind a sketch, exact below ``size``."""
    span = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / span)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 for an empty ``a``."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def following_ids(docs: DataFrame) -> DataFrame:
    """Each distinct doc_id with the next larger one; the largest is followed by the smallest.

    Ids are sorted into ranges, each range looks ahead on its own, and the last id of a range takes the
    first one of the next range. No task holds more than a range of ids.
    """
    ids = docs.select("doc_id").distinct()
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = common.save(ids.repartitionByRange(ranges, "doc_id").withColumn("range", F.spark_partition_id()), "fingerprints")
    # One row per range.
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("first"))
    order = Window.orderBy("range")
    turns = firsts.select("range", F.coalesce(F.lead("first").over(order), F.min("first").over(Window.partitionBy())).alias("turn"))
    ahead = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return ranged.withColumn("ahead", ahead).join(F.broadcast(turns), "range").select(
        "doc_id", F.coalesce("ahead", "turn").alias("next_id"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy: the latter half of its characters is replaced by the
    beginning of the next document, in order of doc_id.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next. Null
    texts count as empty. Rows with a null doc_id have no place in the order and are left out. Of
    rows that repeat a doc_id each gives a row, and the smallest text follows the document before.
    """
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    follows = following_ids(texts).select(F.col("next_id"), F.col("doc_id").alias("before"))
    heads = texts
    if texts.groupBy("doc_id").count().filter("count > 1").limit(1).count():
        heads = texts.groupBy("doc_id").agg(F.min("text").alias("text"))
    lengths = texts.groupBy(F.col("doc_id").alias("before")).agg(F.max(F.length("text")).alias("longest"))
    # Only as much of the next text travels as the edit needs.
    needed = follows.join(lengths, "before")
    nexts = heads.join(needed, heads["doc_id"] == needed["next_id"]).select(
        "before", F.substr("text", F.lit(1), F.floor(F.col("longest") / 2).cast("int")).alias("head"),
        sketch(F.col("text")).alias("next_sketch"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - half), F.substr("head", F.lit(1), half))
    both = texts.join(nexts, texts["doc_id"] == nexts["before"]).select(
        "doc_id", n.cast("long").alias("n_chars"), sketch(F.col("text")).alias("own"), edited.alias("edited"), "next_sketch")
    sketched = both.select("doc_id", "n_chars", "own", "next_sketch", F.sha2("edited", 256).alias("edited_sha256"),
                           sketch(F.col("edited")).alias("changed"))
    return sketched.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next_sketch")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited copy."""
    return edited_fingerprints(common.read(spark, folder, "documents"))
