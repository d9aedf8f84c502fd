"""Merkle manifest of a document table: one digest for each document, each source and the whole table.

Who holds the root digest can check any single document with its proof, the digests beside its way up to the root, without the rest
of the table. Equal documents in equal order give equal digests on every cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetcast.llm import common
from fleetcast.session import broadcast_if_small

# Bits of a node's place that choose one of its parent's 16 children.
DIGIT = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# monotonically_increasing_id puts the task above this bit and the row's place in the task below it.
TASK_BIT = 33
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(**replaced: str) -> Column:
    """Digest of a document's fields. Each is preceded by its length in bytes, so fields can't run into each other.

    ``replaced`` names other columns to read some of the fields from.
    """
    values = [F.col(replaced.get(f, f)).cast("string") for f in FIELDS]
    return digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))


def positions(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``start``, ``place`` and ``size``: where the row's group starts in the order of all rows, its place in the group, from 0, and the group's rows.

    Rows are sorted by ``group`` and ``order`` over all tasks. Only counts are added up afterwards, so a group may be
    far larger than one task.
    """
    ordered = common.save(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn(
        "__at", F.monotonically_increasing_id()), "manifest")
    task = F.shiftright("__at", TASK_BIT)
    runs = common.save(ordered.groupBy(task.alias("__task"), F.col(group).alias("__group")).agg(
        F.min("__at").alias("first"), F.count("*").alias("rows")), "manifest")
    # One row for each task of the sort, so a single window over them is small.
    before = runs.groupBy("__task").agg(F.sum("rows").alias("rows")).select("__task", (F.sum("rows").over(
        Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")).alias("before"))
    runs = runs.join(F.broadcast(before), "__task").withColumn("first", F.col("before") + F.col("first") - F.shiftleft("__task", TASK_BIT))
    groups = runs.groupBy("__group").agg(F.min("first").alias("start"), F.sum("rows").alias("size"))
    runs = common.save(runs.select("__task", "before", "__group").alias("r").join(groups.alias("g"), F.expr("r.__group <=> g.__group")).select(
        "__task", "before", "r.__group", "start", "size"), "manifest")
    placed = ordered.withColumn("__row_task", task).join(
        broadcast_if_small(runs), (F.col("__row_task") == F.col("__task")) & F.col(group).eqNullSafe(F.col("__group")))
    place = F.col("before") + F.col("__at") - F.shiftleft("__task", TASK_BIT) - F.col("start")
    return placed.select(*rows.columns, "start", place.alias("place"), "size")


def build_trees(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Join every 16 consecutive nodes (tree, place, size, digest) under a parent until each tree has one node left.

    Returns the records (digest, children) by height from 1, and the roots: tree, digest, height. ``size`` is the number of nodes
    of the row's tree. A tree of one node is its own root.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    records, roots = [], []
    while True:
        roots.append(nodes.filter("size = 1").select("tree", "digest", F.lit(len(records)).alias("height")))
        if largest <= 1:
            return records, reduce(DataFrame.union, roots)
        children = F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"]
        level = common.save(nodes.filter("size > 1").groupBy("tree", F.shiftright("place", DIGIT).alias("place")).agg(
            F.ceil(F.first("size") / 2**DIGIT).cast("long").alias("size"), children.alias("children")).withColumn(
            "digest", digest(F.array_join("children", ""))), "manifest")
        records.append(level.select("digest", "children").dropDuplicates(["digest"]))
        nodes = level.drop("children")
        largest = -(-largest // 2**DIGIT)


def _segment(children: str, digit: Column) -> Column:
    """What stands before and after the chosen child."""
    return F.struct(F.array_join(F.slice(children, F.lit(1), digit), "").alias("before"),
                    F.array_join(F.slice(children, digit + 2, F.lit(2**DIGIT)), "").alias("after"))


def descend(requests: DataFrame, records: list[DataFrame], down_to: int) -> DataFrame:
    """Follow requests from their roots down to nodes of height ``down_to``, by looking up each digest's children.

    Requests (tree, place, digest, height, path, and any other columns) for leaves below one node take the same way and
    descend as one row. Each step appends the digests beside the way to ``path``. Trees that are not so high stay as they are.
    """
    kept = [c for c in requests.columns if c not in ("place", "digest", "height", "path")]
    for height in range(len(records), down_to, -1):
        here = requests.filter(F.col("height") == height).join(records[height - 1], "digest")
        below = here.select("*", F.posexplode("children").alias("digit", "child")).select(
            *kept, (F.shiftleft("place", DIGIT) + F.col("digit")).alias("place"), F.col("child").alias("digest"), F.lit(height - 1).alias("height"),
            F.concat("path", F.array(_segment("children", F.col("digit")))).alias("path"))
        requests = common.save(below.unionByName(requests.filter(F.col("height") < height)), "manifest")
    return requests


def verified_documents(docs: DataFrame, received_text: str = "text") -> DataFrame:
    """Build the manifest of ``docs`` and check each document as received against it.

    ``received_text`` names the column with the text as it arrived. Returns per row: doc_id, leaf, subroot (of its source), root,
    proof_sha256 (digest of its proof, from the leaf up), folded_root (what the received document and the proof give) and
    verified, whether that is the root.

    A source's leaves are in order of doc_id; rows that repeat one follow in order of their digests. Null comes first, as a source of
    its own. An empty table gives no rows. Other columns are ignored.
    """
    leaves = common.save(docs.select("doc_id", "source", leaf_digest().alias("leaf"), leaf_digest(text=received_text).alias("received")), "manifest")
    if leaves.isEmpty():
        return leaves.select("doc_id", "leaf", *(F.lit("").alias(c) for c in ("subroot", "root", "proof_sha256", "folded_root")), F.lit(True).alias("verified"))
    placed = positions(leaves, "source", "doc_id", "leaf").withColumnRenamed("start", "tree")
    records, subroots = build_trees(placed.select("tree", "place", "size", F.col("leaf").alias("digest")))
    subroots = common.save(subroots, "manifest")
    # The sources' trees start in the order of the sources, so their starts order the subroots.
    tops = positions(subroots.withColumn("all", F.lit(0)), "all", "tree")
    top_records, top = build_trees(tops.select(F.col("all").alias("tree"), "place", "size", "digest"))
    root = top.first()["digest"]
    start = top.select("tree", F.lit(0).cast("long").alias("place"), "digest", "height", F.array().cast(PATH).alias("path"))
    above = descend(start, top_records, 0).select("place", "path").join(tops.select("place", F.col("tree"), "digest", "height"), "place")
    requests = above.select("tree", F.lit(0).cast("long").alias("place"), "digest", "height", "path", F.col("digest").alias("subroot"))
    parents = descend(requests, records, 1)
    if records:
        parents = parents.join(records[0], "digest", "left")
    else:
        parents = parents.withColumn("children", F.lit(None).cast("array<string>"))
    parents = parents.select("tree", F.col("place").alias("parent"), "children", "path", "subroot")
    asked = placed.select("doc_id", "leaf", "received", "tree", F.shiftright("place", DIGIT).alias("parent"),
                          F.col("place").bitwiseAND(2**DIGIT - 1).cast("int").alias("digit"))
    # A lone leaf is its own subroot and has no siblings.
    last = F.when(F.col("children").isNull(), F.array().cast(PATH)).otherwise(F.array(_segment("children", F.col("digit"))))
    found = asked.join(parents, ["tree", "parent"]).withColumn("way", F.concat(last, F.reverse("path")))
    proof = digest(F.array_join(F.transform("way", lambda s: F.concat(s["before"], s["after"])), ""))
    folded = F.aggregate("way", F.col("received"), lambda below, s: digest(s["before"], below, s["after"]))
    return found.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), proof.alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
