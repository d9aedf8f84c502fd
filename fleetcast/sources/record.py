"""The record: one sightings table that history, CSV uploads and snapshot documents are loaded into, each once.

A register beside the table holds the result of every load. It decides what is still to be loaded, and it is written last: after an
interruption the next run loads the same again and replaces what the first one left. Uploads and documents that repeat
another one add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.session import broadcast_if_small, materialize
from fleetcast.sources import snapshots, uploads
from fleetcast.sources.steps import StepTable

SIGHTING, REJECT = "sighting", "reject"
ROWS = "source string, load_id bigint, ts timestamp_ntz, tz string, lon double, lat double, reason string, kind string, date date"
LOADS = ("source string, load_id bigint, content string, status string, n_loaded bigint, n_rejected bigint, "
         "first_ts timestamp_ntz, last_ts timestamp_ntz")


def rows_table(root: str) -> StepTable:
    """Sightings and rejected items of all loads, partitioned by kind and date."""
    return StepTable(f"{root}/rows", ROWS, ("kind", "date"))


def loads_table(root: str) -> StepTable:
    """The register: one row per upload and document."""
    return StepTable(f"{root}/loads", LOADS)


def start(history: DataFrame, root: str) -> None:
    """Begin a record at ``root`` with the sightings collected so far. Does nothing if it has begun already."""
    spark = history.sparkSession
    if loads_table(root).steps(spark):
        return
    rows = history.select(F.lit("history").alias("source"), F.lit(None).cast("bigint").alias("load_id"), "ts", "tz", "lon", "lat",
                          F.lit(None).cast("string").alias("reason"), F.lit(SIGHTING).alias("kind"), F.to_date("ts").alias("date"))
    rows_table(root).write(rows, 0, "fold")
    loads_table(root).write(spark.createDataFrame([], LOADS), 0, "fold")


def sightings(spark: SparkSession, root: str) -> DataFrame:
    """All sightings of the record: ts, tz, lon, lat, date."""
    rows = rows_table(root).read(spark, loads_table(root).steps(spark))
    return rows.where(F.col("kind") == SIGHTING).select("ts", "tz", "lon", "lat", "date")


def rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every line, document, feature or point that was not loaded, with its reason: source, load_id, reason."""
    rows = rows_table(root).read(spark, loads_table(root).steps(spark))
    return rows.where(F.col("kind") == REJECT).select("source", "load_id", "reason")


def load_results(spark: SparkSession, root: str) -> DataFrame:
    """Result of every load: source, load_id, status, n_loaded, n_rejected, first_ts, last_ts."""
    return loads_table(root).read(spark).drop("content")


def upload_contents(lines: DataFrame) -> DataFrame:
    """One row per upload: load_id, content. Equal contents mean equal lines at equal places.

    Each line's SHA-256 is cut into two numbers, which are added up, so no task has to hold a whole upload.
    """
    text = uploads.strip_carriage_return(F.col("line"))
    hashed = lines.select("batch_id", F.sha2(F.concat(F.col("line_no").cast("string"), F.lit(":"), text).cast("binary"), 256).alias("h"))
    part = lambda first: F.sum(F.conv(F.substring("h", first, 15), 16, 10).cast("decimal(38,0)")).cast("string")
    return hashed.groupBy(F.col("batch_id").alias("load_id")).agg(F.concat_ws("-", F.count(F.lit(1)), part(1), part(16), part(31)).alias("content"))


def upload_rows(lines: DataFrame) -> DataFrame:
    """The sightings and bad lines of uploads, one row each."""
    classified = uploads.classify_lines(lines).where(F.col("status").isin("valid", "rejected"))
    return classified.select(F.lit("upload").alias("source"), F.col("batch_id").alias("load_id"), "ts", "tz", "lon", "lat", "reason",
                             F.when(F.col("status") == "valid", SIGHTING).otherwise(REJECT).alias("kind"))


def document_rows(docs: DataFrame) -> DataFrame:
    """The sightings and rejected items of snapshot documents, one row each."""
    classified = snapshots.classify_points(docs).where(F.col("outcome") != "empty")
    return classified.select(F.lit("document").alias("source"), F.col("doc_id").alias("load_id"), "ts", "tz", "lon", "lat", "reason",
                             F.when(F.col("outcome") == "loaded", SIGHTING).otherwise(REJECT).alias("kind"))


def catch_up(root: str, lines: DataFrame, docs: DataFrame) -> None:
    """Load every upload (all lines of a batch_id) and document that the register does not know yet.

    Of equal uploads the one with the smallest batch_id is loaded, of equal documents the one that landed first, unless one
    of them was loaded before; the others are replays. All lines of an upload must be there when it is loaded.
    """
    spark = docs.sparkSession
    register = loads_table(root).read(spark)
    known = lambda source: broadcast_if_small(register.where(F.col("source") == source).select("load_id"))
    lines = lines.join(known("upload"), F.col("batch_id") == F.col("load_id"), "left_anti")
    docs = docs.join(known("document"), F.col("doc_id") == F.col("load_id"), "left_anti")
    no_time = F.lit(None).cast("timestamp_ntz")
    arrived = materialize(
        upload_contents(lines).select(F.lit("upload").alias("source"), "load_id", "content", no_time.alias("landed_at")).unionByName(
            docs.select(F.lit("document").alias("source"), F.col("doc_id").alias("load_id"), F.sha2("payload", 256).alias("content"), "landed_at")))
    if arrived.isEmpty():
        return
    firsts = arrived.groupBy("source", "content").agg(F.min(F.struct("landed_at", "load_id"))["load_id"].alias("load_id")).join(
        register.select("source", "content"), ["source", "content"], "left_anti")
    firsts = materialize(firsts.select("source", "load_id"))
    wanted = lambda source: broadcast_if_small(firsts.where(F.col("source") == source).select("load_id"))
    rows = upload_rows(lines.join(wanted("upload"), F.col("batch_id") == F.col("load_id"), "left_semi")).unionByName(
        document_rows(docs.join(wanted("document"), F.col("doc_id") == F.col("load_id"), "left_semi")))
    number = loads_table(root).last_number(spark) + 1
    table = rows_table(root)
    table.write(rows.withColumn("date", F.when(F.col("kind") == SIGHTING, F.to_date("ts"))), number)
    added = F.col("kind") == SIGHTING
    counts = table.read(spark, [f"load-{number:010d}"]).groupBy("source", "load_id").agg(
        F.count_if(added).alias("n_loaded"), F.count_if(~added).alias("n_rejected"),
        F.min(F.when(added, F.col("ts"))).alias("first_ts"), F.max(F.when(added, F.col("ts"))).alias("last_ts"))
    results = (arrived.join(firsts.withColumn("is_first", F.lit(True)), ["source", "load_id"], "left")
               .join(counts, ["source", "load_id"], "left").na.fill(0, ["n_loaded", "n_rejected"]))
    status = F.when(F.col("is_first").isNull(), "replay").when(F.col("n_loaded") > 0, "loaded").otherwise("no_rows")
    loads_table(root).write(results.withColumn("status", status).select(
        "source", "load_id", "content", "status", "n_loaded", "n_rejected", "first_ts", "last_ts"), number)


def compact(spark: SparkSession, root: str) -> None:
    """Rewrite the days that got new loads into few files, and the register with them. No row changes.

    Older rows are left in their files while they far outweigh the new ones.
    """
    steps = loads_table(root).steps(spark)
    kind = rows_table(root).kind_of_fold(spark, steps)
    rows_table(root).fold(spark, steps=steps, kind=kind)
    loads_table(root).fold(spark, kind=kind)
