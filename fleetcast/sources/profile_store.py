"""The stored weekly profile: sightings per cell and minute of the week, kept current from new loads alone.

Three tables lie under its root. ``deliveries`` registers every version of every load, ``shares`` holds what each distinct content adds to the
profile, and ``profile`` holds the profile as changes, which ``compact`` sums up.

A content counts while the load that owns it is at that version. Its owner is, of all loads that ever brought it, the first to land
(then the smallest id). So a replay adds nothing, a replacement takes the old version's share away, and the order and grouping of
deliveries don't matter. A run reads the shares of contents that begin or cease to count, and no others.

The register is written last. A run that was cut short is therefore repeated as a whole and replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.operators.profile import weekly_profile
from fleetcast.session import broadcast_if_small, materialize
from fleetcast.sources import record
from fleetcast.sources.steps import StepTable

SLOT = ["cell", "minute_of_day", "weekday"]
SLOTS = "cell int, minute_of_day int, weekday int, n bigint"
CONTENT = ["source", "content"]
DELIVERIES = "source string, load_id bigint, content string, landed_at timestamp_ntz, number bigint"


def _deliveries(root: str) -> StepTable:
    return StepTable(f"{root}/deliveries", DELIVERIES)


def _shares(root: str) -> StepTable:
    return StepTable(f"{root}/shares", f"source string, content string, {SLOTS}")


def _profile(root: str) -> StepTable:
    return StepTable(f"{root}/profile", SLOTS)


def start(history: DataFrame, root: str) -> None:
    """Store the profile of the sightings collected so far. Does nothing if the profile has begun already."""
    spark = history.sparkSession
    if _deliveries(root).steps(spark):
        return
    _profile(root).write(weekly_profile(history), 0, "fold")
    _deliveries(root).write(spark.createDataFrame([], DELIVERIES), 0, "fold")


def _sum_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*SLOT).agg(F.sum("n").alias("n")).where(F.col("n") != 0)


def read(spark: SparkSession, root: str) -> DataFrame:
    """The profile: cell, minute_of_day, weekday, n. Slots without sightings have no row."""
    done = set(map(_tail, _deliveries(root).steps(spark)))
    return _sum_up(_profile(root).read(spark, [s for s in _profile(root).steps(spark) if s.startswith("fold") or _tail(s) in done]))


def _tail(step: str) -> str:
    return step.rpartition("-")[2]


def current_loads(deliveries: DataFrame) -> DataFrame:
    """Contents that count, with the load that owns each: source, content, load_id."""
    latest = deliveries.groupBy("source", "load_id").agg(F.max_by("content", "number").alias("content"))
    owners = deliveries.groupBy(*CONTENT).agg(F.min(F.struct("landed_at", "load_id"))["load_id"].alias("load_id"))
    return latest.join(owners, [*CONTENT, "load_id"]).select(*CONTENT, "load_id")


def owned_loads(spark: SparkSession, root: str) -> DataFrame:
    """The loads whose current version is part of the profile: source, load_id."""
    return current_loads(_deliveries(root).read(spark)).select("source", "load_id")


def update(root: str, lines: DataFrame, docs: DataFrame) -> None:
    """Bring the profile up to date with the delivered uploads (all lines of a batch_id) and documents.

    A load delivered before under the same id is replaced if its content differs and left as it is otherwise.
    """
    spark = docs.sparkSession
    known = _deliveries(root).read(spark)
    number = _deliveries(root).last_number(spark) + 1
    arrived = record.upload_contents(lines).select(
        F.lit("upload").alias("source"), "load_id", "content", F.lit(None).cast("timestamp_ntz").alias("landed_at")).unionByName(
            docs.select(F.lit("document").alias("source"), F.col("doc_id").alias("load_id"), F.sha2("payload", 256).alias("content"), "landed_at"))
    latest = known.groupBy("source", "load_id").agg(F.max_by("content", "number").alias("content"))
    arrived = materialize(arrived.join(latest, ["source", "load_id", "content"], "left_anti").withColumn("number", F.lit(number).cast("bigint")))
    if arrived.isEmpty():
        return

    # One load of each content that was never seen is read.
    firsts = materialize(arrived.groupBy(*CONTENT).agg(F.min("load_id").alias("load_id")).join(known, CONTENT, "left_anti"))
    first = lambda source: broadcast_if_small(firsts.where(F.col("source") == source).select("load_id"))
    # Written once: the rules that judge a row would otherwise be evaluated for every use of its columns.
    rows = materialize(record.upload_rows(lines.join(first("upload"), F.col("batch_id") == F.col("load_id"), "left_semi")).unionByName(
        record.document_rows(docs.join(first("document"), F.col("doc_id") == F.col("load_id"), "left_semi"))))
    shares = weekly_profile(rows.where(F.col("kind") == record.SIGHTING), by=("source", "load_id"))
    _shares(root).write(shares.join(firsts, ["source", "load_id"]).select(*CONTENT, *SLOT, "n"), number)

    everything = known.unionByName(arrived)
    before, after = (current_loads(d).select(*CONTENT, F.lit(sign).alias("sign")) for d, sign in ((known, -1), (everything, 1)))
    first_seen = everything.groupBy(*CONTENT).agg(F.min("number").alias("number"))
    changed = materialize(before.unionByName(after).groupBy(*CONTENT).agg(F.sum("sign").alias("sign")).where(F.col("sign") != 0).join(first_seen, CONTENT))
    # A content's share lies in the step that saw it first, so the other steps aren't read. There is one step per run.
    steps = [f"load-{r.number:010d}" for r in changed.select("number").distinct().collect()]
    changes = _shares(root).read(spark, steps).join(broadcast_if_small(changed), CONTENT).withColumn("n", F.col("n") * F.col("sign"))
    _profile(root).write(_sum_up(changes), number)
    _deliveries(root).write(arrived, number)


def compact(spark: SparkSession, root: str) -> None:
    """Sum up the changes of the profile. Its rows stay the same."""
    done = set(map(_tail, _deliveries(root).steps(spark)))
    table = _profile(root)
    table.fold(spark, _sum_up, [s for s in table.steps(spark) if s.startswith("fold") or _tail(s) in done])
