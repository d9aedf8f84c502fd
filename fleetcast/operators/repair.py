"""Undoing loads that were stored several times over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.session import broadcast_if_small, materialize

# With fewer distinct rows than this, equal counts may be chance.
LEAST_DISTINCT = 10
# Euclid's algorithm ends within this many steps for 64-bit numbers.
EUCLID_STEPS = 92


def greatest_divisor(numbers: Column) -> Column:
    """Greatest whole number that divides all of an array's positive numbers."""
    def step(pair: Column, _: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.when(b == 0, pair).otherwise(F.struct(b.alias("a"), (a % F.nullif(b, F.lit(0))).alias("b")))

    def divide(a: Column, b: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(EUCLID_STEPS)), F.struct(a.alias("a"), b.alias("b")), step)["a"]

    return F.aggregate(numbers, F.lit(0).cast("bigint"), divide)


def doubled_snapshots(sightings: DataFrame, least_distinct: int = LEAST_DISTINCT) -> DataFrame:
    """Snapshots that are stored several times over: ts, copies, rows_before, rows_after.

    The vehicles of a queue share one position, so equal rows alone prove nothing. But if a whole snapshot was loaded k times, k
    divides the count of every distinct row.
    """
    counts = sightings.groupBy("ts", "tz", "lon", "lat").agg(F.count(F.lit(1)).alias("n"))
    # Different counts of one snapshot are few: their sum is at most its rows.
    snapshots = counts.groupBy("ts").agg(F.collect_set("n").alias("counts"), F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("rows_before"))
    found = snapshots.where(F.col("distinct") >= least_distinct).withColumn("copies", greatest_divisor(F.col("counts"))).where("copies > 1")
    return found.select("ts", "copies", "rows_before", (F.col("rows_before") / F.col("copies")).cast("bigint").alias("rows_after"))


def repair_doubled_snapshots(sightings: DataFrame, least_distinct: int = LEAST_DISTINCT) -> tuple[DataFrame, DataFrame]:
    """``sightings`` with each doubled snapshot kept once, and the report of ``doubled_snapshots``.

    Only the rows of doubled snapshots are grouped; all others pass as they are.
    """
    rows = sightings.select("ts", "tz", "lon", "lat")
    report = materialize(doubled_snapshots(rows, least_distinct))
    doubled = broadcast_if_small(report.select("ts", "copies"))
    once = (rows.join(doubled, "ts").groupBy("ts", "tz", "lon", "lat").agg((F.count(F.lit(1)) / F.first("copies")).cast("int").alias("n"))
            .select("ts", "tz", "lon", "lat", F.explode(F.sequence(F.lit(1), F.col("n")))).drop("col"))
    return rows.join(doubled, "ts", "left_anti").unionByName(once), report
