"""Outlier fences over the last days, from stored daily summaries.

A day's summary of a tile is the histogram of its vehicle counts: how many snapshots saw each count. Histograms of several days
add up exactly, so the fences of any range of days need no old sightings. A histogram has at most as many entries as the
day has snapshots (about 144), which is less than a quantile sketch of useful accuracy would take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.operators.prepare import histogram_fences
from fleetcast.operators.regions import tile_snapshot_counts
from fleetcast.session import broadcast_if_small

SUMMARIES = "tile int, histogram array<struct<n: bigint, count: bigint>>, day date"


def summarise_days(sightings: DataFrame) -> DataFrame:
    """One summary per tile and day: tile, histogram, day.

    Every day with sightings also has a row without tile and histogram, so that days with no vehicle in the service area are known.
    """
    counts = tile_snapshot_counts(sightings).groupBy("tile", F.to_date("ts").alias("day"), "n").agg(F.count(F.lit(1)).alias("count"))
    tiles = counts.groupBy("tile", "day").agg(F.sort_array(F.collect_list(F.struct("n", "count"))).alias("histogram"))
    days = sightings.groupBy(F.to_date("ts").alias("day")).agg(F.lit(None).cast("int").alias("tile"))
    return tiles.unionByName(days, allowMissingColumns=True).select("tile", "histogram", "day")


def store_summaries(sightings: DataFrame, path: str) -> None:
    """Add the summaries of all days in ``sightings`` to the table at ``path``, replacing those that it has of these days.

    Days must be handed over whole. For a late snapshot that means its own day once more, and no other.
    """
    summaries = summarise_days(sightings).hint("rebalance", "day")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries; a filter on ``day`` reads those days only."""
    return spark.read.schema(SUMMARIES).parquet(path)


def rolling_tukey_fences(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per tile and day, the exact Tukey hinges and fences of the counts of the ``days`` dates that end with the day.

    Each day with sightings has a row for every tile that was seen in its window: tile, day, m, lower_hinge, upper_hinge,
    lower_fence, upper_fence.
    """
    known = broadcast_if_small(summaries.where(F.col("tile").isNull()).select("day"))
    last = F.date_add("day", days - 1)
    in_windows = summaries.where(F.col("tile").isNotNull()).select(
        "tile", "histogram", F.explode(F.sequence("day", last)).alias("day")).join(known, "day", "left_semi")
    merged = in_windows.select("tile", "day", F.inline("histogram")).groupBy("tile", "day", "n").agg(F.sum("count").alias("count"))
    return histogram_fences(merged, ["tile", "day"])
