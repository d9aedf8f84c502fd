"""How long one waits in a 500 m cell until a free vehicle shows up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetcast.functions.grid import SERVICE_AREA, in_service_area
from fleetcast.functions.times import wall_clock_seconds
from fleetcast.operators.area import cell_index
from fleetcast.session import broadcast_if_small, materialize

CELL = ["cell_row", "cell_col"]


def _numbered_snapshots(seen: DataFrame) -> DataFrame:
    """The distinct snapshot times in order: ts, at (in seconds), hour, number from 0.

    Snapshots are numbered within their day, and days by a table of one row each, so no task sorts the whole history.
    """
    snapshots = seen.select("ts", F.to_date("ts").alias("day")).distinct()
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = snapshots.groupBy("day").count().select("day", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("day").orderBy("ts")) - 1
    return snapshots.withColumn("place", place).join(broadcast_if_small(days), "day").select(
        "ts", wall_clock_seconds("ts").alias("at"), F.hour("ts").alias("hour"), (F.col("before") + F.col("place")).alias("number"))


def expected_wait(sightings: DataFrame) -> DataFrame:
    """Waits by cell and hour of day: cell_row, cell_col, hour, n_snapshots, n_now, n_unknown, mean_wait, longest_wait.

    A wait runs from a snapshot to the next one with a vehicle in the cell, in minutes. It is 0 if there is one already (``n_now``) and
    unknown after the cell's last vehicle (``n_unknown``); the mean and the longest leave unknown waits out and are null if no wait
    is known. Nights and outages count in full. Cells without any vehicle have no rows, and rows without a time are ignored.

    Every snapshot with a vehicle stands for itself and the empty ones before it. So only times with vehicles are sorted, and the
    work after that is one row per cell and snapshot.
    """
    inside = F.coalesce(in_service_area(), F.lit(False))
    # One scan: a null cell keeps the time of snapshots that have vehicles outside the area only.
    seen = materialize(sightings.where("ts IS NOT NULL").select(
        "ts", F.when(inside, cell_index("lat", SERVICE_AREA.lat_min)).alias("cell_row"),
        F.when(inside, cell_index("lon", SERVICE_AREA.lon_min)).alias("cell_col")).distinct())
    snapshots = materialize(_numbered_snapshots(seen))
    present = materialize(seen.where("cell_row IS NOT NULL").join(broadcast_if_small(snapshots), "ts").select(*CELL, "number", "at"))
    previous = F.lag("number", 1, -1).over(Window.partitionBy(*CELL).orderBy("number"))
    until = present.select(*CELL, (previous + 1).alias("first"), F.col("number").alias("last"), F.col("at").alias("next"))
    after = present.groupBy(*CELL).agg((F.max("number") + 1).alias("first")).select(
        *CELL, "first", F.lit(snapshots.count() - 1).alias("last"), F.lit(None).cast("bigint").alias("next")).where("first <= last")
    waits = until.unionByName(after).select(*CELL, "next", F.explode(F.sequence("first", "last")).alias("number")).join(
        broadcast_if_small(snapshots.drop("ts")), "number").withColumn("wait", F.col("next") - F.col("at"))
    return waits.groupBy(*CELL, "hour").agg(
        F.count("*").alias("n_snapshots"), F.count_if(F.col("wait") == 0).alias("n_now"), F.count_if(F.col("wait").isNull()).alias("n_unknown"),
        (F.avg("wait") / 60).alias("mean_wait"), (F.max("wait") / 60).alias("longest_wait"))
