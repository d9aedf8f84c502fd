"""Tiles, boxes and availability series.

An availability series counts the vehicles of a region at each snapshot
time. Regular tiles get their id from arithmetic on the coordinates, so all
tiles are counted by one grouped aggregate with no join. Free-form named
boxes are matched by a bucketed range join: boxes are listed under buckets of
about their own size, points compute their own bucket, and the equi-join on the bucket
is followed by the strict containment test, so no point is compared with
boxes far away from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.grid import (
    SERVICE_AREA, TILING, ServiceArea, Tiling, coarse_tile, in_service_area, out_of_area_kind, strictly_inside)
from fleetcast.functions.times import day_fraction, hour_of_day, wall_clock_seconds, weekday_sunday1
from fleetcast.session import broadcast_if_small, materialize

# Coordinates beyond this many degrees share a bucket, and buckets double in size at most this often.
FARTHEST = 1e12
MAX_SCALE = 48


def box_sightings(sightings: DataFrame, lon_min=103.85, lon_max=103.869, lat_min=1.30, lat_max=1.31) -> DataFrame:
    """Sightings strictly inside a box (all four edges excluded); defaults to the demonstration box."""
    return sightings.where(strictly_inside("lon", "lat", F.lit(lon_min), F.lit(lon_max), F.lit(lat_min), F.lit(lat_max)))


def sighting_clock_features(sightings: DataFrame) -> DataFrame:
    """Sunday-based weekday, fractional hour of day and day fraction for every sighting."""
    return sightings.select(
        "ts", "lon", "lat",
        weekday_sunday1("ts").alias("weekday_sunday1"),
        hour_of_day("ts").alias("hour_of_day"),
        day_fraction("ts").alias("day_fraction"),
    )


def assign_tiles(sightings: DataFrame, tiling: Tiling = TILING, area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Serving tile and service-area flag for every sighting."""
    return sightings.select(
        "ts", "lon", "lat",
        coarse_tile("lon", "lat", tiling).alias("tile"),
        F.coalesce(in_service_area("lon", "lat", area), F.lit(False)).alias("in_area"),
    )


def valid_boxes(boxes: DataFrame) -> DataFrame:
    """Boxes that can contain a point: no null bound and each minimum below its maximum."""
    return boxes.where(
        F.col("lon_min").isNotNull() & F.col("lon_max").isNotNull()
        & F.col("lat_min").isNotNull() & F.col("lat_max").isNotNull()
        & (F.col("lon_min") < F.col("lon_max")) & (F.col("lat_min") < F.col("lat_max"))
        & ~F.isnan("lon_min") & ~F.isnan("lon_max") & ~F.isnan("lat_min") & ~F.isnan("lat_max")
    )


def _bucket(x, size):
    """Index of the bucket of ``size`` degrees that holds x. Extreme values share the outermost ones."""
    return F.floor(F.least(F.greatest(x, F.lit(-FARTHEST)), F.lit(FARTHEST)) / size)


def _bucket_size(scale, smallest: float):
    return F.lit(smallest) * F.pow(F.lit(2.0), scale)


def box_buckets(boxes: DataFrame, smallest: float = 0.01) -> DataFrame:
    """Every valid box under each bucket that it touches: its columns, scale, bx, by.

    A box's buckets are at least as wide as the box, so there are four of them at most, however large it is.
    Their size is ``smallest`` degrees, doubled ``scale`` times.
    """
    extent = F.greatest(F.col("lon_max") - F.col("lon_min"), F.col("lat_max") - F.col("lat_min"))
    scale = F.least(F.greatest(F.ceil(F.log2(extent / F.lit(smallest))), F.lit(0)), F.lit(MAX_SCALE)).cast("int")
    scaled = valid_boxes(boxes).withColumn("scale", scale)
    size = _bucket_size(F.col("scale"), smallest)
    for bucket, axis in (("bx", "lon"), ("by", "lat")):
        scaled = scaled.withColumn(bucket, F.explode(F.sequence(
            _bucket(F.col(f"{axis}_min"), size), _bucket(F.col(f"{axis}_max"), size))))
    return scaled.select("region", "lon_min", "lon_max", "lat_min", "lat_max", "scale", "bx", "by")


def assign_regions(sightings: DataFrame, boxes: DataFrame, bucket: float = 0.01,
                   columns=("region", "ts", "lon", "lat")) -> DataFrame:
    """Pair each sighting with every named box that strictly contains it (range join).

    Each box is listed under the few buckets it touches, whose size follows its own. Each point looks only at the
    boxes listed under its own bucket of every size in use, so every (point, box) pair is found exactly once. The
    box list is broadcast when its size is checked to be small; otherwise the join shuffles on the bucket and
    adaptive execution splits hot buckets.
    """
    listed = box_buckets(boxes, bucket)
    # Sizes are powers of two, so few are in use.
    scales = sorted(r["scale"] for r in listed.select("scale").distinct().collect()) or [0]
    pts = sightings.withColumn("scale", F.explode(F.array(*map(F.lit, scales))) if len(scales) > 1 else F.lit(scales[0]))
    size = _bucket_size(F.col("scale"), bucket)
    pts = pts.withColumns({"bx": _bucket(F.col("lon"), size), "by": _bucket(F.col("lat"), size)})
    joined = pts.join(broadcast_if_small(listed), ["scale", "bx", "by"]).where(
        strictly_inside("lon", "lat", "lon_min", "lon_max", "lat_min", "lat_max"))
    return joined.select(*columns)


def data_extent(sightings: DataFrame) -> DataFrame:
    """Smallest and largest lon and lat of all sightings, and the row count."""
    return sightings.agg(
        F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"),
        F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
        F.count(F.lit(1)).alias("n"),
    )


def enumerate_tiles(extent: DataFrame, step: float = 0.05) -> DataFrame:
    """Cover each bounding box row of ``extent`` with ``step``-degree tiles.

    Tiles are numbered from 0 with latitude varying fastest:
    ``tile = i * n_lat + j`` with ``n = floor(span / step) + 1`` on each axis.
    """
    n_lon = (F.floor((F.col("lon_max") - F.col("lon_min")) / F.lit(step)) + 1).cast("int")
    n_lat = (F.floor((F.col("lat_max") - F.col("lat_min")) / F.lit(step)) + 1).cast("int")
    return (
        extent.where(F.col("lon_min").isNotNull() & F.col("lat_min").isNotNull())
        .withColumns({"n_lon": n_lon, "n_lat": n_lat})
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n_lon") - 1)))
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("n_lat") - 1)))
        .select(
            (F.col("i") * F.col("n_lat") + F.col("j")).cast("int").alias("tile"),
            (F.col("lon_min") + F.col("i") * F.lit(step)).alias("tile_lon_min"),
            (F.col("lon_min") + F.col("i") * F.lit(step) + F.lit(step)).alias("tile_lon_max"),
            (F.col("lat_min") + F.col("j") * F.lit(step)).alias("tile_lat_min"),
            (F.col("lat_min") + F.col("j") * F.lit(step) + F.lit(step)).alias("tile_lat_max"),
        )
    )


def in_area_extent(sightings: DataFrame, area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Bounding box of the sightings inside the service area (edges included)."""
    return data_extent(sightings.where(in_service_area("lon", "lat", area))).drop("n")


def tile_snapshot_counts(sightings: DataFrame, tiling: Tiling = TILING, area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Vehicles per (tile, ts) over in-area sightings, with the time as fractional hour of day."""
    return (
        sightings.where(in_service_area("lon", "lat", area))
        .select(coarse_tile("lon", "lat", tiling).alias("tile"), "ts")
        .groupBy("tile", "ts").agg(F.count(F.lit(1)).alias("n"))
        .select("tile", "ts", hour_of_day("ts").alias("hour_of_day"), "n")
    )


def tile_snapshot_counts_zero_filled(sightings: DataFrame, tiling: Tiling = TILING,
                                     area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Tile counts for every tile of the tiling at every snapshot time, zero where no vehicle was seen.

    Sightings are reduced once to counts per (tile or out-of-area, snapshot);
    the snapshot list and the counts both come from that reduction, and the
    tile list is generated per snapshot with ``explode`` (no join of two tables).
    """
    inside = F.coalesce(in_service_area("lon", "lat", area), F.lit(False))
    reduced = materialize(
        sightings.select(F.when(inside, coarse_tile("lon", "lat", tiling)).alias("tile"), "ts")
        .groupBy("tile", "ts").agg(F.count(F.lit(1)).alias("n")))
    counts = reduced.where(F.col("tile").isNotNull())
    grid = (
        reduced.select("ts").distinct()
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiling.n_tiles - 1))))
    )
    return grid.join(counts, ["tile", "ts"], "left").select(
        "tile", "ts", hour_of_day("ts").alias("hour_of_day"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def region_availability_series(sightings: DataFrame, boxes: DataFrame, bucket: float = 0.01) -> DataFrame:
    """Vehicles strictly inside each named box at each snapshot time."""
    return (
        assign_regions(sightings, boxes, bucket, columns=("region", "ts"))
        .groupBy("region", "ts").agg(F.count(F.lit(1)).alias("n"))
        .select("region", "ts", hour_of_day("ts").alias("hour_of_day"), "n")
    )


def support(series: DataFrame, key: str = "tile", min_snapshots: int = 1000) -> DataFrame:
    """Per key: snapshots with vehicles, vehicles seen, and whether it passes the support gate."""
    return series.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_snapshots"), F.sum("n").alias("n_sightings"),
    ).withColumn("passes", F.col("n_snapshots") >= F.lit(min_snapshots))


def fleet_per_snapshot(sightings: DataFrame, area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Vehicles per snapshot, overall and inside the service area, and distinct offsets seen."""
    return sightings.groupBy("ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(in_service_area("lon", "lat", area), F.lit(False))).alias("n_in_area"),
        F.count_distinct("tz").alias("n_offsets"),
    )


def snapshot_gaps(sightings: DataFrame, max_gap_minutes: float = 15.0, period_minutes: float = 10.0) -> DataFrame:
    """Consecutive snapshot times further apart than ``max_gap_minutes``.

    The ordering window runs per calendar day; each day's first snapshot is
    paired with the previous day's last through a small one-row-per-day
    table, so no task ever holds the whole history.
    """
    snaps = materialize(sightings.select("ts").distinct().withColumn("day", F.to_date("ts")))
    within = snaps.withColumn("prev", F.lag("ts").over(Window.partitionBy("day").orderBy("ts")))
    days = snaps.groupBy("day").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    across = days.select(
        F.col("first_ts").alias("ts"),
        F.lag("last_ts").over(Window.orderBy("day")).alias("prev"),
    )
    pairs = within.where(F.col("prev").isNotNull()).select("ts", "prev").unionByName(
        across.where(F.col("prev").isNotNull()))
    d = wall_clock_seconds("ts") - wall_clock_seconds("prev")
    return pairs.where(d > F.lit(max_gap_minutes * 60)).select(
        F.col("prev").alias("gap_start"), F.col("ts").alias("gap_end"),
        (F.floor(d / F.lit(period_minutes * 60) + 0.5) - 1).cast("long").alias("missing"),
    )


def out_of_area_sightings(sightings: DataFrame, area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Sightings outside the service area, marked 'zero', 'swapped' or 'outside'."""
    return sightings.where(~F.coalesce(in_service_area("lon", "lat", area), F.lit(False))).select(
        "ts", "lon", "lat", out_of_area_kind("lon", "lat", area).alias("kind"))


def current_availability(sightings: DataFrame, tiling: Tiling = TILING, area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Per tile, the count at its latest snapshot with vehicles, beside the latest snapshot overall."""
    tagged = sightings.select(
        F.when(in_service_area("lon", "lat", area), coarse_tile("lon", "lat", tiling)).alias("tile"),
        F.coalesce(in_service_area("lon", "lat", area), F.lit(False)).alias("in_area"), "ts")
    counts = tagged.groupBy("in_area", "tile", "ts").agg(F.count(F.lit(1)).alias("n"))
    latest = counts.groupBy("in_area", "tile").agg(
        F.max_by(F.struct("ts", "n"), "ts").alias("last"))
    # One row per tile plus one for out-of-area points: the global window is bounded by the tiling.
    with_global = latest.withColumn("global_latest_ts", F.max("last.ts").over(Window.partitionBy()))
    return with_global.where(F.col("in_area")).select(
        "tile", F.col("last.ts").alias("latest_ts"), F.col("last.n").alias("n"), "global_latest_ts")



def queue_positions(sightings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` exact coordinates with most sightings (vehicle queues) and their share of all rows.

    Partial counts are combined before the shuffle, so a position holding a
    large share of the rows costs one small partial row per task; the total
    is attached by a scalar subquery.
    """
    total = sightings.select(F.count(F.lit(1))).scalar()
    top = sightings.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), "lon", "lat").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), "lon", "lat")).cast("int").alias("rank"),
        "lon", "lat", "n", (F.col("n") / total).alias("share"))


def tile_weekly_profile(sightings: DataFrame, slot_minutes: int = 10, tiling: Tiling = TILING,
                        area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Per tile and ``slot_minutes`` slot of the week: vehicles seen, snapshots in the slot and
    their ratio, summed over all weeks -- the typical availability of each tile through the week.

    Sightings are reduced once to counts per (tile or out-of-area, snapshot);
    the per-slot sums and the snapshot counts per slot (over all snapshots,
    with or without vehicles in the tile) both come from that reduction.
    """
    inside = F.coalesce(in_service_area("lon", "lat", area), F.lit(False))
    reduced = materialize(
        sightings.select(F.when(inside, coarse_tile("lon", "lat", tiling)).alias("tile"), "ts")
        .groupBy("tile", "ts").agg(F.count(F.lit(1)).alias("n")))
    slot = (F.floor((F.hour("ts") * 60 + F.minute("ts")) / F.lit(slot_minutes)) * slot_minutes).cast("int")
    keyed = reduced.withColumns({"weekday": F.weekday("ts").cast("int"), "slot_start_minute": slot})
    counts = keyed.where(F.col("tile").isNotNull()).groupBy("tile", "weekday", "slot_start_minute").agg(
        F.sum("n").alias("n"))
    snaps = keyed.groupBy("weekday", "slot_start_minute").agg(F.count_distinct("ts").alias("snapshots"))
    # One row per slot of the week (at most 7 x 1440 / slot_minutes), so broadcasting it is safe.
    return counts.join(F.broadcast(snaps), ["weekday", "slot_start_minute"]).select(
        "tile", "weekday", "slot_start_minute", "n", "snapshots",
        (F.col("n") / F.col("snapshots")).alias("avg_per_snapshot"))
