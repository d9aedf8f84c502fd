"""Tile and box jobs: tiles, extents, availability series, support, cleaning and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.operators import prepare, regions, rolling, waits
from fleetcast.session import materialize, new_run_dir
from fleetcast.sources.tables import read_table


def _sightings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sightings")


def _boxes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "named_boxes")


def box_sightings(spark: SparkSession, root: str, lon_min=103.85, lon_max=103.869, lat_min=1.30, lat_max=1.31) -> DataFrame:
    """Sightings strictly inside a box."""
    return regions.box_sightings(_sightings(spark, root), lon_min, lon_max, lat_min, lat_max)


def sighting_clock_features(spark: SparkSession, root: str) -> DataFrame:
    """Sunday-based weekday, hour of day and day fraction per sighting."""
    return regions.sighting_clock_features(_sightings(spark, root))


def assign_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Serving tile and in-area flag per sighting."""
    return regions.assign_tiles(_sightings(spark, root))


def assign_regions(spark: SparkSession, root: str) -> DataFrame:
    """Each sighting paired with every named box strictly containing it."""
    return regions.assign_regions(_sightings(spark, root), _boxes(spark, root))


def data_extent(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box and count of all sightings."""
    return regions.data_extent(_sightings(spark, root))


def enumerate_tiles(spark: SparkSession, root: str, step: float = 0.05) -> DataFrame:
    """Tiles covering the extent of the in-area sightings."""
    return regions.enumerate_tiles(regions.in_area_extent(_sightings(spark, root)), step)


def tile_snapshot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles per tile and snapshot."""
    return regions.tile_snapshot_counts(_sightings(spark, root))


def tile_snapshot_counts_zero_filled(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles per tile and snapshot, with zero rows."""
    return regions.tile_snapshot_counts_zero_filled(_sightings(spark, root))


def region_availability_series(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles per named box and snapshot."""
    return regions.region_availability_series(_sightings(spark, root), _boxes(spark, root))


def tile_support(spark: SparkSession, root: str, min_snapshots: int = 1000) -> DataFrame:
    """Snapshots and sightings per tile and the support gate."""
    return regions.support(regions.tile_snapshot_counts(_sightings(spark, root)), "tile", min_snapshots)


def tukey_fences(spark: SparkSession, root: str) -> DataFrame:
    """Exact Tukey hinges and fences of per-snapshot tile counts."""
    return prepare.tukey_fences(regions.tile_snapshot_counts(_sightings(spark, root)))


def approx_tukey_fences(spark: SparkSession, root: str, relative_error: float = 0.01) -> DataFrame:
    """Sketch-based Tukey hinges and fences of per-snapshot tile counts."""
    return prepare.approx_tukey_fences(materialize(regions.tile_snapshot_counts(_sightings(spark, root))),
                                       relative_error=relative_error)


def rolling_tukey_fences(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Store a summary of each tile and day, and read the fences of every week from the summaries."""
    path = f"{new_run_dir(spark, 'rolling_tukey_fences')}/summaries"
    rolling.store_summaries(_sightings(spark, root), path)
    return rolling.rolling_tukey_fences(rolling.read_summaries(spark, path), days)


def drop_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Tile snapshot counts within their tile's fences."""
    series = materialize(regions.tile_snapshot_counts(_sightings(spark, root)))
    return prepare.drop_outliers(series, prepare.tukey_fences(series)).select("tile", "ts", "hour_of_day", "n")


def minmax_scaled_series(spark: SparkSession, root: str) -> DataFrame:
    """Tile series scaled to [0, 1] per tile, without gate or outlier removal."""
    return prepare.minmax_scaled_series(regions.tile_snapshot_counts(_sightings(spark, root))).select(
        "tile", "ts", "x", "y")


def tile_training_frame(spark: SparkSession, root: str, min_snapshots: int = 1000) -> DataFrame:
    """Gated, cleaned and scaled training rows per tile."""
    return prepare.training_frame(materialize(regions.tile_snapshot_counts(_sightings(spark, root))), "tile", min_snapshots)


def region_training_frame(spark: SparkSession, root: str, min_snapshots: int = 1000) -> DataFrame:
    """Gated, cleaned and scaled training rows per named box."""
    series = materialize(regions.region_availability_series(_sightings(spark, root), _boxes(spark, root)))
    return prepare.training_frame(series, "region", min_snapshots)


def demo_box_curve(spark: SparkSession, root: str, min_snapshots: int = 1000,
                   box=(103.85, 103.869, 1.30, 1.31)) -> DataFrame:
    """The demonstration box's series, gated, cleaned and scaled."""
    inside = regions.box_sightings(_sightings(spark, root), *box)
    series = materialize(inside.groupBy("ts").agg(F.count(F.lit(1)).alias("n")).withColumns({
        "region": F.lit("demo_box"),
        "hour_of_day": F.hour("ts").cast("double") + F.minute("ts").cast("double") / 60.0,
    }))
    frame = prepare.training_frame(series, "region", min_snapshots)
    return frame.join(series.select("ts", "n"), "ts").select("ts", "n", "x", "y")


def fleet_per_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles per snapshot overall and in the area."""
    return regions.fleet_per_snapshot(_sightings(spark, root))


def snapshot_gaps(spark: SparkSession, root: str, max_gap_minutes: float = 15.0) -> DataFrame:
    """Gaps in the snapshot record."""
    return regions.snapshot_gaps(_sightings(spark, root), max_gap_minutes)


def expected_wait(spark: SparkSession, root: str) -> DataFrame:
    """Minutes until a free vehicle shows up, by 500 m cell and hour of day."""
    return waits.expected_wait(_sightings(spark, root))


def out_of_area_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Sightings outside the area, classified."""
    return regions.out_of_area_sightings(_sightings(spark, root))


def queue_positions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Exact coordinates with most sightings and their share of all rows."""
    return regions.queue_positions(_sightings(spark, root), k)


def tile_weekly_profile(spark: SparkSession, root: str, slot_minutes: int = 10) -> DataFrame:
    """Average vehicles per snapshot in each tile at each slot of the week."""
    return regions.tile_weekly_profile(_sightings(spark, root), slot_minutes)


def current_availability(spark: SparkSession, root: str) -> DataFrame:
    """Latest count per tile beside the latest snapshot overall."""
    return regions.current_availability(_sightings(spark, root))


# Expected-result SQL (DuckDB dialect, tables registered as views under their names), used by the
# tests to check the jobs above.

_IN_AREA = "(lon BETWEEN 103.61323e0 AND 104.01696e0 AND lat BETWEEN 1.23348e0 AND 1.46993e0)"
_TILE = "(5 * floor((lon - 103.61323e0) / 5e-2) + floor((lat - 1.23348e0) / 5e-2))::INT"
_HOUR = "(hour(ts) + minute(ts) / 60.0)::DOUBLE"

BOX_SIGHTINGS_SQL = """
SELECT ts, tz, lon, lat FROM sightings
WHERE lon > 103.85e0 AND lon < 103.869e0 AND lat > 1.30e0 AND lat < 1.31e0
"""

SIGHTING_CLOCK_FEATURES_SQL = f"""
SELECT ts, lon, lat, (dayofweek(ts) + 1)::INT AS weekday_sunday1, {_HOUR} AS hour_of_day, {_HOUR} / 24 AS day_fraction
FROM sightings
"""

ASSIGN_TILES_SQL = f"SELECT ts, lon, lat, {_TILE} AS tile, {_IN_AREA} AS in_area FROM sightings"

ASSIGN_REGIONS_SQL = """
SELECT b.region, s.ts, s.lon, s.lat
FROM sightings s JOIN named_boxes b
  ON s.lon > b.lon_min AND s.lon < b.lon_max AND s.lat > b.lat_min AND s.lat < b.lat_max
"""

DATA_EXTENT_SQL = """
SELECT min(lon) AS lon_min, max(lon) AS lon_max, min(lat) AS lat_min, max(lat) AS lat_max, count(*)::BIGINT AS n
FROM sightings
"""

ENUMERATE_TILES_SQL = f"""
WITH e AS (SELECT min(lon) AS lon_min, max(lon) AS lon_max, min(lat) AS lat_min, max(lat) AS lat_max
           FROM sightings WHERE {_IN_AREA}),
d AS (SELECT *, (floor((lon_max - lon_min) / 5e-2) + 1)::INT AS n_lon,
             (floor((lat_max - lat_min) / 5e-2) + 1)::INT AS n_lat FROM e WHERE lon_min IS NOT NULL)
SELECT (i * n_lat + j)::INT AS tile,
       lon_min + i * 5e-2 AS tile_lon_min, lon_min + i * 5e-2 + 5e-2 AS tile_lon_max,
       lat_min + j * 5e-2 AS tile_lat_min, lat_min + j * 5e-2 + 5e-2 AS tile_lat_max
FROM d, range(0, d.n_lon) r1(i), range(0, d.n_lat) r2(j)
"""

TILE_SNAPSHOT_COUNTS_SQL = f"""
SELECT {_TILE} AS tile, ts, {_HOUR} AS hour_of_day, count(*)::BIGINT AS n
FROM sightings WHERE {_IN_AREA} GROUP BY 1, 2
"""

TILE_SNAPSHOT_COUNTS_ZERO_FILLED_SQL = f"""
WITH c AS ({TILE_SNAPSHOT_COUNTS_SQL}),
g AS (SELECT t.tile::INT AS tile, s.ts FROM (SELECT DISTINCT ts FROM sightings) s, range(0, 45) t(tile))
SELECT g.tile, g.ts, (hour(g.ts) + minute(g.ts) / 60.0)::DOUBLE AS hour_of_day, coalesce(c.n, 0)::BIGINT AS n
FROM g LEFT JOIN c ON c.tile = g.tile AND c.ts = g.ts
"""

REGION_AVAILABILITY_SERIES_SQL = f"""
SELECT region, ts, {_HOUR} AS hour_of_day, count(*)::BIGINT AS n FROM ({ASSIGN_REGIONS_SQL}) GROUP BY 1, 2
"""

TILE_SUPPORT_SQL = f"""
SELECT tile, count(*)::BIGINT AS n_snapshots, sum(n)::BIGINT AS n_sightings, count(*) >= 1000 AS passes
FROM ({TILE_SNAPSHOT_COUNTS_SQL}) GROUP BY 1
"""


def _fences_sql(series_sql: str, key: str) -> str:
    """Exact Tukey hinges by ranks over each key's sorted values."""
    return f"""
SELECT {key}, m::BIGINT AS m, lower_hinge, upper_hinge,
       lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lower_fence,
       upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS upper_fence
FROM (
  SELECT {key}, any_value(m) AS m,
         (max(n) FILTER (WHERE r = floor(d)) + max(n) FILTER (WHERE r = ceil(d)))::DOUBLE / 2 AS lower_hinge,
         (max(n) FILTER (WHERE r = m + 1 - ceil(d)) + max(n) FILTER (WHERE r = m + 1 - floor(d)))::DOUBLE / 2 AS upper_hinge
  FROM (SELECT {key}, n, row_number() OVER (PARTITION BY {key} ORDER BY n) AS r,
               count(*) OVER (PARTITION BY {key}) AS m,
               floor((count(*) OVER (PARTITION BY {key}) + 3) / 2) / 2 AS d
        FROM ({series_sql}))
  GROUP BY {key})
"""


TUKEY_FENCES_SQL = _fences_sql(TILE_SNAPSHOT_COUNTS_SQL, "tile")

ROLLING_TUKEY_FENCES_SQL = _fences_sql(f"""
SELECT c.tile, d.day, c.n
FROM ({TILE_SNAPSHOT_COUNTS_SQL}) c JOIN (SELECT DISTINCT ts::DATE AS day FROM sightings) d ON c.ts::DATE BETWEEN d.day - 6 AND d.day
""", "tile, day")

DROP_OUTLIERS_SQL = f"""
SELECT s.tile, s.ts, s.hour_of_day, s.n
FROM ({TILE_SNAPSHOT_COUNTS_SQL}) s JOIN ({TUKEY_FENCES_SQL}) f USING (tile)
WHERE s.n >= f.lower_fence AND s.n <= f.upper_fence
"""

MINMAX_SCALED_SERIES_SQL = f"""
SELECT tile, ts,
       CASE WHEN max(hour_of_day) OVER w = min(hour_of_day) OVER w THEN 0.0
            ELSE (hour_of_day - min(hour_of_day) OVER w) / (max(hour_of_day) OVER w - min(hour_of_day) OVER w) END AS x,
       CASE WHEN max(n) OVER w = min(n) OVER w THEN 0.0
            ELSE (n - min(n) OVER w)::DOUBLE / (max(n) OVER w - min(n) OVER w) END AS y
FROM ({TILE_SNAPSHOT_COUNTS_SQL}) WINDOW w AS (PARTITION BY tile)
"""


def _training_frame_sql(series_sql: str, key: str, min_snapshots: int = 1000) -> str:
    gated = f"SELECT * FROM ({series_sql}) WHERE {key} IN (SELECT {key} FROM ({series_sql}) GROUP BY 1 HAVING count(*) >= {min_snapshots})"
    return f"""
WITH g AS ({gated}),
f AS ({_fences_sql("SELECT * FROM g", key)}),
k AS (SELECT g.* FROM g JOIN f USING ({key}) WHERE g.n >= f.lower_fence AND g.n <= f.upper_fence),
b AS (SELECT {key}, min(hour_of_day) AS x_min, max(hour_of_day) AS x_max,
             min(n)::DOUBLE AS y_min, max(n)::DOUBLE AS y_max FROM k GROUP BY 1)
SELECT k.{key}, k.ts,
       CASE WHEN b.x_max = b.x_min THEN 0.0 ELSE (k.hour_of_day - b.x_min) / (b.x_max - b.x_min) END AS x,
       CASE WHEN b.y_max = b.y_min THEN 0.0 ELSE (k.n - b.y_min) / (b.y_max - b.y_min) END AS y,
       b.x_min, b.x_max, b.y_min, b.y_max
FROM k JOIN b USING ({key})
"""


TILE_TRAINING_FRAME_SQL = _training_frame_sql(TILE_SNAPSHOT_COUNTS_SQL, "tile")

REGION_TRAINING_FRAME_SQL = _training_frame_sql(REGION_AVAILABILITY_SERIES_SQL, "region")

DEMO_BOX_CURVE_SQL = f"""
WITH s AS (SELECT 'demo_box' AS region, ts, {_HOUR} AS hour_of_day, count(*)::BIGINT AS n
           FROM ({BOX_SIGHTINGS_SQL}) GROUP BY ts),
t AS ({_training_frame_sql("SELECT * FROM s", "region")})
SELECT t.ts, s.n, t.x, t.y FROM t JOIN s USING (ts)
"""

FLEET_PER_SNAPSHOT_SQL = f"""
SELECT ts, count(*)::BIGINT AS n, count(*) FILTER (WHERE {_IN_AREA})::BIGINT AS n_in_area,
       count(DISTINCT tz)::BIGINT AS n_offsets
FROM sightings GROUP BY ts
"""

SNAPSHOT_GAPS_SQL = """
SELECT gap_start, gap_end,
       (floor(epoch(gap_end - gap_start) / 600.0 + 0.5) - 1)::BIGINT AS missing
FROM (SELECT lag(ts) OVER (ORDER BY ts) AS gap_start, ts AS gap_end FROM (SELECT DISTINCT ts FROM sightings))
WHERE gap_start IS NOT NULL AND epoch(gap_end - gap_start) > 900
"""

EXPECTED_WAIT_SQL = f"""
WITH snapshots AS (SELECT DISTINCT ts FROM sightings),
seen AS (SELECT DISTINCT ts, floor((lat - 1.23348e0) / 0.0045e0)::INT AS cell_row, floor((lon - 103.61323e0) / 0.0045e0)::INT AS cell_col, ts AS present
         FROM sightings WHERE {_IN_AREA}),
waits AS (SELECT cell_row, cell_col, hour(ts)::INT AS hour, epoch(min(present) OVER (
            PARTITION BY cell_row, cell_col ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - ts) / 60 AS wait
          FROM (SELECT DISTINCT cell_row, cell_col FROM seen) CROSS JOIN snapshots LEFT JOIN seen USING (ts, cell_row, cell_col))
SELECT cell_row, cell_col, hour, count(*) AS n_snapshots, count(*) FILTER (wait = 0) AS n_now, count(*) FILTER (wait IS NULL) AS n_unknown,
       avg(wait) AS mean_wait, max(wait) AS longest_wait
FROM waits GROUP BY ALL
"""

OUT_OF_AREA_SIGHTINGS_SQL = f"""
SELECT ts, lon, lat,
       CASE WHEN lon = 0 AND lat = 0 THEN 'zero'
            WHEN lat BETWEEN 103.61323e0 AND 104.01696e0 AND lon BETWEEN 1.23348e0 AND 1.46993e0 THEN 'swapped'
            ELSE 'outside' END AS kind
FROM sightings WHERE NOT {_IN_AREA}
"""

CURRENT_AVAILABILITY_SQL = f"""
SELECT tile, ts AS latest_ts, n, (SELECT max(ts) FROM sightings) AS global_latest_ts
FROM ({TILE_SNAPSHOT_COUNTS_SQL}) QUALIFY row_number() OVER (PARTITION BY tile ORDER BY ts DESC) = 1
"""

QUEUE_POSITIONS_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, lon, lat)::INT AS rank, lon, lat, n, n / (SELECT count(*) FROM sightings) AS share
FROM (SELECT lon, lat, count(*)::BIGINT AS n FROM sightings GROUP BY 1, 2)
ORDER BY n DESC, lon, lat LIMIT 10
"""

TILE_WEEKLY_PROFILE_SQL = f"""
WITH r AS (SELECT CASE WHEN {_IN_AREA} THEN {_TILE} END AS tile, ts, count(*) AS n FROM sightings GROUP BY 1, 2),
k AS (SELECT *, (isodow(ts) - 1)::INT AS weekday, (floor((hour(ts) * 60 + minute(ts)) / 10) * 10)::INT AS slot_start_minute FROM r),
c AS (SELECT tile, weekday, slot_start_minute, sum(n)::BIGINT AS n FROM k WHERE tile IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT weekday, slot_start_minute, count(DISTINCT ts)::BIGINT AS snapshots FROM k GROUP BY 1, 2)
SELECT c.tile, c.weekday, c.slot_start_minute, c.n, s.snapshots, c.n / s.snapshots AS avg_per_snapshot
FROM c JOIN s USING (weekday, slot_start_minute)
"""
