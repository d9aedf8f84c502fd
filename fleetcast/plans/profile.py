"""Fine-grid jobs over the sightings table: time and cell columns, busiest cells and weekly
profiles, and the regressions fitted on the busiest cell's profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.operators import profile as prof
from fleetcast.operators import regress
from fleetcast.session import materialize
from fleetcast.sources.tables import read_table


def _sightings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sightings")


def add_time_and_cell(spark: SparkSession, root: str) -> DataFrame:
    """Every sighting with minute of day, Monday-based weekday and fine cell."""
    return prof.add_time_and_cell(_sightings(spark, root))


def cell_sightings(spark: SparkSession, root: str, cell: int = 72) -> DataFrame:
    """Sightings of one fine cell."""
    return prof.cell_sightings(_sightings(spark, root), cell)


def cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sightings per fine cell."""
    return prof.cell_counts(_sightings(spark, root))


def busiest_cells(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Top-k fine cells by sightings, ties to the lower id."""
    return prof.busiest_cells(_sightings(spark, root), k)


def busiest_cell_rows(spark: SparkSession, root: str) -> DataFrame:
    """All sightings of the busiest fine cell with time features."""
    return prof.busiest_cell_rows(_sightings(spark, root))


def weekly_profile_all_cells(spark: SparkSession, root: str) -> DataFrame:
    """Sightings per cell, minute of day and weekday, for all cells."""
    return prof.weekly_profile(_sightings(spark, root))


def busiest_cell_weekly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Weekly profile of the busiest fine cell (the flagship job)."""
    return prof.busiest_cell_weekly_profile(_sightings(spark, root))


def fine_cell_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Fine cell ids shared by two grid positions."""
    return prof.fine_cell_collisions(_sightings(spark, root))


def heatmap_history(spark: SparkSession, root: str) -> DataFrame:
    """Hourly average vehicles per snapshot in each fine cell."""
    return prof.heatmap_history(_sightings(spark, root))


def _split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    # The split has at most 10,080 rows; computing it once lets every fit and metric read it.
    return materialize(regress.profile_split(prof.busiest_cell_weekly_profile(_sightings(spark, root)), seed))


def labelled_profile(spark: SparkSession, root: str) -> DataFrame:
    """The busiest cell's profile as labelled examples."""
    return regress.labelled_profile(prof.busiest_cell_weekly_profile(_sightings(spark, root)))


def profile_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Deterministic 80/20 split of the busiest cell's profile."""
    return regress.profile_split(prof.busiest_cell_weekly_profile(_sightings(spark, root)), seed)


def fit_profile_tree(spark: SparkSession, root: str, max_depth: int = 5, max_bins: int = 32) -> DataFrame:
    """One regression tree on the profile and its held-out predictions."""
    return regress.fit_profile_tree(_split(spark, root), max_depth, max_bins)


def profile_tree_sweep(spark: SparkSession, root: str, depths=(5, 6, 7), max_bins: int = 32) -> DataFrame:
    """Trees of several depths: size and held-out MSE."""
    return regress.tree_sweep(_split(spark, root), depths, max_bins)


def fit_profile_linear(spark: SparkSession, root: str) -> DataFrame:
    """Exact least-squares fit and held-out MSE."""
    return regress.fit_profile_linear(_split(spark, root))


def score_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Linear predictions beside labels for held-out rows."""
    return regress.score_holdout(_split(spark, root))


def holdout_mse(spark: SparkSession, root: str) -> DataFrame:
    """Held-out MSE of the linear model and a depth-5 tree."""
    return regress.holdout_mse(_split(spark, root))


def profile_linear_sweep(spark: SparkSession, root: str, params=((50, 1e-11),)) -> DataFrame:
    """Gradient-descent least squares for each (iterations, step size)."""
    return regress.linear_sweep(_split(spark, root), params)


def resume_linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Chain of gradient-descent fits, each starting from the weights the previous run ended with."""
    return regress.linear_chain(_split(spark, root))


# Expected-result SQL (DuckDB dialect, tables registered as views under their names), used by the
# tests to check the jobs above. Casts mirror Spark: truncation to INT via trunc().

_CELL = "(20 * trunc((lat - 1.23377e0) / 2e-2) + trunc((lon - 103.61368e0) / 2e-2))::INT"

ADD_TIME_AND_CELL_SQL = f"""
SELECT ts, tz, lon, lat,
       (hour(ts) * 60 + minute(ts))::INT AS minute_of_day,
       (isodow(ts) - 1)::INT AS weekday,
       {_CELL} AS cell
FROM sightings
"""

CELL_SIGHTINGS_SQL = f"SELECT ts, tz, lon, lat FROM sightings WHERE {_CELL} = 72"

CELL_COUNTS_SQL = f"SELECT {_CELL} AS cell, count(*)::BIGINT AS n FROM sightings GROUP BY 1"

BUSIEST_CELLS_SQL = f"""
SELECT 1::INT AS rank, cell, n FROM ({CELL_COUNTS_SQL}) ORDER BY n DESC, cell LIMIT 1
"""

BUSIEST_CELL_ROWS_SQL = f"""
WITH top AS ({BUSIEST_CELLS_SQL}),
     s AS ({ADD_TIME_AND_CELL_SQL})
SELECT s.* FROM s WHERE s.cell IN (SELECT cell FROM top)
"""

WEEKLY_PROFILE_ALL_CELLS_SQL = f"""
SELECT cell, minute_of_day, weekday, count(*)::BIGINT AS n
FROM ({ADD_TIME_AND_CELL_SQL}) GROUP BY 1, 2, 3
"""

BUSIEST_CELL_WEEKLY_PROFILE_SQL = f"""
SELECT p.cell, p.minute_of_day, p.weekday, p.n
FROM ({WEEKLY_PROFILE_ALL_CELLS_SQL}) p
WHERE p.cell IN (SELECT cell FROM ({BUSIEST_CELLS_SQL}))
"""

FINE_CELL_COLLISIONS_SQL = """
WITH pos AS (
  SELECT trunc((lat - 1.23377e0) / 2e-2)::INT AS "row", trunc((lon - 103.61368e0) / 2e-2)::INT AS col
  FROM sightings),
c AS (SELECT 20 * "row" + col AS cell, "row", col, count(*)::BIGINT AS n FROM pos GROUP BY 1, 2, 3)
SELECT cell::INT AS cell, "row", col, n FROM c
WHERE cell IN (SELECT cell FROM c GROUP BY cell HAVING count(*) > 1)
"""

HEATMAP_HISTORY_SQL = f"""
WITH b AS (SELECT date_trunc('hour', ts) AS window_start, ts, {_CELL} AS cell FROM sightings),
snaps AS (SELECT window_start, count(DISTINCT ts)::BIGINT AS snapshots FROM b GROUP BY 1),
cnt AS (SELECT window_start, cell, count(*)::BIGINT AS n FROM b GROUP BY 1, 2)
SELECT cnt.window_start, cnt.cell, cnt.n, snaps.snapshots, cnt.n / snaps.snapshots AS avg_per_snapshot
FROM cnt JOIN snaps USING (window_start)
"""

LABELLED_PROFILE_SQL = f"""
SELECT minute_of_day, weekday, [minute_of_day::DOUBLE, weekday::DOUBLE] AS features, n::DOUBLE AS label
FROM ({BUSIEST_CELL_WEEKLY_PROFILE_SQL})
"""

PROFILE_SPLIT_SQL = f"""
SELECT minute_of_day, weekday, n,
       CASE WHEN ('0x' || substr(md5('42:' || minute_of_day || ':' || weekday), 1, 8))::BIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS side
FROM ({BUSIEST_CELL_WEEKLY_PROFILE_SQL})
"""

_LINEAR_WEIGHTS = f"""
WITH s AS ({PROFILE_SPLIT_SQL}),
st AS (
  SELECT sum(minute_of_day::DOUBLE * minute_of_day) FILTER (WHERE side = 'train') AS mm,
         sum(minute_of_day::DOUBLE * weekday) FILTER (WHERE side = 'train') AS mw,
         sum(weekday::DOUBLE * weekday) FILTER (WHERE side = 'train') AS ww,
         sum(minute_of_day::DOUBLE * n) FILTER (WHERE side = 'train') AS my,
         sum(weekday::DOUBLE * n) FILTER (WHERE side = 'train') AS wy,
         count(*) FILTER (WHERE side = 'train') AS n_train,
         count(*) FILTER (WHERE side = 'test') AS n_test
  FROM s),
w AS (
  SELECT CASE WHEN n_train > 0 AND mm * ww - mw * mw <> 0 THEN (my * ww - wy * mw) / (mm * ww - mw * mw) END AS w1,
         CASE WHEN n_train > 0 AND mm * ww - mw * mw <> 0 THEN (wy * mm - my * mw) / (mm * ww - mw * mw) END AS w2,
         n_train, n_test
  FROM st)
"""

SCORE_HOLDOUT_SQL = _LINEAR_WEIGHTS + """
SELECT s.minute_of_day, s.weekday, s.n::DOUBLE AS label, w.w1 * s.minute_of_day + w.w2 * s.weekday AS prediction
FROM s, w WHERE s.side = 'test'
"""

FIT_PROFILE_LINEAR_SQL = _LINEAR_WEIGHTS + """
SELECT w1 AS weight_minute, w2 AS weight_weekday, n_train::BIGINT AS n_train, n_test::BIGINT AS n_test,
       (SELECT avg(power(s.n - (w.w1 * s.minute_of_day + w.w2 * s.weekday), 2)) FROM s, w WHERE s.side = 'test') AS mse
FROM w
"""

PROFILE_LINEAR_SWEEP_SQL = f"""
WITH RECURSIVE s AS ({PROFILE_SPLIT_SQL}),
st AS (
  SELECT sum(minute_of_day::DOUBLE * minute_of_day) FILTER (WHERE side = 'train') AS mm,
         sum(minute_of_day::DOUBLE * weekday) FILTER (WHERE side = 'train') AS mw,
         sum(weekday::DOUBLE * weekday) FILTER (WHERE side = 'train') AS ww,
         sum(minute_of_day::DOUBLE * n) FILTER (WHERE side = 'train') AS my,
         sum(weekday::DOUBLE * n) FILTER (WHERE side = 'train') AS wy,
         count(*) FILTER (WHERE side = 'train')::DOUBLE AS nt
  FROM s),
it(t, w1, w2, done) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, false
  UNION ALL
  SELECT t + 1,
         w1 - 1e-11 / sqrt(t + 1) * ((w1 * mm + w2 * mw - my) / nt),
         w2 - 1e-11 / sqrt(t + 1) * ((w1 * mw + w2 * ww - wy) / nt),
         (t + 1 >= 2) AND sqrt(power(1e-11 / sqrt(t + 1) * ((w1 * mm + w2 * mw - my) / nt), 2)
                              + power(1e-11 / sqrt(t + 1) * ((w1 * mw + w2 * ww - wy) / nt), 2))
              < 1e-3 * greatest(sqrt(power(w1 - 1e-11 / sqrt(t + 1) * ((w1 * mm + w2 * mw - my) / nt), 2)
                                      + power(w2 - 1e-11 / sqrt(t + 1) * ((w1 * mw + w2 * ww - wy) / nt), 2)), 1)
  FROM it, st WHERE t < 50 AND NOT done),
last AS (SELECT * FROM it ORDER BY t DESC LIMIT 1)
SELECT 50::INT AS iterations, 1e-11::DOUBLE AS step_size, last.t::INT AS iterations_run,
       last.w1 AS weight_minute, last.w2 AS weight_weekday, 0.0::DOUBLE AS intercept,
       (SELECT avg(power(n - (last.w1 * minute_of_day + last.w2 * weekday), 2)) FROM s WHERE side = 'test') AS mse
FROM last
"""
