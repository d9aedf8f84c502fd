"""Fine-grid operators: time and cell columns, cell counts, the busiest cell and weekly profiles.

Scale notes: every count here is a grouped aggregate whose group count is
bounded by the grid (a few hundred cells) times the week (10,080 minutes),
never by the data volume, and Spark combines partial counts before the
shuffle, so a hot cell holding a large share of all rows costs no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.grid import FINE_GRID, FineGrid, fine_cell, fine_col, fine_row
from fleetcast.functions.times import hour_start, minute_of_day, weekday_monday0
from fleetcast.session import materialize


def add_time_and_cell(sightings: DataFrame, grid: FineGrid = FINE_GRID) -> DataFrame:
    """Append minute_of_day, Monday-based weekday and fine cell to every sighting."""
    return sightings.withColumns({
        "minute_of_day": minute_of_day("ts"),
        "weekday": weekday_monday0("ts"),
        "cell": fine_cell("lon", "lat", grid),
    })


def preview(df: DataFrame, keys, n: int = 3) -> tuple:
    """A stage's schema and its first ``n`` rows by ``keys``, for inspecting a pipeline step.

    The rows come from a top-n (``orderBy(...).limit(n)``), so only n rows
    per task and n rows in total reach the driver.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.schema, df.orderBy(*keys).limit(n).collect()


def cell_sightings(sightings: DataFrame, cell: int, grid: FineGrid = FINE_GRID) -> DataFrame:
    """Sightings whose fine cell equals ``cell``."""
    return sightings.where(fine_cell("lon", "lat", grid) == F.lit(cell))


def cell_counts(sightings: DataFrame, grid: FineGrid = FINE_GRID) -> DataFrame:
    """Sightings per fine cell over all time: (cell, n)."""
    return (
        sightings.select(fine_cell("lon", "lat", grid).alias("cell"))
        .where(F.col("cell").isNotNull())
        .groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    )


def top_cells(counts: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` rows of (cell, n) with most n, ties to the lower cell, ranked 1..k."""
    top = counts.orderBy(F.desc("n"), F.asc("cell")).limit(k)
    # At most k rows remain, so a global ranking window is bounded by k.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("cell"))).cast("int").alias("rank"),
        "cell", "n",
    )


def busiest_cells(sightings: DataFrame, k: int = 1, grid: FineGrid = FINE_GRID) -> DataFrame:
    """The ``k`` busiest fine cells: (rank, cell, n)."""
    return top_cells(cell_counts(sightings, grid), k)


def busiest_cell_rows(sightings: DataFrame, grid: FineGrid = FINE_GRID) -> DataFrame:
    """All sightings of the busiest cell, with time and cell columns."""
    top = busiest_cells(sightings, 1, grid).select("cell")
    # ``top`` holds at most one row, so broadcasting it is always safe.
    return add_time_and_cell(sightings, grid).join(F.broadcast(top), "cell", "left_semi").select(
        "ts", "tz", "lon", "lat", "minute_of_day", "weekday", "cell")


def weekly_profile(sightings: DataFrame, grid: FineGrid = FINE_GRID, by: tuple[str, ...] = ()) -> DataFrame:
    """Sightings per (cell, minute_of_day, weekday), summed over all weeks; empty slots have no row.

    With ``by``, one profile for each value of these columns.
    """
    return (
        sightings.select(
            *by,
            fine_cell("lon", "lat", grid).alias("cell"),
            minute_of_day("ts").alias("minute_of_day"),
            weekday_monday0("ts").alias("weekday"),
        )
        .where(F.col("cell").isNotNull())
        .groupBy(*by, "cell", "minute_of_day", "weekday")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def busiest_cell_weekly_profile(sightings: DataFrame, grid: FineGrid = FINE_GRID) -> DataFrame:
    """Weekly profile of the busiest cell, from a single scan of the sightings.

    The all-cells profile is aggregated once (partial counts before the
    shuffle). Each cell's slots are then gathered beside its total -- at most
    10,080 slots per cell, one per minute of the week, whatever the data
    volume -- the cell with the largest total (lowest id on a tie) is kept by
    a top-1, and its slots are exploded back into rows.
    """
    per_cell = weekly_profile(sightings, grid).groupBy("cell").agg(
        F.sum("n").alias("total"),
        F.collect_list(F.struct("minute_of_day", "weekday", "n")).alias("slots"))
    top = per_cell.orderBy(F.desc("total"), F.asc("cell")).limit(1)
    return top.select("cell", F.explode("slots").alias("s")).select(
        "cell", "s.minute_of_day", "s.weekday", "s.n")


def fine_cell_collisions(sightings: DataFrame, grid: FineGrid = FINE_GRID) -> DataFrame:
    """Cells whose id is shared by more than one (row, col) grid position, with counts per position."""
    pos = (
        sightings.select(fine_row("lat", grid).alias("row"), fine_col("lon", grid).alias("col"))
        .where(F.col("row").isNotNull() & F.col("col").isNotNull())
        .withColumn("cell", (F.lit(grid.stride) * F.col("row") + F.col("col")).cast("int"))
        .groupBy("cell", "row", "col").agg(F.count(F.lit(1)).alias("n"))
    )
    # ``pos`` has one row per grid position, so the per-cell window is tiny.
    return (
        pos.withColumn("__k", F.count(F.lit(1)).over(Window.partitionBy("cell")))
        .where(F.col("__k") > 1)
        .select("cell", "row", "col", "n")
    )


def heatmap_history(sightings: DataFrame, grid: FineGrid = FINE_GRID) -> DataFrame:
    """Per hour window and cell: sightings, snapshots in the window and their ratio.

    Sightings are reduced once to counts per (window, cell, snapshot) -- at
    most cells x snapshots rows -- and both the cell counts and the number of
    snapshots per window are read from that reduction.
    """
    base = materialize(
        sightings.select(
            hour_start("ts").alias("window_start"),
            "ts",
            fine_cell("lon", "lat", grid).alias("cell"),
        ).groupBy("window_start", "cell", "ts").agg(F.count(F.lit(1)).alias("k"))
    )
    counts = base.where(F.col("cell").isNotNull()).groupBy("window_start", "cell").agg(F.sum("k").alias("n"))
    snaps = base.groupBy("window_start").agg(F.count_distinct("ts").alias("snapshots"))
    return counts.join(snaps, "window_start").select(
        "window_start", "cell", "n", "snapshots",
        (F.col("n") / F.col("snapshots")).alias("avg_per_snapshot"),
    )
