"""One availability model for the whole service area, over 500 m cells with their coordinates as inputs.

Unlike a model per tile it needs no minimum of history per place: cells with few vehicles learn from their neighbours.
The examples form a dense grid of cells and hours of the week. It has at most 90 x 53 cells and 168 hours, however
long the history is.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.grid import SERVICE_AREA, in_service_area
from fleetcast.functions.times import weekday_monday0
from fleetcast.operators.regress import split_bucket
from fleetcast.session import materialize

CELL_DEGREES = 0.0045
INPUTS = ["lon", "lat", "hour", "weekday"]
# More bins than the area has columns of cells, so that a tree can single out any cell.
BINS = 128


def cell_index(name: str, low: float) -> Column:
    """Row or column of the 500 m cell that a coordinate lies in, counted from the area's edge ``low``."""
    return F.floor((F.col(name) - F.lit(low)) / F.lit(CELL_DEGREES)).cast("int")


def area_examples(sightings: DataFrame, seed: int = 42) -> DataFrame:
    """One example per cell with any sighting and hour of the week with any snapshot.

    Returns cell_row, cell_col, weekday, hour, lon and lat (of the cell's centre), label (average vehicles per snapshot, 0 if there
    were none) and side ('train' or 'test').
    """
    inside = F.coalesce(in_service_area(), F.lit(False))
    # One scan: sightings per snapshot and cell, with those outside the area under a null cell.
    seen = materialize(sightings.select(
        "ts", F.when(inside, cell_index("lat", SERVICE_AREA.lat_min)).alias("cell_row"),
        F.when(inside, cell_index("lon", SERVICE_AREA.lon_min)).alias("cell_col")).groupBy("ts", "cell_row", "cell_col").agg(F.count(F.lit(1)).alias("n"))
        .select("*", weekday_monday0("ts").alias("weekday"), F.hour("ts").alias("hour")))
    slots = seen.groupBy("weekday", "hour").agg(F.count_distinct("ts").alias("snapshots"))
    seen = seen.where(F.col("cell_row").isNotNull())
    cells = seen.select("cell_row", "cell_col").distinct()
    counts = seen.groupBy("cell_row", "cell_col", "weekday", "hour").agg(F.sum("n").alias("n"))
    week = F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1))).alias("slot")
    # The slots are at most 168 rows.
    grid = (cells.select("*", week).select("cell_row", "cell_col", F.floor(F.col("slot") / 24).cast("int").alias("weekday"), (F.col("slot") % 24).alias("hour"))
            .join(F.broadcast(slots), ["weekday", "hour"]).join(counts, ["cell_row", "cell_col", "weekday", "hour"], "left"))
    centre = lambda name, low: F.lit(low) + (F.col(name) + 0.5) * F.lit(CELL_DEGREES)
    return grid.select(
        "cell_row", "cell_col", "weekday", "hour",
        centre("cell_col", SERVICE_AREA.lon_min).alias("lon"), centre("cell_row", SERVICE_AREA.lat_min).alias("lat"),
        (F.coalesce("n", F.lit(0)) / F.col("snapshots")).alias("label"),
        F.when(split_bucket(["cell_row", "cell_col", "weekday", "hour"], seed) < 80, "train").otherwise("test").alias("side"))


def train_area_model(examples: DataFrame, path: str, trees: int = 10, max_depth: int = 10, seed: int = 42) -> None:
    """Fit a random forest on all training examples, which must not be none, and store it at ``path``."""
    forest = RandomForestRegressor(numTrees=trees, maxDepth=max_depth, maxBins=BINS, featureSubsetStrategy="all", minInstancesPerNode=3, seed=seed)
    stages = [VectorAssembler(inputCols=INPUTS, outputCol="features"), forest]
    # The examples are few bytes but much work, so they are dealt to all cores.
    dealt = examples.where(F.col("side") == "train").repartition(examples.sparkSession.sparkContext.defaultParallelism, *INPUTS)
    Pipeline(stages=stages).fit(dealt).write().save(path)


def predict_area(places: DataFrame, path: str) -> DataFrame:
    """Add the stored model's ``prediction`` to rows with lon, lat, hour and weekday."""
    return PipelineModel.load(path).transform(places).drop("features")
