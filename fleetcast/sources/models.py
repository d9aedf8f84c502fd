"""The model table: one row per stored network version, keyed by ``model_key``.

Stored as Parquet partitioned by ``model_key``; an upsert writes the new
batch with dynamic partition overwrite, so only the keys present in the batch
are replaced and a rerun of the same batch leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.network import LAYERS, usable
from fleetcast.sources.tables import MODELS_SCHEMA, conform_to


def conform(models: DataFrame) -> DataFrame:
    """Select and cast the declared model-table columns (missing optional ones become null)."""
    return conform_to(models, MODELS_SCHEMA)


def save_models(models: DataFrame, path: str) -> None:
    """Upsert ``models`` into the table at ``path``: each key in the batch replaces every
    earlier version of that key; other keys are untouched."""
    (conform(models).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("model_key").parquet(path))


def load_models(spark: SparkSession, path: str, keys=None) -> DataFrame:
    """Read the model table back, optionally only some keys (partition pruning)."""
    df = spark.read.schema(MODELS_SCHEMA).parquet(path)
    if keys is not None:
        df = df.where(F.col("model_key").isin(list(keys)))
    return conform(df)


def latest_models(models: DataFrame, layers=LAYERS) -> DataFrame:
    """Per model_key, the version with the largest saved_at, all columns, plus ``usable``."""
    cols = [c for c in models.columns if c != "model_key"]
    latest = models.groupBy("model_key").agg(F.max_by(F.struct(*cols), "saved_at").alias("__m"))
    return latest.select("model_key", "__m.*").withColumn("usable", usable("layers", "weights", layers))


def latest_tile_models(models: DataFrame, n_tiles: int, layers=LAYERS) -> DataFrame:
    """Per serving tile in 0..n_tiles-1, its latest stored version and whether it is usable.

    At most ``n_tiles`` rows, so the result is always safe to broadcast.
    """
    cols = [c for c in models.columns if c != "tile"]
    tiles = models.where(F.col("tile").between(0, n_tiles - 1))
    latest = tiles.groupBy("tile").agg(F.max_by(F.struct(*cols), "saved_at").alias("__m"))
    return latest.select("tile", "__m.*").withColumn("usable", usable("layers", "weights", layers))
