"""Declared schemas of the stored tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIGHTINGS_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampNTZType(), False),
    T.StructField("tz", T.StringType(), False),
    T.StructField("lon", T.DoubleType(), False),
    T.StructField("lat", T.DoubleType(), False),
])

SNAPSHOT_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("landed_at", T.TimestampNTZType(), False),
    T.StructField("payload", T.StringType(), False),
])

UPLOAD_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("request", T.StringType(), True),
])

BOXES_SCHEMA = T.StructType([
    T.StructField("region", T.StringType(), False),
    T.StructField("lon_min", T.DoubleType(), True),
    T.StructField("lon_max", T.DoubleType(), True),
    T.StructField("lat_min", T.DoubleType(), True),
    T.StructField("lat_max", T.DoubleType(), True),
])

TILING_TYPE = T.StructType([
    T.StructField("lon_min", T.DoubleType()),
    T.StructField("lat_min", T.DoubleType()),
    T.StructField("step", T.DoubleType()),
    T.StructField("n_lat", T.IntegerType()),
])

MODELS_SCHEMA = T.StructType([
    T.StructField("model_key", T.StringType(), False),
    T.StructField("tile", T.IntegerType(), True),
    T.StructField("saved_at", T.TimestampNTZType(), False),
    T.StructField("layers", T.ArrayType(T.IntegerType()), False),
    T.StructField("weights", T.ArrayType(T.DoubleType()), False),
    T.StructField("tiling", TILING_TYPE, True),
    T.StructField("x_min", T.DoubleType(), False),
    T.StructField("x_max", T.DoubleType(), False),
    T.StructField("y_min", T.DoubleType(), False),
    T.StructField("y_max", T.DoubleType(), False),
    T.StructField("n_snapshots", T.LongType(), True),
    T.StructField("train_rmse", T.DoubleType(), True),
    # Fitting details kept by this library's training jobs; null in tables written elsewhere.
    T.StructField("n_kept", T.LongType(), True),
    T.StructField("steps", T.LongType(), True),
    T.StructField("converged", T.BooleanType(), True),
    T.StructField("error", T.DoubleType(), True),
    T.StructField("seed", T.LongType(), True),
])

SCHEMAS = {
    "sightings": SIGHTINGS_SCHEMA,
    "snapshot_docs": SNAPSHOT_DOCS_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "availability_requests": REQUESTS_SCHEMA,
    "named_boxes": BOXES_SCHEMA,
    "curve_models": MODELS_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``, selecting its declared columns."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return conform_to(df, schema)


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to their types; absent optional ones become null."""
    present = set(df.columns)
    return df.select(*[
        (df[f.name].cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])
