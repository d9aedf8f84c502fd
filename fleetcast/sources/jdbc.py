"""Warehouse access: the sightings table in a relational database.

The warehouse names its columns TIMESTAMP, TIMEZONE, LAT and LNG, where LAT
holds longitude and LNG holds latitude. The reader renames them to the true
axes in one projection (Spark column names are case-insensitive, so the
renaming cannot be done column by column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_warehouse_sightings(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                             num_partitions: int | None = None, lower_bound: str | None = None,
                             upper_bound: str | None = None) -> DataFrame:
    """Read the whole warehouse table as sightings (ts, tz, lon, lat).

    With ``num_partitions`` and timestamp bounds the read is split into
    parallel range queries on TIMESTAMP; timestamps are read as wall-clock
    TIMESTAMP_NTZ, independent of the session time zone.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option(
        "preferTimestampNTZ", "true")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if num_partitions and lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", "TIMESTAMP").option("numPartitions", num_partitions)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound))
    raw = reader.load()
    cols = {c.upper(): c for c in raw.columns}
    return raw.select(
        F.col(cols["TIMESTAMP"]).cast("timestamp_ntz").alias("ts"),
        F.col(cols["TIMEZONE"]).cast("string").alias("tz"),
        F.col(cols["LAT"]).cast("double").alias("lon"),
        F.col(cols["LNG"]).cast("double").alias("lat"),
    )


def write_warehouse_sightings(sightings: DataFrame, url: str, table: str, properties: dict | None = None,
                              mode: str = "append") -> None:
    """Append sightings to the warehouse table with its column names (LAT holds longitude)."""
    out = sightings.select(
        F.col("ts").alias("TIMESTAMP"), F.col("tz").alias("TIMEZONE"),
        F.col("lon").alias("LAT"), F.col("lat").alias("LNG"))
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option(
        "createTableColumnTypes", "TIMEZONE VARCHAR(6)").mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
