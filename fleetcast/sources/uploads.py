"""Headerless CSV upload lines ``ts,tz,lon,lat`` and their validation against the
sightings table rules, plus CSV export and import of sightings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.times import WALL_CLOCK_PATTERN, format_wall_clock
from fleetcast.sources.tables import SIGHTINGS_SCHEMA

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
MAX_TZ_LENGTH = 6


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Classify each line as 'valid', 'empty' or 'rejected' with a reason, and parse valid ones.

    A valid line has exactly four comma-separated fields; ts is exactly
    yyyy-MM-dd HH:mm:ss and a real calendar time; tz is non-empty and at most
    six characters; lon and lat are plain decimals (optional sign and
    fraction, no exponent, quotes or spaces, not NaN). Values are taken as
    written. Each rule is one boolean column of its own projection, so a
    filter on ``status`` pushed below them evaluates every rule once. No filter is pushed
    below the fields, which come from a generator, so each line is split once.
    """
    fields = F.col("__fields")
    split = lines.select("*", F.explode_outer(F.array(F.split(strip_carriage_return(F.col(line)), ",", -1))).alias("__fields"))
    parts = split.withColumns({
        "__empty": (F.size(fields) == 1) & (F.get(fields, 0) == ""),
        "__n": F.size(fields),
        "__ts_t": F.get(fields, 0), "__tz_t": F.get(fields, 1),
        "__lon_t": F.get(fields, 2), "__lat_t": F.get(fields, 3),
    })
    rules = parts.withColumns({
        "__ts_fmt": F.col("__ts_t").rlike(WALL_CLOCK_PATTERN),
        "__ts_v": F.col("__ts_t").try_cast("timestamp_ntz"),
        "__tz_len": F.length("__tz_t"),
        "__lon_ok": F.col("__lon_t").rlike(PLAIN_DECIMAL),
        "__lat_ok": F.col("__lat_t").rlike(PLAIN_DECIMAL),
    })
    reason = (
        F.when(F.col("__n") != 4, F.concat(F.lit("expected 4 fields, found "), F.col("__n").cast("string")))
        .when(~F.col("__ts_fmt"), F.lit("ts is not yyyy-MM-dd HH:mm:ss"))
        .when(F.col("__ts_v").isNull(), F.lit("ts is not a real calendar time"))
        .when(F.col("__tz_len") == 0, F.lit("tz is empty"))
        .when(F.col("__tz_len") > MAX_TZ_LENGTH, F.lit("tz is longer than 6 characters"))
        .when(~F.col("__lon_ok"), F.lit("lon is not a plain decimal number"))
        .when(~F.col("__lat_ok"), F.lit("lat is not a plain decimal number"))
    )
    judged = rules.withColumn("__reason", F.when(~F.col("__empty"), reason)).withColumn(
        "status",
        F.when(F.col("__empty"), F.lit("empty")).when(F.col("__reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")))
    valid = F.col("status") == "valid"
    return (
        judged.withColumns({
            "reason": F.col("__reason"),
            "ts": F.when(valid, F.col("__ts_v")),
            "tz": F.when(valid, F.col("__tz_t")),
            "lon": F.when(valid, F.col("__lon_t").cast("double")),
            "lat": F.when(valid, F.col("__lat_t").cast("double")),
        })
        .drop("__fields", "__empty", "__n", "__ts_t", "__tz_t", "__lon_t", "__lat_t", "__ts_fmt", "__ts_v", "__tz_len",
              "__lon_ok", "__lat_ok", "__reason")
    )


def sightings_csv_lines(sightings: DataFrame) -> DataFrame:
    """Format sightings as ``ts,tz,lon,lat`` text lines (no header, no quoting).

    Doubles are written in plain decimal notation that reads back as the same
    double: the shortest round-trip text, its own digits shifted when it uses an exponent.
    """
    def plain(c: Column) -> Column:
        s = c.cast("string")
        digits = F.regexp_replace(F.substring_index(s, "E", 1), r"[-.]", "")
        exponent = F.substring_index(s, "E", -1).try_cast("int")
        small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
        padded = F.rpad(digits, F.greatest(exponent + 2, F.length(digits)), F.lit("0"))
        large = F.concat(F.substr(padded, F.lit(1), exponent + 1), F.lit("."), F.substr(padded, exponent + 2))
        expanded = F.concat(F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit("")), F.when(exponent < 0, small).otherwise(large))
        return F.when(s.contains("E"), expanded).otherwise(s)

    return sightings.select(F.concat_ws(
        ",", format_wall_clock("ts"), F.col("tz"), plain(F.col("lon")), plain(F.col("lat"))
    ).alias("value"))


def write_sightings_csv(sightings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write sightings as headerless CSV text files with CRLF line ends."""
    sightings_csv_lines(sightings).write.mode(mode).option("lineSep", "\r\n").text(path)


def read_sightings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``ts,tz,lon,lat`` CSV with the declared sightings schema."""
    return (
        spark.read.schema(SIGHTINGS_SCHEMA)
        .option("header", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as lines (CR LF and LF line ends both accepted)."""
    return spark.read.text(path).withColumnRenamed("value", "line")
