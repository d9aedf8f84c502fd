"""Parsing of raw availability requests ``"<browser date text>",lon, lat``.

Only the fifth space-separated word of the date text (the clock time
``H:MM:SS`` or ``HH:MM:SS``) is used; date, seconds and zone name are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.grid import SERVICE_AREA, ServiceArea, in_service_area

CLOCK_PATTERN = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PARTS = ("parsed", "hour", "minute", "day_fraction", "lon", "lat", "in_area")


def with_request_parts(df: DataFrame, request: str = "request", area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Add the parsed parts of a request: ``parsed``, ``hour``, ``minute``, ``day_fraction``,
    ``lon``, ``lat`` and ``in_area``; every value is null and ``parsed`` false when any part
    fails. ``in_area`` is true inside the service area (edges included), false outside and
    null when the request is not parsed.

    The request is split into three comma-separated fields, each trimmed of
    spaces; the first, without one pair of enclosing double quotes, is the date
    text, whose fifth word must be a clock time with hour 0-23 and minute 0-59;
    the other two must be decimal numbers. Each step is its own projection, so
    every intermediate is computed once per row; ``in_area`` is built from the
    raw numbers so that a filter on it, pushed below these projections, repeats
    the parse only once.
    """
    fields = F.split(F.col(request), ",", -1)
    step1 = df.withColumns({
        "__n": F.size(fields),
        "__time": F.regexp_replace(F.trim(F.get(fields, 0)), r'^"(.*)"$', "$1"),
        "__lon": F.trim(F.get(fields, 1)),
        "__lat": F.trim(F.get(fields, 2)),
    })
    step2 = step1.withColumn("__clock", F.get(F.split(F.col("__time"), " ", -1), 4))
    step3 = step2.withColumns({
        "__lon_v": F.col("__lon").try_cast("double"),
        "__lat_v": F.col("__lat").try_cast("double"),
        "__clock_ok": F.col("__clock").rlike(CLOCK_PATTERN),
        "__h": F.regexp_extract(F.col("__clock"), CLOCK_PATTERN, 1).try_cast("int"),
        "__m": F.regexp_extract(F.col("__clock"), CLOCK_PATTERN, 2).try_cast("int"),
    })
    ok = F.coalesce(
        F.col(request).isNotNull() & (F.col("__n") == 3) & F.col("__clock_ok")
        & F.col("__h").between(0, 23) & F.col("__m").between(0, 59)
        & F.col("__lon").rlike(DECIMAL_PATTERN) & F.col("__lat").rlike(DECIMAL_PATTERN),
        F.lit(False))
    step4 = step3.withColumn("parsed", ok)
    good = F.col("parsed")
    out = step4.withColumns({
        "hour": F.when(good, F.col("__h")),
        "minute": F.when(good, F.col("__m")),
        "day_fraction": F.when(good, (F.col("__h").cast("double") + F.col("__m").cast("double") / 60.0) / 24.0),
        "lon": F.when(good, F.col("__lon_v")),
        "lat": F.when(good, F.col("__lat_v")),
        "in_area": F.when(good, in_service_area("__lon_v", "__lat_v", area)),
    })
    return out.drop("__n", "__time", "__lon", "__lat", "__lon_v", "__lat_v", "__clock", "__clock_ok", "__h", "__m")
