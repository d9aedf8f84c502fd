"""Scoring of availability requests with the stored per-tile networks.

A request is parsed, checked against the service area and routed to its
tile. Its answer depends only on the tile and the minute of the day, so the
networks are evaluated once per (tile, minute) -- at most 45 x 1440 rows,
computed once per model table -- and each request is answered by broadcast
hash joins to the latest model per tile and to that lookup. The same plan
serves a batch table or a stream of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.grid import SERVICE_AREA, TILING, ServiceArea, Tiling, coarse_tile, in_service_area
from fleetcast.functions.network import LAYERS
from fleetcast.operators.curves import evaluate_network
from fleetcast.session import materialize
from fleetcast.functions.requests import PARTS, with_request_parts
from fleetcast.sources.models import latest_models, latest_tile_models


def parse_requests(requests: DataFrame, dedupe: bool = True, area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """One row per request_id: parsed flag, day fraction, lon and lat (plus hour, minute, received_at).

    Rows sharing a request_id are retried copies (equal rows), so a plain
    ``distinct`` collapses them with a hash aggregate.
    """
    src = requests.select("request_id", "received_at", "request").distinct() if dedupe else requests
    return with_request_parts(src, "request", area).select("request_id", "received_at", *PARTS)


def service_area_flags(parsed: DataFrame, area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """in_area true inside the area (edges included), false outside, null when not parsed.

    :func:`parse_requests` computes the flag while parsing; other parsed
    tables get it from their lon and lat.
    """
    if "in_area" in parsed.columns:
        return parsed
    return parsed.withColumn("in_area", F.when(F.col("parsed"), in_service_area("lon", "lat", area)))


def _expected_count_input(day_fraction):
    spread = F.col("x_max") - F.col("x_min")
    return F.when(spread != 0, (F.lit(24.0) * day_fraction - F.col("x_min")) / spread)


def score_points(points: DataFrame, models: DataFrame, day_fraction: str = "day_fraction", layers=LAYERS) -> DataFrame:
    """Add ``score`` = f(day_fraction) and ``expected_count`` = y_min + (y_max - y_min) f(scaled hour).

    ``points`` carries tile, day_fraction and the model's x_min, x_max, y_min
    and y_max; ``models`` has one row per tile with its weights. The
    expected count is null when x_max equals x_min.
    """
    pts = points.withColumn("__xin", _expected_count_input(F.col(day_fraction)))
    inputs = pts.select("tile", F.col(day_fraction).alias("x")).unionByName(
        pts.select("tile", F.col("__xin").alias("x")))
    # One evaluation over both inputs; at most n_tiles x 2 x 1440 values, broadcast back twice.
    values = F.broadcast(evaluate_network(models, inputs, "tile", "x", "__f", layers))
    s = values.select("tile", F.col("x").alias(day_fraction), F.col("__f").alias("score"))
    e = values.select("tile", F.col("x").alias("__xin"), F.col("__f").alias("__fx"))
    return (
        pts.join(s, ["tile", day_fraction], "left")
        .join(e, ["tile", "__xin"], "left")
        .withColumn("expected_count", F.when(F.col("__xin").isNotNull(),
                                             F.col("y_min") + (F.col("y_max") - F.col("y_min")) * F.col("__fx")))
        .drop("__xin", "__fx")
    )


MINUTES_PER_DAY = 1440


def _clock_fraction(minute):
    """Day fraction of a minute of the day, computed exactly as request parsing does."""
    hour = F.floor(minute / 60).cast("double")
    return (hour + (minute % 60).cast("double") / 60.0) / 24.0


def _minute_fraction(minute):
    """Day fraction m / 1440, as used for look-ahead steps."""
    return minute.cast("double") / 1440.0


def current_tile_models(models: DataFrame, tiling: Tiling = TILING, layers=LAYERS) -> DataFrame:
    """Latest model per tile of the tiling, computed once (at most one row per tile)."""
    return materialize(latest_tile_models(models, tiling.n_tiles, layers))


def minute_lookup(tile_models: DataFrame, fraction=_clock_fraction, layers=LAYERS) -> DataFrame:
    """Score and expected count of every tile's latest usable model at every minute of the day.

    A request's answer depends only on its tile and its minute of day, so the
    network is evaluated here once per (tile, minute) -- at most
    ``n_tiles * 1440`` rows whatever the request volume -- and requests look
    their answer up with a broadcast join.
    """
    tm = tile_models.where(F.col("usable"))
    grid = tm.select("tile", "x_min", "x_max", "y_min", "y_max").withColumn(
        "minute_of_day", F.explode(F.sequence(F.lit(0), F.lit(MINUTES_PER_DAY - 1))))
    grid = grid.withColumn("day_fraction", fraction(F.col("minute_of_day")))
    return score_points(grid, tm, layers=layers).select("tile", "minute_of_day", "score", "expected_count")


def route(parsed: DataFrame, tile_models: DataFrame, tiling: Tiling = TILING,
          area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Flag, tile and the tile's latest model (broadcast: at most one row per tile) for each request."""
    flagged = service_area_flags(parsed, area).withColumn(
        "tile", F.when(F.col("in_area"), coarse_tile("lon", "lat", tiling)))
    tm = tile_models.select(
        "tile", F.col("model_key").alias("m_key"), F.col("saved_at").alias("m_saved_at"),
        "x_min", "x_max", "y_min", "y_max", F.col("usable").alias("m_usable"))
    return flagged.join(F.broadcast(tm), "tile", "left")


def predict_availability(requests: DataFrame, models: DataFrame, tiling: Tiling = TILING,
                         area: ServiceArea = SERVICE_AREA, dedupe: bool = True, keep=()) -> DataFrame:
    """Score every request: status ok, out_of_area, no_model or bad_request; -1 when not ok."""
    tile_models = current_tile_models(models, tiling)
    routed = route(parse_requests(requests, dedupe, area), tile_models, tiling, area).withColumn(
        "minute_of_day", (F.col("hour") * 60 + F.col("minute")).cast("int"))
    status = (
        F.when(~F.col("parsed"), F.lit("bad_request"))
        .when(~F.coalesce(F.col("in_area"), F.lit(False)), F.lit("out_of_area"))
        .when(~F.coalesce(F.col("m_usable"), F.lit(False)), F.lit("no_model"))
        .otherwise(F.lit("ok"))
    )
    lookup = materialize(minute_lookup(tile_models))
    scored = routed.withColumn("status", status).join(F.broadcast(lookup), ["tile", "minute_of_day"], "left")
    ok = F.col("status") == "ok"
    return scored.select(
        "request_id", "day_fraction", "lon", "lat", "tile",
        F.when(ok, F.col("score")).otherwise(F.lit(-1.0)).alias("score"),
        F.when(ok, F.col("expected_count")).alias("expected_count"),
        "status", *keep)


def request_models(requests: DataFrame, models: DataFrame, tiling: Tiling = TILING,
                   area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """For each in-area request: its tile and the key and save time of that tile's latest model."""
    routed = route(parse_requests(requests, area=area), current_tile_models(models, tiling), tiling, area)
    return routed.where(F.col("in_area")).select(
        "request_id", "tile", F.col("m_key").alias("model_key"), F.col("m_saved_at").alias("saved_at"))


def request_status_summary(requests: DataFrame, models: DataFrame, tiling: Tiling = TILING,
                           area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """Requests per calendar day received and status."""
    scored = predict_availability(requests, models, tiling, area, keep=("received_at",))
    return scored.groupBy(F.to_date("received_at").alias("day"), "status").agg(
        F.count_distinct("request_id").alias("n"))


def availability_outlook(requests: DataFrame, models: DataFrame, horizon_steps: int = 12,
                         step_minutes: int = 10, tiling: Tiling = TILING, area: ServiceArea = SERVICE_AREA) -> DataFrame:
    """For each ok request, score and expected count now and every ``step_minutes`` ahead."""
    tile_models = current_tile_models(models, tiling)
    routed = route(parse_requests(requests, area=area), tile_models, tiling, area)
    ok = routed.where(F.col("parsed") & F.col("in_area") & F.coalesce(F.col("m_usable"), F.lit(False)))
    ahead = ok.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(horizon_steps)))).withColumn(
        "minute_of_day", F.pmod(F.col("hour") * 60 + F.col("minute") + F.col("k") * F.lit(step_minutes),
                                F.lit(MINUTES_PER_DAY)).cast("int"))
    lookup = materialize(minute_lookup(tile_models, fraction=_minute_fraction))
    return ahead.join(F.broadcast(lookup), ["tile", "minute_of_day"]).select(
        "request_id", F.col("k").cast("int").alias("k"),
        _minute_fraction(F.col("minute_of_day")).alias("day_fraction"), "score", "expected_count")


def forecast_map(models: DataFrame, tiling: Tiling = TILING, layers=LAYERS) -> DataFrame:
    """Score and expected vehicles at each full hour of the day for every tile with a usable model."""
    tm = current_tile_models(models, tiling, layers).where(F.col("usable"))
    hours = tm.select("tile", "x_min", "x_max", "y_min", "y_max").withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn(
        "day_fraction", F.col("hour").cast("double") / 24.0)
    return score_points(hours, tm, layers=layers).select(
        "tile", F.col("hour").cast("int").alias("hour"), "day_fraction", "score", "expected_count")


def model_coverage(tile_support: DataFrame, models: DataFrame, tiling: Tiling = TILING,
                   min_snapshots: int = 1000) -> DataFrame:
    """For each tile of the tiling: data support, gate, and whether a usable stored model exists."""
    spark = tile_support.sparkSession
    tiles = spark.range(tiling.n_tiles).select(F.col("id").cast("int").alias("tile"))
    lm = latest_models(models).where(F.col("tile").between(0, tiling.n_tiles - 1))
    # Several keys could name one tile; keep the latest of them.
    per_tile = lm.groupBy("tile").agg(F.max_by(F.struct("usable", "saved_at"), "saved_at").alias("__m"))
    sup = tile_support.select("tile", "n_snapshots")
    return (
        tiles.join(sup, "tile", "left").join(per_tile, "tile", "left")
        .select(
            "tile",
            F.coalesce("n_snapshots", F.lit(0)).cast("long").alias("n_snapshots"),
            (F.coalesce("n_snapshots", F.lit(0)) >= F.lit(min_snapshots)).alias("passes"),
            F.col("__m").isNotNull().alias("has_model"),
            F.coalesce(F.col("__m.usable"), F.lit(False)).alias("usable"),
            F.col("__m.saved_at").alias("saved_at"),
        )
    )
