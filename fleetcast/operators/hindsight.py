"""What the recorded snapshots say about requests and stored models: availability when asked, and forecasts against what came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetcast.functions.grid import TILING
from fleetcast.functions.network import usable
from fleetcast.operators.curves import evaluate_network
from fleetcast.operators.predict import predict_availability
from fleetcast.operators.regions import tile_snapshot_counts_zero_filled
from fleetcast.session import broadcast_if_small, materialize


def snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Which snapshots (ts) each hour of the record has, and which came last before it.

    One row per hour from the first snapshot's day to the day after the last: day, hour, times, before (the latest earlier snapshot) and
    same_hour_before (the latest one at this hour of an earlier day). So the latest snapshot at any moment is found by an
    equal join on day and hour.
    """
    blocks = snapshots.groupBy(F.to_date("ts").alias("day"), F.hour("ts").alias("hour")).agg(F.collect_set("ts").alias("times"))
    days = snapshots.agg(F.min(F.to_date("ts")).alias("first"), F.max(F.to_date("ts")).alias("last")).where("first IS NOT NULL")
    hours = (days.select(F.explode(F.sequence("first", F.date_add("last", 1))).alias("day"))
             .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    latest = F.max(F.array_max("times"))
    # The window over all rows is as long as the record has hours.
    earlier = lambda window: latest.over(window.rowsBetween(Window.unboundedPreceding, -1))
    return hours.join(blocks, ["day", "hour"], "left").withColumns({
        "before": earlier(Window.orderBy("day", "hour")), "same_hour_before": earlier(Window.partitionBy("hour").orderBy("day"))})


def with_latest_snapshot(rows: DataFrame, calendar: DataFrame, moment: str, out: str, hour: Column | None = None) -> DataFrame:
    """Add ``out``: the latest snapshot not after ``moment``, of all or of those at the hour of day ``hour``; null if there is none."""
    last_day = calendar.agg(F.max("day")).first()[0]
    keys = {"__day": F.least(F.to_date(moment), F.lit(last_day).cast("date")), "__hour": F.hour(moment) if hour is None else hour}
    slots = calendar.select(F.col("day").alias("__day"), F.col("hour").alias("__hour"), "times",
                            F.col("before" if hour is None else "same_hour_before").alias("__before"))
    # Days after the record's last count as the day after it, on which nothing was recorded.
    found = rows.withColumns(keys).join(broadcast_if_small(slots), ["__day", "__hour"], "left")
    within = F.array_max(F.filter("times", lambda t: t <= F.col(moment)))
    return found.withColumn(out, F.coalesce(within, "__before")).drop("__day", "__hour", "times", "__before")


def availability_at_location(requests: DataFrame, models: DataFrame, sightings: DataFrame) -> DataFrame:
    """Per request inside the service area: the tile's vehicles when asked, its usual number at the requested hour, and the model's forecast.

    Columns: request_id, tile, last_ts (latest snapshot when the request came), n_last, usual (mean over all snapshots at that hour of
    day until then) and expected_count. Snapshots without vehicles in the tile count as 0.

    Running sums per tile and hour of day hold the mean at every snapshot, so a request looks up two rows of a table that
    grows with tiles times snapshots, and no request reads the history.
    """
    counts = materialize(tile_snapshot_counts_zero_filled(sightings))
    calendar = materialize(snapshot_calendar(counts.where(F.col("tile") == 0).select("ts")))
    so_far = Window.partitionBy("tile", F.hour("ts")).orderBy("ts")
    running = materialize(counts.select("tile", "ts", "n", (F.sum("n").over(so_far) / F.count(F.lit(1)).over(so_far)).alias("usual")))
    asked = predict_availability(requests, models, keep=("received_at", "hour")).where(F.col("tile").isNotNull())
    asked = with_latest_snapshot(asked, calendar, "received_at", "last_ts")
    asked = with_latest_snapshot(asked, calendar, "received_at", "usual_ts", F.col("hour"))
    now = running.select("tile", F.col("ts").alias("last_ts"), F.col("n").alias("n_last"))
    usual = running.select("tile", F.col("ts").alias("usual_ts"), "usual")
    return (asked.join(broadcast_if_small(now), ["tile", "last_ts"], "left").join(broadcast_if_small(usual), ["tile", "usual_ts"], "left")
            .select("request_id", "tile", "last_ts", "n_last", "usual", "expected_count"))


def model_versions(models: DataFrame) -> DataFrame:
    """Every stored version of the tiles' models with the time until which it was the current one (null: still is)."""
    rest = [c for c in models.columns if c not in ("tile", "saved_at")]
    tiles = models.where(F.col("tile").between(0, TILING.n_tiles - 1)).groupBy("tile", "saved_at").agg(
        F.max_by(F.struct(*rest), "model_key").alias("m")).select("tile", "saved_at", "m.*")
    return tiles.withColumn("until", F.lead("saved_at").over(Window.partitionBy("tile").orderBy("saved_at"))).withColumn(
        "version", F.concat_ws("@", "tile", "saved_at"))


def backtest_tile_models(actual: DataFrame, models: DataFrame, history: DataFrame) -> DataFrame:
    """Per tile, how the forecasts of the model version of each moment compare with the vehicles recorded then.

    ``actual`` are the sightings to compare with, ``history`` older ones whose mean by tile and hour of day is the plain forecast beside.
    Columns: tile, n_snapshots, bias, mae, rmse, baseline_rmse. Moments without a usable version have no forecast.
    """
    versions = materialize(model_versions(models))
    valid = versions.where(usable("layers", "weights") & (F.col("x_max") != F.col("x_min")))
    current = broadcast_if_small(valid.select("tile", "version", "saved_at", "until", "x_min", "x_max", "y_min", "y_max"))
    counts = tile_snapshot_counts_zero_filled(actual).select("tile", "ts", "n")
    in_use = (F.col("saved_at") <= F.col("ts")) & (F.col("until").isNull() | (F.col("ts") < F.col("until")))
    day_fraction = (F.hour("ts") + F.minute("ts") / F.lit(60.0)) / 24.0
    judged = materialize(counts.join(current, "tile").where(in_use).withColumn(
        "x", (24.0 * day_fraction - F.col("x_min")) / (F.col("x_max") - F.col("x_min"))))
    outputs = broadcast_if_small(evaluate_network(valid, judged, "version", "x", "output"))
    usual = tile_snapshot_counts_zero_filled(history).groupBy("tile", F.hour("ts").alias("hour")).agg(F.avg("n").alias("usual"))
    compared = judged.join(outputs, ["version", "x"]).withColumn("hour", F.hour("ts")).join(F.broadcast(usual), ["tile", "hour"], "left").withColumn(
        "off", F.col("y_min") + (F.col("y_max") - F.col("y_min")) * F.col("output") - F.col("n"))
    return compared.groupBy("tile").agg(
        F.count(F.lit(1)).alias("n_snapshots"), F.avg("off").alias("bias"), F.avg(F.abs("off")).alias("mae"),
        F.sqrt(F.avg(F.col("off") * F.col("off"))).alias("rmse"), F.sqrt(F.avg(F.pow(F.col("usual") - F.col("n"), 2))).alias("baseline_rmse"))
