"""Model jobs: per-tile and per-box network training, stored-model inspection and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.grid import TILING, tiling_struct
from fleetcast.operators import area, curves, predict, prepare, regions
from fleetcast.plans import tiles
from fleetcast.session import broadcast_if_small, materialize, new_run_dir
from fleetcast.sources import models as store
from fleetcast.sources.tables import read_table

def _sightings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sightings")


def _models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "curve_models")


def _tile_frame(spark: SparkSession, root: str, min_snapshots: int = 1000) -> DataFrame:
    return prepare.training_frame(materialize(regions.tile_snapshot_counts(_sightings(spark, root))), "tile", min_snapshots)


def fit_tile_curves(spark: SparkSession, root: str, min_snapshots: int = 1000,
                    max_steps: int = curves.DEFAULT_MAX_STEPS) -> DataFrame:
    """One network per tile passing the gate, all tiles in one grouped job."""
    fits = curves.fit_curves(_tile_frame(spark, root, min_snapshots), "tile", max_steps=max_steps)
    return fits.select("tile", "weights", "steps", "converged", "error")


def train_and_store(frame: DataFrame, key: str, support: DataFrame, model_table: str,
                    saved_at=None, max_steps: int = curves.DEFAULT_MAX_STEPS) -> DataFrame:
    """Fit one network per key of ``frame``, upsert the models into ``model_table`` and return
    the stored rows (with snapshot counts from ``support``) read back from the table."""
    fits = curves.fit_curves(frame, key, max_steps=max_steps)
    rows = curves.model_rows(fits, frame, key).join(support.select(key, "n_snapshots"), key)
    stamp = F.lit(saved_at).cast("timestamp_ntz") if saved_at else F.localtimestamp()
    if key == "tile":
        rows = rows.withColumns({"model_key": F.concat(F.lit("grid"), F.col("tile").cast("string")),
                                 "tiling": tiling_struct(TILING)})
    else:
        rows = rows.withColumns({"model_key": F.col(key), "tile": F.lit(None).cast("int"),
                                 "tiling": F.lit(None).cast(store.MODELS_SCHEMA["tiling"].dataType)})
    store.save_models(rows.withColumn("saved_at", stamp), model_table)
    return store.load_models(frame.sparkSession, model_table)


def train_all_tiles(spark: SparkSession, root: str, min_snapshots: int = 1000,
                    max_steps: int = curves.DEFAULT_MAX_STEPS) -> DataFrame:
    """Train and store one network per tile that passes the gate; one summary row per tile."""
    series = materialize(regions.tile_snapshot_counts(_sightings(spark, root)))
    frame = prepare.training_frame(series, "tile", min_snapshots)
    sup = regions.support(series, "tile", min_snapshots)
    table = f"{new_run_dir(spark, 'train_all_tiles')}/curve_models"
    stored = train_and_store(frame, "tile", sup, table, max_steps=max_steps)
    return stored.select("tile", "model_key", "n_snapshots", "n_kept", "x_min", "x_max", "y_min", "y_max",
                         "steps", "converged", "train_rmse")


def train_named_regions(spark: SparkSession, root: str, min_snapshots: int = 1000,
                        max_steps: int = curves.DEFAULT_MAX_STEPS) -> DataFrame:
    """Train and store one network per named box that passes the gate."""
    series = materialize(regions.region_availability_series(_sightings(spark, root), read_table(spark, root, "named_boxes")))
    frame = prepare.training_frame(series, "region", min_snapshots)
    sup = regions.support(series, "region", min_snapshots)
    table = f"{new_run_dir(spark, 'train_named_regions')}/curve_models"
    stored = train_and_store(frame, "region", sup, table, max_steps=max_steps)
    return stored.select(F.col("model_key").alias("region"), "tile", "n_snapshots", "n_kept",
                         "x_min", "x_max", "y_min", "y_max", "train_rmse")


def train_area_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and store one model for the whole area; predictions of the stored model for the held-out cells and hours."""
    examples = materialize(area.area_examples(_sightings(spark, root)))
    test = examples.where(F.col("side") == "test")
    columns = ["cell_row", "cell_col", "weekday", "hour", "label"]
    if examples.where(F.col("side") == "train").isEmpty():
        return test.select(*columns, F.lit(None).cast("double").alias("prediction"))
    path = f"{new_run_dir(spark, 'train_area_model')}/area_model"
    area.train_area_model(examples, path)
    return area.predict_area(test, path).select(*columns, "prediction")


def load_latest_models(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored version per model key, with its usability."""
    return store.latest_models(_models(spark, root)).select(
        "model_key", "tile", "saved_at", "weights", "x_min", "x_max", "y_min", "y_max", "usable")


def _usable_tile_models(spark: SparkSession, root: str) -> DataFrame:
    latest = store.latest_models(_models(spark, root))
    return latest.where(F.col("usable") & F.col("tile").isNotNull())


def fitted_curves(spark: SparkSession, root: str, min_snapshots: int = 1000) -> DataFrame:
    """Stored network output beside each training row of its tile."""
    return curves.fitted_curves(_tile_frame(spark, root, min_snapshots), _usable_tile_models(spark, root)).select(
        "tile", "ts", "x", "y", "fitted")


def rmse_by_region(spark: SparkSession, root: str, min_snapshots: int = 1000) -> DataFrame:
    """In-sample RMSE of each tile's stored model."""
    return curves.rmse_by_key(fitted_curves(spark, root, min_snapshots))


def box_fitted_curves(spark: SparkSession, root: str, min_snapshots: int = 1000) -> DataFrame:
    """Stored box model output beside each training row of its box, with the in-sample RMSE."""
    series = materialize(regions.region_availability_series(_sightings(spark, root), read_table(spark, root, "named_boxes")))
    frame = prepare.training_frame(series, "region", min_snapshots)
    latest = store.latest_models(_models(spark, root))
    box_models = latest.where(F.col("usable") & F.col("tile").isNull()).select(
        F.col("model_key").alias("region"), "weights")
    fitted = curves.fitted_curves(frame, box_models, "region")
    rmse = broadcast_if_small(curves.rmse_by_key(fitted, "region").select("region", "train_rmse"))
    return fitted.join(rmse, "region").select(
        "region", "ts", "x", "y", "fitted", "train_rmse")


def model_summary(spark: SparkSession, root: str) -> DataFrame:
    """Five-number summary and mean of every stored model's weights."""
    return curves.model_summary(_models(spark, root))


def model_coverage(spark: SparkSession, root: str, min_snapshots: int = 1000) -> DataFrame:
    """Per tile: data support and stored-model availability."""
    sup = regions.support(regions.tile_snapshot_counts(_sightings(spark, root)), "tile", min_snapshots)
    return predict.model_coverage(sup, _models(spark, root), min_snapshots=min_snapshots)


def forecast_map(spark: SparkSession, root: str) -> DataFrame:
    """Expected vehicles per tile at each full hour, from the stored models."""
    return predict.forecast_map(_models(spark, root))


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "availability_requests")


def parse_requests(spark: SparkSession, root: str) -> DataFrame:
    """Parsed time, lon and lat of every request."""
    return predict.parse_requests(_requests(spark, root)).select("request_id", "parsed", "day_fraction", "lon", "lat")


def service_area_flags(spark: SparkSession, root: str) -> DataFrame:
    """Service-area flag of every request."""
    return predict.service_area_flags(predict.parse_requests(_requests(spark, root))).select(
        "request_id", "lon", "lat", "in_area")


def request_models(spark: SparkSession, root: str) -> DataFrame:
    """Tile and latest model of every in-area request."""
    return predict.request_models(_requests(spark, root), _models(spark, root))


def predict_availability(spark: SparkSession, root: str) -> DataFrame:
    """Score, expected count and status of every request."""
    return predict.predict_availability(_requests(spark, root), _models(spark, root))


def request_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests per day received and status."""
    return predict.request_status_summary(_requests(spark, root), _models(spark, root))


def availability_outlook(spark: SparkSession, root: str, horizon_steps: int = 12, step_minutes: int = 10) -> DataFrame:
    """Score and expected count now and over the next hours for every ok request."""
    return predict.availability_outlook(_requests(spark, root), _models(spark, root), horizon_steps, step_minutes)


# Expected-result SQL (DuckDB dialect, tables registered as views under their names), used by the
# tests to check the jobs above.

_USABLE = "(layers = [1, 15, 10, 5, 1] AND len(weights) = 251 AND len(list_filter(weights, lambda v: v IS NOT NULL)) = 251)"


def _forward_sql(base_sql: str, x: str, out: str) -> str:
    """Wrap ``base_sql`` (which has a ``weights`` column) to add column ``out`` = network(x)."""
    h1 = f"list_transform(range(15), lambda j: 1 / (1 + exp(-(weights[1 + j * 2] + weights[2 + j * 2] * ({x})))))"
    h2 = ("list_transform(range(10), lambda j: 1 / (1 + exp(-(weights[31 + j * 16] + "
          "list_sum(list_transform(range(15), lambda i: weights[32 + j * 16 + i] * __h1[i + 1]))))))")
    h3 = ("list_transform(range(5), lambda j: 1 / (1 + exp(-(weights[191 + j * 11] + "
          "list_sum(list_transform(range(10), lambda i: weights[192 + j * 11 + i] * __h2[i + 1]))))))")
    o = "weights[246] + list_sum(list_transform(range(5), lambda i: weights[247 + i] * __h3[i + 1]))"
    return (f"SELECT * EXCLUDE (__h1, __h2, __h3), {o} AS {out} FROM ("
            f"SELECT *, {h3} AS __h3 FROM (SELECT *, {h2} AS __h2 FROM (SELECT *, {h1} AS __h1 FROM ({base_sql}))))")


LOAD_LATEST_MODELS_SQL = f"""
SELECT model_key, tile, saved_at, weights, x_min, x_max, y_min, y_max, {_USABLE} AS usable
FROM curve_models QUALIFY row_number() OVER (PARTITION BY model_key ORDER BY saved_at DESC) = 1
"""

MODEL_SUMMARY_SQL = """
SELECT model_key, saved_at, len(w)::INT AS n_weights, list_min(w) AS w_min,
       list_aggregate(w, 'quantile_cont', 0.25) AS w_q1, list_aggregate(w, 'quantile_cont', 0.5) AS w_median,
       list_avg(w) AS w_mean, list_aggregate(w, 'quantile_cont', 0.75) AS w_q3, list_max(w) AS w_max
FROM (SELECT DISTINCT ON (model_key, saved_at) model_key, saved_at, list_filter(weights, lambda v: v IS NOT NULL) AS w
      FROM curve_models)
"""

_TILE_LATEST = """
SELECT tile, model_key, saved_at, weights, x_min, x_max, y_min, y_max,
       (layers = [1, 15, 10, 5, 1] AND len(weights) = 251 AND len(list_filter(weights, lambda v: v IS NOT NULL)) = 251) AS usable
FROM curve_models WHERE tile BETWEEN 0 AND 44
QUALIFY row_number() OVER (PARTITION BY tile ORDER BY saved_at DESC) = 1
"""

_FORECAST_BASE = f"""
SELECT t.tile, h.hour::INT AS hour, h.hour / 24.0 AS day_fraction, t.weights, t.x_min, t.x_max, t.y_min, t.y_max,
       CASE WHEN t.x_max <> t.x_min THEN (h.hour - t.x_min) / (t.x_max - t.x_min) END AS xin
FROM ({_TILE_LATEST}) t, range(0, 24) h(hour) WHERE t.usable
"""

FORECAST_MAP_SQL = f"""
SELECT tile, hour, day_fraction, score,
       CASE WHEN xin IS NOT NULL THEN y_min + (y_max - y_min) * fx END AS expected_count
FROM ({_forward_sql(_forward_sql(_FORECAST_BASE, "day_fraction", "score"), "xin", "fx")})
"""

_PARSED = r"""
SELECT request_id, received_at, parsed,
       CASE WHEN parsed THEN hh END AS hh, CASE WHEN parsed THEN mi END AS mi,
       CASE WHEN parsed THEN (hh + mi / 60.0) / 24.0 END AS day_fraction,
       CASE WHEN parsed THEN lon_t::DOUBLE END AS lon, CASE WHEN parsed THEN lat_t::DOUBLE END AS lat
FROM (
  SELECT *, coalesce(request IS NOT NULL AND len(f) = 3
                     AND regexp_matches(clock, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$')
                     AND hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59
                     AND regexp_matches(lon_t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                     AND regexp_matches(lat_t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), false) AS parsed
  FROM (
    SELECT *, TRY_CAST(regexp_extract(clock, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 1) AS INT) AS hh,
              TRY_CAST(regexp_extract(clock, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 2) AS INT) AS mi
    FROM (
      SELECT *, string_split(regexp_replace(trim(f[1]), '^"(.*)"$', '\1'), ' ')[5] AS clock,
             trim(f[2]) AS lon_t, trim(f[3]) AS lat_t
      FROM (SELECT request_id, any_value(received_at) AS received_at, any_value(request) AS request,
                   string_split(any_value(request), ',') AS f
            FROM availability_requests GROUP BY request_id))))
"""

PARSE_REQUESTS_SQL = f"SELECT request_id, parsed, day_fraction, lon, lat FROM ({_PARSED})"

_FLAGGED = f"""
SELECT *, CASE WHEN parsed THEN lon BETWEEN 103.61323e0 AND 104.01696e0 AND lat BETWEEN 1.23348e0 AND 1.46993e0 END AS in_area
FROM ({_PARSED})
"""

SERVICE_AREA_FLAGS_SQL = f"SELECT request_id, lon, lat, in_area FROM ({_FLAGGED})"

_ROUTED = f"""
SELECT p.*, m.model_key AS m_key, m.saved_at AS m_saved_at, m.weights, m.x_min, m.x_max, m.y_min, m.y_max, m.usable AS m_usable,
       CASE WHEN p.in_area THEN (5 * floor((p.lon - 103.61323e0) / 5e-2) + floor((p.lat - 1.23348e0) / 5e-2))::INT END AS tile
FROM ({_FLAGGED}) p
LEFT JOIN ({_TILE_LATEST}) m
  ON p.in_area AND m.tile = (5 * floor((p.lon - 103.61323e0) / 5e-2) + floor((p.lat - 1.23348e0) / 5e-2))::INT
"""

REQUEST_MODELS_SQL = f"SELECT request_id, tile, m_key AS model_key, m_saved_at AS saved_at FROM ({_ROUTED}) WHERE in_area"

_SCORED = _forward_sql(_forward_sql(f"""
SELECT *, CASE WHEN NOT parsed THEN 'bad_request' WHEN NOT coalesce(in_area, false) THEN 'out_of_area'
               WHEN NOT coalesce(m_usable, false) THEN 'no_model' ELSE 'ok' END AS status,
          CASE WHEN x_max <> x_min THEN (24 * day_fraction - x_min) / (x_max - x_min) END AS xin
FROM ({_ROUTED})
""", "day_fraction", "score_raw"), "xin", "fx")

PREDICT_AVAILABILITY_SQL = f"""
SELECT request_id, day_fraction, lon, lat, tile,
       CASE WHEN status = 'ok' THEN score_raw ELSE -1.0 END AS score,
       CASE WHEN status = 'ok' AND xin IS NOT NULL THEN y_min + (y_max - y_min) * fx END AS expected_count,
       status
FROM ({_SCORED})
"""

REQUEST_STATUS_SUMMARY_SQL = f"""
SELECT received_at::DATE AS day, status, count(DISTINCT request_id)::BIGINT AS n
FROM ({_SCORED}) GROUP BY 1, 2
"""

_OUTLOOK_BASE = f"""
SELECT *, CASE WHEN x_max <> x_min THEN (24 * day_fraction - x_min) / (x_max - x_min) END AS xin
FROM (SELECT r.request_id, g.k::INT AS k, ((r.hh * 60 + r.mi + g.k * 10) % 1440) / 1440.0 AS day_fraction,
             r.weights, r.x_min, r.x_max, r.y_min, r.y_max
      FROM ({_ROUTED}) r, range(0, 13) g(k)
      WHERE r.parsed AND r.in_area AND coalesce(r.m_usable, false))
"""

AVAILABILITY_OUTLOOK_SQL = f"""
SELECT request_id, k, day_fraction, score,
       CASE WHEN xin IS NOT NULL THEN y_min + (y_max - y_min) * fx END AS expected_count
FROM ({_forward_sql(_forward_sql(_OUTLOOK_BASE, "day_fraction", "score"), "xin", "fx")})
"""

MODEL_COVERAGE_SQL = """
WITH s AS (
  SELECT (5 * floor((lon - 103.61323e0) / 5e-2) + floor((lat - 1.23348e0) / 5e-2))::INT AS tile, count(DISTINCT ts) AS n_snapshots
  FROM sightings WHERE lon BETWEEN 103.61323e0 AND 104.01696e0 AND lat BETWEEN 1.23348e0 AND 1.46993e0 GROUP BY 1),
lm AS (
  SELECT tile, saved_at, (layers = [1, 15, 10, 5, 1] AND len(weights) = 251 AND len(list_filter(weights, lambda v: v IS NOT NULL)) = 251) AS usable
  FROM curve_models QUALIFY row_number() OVER (PARTITION BY model_key ORDER BY saved_at DESC) = 1),
pt AS (SELECT * FROM lm WHERE tile BETWEEN 0 AND 44 QUALIFY row_number() OVER (PARTITION BY tile ORDER BY saved_at DESC) = 1)
SELECT t.tile::INT AS tile, coalesce(s.n_snapshots, 0)::BIGINT AS n_snapshots, coalesce(s.n_snapshots, 0) >= 1000 AS passes,
       pt.tile IS NOT NULL AS has_model, coalesce(pt.usable, false) AS usable, pt.saved_at
FROM range(0, 45) t(tile) LEFT JOIN s ON s.tile = t.tile LEFT JOIN pt ON pt.tile = t.tile
"""

_USABLE_TILE_MODELS = f"""
SELECT tile, weights FROM ({LOAD_LATEST_MODELS_SQL}) WHERE usable AND tile IS NOT NULL
"""

FITTED_CURVES_SQL = _forward_sql(f"""
SELECT f.tile, f.ts, f.x, f.y, m.weights
FROM ({tiles.TILE_TRAINING_FRAME_SQL}) f JOIN ({_USABLE_TILE_MODELS}) m USING (tile)
""", "x", "fitted").replace("SELECT * EXCLUDE (__h1, __h2, __h3),", "SELECT * EXCLUDE (__h1, __h2, __h3, weights),", 1)

RMSE_BY_REGION_SQL = f"""
SELECT tile, count(*)::BIGINT AS n, sqrt(avg(power(y - fitted, 2))) AS train_rmse FROM ({FITTED_CURVES_SQL}) GROUP BY tile
"""

BOX_FITTED_CURVES_SQL = f"""
WITH fc AS ({_forward_sql(f'''
SELECT f.region, f.ts, f.x, f.y, m.weights
FROM ({tiles.REGION_TRAINING_FRAME_SQL}) f
JOIN (SELECT model_key AS region, weights FROM ({LOAD_LATEST_MODELS_SQL}) WHERE usable AND tile IS NULL) m USING (region)
''', "x", "fitted")})
SELECT region, ts, x, y, fitted, sqrt(avg(power(y - fitted, 2)) OVER (PARTITION BY region)) AS train_rmse FROM fc
"""
