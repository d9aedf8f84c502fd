"""Jobs on the record: loading all that has arrived, and what the record tells about requests and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.operators import hindsight, quality, repair
from fleetcast.plans import ingest, models, profile
from fleetcast.session import new_run_dir
from fleetcast.sources import record, snapshots
from fleetcast.sources.sinks import read_sightings_by_date, write_sightings_by_date
from fleetcast.sources.tables import read_table


def bring_up_to_date(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load all uploads and documents of ``folder`` that the record at ``root`` lacks; returns the results of all loads."""
    record.start(read_table(spark, folder, "sightings"), root)
    record.catch_up(root, read_table(spark, folder, "upload_lines"), read_table(spark, folder, "snapshot_docs"))
    return record.load_results(spark, root)


def catch_up_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Begin a new record with the sightings, load everything that has arrived and return the result of each load."""
    return bring_up_to_date(spark, folder, new_run_dir(spark, "catch_up_sightings"))


def availability_at_location(spark: SparkSession, folder: str) -> DataFrame:
    """For each request, the place's availability when asked, its usual level at the requested hour and the model's forecast."""
    root = new_run_dir(spark, "availability_at_location")
    bring_up_to_date(spark, folder, root)
    return hindsight.availability_at_location(
        read_table(spark, folder, "availability_requests"), read_table(spark, folder, "curve_models"), record.sightings(spark, root))


def backtest_tile_models(spark: SparkSession, folder: str) -> DataFrame:
    """Per tile, the stored models' forecasts against the snapshots that came later, beside the average by hour."""
    docs = quality.dedupe_snapshot_docs(read_table(spark, folder, "snapshot_docs"))
    later = snapshots.loaded_sightings(snapshots.classify_points(docs))
    return hindsight.backtest_tile_models(later, read_table(spark, folder, "curve_models"), read_table(spark, folder, "sightings"))


def repair_doubled_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sightings with every doubled snapshot kept once, and a report of the repaired ones; returns the new table."""
    out = new_run_dir(spark, "repair_doubled_snapshots")
    repaired, report = repair.repair_doubled_snapshots(read_table(spark, folder, "sightings"))
    write_sightings_by_date(repaired, f"{out}/sightings")
    report.write.parquet(f"{out}/report")
    return read_sightings_by_date(spark, f"{out}/sightings").drop("date")


# Expected-result SQL (DuckDB dialect, tables registered as views under their names), used by the tests.

_KEPT_UPLOADS = f"""
SELECT * FROM ({ingest._LINES}) WHERE batch_id NOT IN (SELECT batch_id FROM ({ingest.REPLAYED_UPLOAD_BATCHES_SQL}))
"""

RECORD_SQL = f"""
SELECT ts, tz, lon, lat FROM sightings
UNION ALL
SELECT f[1]::TIMESTAMP, f[2], f[3]::DOUBLE, f[4]::DOUBLE FROM ({_KEPT_UPLOADS}) WHERE status = 'valid'
UNION ALL
SELECT * FROM ({ingest.INGEST_DEDUP_SNAPSHOT_DOCS_SQL})
"""

PROFILE_OF_RECORD_SQL = profile.WEEKLY_PROFILE_ALL_CELLS_SQL.replace("FROM sightings", f"FROM ({RECORD_SQL})")

LOAD_RESULTS_SQL = f"""
WITH u AS (SELECT batch_id, count(*) FILTER (WHERE status = 'valid') AS n_loaded, count(*) FILTER (WHERE status = 'rejected') AS n_rejected,
                  min(CASE WHEN status = 'valid' THEN f[1]::TIMESTAMP END) AS first_ts, max(CASE WHEN status = 'valid' THEN f[1]::TIMESTAMP END) AS last_ts
           FROM ({_KEPT_UPLOADS}) GROUP BY 1),
p AS (SELECT doc_id, min(ts) AS first_ts, max(ts) AS last_ts
      FROM ({ingest._POINTS.format(features=ingest._GOOD_FEATURES)}) WHERE point_ok GROUP BY 1),
d AS (SELECT doc_id, n_loaded, doc_rejected::BIGINT + n_rejected_features + n_rejected_points AS n_rejected, first_ts, last_ts
      FROM ({ingest.INGEST_DOC_REPORT_SQL}) LEFT JOIN p USING (doc_id)
      WHERE doc_id NOT IN (SELECT doc_id FROM ({ingest.DUPLICATE_SNAPSHOT_DOCS_SQL}))),
a AS (SELECT 'upload' AS source, batch_id AS load_id, u.* EXCLUDE (batch_id), u.batch_id IS NULL AS replay
      FROM (SELECT DISTINCT batch_id FROM upload_lines) b LEFT JOIN u USING (batch_id)
      UNION ALL
      SELECT 'document', s.doc_id, d.* EXCLUDE (doc_id), d.doc_id IS NULL FROM snapshot_docs s LEFT JOIN d USING (doc_id))
SELECT source, load_id, CASE WHEN replay THEN 'replay' WHEN n_loaded > 0 THEN 'loaded' ELSE 'no_rows' END AS status,
       coalesce(n_loaded, 0)::BIGINT AS n_loaded, coalesce(n_rejected, 0)::BIGINT AS n_rejected, first_ts, last_ts
FROM a
"""

AVAILABILITY_AT_LOCATION_SQL = f"""
WITH rec AS ({RECORD_SQL}),
snaps AS (SELECT DISTINCT ts FROM rec),
c AS ({models.tiles.TILE_SNAPSHOT_COUNTS_SQL.replace("FROM sightings", "FROM rec")}),
req AS (SELECT p.request_id, p.tile, p.expected_count, a.received_at, floor(p.day_fraction * 24 + 1e-9)::INT AS h
        FROM ({models.PREDICT_AVAILABILITY_SQL}) p JOIN (SELECT DISTINCT request_id, received_at FROM availability_requests) a USING (request_id)
        WHERE p.tile IS NOT NULL),
l AS (SELECT request_id, max(ts) AS last_ts, count(*) FILTER (WHERE hour(ts) = h) AS n_hours FROM req JOIN snaps ON ts <= received_at GROUP BY 1),
u AS (SELECT request_id, sum(n) AS total FROM req JOIN c ON c.tile = req.tile AND ts <= received_at AND hour(ts) = h GROUP BY 1)
SELECT req.request_id, req.tile, l.last_ts, CASE WHEN l.last_ts IS NOT NULL THEN coalesce(c.n, 0) END::BIGINT AS n_last,
       CASE WHEN l.n_hours > 0 THEN coalesce(u.total, 0) / l.n_hours END AS usual, req.expected_count
FROM req LEFT JOIN l USING (request_id) LEFT JOIN u USING (request_id) LEFT JOIN c ON c.tile = req.tile AND c.ts = l.last_ts
"""
