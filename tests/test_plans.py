"""Physical plans: relational jobs stay in the JVM, avoid nested-loop joins, scan the fact
table once and push filters and column pruning into the Parquet scan."""

from __future__ import annotations

import os

import pytest

from fleetcast.plans import models, profile, tiles
from tests.conftest import data_root

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scans_sightings_once_with_pruned_columns(spark):
    plan = _plan(profile.busiest_cell_weekly_profile(spark, os.path.join(data_root(), "sf0.01")))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<ts:timestamp_ntz,lon:double,lat:double>" in plan


def test_area_filter_reaches_the_scan(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(tiles.tile_snapshot_counts(spark, os.path.join(data_root(), "sf0.01")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "GreaterThanOrEqual(lon,103.61323)" in plan and "LessThanOrEqual(lat,1.46993)" in plan
    assert "tz:string" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_requests_are_scanned_once_when_scoring(spark):
    plan = _plan(models.predict_availability(spark, os.path.join(data_root(), "sf0.01")))
    assert plan.count("availability_requests.parquet") == 1
    assert "BroadcastHashJoin" in plan


def test_training_rows_come_from_the_saved_series(spark):
    """The sightings are read once, into the series; the plan of the result reads that series alone."""
    for job in (tiles.demo_box_curve, tiles.tile_training_frame, tiles.region_training_frame):
        assert "sightings.parquet" not in _plan(job(spark, os.path.join(data_root(), "sf0.01")))
