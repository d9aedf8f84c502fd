"""Column builders: time features, grid geometry, service area and request parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetcast.functions import grid, times
from fleetcast.functions.requests import with_request_parts
from fleetcast.operators import profile, regions


def test_sample_rows_cell_tiles_and_profile(spark):
    rows = [(dt.datetime(2016, 6, 22, 19, 54, 42), "+08:00", 103.62232, 1.27534),
            (dt.datetime(2016, 6, 22, 19, 54, 42), "+08:00", 103.62567, 1.29112),
            (dt.datetime(2016, 6, 22, 19, 54, 42), "+08:00", 103.6301, 1.274934)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, tz string, lon double, lat double")
    cells = [r.cell for r in profile.add_time_and_cell(df).collect()]
    assert cells == [40, 40, 40]
    tiles = [r.tile for r in regions.assign_tiles(df).orderBy("lat").collect()]
    assert sorted(tiles) == [0, 0, 1]
    prof = profile.weekly_profile(df).collect()
    assert [tuple(r) for r in prof] == [(40, 1194, 2, 3)]


@pytest.mark.parametrize("ts,mod,wd0,wd1,hod", [
    (dt.datetime(2016, 6, 22, 19, 54, 42), 1194, 2, 4, 19.9),
    (dt.datetime(2016, 6, 29, 23, 39, 46), 1419, 2, 4, 23.65),
])
def test_time_features(spark, ts, mod, wd0, wd1, hod):
    df = spark.createDataFrame([(ts,)], "ts timestamp_ntz")
    r = df.select(times.minute_of_day("ts").alias("a"), times.weekday_monday0("ts").alias("b"),
                  times.weekday_sunday1("ts").alias("c"), times.hour_of_day("ts").alias("d"),
                  times.day_fraction("ts").alias("e")).first()
    assert (r.a, r.b, r.c) == (mod, wd0, wd1)
    assert r.d == pytest.approx(hod)
    assert r.e == pytest.approx(hod / 24)


@pytest.mark.parametrize("lon,lat,cell,tile,inside", [
    (103.964567, 1.335705, 117, 37, True),
    (104.015, 1.24, 20, 40, True),
    (103.62, 1.26, 20, 0, True),
    (103.60, 1.22, 0, -6, False),
    (103.61323, 1.23348, 0, 0, True),
    (104.01696, 1.46993, 240, 44, True),
])
def test_grid_points(spark, lon, lat, cell, tile, inside):
    r = spark.createDataFrame([(lon, lat)], "lon double, lat double").select(
        grid.fine_cell().alias("cell"), grid.coarse_tile().alias("tile"), grid.in_service_area().alias("a")).first()
    assert (r.cell, r.tile, r.a) == (cell, tile, inside)


def test_nan_coordinates_give_null_ids(spark):
    r = spark.createDataFrame([(float("nan"), 1.3)], "lon double, lat double").select(
        grid.fine_cell().alias("cell"), grid.coarse_tile().alias("tile"),
        F.coalesce(grid.in_service_area(), F.lit(False)).alias("a")).first()
    assert (r.cell, r.tile, r.a) == (None, None, False)


def test_stride_parameter_removes_collision(spark):
    df = spark.createDataFrame([(104.015, 1.24), (103.62, 1.26)], "lon double, lat double")
    same = [r.c for r in df.select(grid.fine_cell().alias("c")).collect()]
    wide = [r.c for r in df.select(grid.fine_cell(grid=grid.FineGrid(stride=21)).alias("c")).collect()]
    assert same[0] == same[1]
    assert wide[0] != wide[1]


def test_box_edges_excluded(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 3), "+08:00", 103.855, 1.305),
                                (dt.datetime(2025, 3, 3), "+08:00", 103.85, 1.305)],
                               "ts timestamp_ntz, tz string, lon double, lat double")
    kept = [(r.lon, r.lat) for r in regions.box_sightings(df).collect()]
    assert kept == [(103.855, 1.305)]


def test_features_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30, 0), "+08:00", 103.8, 1.3)],
                               "ts timestamp_ntz, tz string, lon double, lat double")
    old = spark.conf.get("spark.sql.session.timeZone")
    out = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out.append(tuple(profile.add_time_and_cell(df).first()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert out[0] == out[1] == out[2]


def test_iso_timestamp_split(spark):
    df = spark.createDataFrame([("2016-06-21T19:14:50+08:00",), ("2025-04-03T10:00:00Z",),
                                ("2025-04-03T10:00:00.123+08:00",), ("2025-02-30T10:00:00+08:00",)], "t string")
    ts, tz = times.split_iso_timestamp(F.col("t"))
    got = [(r.ts, r.tz) for r in df.select(ts.alias("ts"), tz.alias("tz")).collect()]
    assert got == [(dt.datetime(2016, 6, 21, 19, 14, 50), "+08:00"), (dt.datetime(2025, 4, 3, 10), "Z"),
                   (dt.datetime(2025, 4, 3, 10), ".123+08:00"), (None, "+08:00")]


@pytest.mark.parametrize("request_text,parsed,fraction,lon,lat", [
    ('"Sat Aug 06 2016 7:30:34 GMT+0800 (Malay Peninsula Standard Time)",103.964567, 1.335705', True, 0.3125, 103.964567, 1.335705),
    ('"Sat Aug 06 2016 17:30:34 GMT+0800 (Malay Peninsula Standard Time)",123.111,2.000', True, 17.5 / 24, 123.111, 2.0),
    ("bad", False, None, None, None),
    ('"Sat Aug 06 2016 25:30:34 GMT+0800 (SGT)",103.9,1.3', False, None, None, None),
    ('"yesterday",103.86514,1.30315', False, None, None, None),
    ("103.95815,1.36611", False, None, None, None),
    (None, False, None, None, None),
])
def test_request_parsing(spark, request_text, parsed, fraction, lon, lat):
    df = spark.createDataFrame([(request_text,)], "request string")
    r = with_request_parts(df, "request").first()
    assert r.parsed is parsed
    if parsed:
        assert r.day_fraction == pytest.approx(fraction)
        assert (r.lon, r.lat) == (lon, lat)
    else:
        assert (r.day_fraction, r.lon, r.lat) == (None, None, None)


def test_preview_gives_schema_and_first_rows(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b"), (5, "e")], "k int, v string")
    schema, rows = profile.preview(df, "k")
    assert [f.name for f in schema.fields] == ["k", "v"]
    assert [r.k for r in rows] == [1, 2, 3]
