"""Named boxes of any size against sightings anywhere."""

from __future__ import annotations

import math

from fleetcast.operators import regions

BOXES = [("street", 103.85, 103.851, 1.30, 1.3004), ("town", 103.8, 103.87, 1.25, 1.35), ("country", 95.0, 141.0, -11.0, 6.0),
         ("world", -math.inf, math.inf, -math.inf, math.inf), ("strip", 103.0, 104.0, 1.3001, 1.3002), ("empty", 104.0, 103.0, 1.0, 2.0)]
POINTS = [(103.8505, 1.3002), (103.85, 1.30), (103.86, 1.30), (103.5, 1.30015), (96.0, -10.9), (141.0, 0.0), (-0.001, -0.001),
          (103_850_500.0, 1_300_200.0), (3e7, 3e7), (0.0, 0.0), (None, 1.3)]


def _boxes(spark):
    return spark.createDataFrame(BOXES, "region string, lon_min double, lon_max double, lat_min double, lat_max double")


def test_a_box_is_listed_under_few_buckets_however_large_it_is(spark):
    per_box = {r["region"]: r["count"] for r in regions.box_buckets(_boxes(spark)).groupBy("region").count().collect()}
    assert set(per_box) == {"street", "town", "country", "world", "strip"}
    assert max(per_box.values()) <= 4


def test_boxes_of_all_sizes_find_the_points_they_contain(spark):
    points = spark.createDataFrame(POINTS, "lon double, lat double")
    found = regions.assign_regions(points, _boxes(spark), columns=("region", "lon", "lat")).collect()
    wanted = [(name, lon, lat) for name, west, east, south, north in BOXES for lon, lat in POINTS
              if lon is not None and west < lon < east and south < lat < north]
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_no_boxes_give_no_rows(spark):
    points = spark.createDataFrame(POINTS, "lon double, lat double")
    assert regions.assign_regions(points, _boxes(spark).limit(0), columns=("region", "lon")).isEmpty()
