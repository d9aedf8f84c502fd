"""Tables that follow new data without reading the old: daily summaries for fences, and the stored weekly profile."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetcast.operators import rolling
from fleetcast.operators.profile import weekly_profile
from fleetcast.plans import tiles
from fleetcast.session import new_run_dir
from fleetcast.sources import profile_store
from fleetcast.sources.tables import read_table
from tests.compare import assert_same_bag
from tests.conftest import data_root

SIGHTINGS = "ts timestamp_ntz, tz string, lon double, lat double"
LINES = "line_id bigint, batch_id bigint, line_no int, line string"
DOCS = "doc_id bigint, file_name string, landed_at timestamp_ntz, payload string"


def test_days_are_summarised_one_by_one(spark):
    """Days added singly, in any order and again, give the same fences; earlier rows never change."""
    sightings = read_table(spark, os.path.join(data_root(), "sf0.001"), "sightings").withColumn("date", F.to_date("ts"))
    days = sorted(r.date for r in sightings.select("date").distinct().collect())[:5]
    path = f"{new_run_dir(spark, 'test_rolling')}/summaries"
    fences = lambda: rolling.rolling_tukey_fences(rolling.read_summaries(spark, path), 3).collect()
    add = lambda day: rolling.store_summaries(sightings.where(F.col("date") == day), path)
    for day in (days[1], days[0], days[0], days[2]):
        add(day)
    earlier = fences()
    for day in days[3:]:
        add(day)
    assert_same_bag([r for r in fences() if r.day <= days[2]], earlier, label="earlier days")
    window = sightings.where(F.col("date").between(days[2], days[4]))
    expected = tiles.prepare.tukey_fences(tiles.regions.tile_snapshot_counts(window)).collect()
    assert_same_bag([(r.tile, *r[2:]) for r in fences() if r.day == days[4]], expected, label="last window")


def test_day_without_vehicles_in_the_area_has_fences(spark):
    at = lambda day, lon: (dt.datetime(2025, 3, day, 12), "Z", lon, 1.3)
    path = f"{new_run_dir(spark, 'test_rolling')}/summaries"
    rolling.store_summaries(spark.createDataFrame([at(1, 103.7), at(3, 0.0)], SIGHTINGS), path)
    got = rolling.rolling_tukey_fences(rolling.read_summaries(spark, path)).collect()
    assert sorted((r.day.day, r.m, r.lower_fence, r.upper_fence) for r in got) == [(1, 1, 1.0, 1.0), (3, 1, 1.0, 1.0)]


def _upload(batch, *hours):
    return [(100 * batch + k, batch, k, f"2025-03-31 {h:02d}:00:00,Z,103.8,1.3") for k, h in enumerate(hours, 1)]


def _hours(spark, root):
    """The profile as hour: sightings."""
    return {r.minute_of_day // 60: r.n for r in profile_store.read(spark, root).collect()}


@pytest.fixture
def store(spark):
    """A profile that starts with one sighting at noon, and a function that delivers uploads and documents to it."""
    root = new_run_dir(spark, "test_profile")
    profile_store.start(spark.createDataFrame([(dt.datetime(2025, 3, 3, 12), "Z", 103.8, 1.3)], SIGHTINGS), root)
    return root, lambda lines, docs=(): profile_store.update(root, spark.createDataFrame(lines, LINES), spark.createDataFrame(list(docs), DOCS))


def test_replaced_loads_and_replays(spark, store):
    root, deliver = store
    deliver(_upload(1, 8, 8, 9) + _upload(2, 8, 8, 9) + _upload(3, 10))
    assert _hours(spark, root) == {12: 1, 8: 2, 9: 1, 10: 1}
    deliver(_upload(1, 7, 7, 9))
    assert _hours(spark, root) == {12: 1, 7: 2, 9: 1, 10: 1}
    deliver(_upload(1, 7, 7, 9) + _upload(2, 8, 8, 9))
    profile_store.compact(spark, root)
    assert _hours(spark, root) == {12: 1, 7: 2, 9: 1, 10: 1}
    deliver(_upload(3, 12) + _upload(4, 7, 7, 9))
    assert _hours(spark, root) == {12: 2, 7: 2, 9: 1}
    deliver(_upload(3, 10))
    assert _hours(spark, root) == {12: 1, 7: 2, 9: 1, 10: 1}


def test_order_of_equal_uploads_does_not_matter(spark, store):
    root, deliver = store
    for lines in (_upload(5, 8), _upload(4, 8), _upload(4, 7)):
        deliver(lines)
    assert _hours(spark, root) == {12: 1, 7: 1}


def test_profile_starts_with_history(spark):
    root = new_run_dir(spark, "test_profile")
    sightings = read_table(spark, os.path.join(data_root(), "sf0.001"), "sightings")
    for _ in range(2):
        profile_store.start(sightings, root)
    assert_same_bag(profile_store.read(spark, root).collect(), weekly_profile(sightings).collect(), label="history")
