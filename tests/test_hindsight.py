"""Availability when asked, backtests, repaired snapshots and chained fits, each against a plain computation."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetcast.functions.network import forward
from fleetcast.operators import repair
from fleetcast.plans import profile, tiles
from fleetcast.plans import record as plans
from tests.compare import assert_same_bag
from tests.conftest import data_root, duck_for

SIGHTINGS = "ts timestamp_ntz, tz string, lon double, lat double"


@pytest.mark.parametrize("scale", ("sf0.01", "odd"))
def test_availability_at_location_matches_sql(spark, scale):
    folder = os.path.join(data_root(), scale)
    got = plans.availability_at_location(spark, folder)
    assert_same_bag(got.collect(), duck_for(folder).execute(plans.AVAILABILITY_AT_LOCATION_SQL).fetchall(), label=scale)


def _zero_filled(con, rows_sql):
    sql = tiles.TILE_SNAPSHOT_COUNTS_ZERO_FILLED_SQL.replace("FROM sightings", f"FROM ({rows_sql})")
    return con.execute(f"SELECT tile, ts, n FROM ({sql})").fetchall()


def test_doubled_snapshots_are_kept_once(spark):
    t = [dt.datetime(2025, 3, 3, 8, 10 * k) for k in range(5)]
    # Made up for the test: a queue of three in a snapshot stored four times, an odd count that proves a snapshot single, too few rows,
    # and NaN and signed zero positions.
    once = [(t[0], "Z", float(k), 1.0) for k in range(12)] + [(t[0], "Z", 0.0, 1.0)] * 2 + [(t[0], "Z", float("nan"), 1.0)]
    single = [(t[1], "Z", float(k), 1.0) for k in range(12)] * 2 + [(t[1], "Z", 5.0, 1.0)]
    few = [(t[2], "Z", float(k), 1.0) for k in range(9)] * 2
    rows = once * 3 + [(t[0], "Z", -0.0 if r[2] == 0 else r[2], 1.0) for r in once] + single + few
    repaired, report = repair.repair_doubled_snapshots(spark.createDataFrame(rows, SIGHTINGS))
    assert [tuple(r) for r in report.collect()] == [(t[0], 4, 60, 15)]
    assert Counter(map(str, (tuple(r) for r in repaired.collect()))) == Counter(map(str, once + single + few))
    assert repair.doubled_snapshots(repaired).isEmpty()
    assert repair.repair_doubled_snapshots(spark.createDataFrame([], SIGHTINGS))[0].isEmpty()


@pytest.mark.parametrize("scale", ("sf0.01", "odd"))
def test_repaired_table_matches_a_plain_loop(spark, scale):
    folder = os.path.join(data_root(), scale)
    counts = defaultdict(Counter)
    for ts, *place in duck_for(folder).execute("SELECT ts, tz, lon, lat FROM sightings").fetchall():
        counts[ts][tuple(place)] += 1
    expected = []
    for ts, places in counts.items():
        copies = math.gcd(*places.values()) if len(places) >= 10 else 1
        expected += [(ts, *p) for p, n in places.items() for _ in range(n // copies)]
    assert_same_bag(plans.repair_doubled_snapshots(spark, folder).collect(), expected, label=scale)


def test_chained_fits_begin_where_the_last_one_ended(spark, sf001):
    from fleetcast.operators import regress

    split = profile.profile_split(spark, sf001)
    single = regress.linear_chain(split, [(50, 1e-11)], (0.0, 0.0)).first()
    swept = profile.profile_linear_sweep(spark, sf001).first()
    assert all(math.isclose(single[c], swept[c]) for c in ("weight_minute", "weight_weekday", "mse", "iterations_run"))
    chain = profile.resume_linear_fit(spark, sf001).orderBy("run").collect()
    assert [r.run for r in chain] == [1, 2, 3, 4]
    assert (chain[0].start_minute, chain[0].start_weekday) == regress.EARLIER_WEIGHTS
    assert all((b.start_minute, b.start_weekday) == (a.weight_minute, a.weight_weekday) for a, b in zip(chain, chain[1:]))
