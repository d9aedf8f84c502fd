"""The record of all sightings: each load once, after interruptions, compactions and repeated deliveries."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fleetcast.plans import record as plans
from fleetcast.session import new_run_dir
from fleetcast.sources import record
from tests.compare import assert_same_bag
from tests.conftest import data_root, duck_for
from tests.test_ingest import GOOD, LANDED

DOCS = "doc_id bigint, file_name string, landed_at timestamp_ntz, payload string"
NOON = dt.datetime(2025, 3, 3, 12, 0, 5)


def _bag(df):
    return df.select("ts", "tz", "lon", "lat").collect()


@pytest.mark.parametrize("scale", ("sf0.01", "odd"))
def test_load_results_match_sql(spark, scale):
    folder = os.path.join(data_root(), scale)
    root = new_run_dir(spark, "test_catch_up")
    got = plans.bring_up_to_date(spark, folder, root).collect()
    expected = duck_for(folder).execute(plans.LOAD_RESULTS_SQL).fetchall()
    assert_same_bag(got, expected, label="load results")
    rows = record.sightings(spark, root)
    assert_same_bag(_bag(rows), duck_for(folder).execute(plans.RECORD_SQL).fetchall(), label="record")
    assert record.rejects(spark, root).where("reason IS NULL OR load_id IS NULL").isEmpty()
    assert record.rejects(spark, root).count() == sum(r.n_rejected for r in got)
    before = rows.count()
    assert_same_bag(plans.bring_up_to_date(spark, folder, root).collect(), got, label="second run")
    assert record.sightings(spark, root).count() == before


def test_few_late_rows_do_not_rewrite_a_large_day(spark):
    """A large day stays in its file until as much as half of it came in later; it is never in more than two files."""
    root = new_run_dir(spark, "test_late_rows")
    no_lines = spark.createDataFrame([], "line_id bigint, batch_id bigint, line_no int, line string")
    history = spark.range(0, 5000, 1, 1).selectExpr("TIMESTAMP_NTZ'2016-06-21 08:00:00' AS ts", "'Z' AS tz", "rand(1) AS lon", "rand(2) AS lat")
    record.start(history, root)
    first, = record.sightings(spark, root).inputFiles()
    points = ", ".join(f"[{k / 7}, {k / 11}]" for k in range(5000))
    docs = [(k, f"{k}.json", LANDED, '{"features": [%s]}' % GOOD.replace("103.6", str(100 + k))) for k in range(4)]
    docs.append((4, "4.json", LANDED, '{"features": [%s]}' % GOOD.replace("[103.6, 1.2], [103.7, 1.3]", points)))
    for k, doc in enumerate(docs):
        record.catch_up(root, no_lines, spark.createDataFrame([doc], DOCS))
        before = _bag(record.sightings(spark, root))
        for _ in range(2):
            record.compact(spark, root)
            files = record.sightings(spark, root).inputFiles()
            assert (len(files) == 2 and first in files) if k < 4 else (len(files) == 1 and first not in files)
        assert_same_bag(_bag(record.sightings(spark, root)), before, label=f"compaction {k}")
        record.catch_up(root, no_lines, spark.createDataFrame(docs[: k + 1], DOCS))
        assert record.sightings(spark, root).count() == len(before) == 5000 + 2 * min(k + 1, 4) + 5000 * (k == 4)
        assert record.load_results(spark, root).count() == k + 1
