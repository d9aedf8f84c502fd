"""Snapshot documents and CSV upload lines: decoding, flattening, validation and round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from fleetcast.session import new_run_dir
from fleetcast.sources import uploads
from tests.compare import assert_same_bag

LANDED = dt.datetime(2025, 4, 3, 12, 0, 0)

# Documents below are made up for the test: a normal feature, edge cases and broken payloads.
DOCS = [
    (1, '{"features":[{"properties":{"timestamp":"2016-06-21T19:14:50+08:00"},'
        '"geometry":{"coordinates":[[103.6,1.2],[103.6,1.2],[104,1,5]]}}]}'),
    (2, "{}"),
    (3, '{"features":[]}'),
    (4, '{"features":[{"properties":{"timestamp":"2016-06-21T19:14:50+08:00"},"geometry":{"coordinates":[]}}]}'),
    (5, '{"features":[{"properties":{"timestamp":"2016-06-21T19:14:50Z"},"geometry":{"coordinates":[[103.7,1.3]]}}]}'),
    (6, '{"features":[{"properties":{"timestamp":"2016-06-21T19:14:50.123+08:00"},"geometry":{"coordinates":[[103.7,1.3]]}}]}'),
    (7, '{"features":[{"type":"Feat'),
    (8, '{"features":[{"geometry":{"coordinates":[[103.7,1.3]]}}]}'),
    (9, '{"features":[{"properties":{"timestamp":"2016-06-21T19:14:50+08:00"},"geometry":{"coordinates":[[103.7],[103.8,1.4]]}}]}'),
    (10, '{"features":[{"properties":{"timestamp":null},"geometry":{"coordinates":[[103.7,1.3]]}}]}'),
    (11, ""),
    (12, '{"features":[{"properties":{"timestamp":"2016-06-21T19:14:50+08:00"},"geometry":{"coordinates":[[103.7,1.3,"x"]]}}]}'),
]


def _docs(spark):
    return spark.createDataFrame([(i, f"landing/{i}.json", LANDED, p) for i, p in DOCS],
                                 "doc_id bigint, file_name string, landed_at timestamp_ntz, payload string")


def test_filter_on_status_does_not_split_lines_again(spark):
    lines = spark.createDataFrame([("2016-06-21 19:14:50,+08:00,103.7,1.3\r",), ("\r",), ("x",), ("",)], "line string")
    kept = uploads.classify_lines(lines).where(F.col("status").isin("valid", "rejected"))
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
    assert sorted(r.status for r in kept.collect()) == ["rejected", "valid"]


# Upload lines made up for the test, one per rule of the sightings table schema.
LINES = [
    ("2025-03-31 00:00:49,+08:00,103.84493,1.42375", "valid"),
    ("2025-03-31 00:00:49,+08:00,103.84493,1.42375\r", "valid"),
    ("2025-03-31 00:00:49,+08:00,-0.5,+1", "valid"),
    ("", "empty"),
    ("\r", "empty"),
    ("2025-03-31 00:00:49,+08:00,103.8,1.4\r\r", "rejected"),
    ("2025-03-31 00:00:49,+08:00,103.8,1.4\n", "rejected"),
    ("TIMESTAMP,TIMEZONE,LAT,LNG", "rejected"),
    ("2025-03-31T00:00:49,+08:00,103.8,1.4", "rejected"),
    ("2025-02-30 00:00:49,+08:00,103.8,1.4", "rejected"),
    ("2025-03-31 00:00:49,.250+08:00,103.8,1.4", "rejected"),
    ("2025-03-31 00:00:49,,103.8,1.4", "rejected"),
    ("2025-03-31 00:00:49,+08:00,103.8", "rejected"),
    ("2025-03-31 00:00:49,+08:00,103.8,1.4,0", "rejected"),
    ('"2025-03-31 00:00:49","+08:00","103.8","1.4"', "rejected"),
    (" 2025-03-31 00:00:49 , +08:00 , 103.8 , 1.4 ", "rejected"),
    ("2025-03-31 00:00:49,+08:00,nan,1.4", "rejected"),
    ("2025-03-31 00:00:49,+08:00,1.3e2,1.4", "rejected"),
    ("2025-03-31 00:00:49,+08:00,103.8;1.4", "rejected"),
]


def test_upload_line_rules(spark):
    df = spark.createDataFrame([(i, 1, i + 1, line) for i, (line, _) in enumerate(LINES)],
                               "line_id bigint, batch_id bigint, line_no int, line string")
    got = {r.line_id: r for r in uploads.classify_lines(df).collect()}
    for i, (_, status) in enumerate(LINES):
        assert got[i].status == status, LINES[i]
        assert (got[i].reason is not None) == (status == "rejected")
    assert (got[2].lon, got[2].lat) == (-0.5, 1.0)


def test_csv_round_trip_with_awkward_numbers(spark):
    rows = [(dt.datetime(2025, 3, 3, 0, 0, 1), "+08:00", 1e-5, -0.0),
            (dt.datetime(2025, 3, 3, 0, 0, 1), "Z", 103.84493, 1.42375),
            (dt.datetime(2025, 3, 3, 0, 0, 1), "Z", 103.84493, 1.42375),
            (dt.datetime(2025, 3, 3, 0, 0, 1), "+0800", 12345678.5, 0.1 + 0.2),
            (dt.datetime(2025, 3, 3, 0, 0, 1), "Z", 1.2345678901234567e-5, -1e21),
            (dt.datetime(2025, 3, 3, 0, 0, 1), "Z", -9.87e-300, 1.7976931348623157e308)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, tz string, lon double, lat double")
    out = f"{new_run_dir(spark, 'test_csv')}/csv"
    uploads.write_sightings_csv(df, out)
    local = out[len("file:"):] if out.startswith("file:") else out
    raw = b"".join(open(os.path.join(local, f), "rb").read() for f in sorted(os.listdir(local)) if f.startswith("part-"))
    assert raw.count(b"\r\n") == len(rows) and b"E" not in raw
    back = uploads.classify_lines(uploads.read_lines(spark, out)).where(F.col("status") == "valid")
    assert_same_bag(back.select("ts", "tz", "lon", "lat").collect(), rows, tol=0.0, label="csv")
    again = uploads.read_sightings_csv(spark, out)
    assert_same_bag(again.collect(), rows, tol=0.0, label="csv reader")


GOOD = ('{"properties": {"timestamp": "2016-06-21T19:14:50+08:00"}, "geometry": {"coordinates": [[103.6, 1.2], [103.7, 1.3]]}}')

# Documents made up for the test: a good feature beside one with a fault, and payloads that are not one JSON object.
FAULTY = [
    ('{"features": [%s, "junk"]}' % GOOD, 2, 2, ["feature"]),
    ('{"features": [%s, {"geometry": "text", "properties": "text"}]}' % GOOD, 2, 2, ["feature"]),
    ('{"features": [%s, {"properties": {"timestamp": 20250403}, "geometry": {"coordinates": [[1, 2]]}}]}' % GOOD, 2, 2, ["feature"]),
    (GOOD.join(['{"features": [', ']}']).replace("[103.7, 1.3]", '"[103.7, 1.3]"'), 1, 1, ["point"]),
    ('{"features": [%s]} more' % GOOD, None, 0, ["document"]),
    ('{"features": [%s]}, {}' % GOOD, None, 0, ["document"]),
    ('{"features": [%s]}] more' % GOOD, None, 0, ["document"]),
    ('{"type": "a", "type": "b", "features": [%s]}' % GOOD, 1, 2, []),
    ("{'features': []}", None, 0, ["document"]),
]


def test_extreme_positions_get_no_cell(spark):
    from fleetcast.functions.grid import coarse_tile, fine_cell

    df = spark.createDataFrame([(103.8e6, 1.3e6), (1e300, -1e300), (103.8, 3e7)], "lon double, lat double")
    assert len(df.select(coarse_tile("lon", "lat"), fine_cell("lon", "lat")).collect()) == 3
