"""The model of the whole area: its examples against plain SQL, and what the stored model predicts."""

from __future__ import annotations

import os

import pytest

from fleetcast.operators import area
from fleetcast.plans import models
from fleetcast.session import new_run_dir
from fleetcast.sources.tables import read_table
from tests.compare import assert_same_bag
from tests.conftest import data_root, duck_for

EXAMPLES_SQL = """
WITH s AS (SELECT ts, isodow(ts)::INT - 1 AS weekday, hour(ts)::INT AS hour,
                  floor((lat - 1.23348e0) / 45e-4)::INT AS cell_row, floor((lon - 103.61323e0) / 45e-4)::INT AS cell_col,
                  lon BETWEEN 103.61323e0 AND 104.01696e0 AND lat BETWEEN 1.23348e0 AND 1.46993e0 AS inside
           FROM sightings),
slots AS (SELECT weekday, hour, count(DISTINCT ts) AS snapshots FROM s GROUP BY ALL),
cells AS (SELECT DISTINCT cell_row, cell_col FROM s WHERE inside),
n AS (SELECT cell_row, cell_col, weekday, hour, count(*) AS n FROM s WHERE inside GROUP BY ALL),
e AS (SELECT cell_row, cell_col, weekday, hour, coalesce(n, 0) / snapshots AS label,
             ('0x' || md5(concat_ws(':', '42', cell_row, cell_col, weekday, hour))[:8])::BIGINT % 100 AS bucket
      FROM cells CROSS JOIN slots LEFT JOIN n USING (cell_row, cell_col, weekday, hour))
SELECT cell_row, cell_col, weekday, hour, label, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS side FROM e
"""


@pytest.mark.parametrize("scale", ("sf0.001", "odd"))
def test_model_beats_the_mean(spark, scale):
    folder = os.path.join(data_root(), scale)
    examples = duck_for(folder).execute(EXAMPLES_SQL).fetchall()
    got = area.area_examples(read_table(spark, folder, "sightings")).drop("lon", "lat").collect()
    assert_same_bag(got, examples, label="examples")
    train = [e[4] for e in examples if e[5] == "train"]
    mean = sum(train) / len(train)
    rows = models.train_area_model(spark, folder).collect()
    assert_same_bag([r[:5] for r in rows], [e[:5] for e in examples if e[5] == "test"], label="test side")
    assert sum((r.prediction - r.label) ** 2 for r in rows) < sum((mean - r.label) ** 2 for r in rows)


def test_reloaded_model_predicts_the_same(spark):
    examples = area.area_examples(read_table(spark, os.path.join(data_root(), "sf0.001"), "sightings"))
    path = f"{new_run_dir(spark, 'test_area')}/model"
    area.train_area_model(examples, path, trees=2, max_depth=4)
    first, second = (area.predict_area(examples, path).select("cell_row", "cell_col", "weekday", "hour", "prediction").collect() for _ in range(2))
    assert_same_bag(first, second)


def test_no_sightings_no_model(spark):
    empty = spark.createDataFrame([], "ts timestamp_ntz, tz string, lon double, lat double")
    folder = new_run_dir(spark, "test_area")
    empty.write.parquet(f"{folder}/sightings.parquet")
    assert models.train_area_model(spark, folder).isEmpty()
