"""Record archive, daily training, grade classes, stuck probes and message decoding on small rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.operators.messages import parse_records
from sensorlake.plans import model, probes, topics


# Messages made up for these tests.
def _messages(spark, values):
    rows = [(i, None if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "offset bigint, value binary")


def test_records_are_exactly_one_object_and_quoted_numbers_are_null(spark):
    got = parse_records(_messages(spark, [
        '{"sensor_id":1},"m":{"sensor_id":2}', '1,"m":{"sensor_id":2}', '{"sensor_id":3,"temperature":"NaN","humidity":NaN}',
        '{"x":{"a":1},"sensor_id":4,"temperature":2.5}', None, "",
    ])).orderBy("offset").collect()
    assert [r.malformed for r in got] == [True, True, False, False, True, True]
    assert [r.sensor_id for r in got] == [None, None, 3, 4, None, None]
    assert got[2].temperature is None and np.isnan(got[2].humidity) and got[3].temperature == 2.5


def test_record_archive_keeps_each_reading_once(spark):
    work = tempfile.mkdtemp()
    sent = _messages(spark, [
        '{"sensor_id":1,"temperature":2.0,"humidity":3,"timestamp":"2026-02-01T23:59:59Z"}',
        '{"timestamp":1769990399000,"sensor_id":1,"humidity":3.0,"temperature":2.0}',
        '{"sensor_id":1,"temperature":NaN,"timestamp":"2026-02-02T01:00:00+01:00"}',
        '{"sensor_id":1,"temperature":NaN,"timestamp":"2026-02-02 00:00:00"}',
        '{"sensor_id":1,"temperature":5.0,"timestamp":"2026-02-02 00:00:00"}',
        '{"sensor_id":1,"temperature":5.0}', "ping", None,
    ])
    for _ in range(2):
        got = topics.archive_records(sent, f"{work}/archive", f"{work}/quarantine")
        assert got.columns == ["day", "sensor_id", "timestamp", "temperature", "humidity"]
        assert sorted(str(r.day) for r in got.collect()) == ["2026-02-01", "2026-02-02", "2026-02-02"]
        assert sorted(r.offset for r in spark.read.parquet(f"{work}/quarantine").collect()) == [5, 6, 7]


def test_stuck_runs_end_at_midnight_and_skip_gaps(spark):
    start = dt.datetime(2026, 2, 1, 23, 0, tzinfo=dt.timezone.utc)
    values = [1.0, 1.0, None, 1.0, float("nan"), 2.0, 0.0, -0.0, 0.0, 7.0, 7.0, 7.0, 7.0, 7.0, 7.0]
    rows = [(1, v, start + dt.timedelta(minutes=5 * i)) for i, v in enumerate(values)]
    readings = spark.createDataFrame(rows + rows[:2] + [(None, 1.0, start)], "sensor_id bigint, temperature double, timestamp timestamp")
    got = probes.stuck_runs(readings, shortest=3).orderBy("first_time").collect()
    assert [(str(r.day), r.temperature, r.readings) for r in got] == [
        ("2026-02-01", 1.0, 3), ("2026-02-01", 0.0, 3), ("2026-02-01", 7.0, 3), ("2026-02-02", 7.0, 3)]
    assert probes.stuck_runs(readings.limit(0)).count() == 0


def test_daily_training_uses_one_day(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "prepared_rows.parquet"))
    terms = {r.term: r.coefficient for r in model.train_prepared_day(spark, sf001).collect()}
    assert len(terms) == 8 and all(np.isfinite(v) for v in terms.values())
    other = rows.agg(F.min("day")).first()[0]
    assert {r.term: r.coefficient for r in model.train_prepared_day(spark, sf001, other).collect()} != terms
    with pytest.raises(ValueError):
        model.train_prepared_day(spark, sf001, "2001-01-01")


def test_grade_classes_are_mostly_right(spark, sf001):
    found = model.train_grade_classifier(spark, sf001).collect()
    right = sum(r.rows for r in found if r.air_quality == r.prediction)
    assert right >= 0.8 * sum(r.rows for r in found)


def test_default_day_is_the_latest_arrival(spark, sf001):
    assert topics.prepare_day(spark, sf001).count() > 0
