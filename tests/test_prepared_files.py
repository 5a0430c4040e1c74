"""Prepared CSV files: typed reading, lines set aside, training on one day's folder, and JSON lines."""

from __future__ import annotations

import os

import pytest

from sensorlake.plans import model, topics

COLUMNS = "ts, humidity, pressure, carbon_monoxide, nicotine, carbon, temperature, air_quality"
# Values made up for the tests; the first row of each pair of rows fits, the second doesn't.
ROWS = [
    ("2026-02-01 10:00:00.5", " 45\t", "1000", "0", "0", "-0", "", None), ("2026-02-01 10:00:00", "12.7", "1000", "0", "0", "0", "3", "1"),
    ("2026-02-01T10:00:00.123456", "-3", "7", "0", "0", "0", "1", "6"), ("2026-02-01 10:00:00", "１２", "1000", "0", "0", "0", "3", "1"),
    (None, "2147483647", None, None, None, None, None, " "), ("2026-02-30 10:00:00", "1", "1", "0", "0", "0", "3", "1"),
    ("", "", "", "", "", "", "", ""), ("1769990399000", "1", "1", "0", "0", "0", "3", "1"),
    ("2026-02-01 00:00:00", "1", "1", "0", "0", "0", "3", "1"), ("2026-02-01 10:00:00", 'a "b", c', "2\n3", "0", "0\r", "0", "\\", '"'),
    ("2026-02-01 23:59:59", "007", "1", "0", "0", "0", "3", "1"), ("2026-02-01 10:00:00", "+5", "2147483648", "0", "0", "0", "3", "1"),
]


def _folder(spark, tmp_path, rows) -> str:
    schema = "day string, " + COLUMNS.replace(",", " string,") + " string"
    spark.createDataFrame([("2026-02-01", *r) for r in rows], schema).write.parquet(str(tmp_path / "data" / "prepared_rows.parquet"))
    return str(tmp_path / "data")


def test_record_values_as_json_lines(spark, sf0001):
    found = topics.record_values_inferred(spark, sf0001)
    assert {"sensor_id", "temperature", "humidity", "timestamp"} <= set(found.columns)
    assert found.count() == spark.read.parquet(f"{sf0001}/record_messages.parquet").where("trim(cast(value AS string)) != ''").count()
