"""Physical plans: no Python evaluation, filters and projections reach the Parquet scan."""

from __future__ import annotations

import pytest

from sensorlake.plans import archive, orders, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    p = plan(archive.sensor_humidity_fold(spark, sf0001))
    assert "PushedFilters: [IsNotNull(sensor_id), EqualTo(sensor_id,7)]" in p
    assert "ReadSchema: struct<sensor_id:int,humidity:double>" in p
    p = plan(archive.readings_not_from_sensor(spark, sf0001))
    assert "Not(EqualNullSafe(sensor_id,7))" in p
    p = plan(orders.customers_lost_after_year(spark, sf0001))
    assert "StringStartsWith(purchased_at,2024-)" in p and "ReadSchema: struct<customer_id:string,purchased_at:string>" in p


def test_top_k_avoids_full_sort(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(archive.hottest_temperatures(spark, sf0001))
    assert "SinglePartition" not in plan(archive.archive_exact_sample(spark, sf0001))


def test_set_operations_scan_once(spark, sf0001):
    for job in (orders.customers_in_both_years, orders.customers_lost_after_year, orders.customers_of_both_years_all):
        p = plan(job(spark, sf0001))
        assert p.count("FileScan parquet") == 1 and "Join" not in p


def test_prepare_day_pushes_the_day_range_into_the_scan(spark, sf001, tmp_path):
    import datetime as dt

    from sensorlake.operators.messages import unpack_column_json

    msgs = spark.read.parquet(f"{sf001}/batch_messages.parquet")
    start = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    raw = msgs.where((msgs.timestamp >= start) & (msgs.timestamp < start + dt.timedelta(days=1)))
    p = plan(unpack_column_json(raw.select("partition", "offset", "value")))
    assert "GreaterThanOrEqual(timestamp" in p and "LessThan(timestamp" in p


def test_gap_report_pairs_readings_without_a_sensor_window(spark, sf0001):
    p = plan(archive.sensor_gap_report(spark, sf0001))
    assert "lag(" not in p
    # Windows appear only over the per-task numbering table (ordered by task), never over the readings.
    windows = [line for line in p.splitlines() if "Window [" in line]
    assert windows and all("_sl_task" in line for line in windows)
