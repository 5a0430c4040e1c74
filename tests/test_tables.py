"""Snapshots, daily CSV preparation and publishing to topic folders."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.parsing import utc_day
from sensorlake.operators.snapshots import read_snapshot, snapshot_versions, sql_snapshot_count, write_snapshot
from sensorlake.plans import archive
from sensorlake.schemas import RECORD_SCHEMA


def test_snapshot_versions(spark):
    root = os.path.join(tempfile.mkdtemp(), "t")
    df = spark.createDataFrame([("a", None), ("b", " x "), ("a", None)], "k string, v string")
    assert write_snapshot(df, root, "snap_test") == 0
    assert write_snapshot(df.limit(1), root, "snap_test") == 1
    assert write_snapshot(df.limit(0), root, "snap_test") == 2
    assert snapshot_versions(spark, root) == [0, 1, 2]
    assert sorted(map(tuple, read_snapshot(spark, root, 0).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert read_snapshot(spark, root).count() == 0
    assert [sql_snapshot_count(spark, "snap_test", root, v).first()[0] for v in (0, 1, 2)] == [3, 1, 0]
    with pytest.raises(ValueError):
        read_snapshot(spark, root, 3)
    plan = sql_snapshot_count(spark, "snap_test", root, 1)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "snapshot_version" in plan


def test_snapshot_after_a_stopped_write(spark):
    root = os.path.join(tempfile.mkdtemp(), "t")
    df = spark.range(3)
    assert write_snapshot(df, root) == 0
    os.makedirs(os.path.join(root, "snapshot_version=1", "_temporary"))
    assert write_snapshot(df.limit(1), root) == 2
    assert snapshot_versions(spark, root) == [0, 2] and read_snapshot(spark, root).count() == 1


@pytest.fixture(scope="module")
def sf01_or_small(spark, sf001):
    days = [str(r.d) for r in spark.read.parquet(f"{sf001}/batch_messages.parquet").select(
        utc_day("timestamp").alias("d")).distinct().orderBy("d").limit(2).collect()]
    return sf001, days


def test_publish_record_messages_round_trip(spark, sf0001):
    out = archive.publish_record_messages(spark, sf0001)
    src = spark.read.parquet(f"{sf0001}/reading_archive.parquet")
    assert out.count() == src.count()
    back = out.select(F.from_json("value", RECORD_SCHEMA, {"timeZone": "UTC"}).alias("r")).select("r.*")
    key_ok = out.where(F.col("key").isNotNull()).select(F.from_json("value", RECORD_SCHEMA).alias("r"), "key").where(
        F.col("r.sensor_id").cast("string") != F.col("key")).count()
    assert key_ok == 0
    norm = lambda df: df.select("sensor_id", F.coalesce(F.col("temperature").cast("string"), F.lit("null")), "humidity", F.unix_micros("timestamp"))
    assert norm(back).exceptAll(norm(src)).count() == 0 and norm(src).exceptAll(norm(back)).count() == 0


def test_topic_offsets_continue_per_partition(spark):
    from sensorlake.sources.topics import append_to_topic, next_offsets, read_topic

    topic = os.path.join(tempfile.mkdtemp(), "topic")
    # Made-up keyed messages: one hot key and a few others.
    rows = spark.createDataFrame([("hot" if i % 3 else f"k{i}", f"v{i}") for i in range(60)], "k string, v string")
    for _ in range(3):
        append_to_topic(rows, topic, "t", 4, value=F.col("v"), identity=["v"], key=F.col("k"))
    msgs = read_topic(spark, topic).collect()
    assert len(msgs) == 180
    by_part: dict = {}
    for m in msgs:
        by_part.setdefault(m.partition, []).append(m.offset)
    for offsets in by_part.values():
        assert sorted(offsets) == list(range(len(offsets)))
    ends = {r.partition: r._sl_next for r in next_offsets(spark, topic).collect()}
    assert ends == {p: len(o) for p, o in by_part.items()}
    hot = {m.partition for m in msgs if m.key == b"hot"}
    assert len(hot) == 1
