"""Streams give the batch answer, survive a restart and skip repeated messages."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.parsing import utc_day, wall_clock_to_epoch_millis
from sensorlake.operators.messages import unpack_column_json
from sensorlake.operators.regression import coefficients, load_model
from sensorlake.plans import streams
from sensorlake.plans.model import train_model
from sensorlake.schemas import FEATURES, TOPIC_SCHEMA
from sensorlake.streaming import landing, sinks

UTC = dt.timezone.utc


def _write_topic(spark, folder, rows, name):
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)


def _msg(offset, value, day, hour=12, partition=0):
    ts = dt.datetime(2026, 2, day, hour, 0, tzinfo=UTC)
    raw = None if value is None else value.encode("utf-8")
    return (None, raw, "sensor-batches", partition, offset, ts, 0)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_land_raw_restart_and_quarantine(spark):
    work = tempfile.mkdtemp()
    src = os.path.join(work, "topic")
    # Made-up messages: valid JSON, a copy of one, truncated JSON, a bare word and a tombstone.
    first = [_msg(0, '{"a":{"0":1}}', 1), _msg(1, "{}", 1, 23), _msg(2, '{"a":', 2), _msg(3, "ping", 2), _msg(4, None, 2)]
    _write_topic(spark, src, first + [first[0]], "a")
    args = (spark, src, f"{work}/raw", f"{work}/quarantine", f"{work}/ck")
    _run(landing.land_raw_messages(*args))
    second = [_msg(5, "[1,2]", 3), _msg(0, '{"a":{"0":1}}', 1)]  # new message and a late copy
    _write_topic(spark, src, second, "b")
    _run(landing.land_raw_messages(*args))
    _run(landing.land_raw_messages(*args))  # restart with nothing new
    raw = spark.read.parquet(f"{work}/raw")
    got = sorted((str(r.day), r.offset, r.value) for r in raw.collect())
    assert got == [("2026-02-01", 0, '{"a":{"0":1}}'), ("2026-02-01", 1, "{}"), ("2026-02-03", 5, "[1,2]")]
    assert sorted(r.offset for r in spark.read.parquet(f"{work}/quarantine").collect()) == [2, 3, 4]


def test_latest_per_day_out_of_order_and_restart(spark):
    work = tempfile.mkdtemp()
    src = os.path.join(work, "topic")
    _write_topic(spark, src, [_msg(5, '{"v":5}', 1, 20), _msg(1, '{"v":1}', 1, 8), _msg(2, "bad", 1, 23)], "a")
    args = (spark, src, f"{work}/latest", f"{work}/ck")
    _run(landing.keep_latest_per_day(*args))
    # Later files: an older message for day 1, a newer one for day 2, and a copy.
    _write_topic(spark, src, [_msg(0, '{"v":0}', 1, 1), _msg(7, '{"v":7}', 2, 9), _msg(5, '{"v":5}', 1, 20)], "b")
    _run(landing.keep_latest_per_day(*args))
    got = sorted((str(r.day), r.offset, r.value) for r in spark.read.parquet(f"{work}/latest").collect())
    assert got == [("2026-02-01", 5, '{"v":5}'), ("2026-02-02", 7, '{"v":7}')]


def test_archive_records_equals_batch_parse(spark, sf0001):
    from collections import Counter

    from sensorlake.plans.topics import parsed_records

    work = tempfile.mkdtemp()
    _run(landing.archive_records(spark, sf0001, f"{work}/a", f"{work}/ck", glob="record_messages.parquet"))
    _run(landing.archive_records(spark, sf0001, f"{work}/a", f"{work}/ck", glob="record_messages.parquet"))
    cols = ["partition", "offset", "sensor_id", "humidity"]

    def rows(df):
        out = df.select(*cols, F.unix_micros("timestamp").alias("us"), F.col("temperature").cast("string").alias("t"))
        return Counter(tuple(r) for r in out.collect())

    assert rows(spark.read.parquet(f"{work}/a")) == rows(parsed_records(spark, sf0001))


def test_record_stream_is_typed(spark, sf0001):
    stream = landing.record_stream(spark, sf0001, glob="record_messages.parquet")
    assert stream.isStreaming
    assert stream.columns == ["topic", "partition", "offset", "broker_time", "sensor_id", "temperature", "humidity", "timestamp", "malformed"]
    work = tempfile.mkdtemp()
    q = stream.writeStream.format("memory").queryName("record_stream_test").option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    n = spark.sql("SELECT COUNT(*) FROM record_stream_test").first()[0]
    assert n == spark.read.parquet(f"{sf0001}/record_messages.parquet").count()


def test_land_raw_resumes_across_micro_batches(spark):
    from sensorlake.sources.topics import stream_topic

    work = tempfile.mkdtemp()
    src = os.path.join(work, "topic")
    for k in range(4):  # four files, one micro-batch each
        _write_topic(spark, src, [_msg(10 * k + j, json.dumps({"n": {"0": j}}), 1 + k) for j in range(3)], str(k))
    args = (spark, src, f"{work}/raw", f"{work}/quarantine", f"{work}/ck")
    stream = stream_topic(spark, src, max_files_per_trigger=1)
    assert stream.isStreaming
    q = landing.land_raw_messages(*args, max_files_per_trigger=1)
    _run(q)
    assert q.lastProgress is not None and q.lastProgress["batchId"] >= 3
    first = spark.read.parquet(f"{work}/raw").count()
    _write_topic(spark, src, [_msg(99, "{}", 9), _msg(0, json.dumps({"n": {"0": 0}}), 1)], "late")
    _run(landing.land_raw_messages(*args, max_files_per_trigger=1))
    raw = spark.read.parquet(f"{work}/raw")
    assert first == 12 and raw.count() == 13
    assert raw.select("partition", "offset").distinct().count() == 13


def test_scored_stream_equals_the_batch_formula_and_restarts(spark, sf001):
    work = tempfile.mkdtemp()
    path = train_model(spark, sf001).model_path
    first = streams.scored_messages(spark, sf001, path, work)
    count = first.count()
    again = streams.scored_messages(spark, sf001, path, work)
    assert again.columns == ["partition", "offset", "row_index", "air_quality", "prediction"]
    assert again.count() == count > 0
    terms = {r.term: r.coefficient for r in coefficients(spark, load_model(path)).collect()}
    readings = unpack_column_json(spark.read.parquet(f"{sf001}/batch_messages.parquet"))
    seconds = F.floor(wall_clock_to_epoch_millis("ts") / 1000)
    whole = readings.withColumn("ts", seconds).dropna(subset=FEATURES)
    formula = sum((F.col(f) * terms[f] for f in FEATURES), F.lit(terms["intercept"]))
    both = whole.select("partition", "offset", "row_index", formula.alias("want")).join(again, ["partition", "offset", "row_index"])
    assert whole.count() == count == both.where(F.abs(F.col("want") - F.col("prediction")) < 1e-4).count()
    with pytest.raises(FileNotFoundError):
        streams.scored_messages(spark, sf001, f"{work}/no-model")


def test_a_stream_passed_in_lands_like_a_folder(spark, sf0001):
    work = tempfile.mkdtemp()
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("pathGlobFilter", "record_messages.parquet").parquet(sf0001)
    _run(landing.land_raw_messages(spark, stream, f"{work}/a/raw", f"{work}/a/bad", f"{work}/a/ck"))
    _run(landing.land_raw_messages(spark, sf0001, f"{work}/b/raw", f"{work}/b/bad", f"{work}/b/ck", glob="record_messages.parquet"))
    for part in ("raw", "bad"):
        one, other = (spark.read.parquet(f"{work}/{k}/{part}").drop("batch_id") for k in "ab")
        assert one.count() == other.count() > 0 and one.exceptAll(other).count() == 0
    assert one.where(utc_day("timestamp") != F.col("day")).count() == 0


def test_a_new_checkpoint_adds_no_copies(spark):
    work = tempfile.mkdtemp()
    far = 3 * 32_768 + 5
    _write_topic(spark, f"{work}/topic", [_msg(o, '{"sensor_id":1}', 1, partition=p) for p in (0, 1) for o in (0, 7, 8, 32_767, 32_768, far)], "a")
    for checkpoint in ("first", "second"):
        _run(landing.archive_records(spark, f"{work}/topic", f"{work}/archive", f"{work}/{checkpoint}"))
        _write_topic(spark, f"{work}/topic", [_msg(9, "{}", 1), _msg(7, "{}", 1, partition=1)], "b")
    found = sorted((r.partition, r.offset) for r in spark.read.parquet(f"{work}/archive").collect())
    assert found == [(0, 0), (0, 7), (0, 8), (0, 9), (0, 32_767), (0, 32_768), (0, far)] + [(1, o) for o in (0, 7, 8, 32_767, 32_768, far)]


def test_a_stopped_batch_is_replaced_and_leaves_no_cache(spark):
    work = tempfile.mkdtemp()
    # Made-up messages: two micro-batches that share one message.
    batches = [spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset bigint") for offsets in ((1, 2, 2), (2, 3))]

    def write(rows, name):
        sinks.append_batch(rows, f"{work}/sink", name)

    def stop(rows, name):
        write(rows, name)
        raise RuntimeError("stopped after its rows were written")

    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    sinks.write_new_messages(batches[0], "run", 0, f"{work}/log", write)
    with pytest.raises(RuntimeError):
        sinks.write_new_messages(batches[1], "run", 1, f"{work}/log", stop)
    for epoch in (1, 1, 0):
        sinks.write_new_messages(batches[epoch], "run", epoch, f"{work}/log", write)
    assert sorted(r.offset for r in spark.read.parquet(f"{work}/sink").collect()) == [1, 2, 3]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
