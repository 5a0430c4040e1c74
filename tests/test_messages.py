"""Batch-message packing and unpacking, record parsing and record encoding."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from sensorlake.operators.messages import (
    pack_column_json,
    parse_records,
    record_json,
    unpack_column_json,
    with_validity,
)
from sensorlake.schemas import RECORD_SCHEMA


def _msgs(spark, values):
    return spark.createDataFrame(
        [(0, i, None if v is None else v.encode("utf-8")) for i, v in enumerate(values)],
        "partition int, offset bigint, value binary",
    )


def test_unpack_odd_messages(spark):
    # Made-up batch messages: shuffled keys, a text cell, a .0 cell, a missing index,
    # a missing column, an extra member, truncated JSON, an empty object and a non-object member.
    m0 = {
        "humidity": {"1": 19, "0": 66}, "timestamp": {"0": 1704067207179, "1": 1704067432824},
        "pressure": {"0": "982", "1": 1053.0}, "monoxyde_carbone": {"0": 0, "1": 0},
        "nicotine": {"0": 1}, "carbone": {"0": 0, "1": "x"}, "battery": {"0": 5, "1": 6},
        "air_quality": {"0": 3, "1": 12.5},
    }
    big = {"humidity": {str(i): i for i in range(12)}}
    values = [json.dumps(m0), json.dumps(big), '{"humidity":{"0":1}', "{}", '{"battery":5}', None, json.dumps(m0)]
    df = _msgs(spark, values)
    df = df.unionByName(df.where("offset = 0"))  # a message landed twice
    rows = {(r.offset, r.row_index): r for r in unpack_column_json(df).collect()}
    assert sorted(rows) == [(0, 0), (0, 1)] + [(1, i) for i in range(12)] + [(6, 0), (6, 1)]
    r0, r1 = rows[(0, 0)], rows[(0, 1)]
    assert r0.ts == dt.datetime(2024, 1, 1, 0, 0, 7, 179000)
    assert (r0.humidity, r0.pressure, r0.nicotine, r0.carbon, r0.temperature, r0.air_quality) == (66, 982, 1, 0, None, 3)
    assert (r1.humidity, r1.pressure, r1.nicotine, r1.carbon, r1.air_quality) == (19, 1053, None, None, None)
    assert [rows[(1, i)].humidity for i in range(12)] == list(range(12))


def test_pack_then_unpack_round_trip(spark):
    rows = [(b, i, 1704067200000 + 1000 * b + i, None if i == 3 else i % 100) for b in range(3) for i in range(1500 if b == 0 else 7)]
    df = spark.createDataFrame(rows, "batch int, i int, ts_ms bigint, humidity int")
    packed = pack_column_json(df, ["batch"], "i", [("timestamp", F.col("ts_ms")), ("humidity", F.col("humidity"))])
    assert sorted(tuple(r[:2]) for r in packed.select("batch", "rows").collect()) == [(0, 1500), (1, 7), (2, 7)]
    first = json.loads(packed.where("batch = 1").first().value)
    assert list(first["humidity"]) == [str(i) for i in range(7)]
    msgs = packed.select(F.col("batch").alias("partition"), F.lit(0).cast("bigint").alias("offset"), "value")
    back = unpack_column_json(msgs).select("partition", "row_index", "humidity", "ts").collect()
    want = {(b, i): (h, dt.datetime(2024, 1, 1) + dt.timedelta(milliseconds=1000 * b + i)) for b, i, _, h in rows}
    assert {(r.partition, r.row_index): (r.humidity, r.ts) for r in back} == want


def test_parse_records(spark):
    # Made-up record messages covering the value shapes a sensor topic may carry.
    values = [
        '{"sensor_id":8,"temperature":22.0,"humidity":66.0,"timestamp":"2024-01-01T00:00:07.179Z"}',
        '{"timestamp":"2024-01-01T01:00:07.179+01:00","humidity":66,"temperature":"n/a","sensor_id":"8"}',
        '{"sensor_id":8,"temperature":NaN,"timestamp":"2024-01-01 00:00:07","fw":"1.2"}',
        '{"sensor_id":8,"timestamp":1704067207}',
        '{"sensor_id":8', "", "ping", None, "[1]",
    ]
    got = parse_records(_msgs(spark, values)).select(
        "offset", "sensor_id", "temperature", "humidity", F.unix_micros("timestamp").alias("us"), "malformed"
    ).collect()
    t = 1704067207179000
    assert [tuple(r)[1:] for r in got[:2]] == [(8, 22.0, 66.0, t, False), (None, None, 66.0, t, False)]
    assert got[2].sensor_id == 8 and math.isnan(got[2].temperature) and got[2].us == 1704067207000000
    assert got[3].us == 1704067207000000
    assert all(r.malformed and r.sensor_id is None and r.us is None for r in got[4:])
    assert [r.valid for r in with_validity(_msgs(spark, values)).collect()] == [True] * 4 + [False] * 4 + [True]


def test_record_json_round_trip(spark):
    rows = [
        (7, float("nan"), 50.5, dt.datetime(2026, 2, 1, 0, 0, 0, 123456, tzinfo=dt.timezone.utc)),
        (None, None, None, None),
        (2147483647, -40.0, 1e-7, dt.datetime(2026, 2, 28, 23, 59, 59, 1, tzinfo=dt.timezone.utc)),
        (11, float("inf"), 85.0, dt.datetime(1999, 12, 31, 23, 0, 0, tzinfo=dt.timezone.utc)),
    ]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    text = df.select(record_json().alias("value"))
    assert "NaN" in text.first().value and '"NaN"' not in text.first().value
    back = text.select(F.from_json("value", RECORD_SCHEMA, {"timeZone": "UTC"}).alias("r")).select("r.*")
    def norm(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
    assert sorted(map(norm, back.collect()), key=str) == sorted(map(norm, df.collect()), key=str)
