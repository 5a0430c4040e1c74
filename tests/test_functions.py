"""Column functions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sensorlake.functions.grading import air_quality_grade
from sensorlake.functions.json_checks import is_json_document, is_json_object
from sensorlake.functions.parsing import (
    epoch_millis_to_utc_wall_clock,
    iso_utc_micros,
    strict_int,
    truncated_int,
    utc_day,
    wall_clock_epoch_seconds,
    wall_clock_to_epoch_millis,
)
from sensorlake.functions.text import tokens

# (humidity, pressure, carbon_monoxide, nicotine, carbon, temperature, grade): rule boundaries.
GRADE_CASES = [
    (40, 1080, 0, 0, 0, 34, 0),
    (41, 1080, 0, 0, 0, 20, 1),
    (81, 1080, 0, 0, 0, 20, 1),
    (80, 1081, 0, 0, 0, 20, 0),
    (81, 1081, 0, 0, 0, 20, 2),
    (81, 1081, 0, 1, 0, 31, 3),
    (81, 1081, 0, 1, 1, 30, 4),
    (81, 1081, 0, 1, 1, 31, 5),
    (81, 1081, 1, 1, 1, 31, 6),
    (None, None, None, None, None, None, 0),
    (90, None, None, None, 1, None, 4),
    (None, 1000, None, 1, None, 40, 3),
]


def test_grade_boundaries(spark):
    schema = "humidity int, pressure int, carbon_monoxide int, nicotine int, carbon int, temperature int, want int"
    df = spark.createDataFrame(GRADE_CASES, schema)
    got = df.select(air_quality_grade().alias("g"), "want").collect()
    assert all(r.g == r.want for r in got), got


def test_integer_texts(spark):
    cases = [" 45 ", "12.7", "-3.9", "", "x", "NaN", "-", "n/a", "１２", "37\t", None, "-0.5", "99999999999", "7"]
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    got = [tuple(r) for r in df.select(strict_int("v"), truncated_int("v")).collect()]
    assert got == [
        (45, 45), (None, 12), (None, -3), (None, None), (None, None), (None, None), (None, None),
        (None, None), (None, None), (37, 37), (None, None), (None, 0), (None, None), (7, 7),
    ]


def test_wall_clock_seconds(spark):
    cases = ["2026-02-01 00:08:46.680", "2026-02-01 00:19:37", "2026-02-01T00:19:37", "1769904526680",
             "2026-02-30 00:00:00", "", None, "2026-02-01 00:19:37.5"]
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    got = [r[0] for r in df.select(wall_clock_epoch_seconds("v")).collect()]
    assert got == [1769904526, 1769905177, None, None, None, None, None, None]


def test_times_ignore_session_zone(spark):
    df = spark.createDataFrame([(1769904526680,)], "ms bigint")
    wall = df.select(epoch_millis_to_utc_wall_clock("ms").alias("w")).select(
        "w", wall_clock_to_epoch_millis("w").alias("back")
    ).first()
    assert wall.w == dt.datetime(2026, 2, 1, 0, 8, 46, 680000)
    assert wall.back == 1769904526680
    inst = spark.sql("SELECT timestamp_micros(1769904526680001) AS t")
    row = inst.select(utc_day("t").alias("d"), iso_utc_micros("t").alias("s")).first()
    assert row.d == dt.date(2026, 2, 1)
    assert row.s == "2026-02-01T00:08:46.680001Z"


def test_tokens_match_python_split(spark):
    # Made-up lines with tabs, a line of spaces, a no-break space and unit separators.
    lines = ["There are  two\tspaces", "   ", "", "a b c d\x1ce", "The, the and The", "x y　z"]
    df = spark.createDataFrame([(s,) for s in lines], "v string")
    got = [r[0] for r in df.select(tokens("v")).collect()]
    assert got == [s.split() for s in lines]


def test_json_document_and_object(spark):
    cases = {
        '{"a":1}': (True, True), ' {"a": NaN} ': (True, True), "null": (True, False), "1": (True, False),
        '"x"': (True, False), '{"a":1} xyz': (False, False), '{"a":1': (False, False), "": (False, False),
        "ping": (False, False), "[1,2]": (True, False), "{}": (True, True), '{"a":-Infinity}': (True, True),
        '{"a":+INF}': (False, False), '{"a":-INF}': (False, False), '{"a":"x","b":+Infinity}': (False, False), '{"INF":"+INF \\" -INF"}': (True, True),
        '{"a":1}{"b":2}': (False, False), "\t{}\n": (True, True), "{'a':1}": (False, False), "1,2": (False, False),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r.v: (r.d, r.o) for r in df.select("v", is_json_document("v").alias("d"), is_json_object("v").alias("o")).collect()}
    assert got.pop(None) == (False, False)
    assert got == cases


def test_json_document_is_one_value(spark):
    # Deliberately wrong documents, made up for the test: two values in one text.
    cases = {'{"a":1},"b":2': False, '1,"x":2': False, "1,2": False, '{"a":1}': True, "[1, 2]": True, " 5 ": True, "null": True, "": False}
    df = spark.createDataFrame([(t,) for t in cases], "t string").select("t", is_json_document("t").alias("v"))
    assert {r.t: r.v for r in df.collect()} == cases
