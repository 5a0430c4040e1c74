"""Small readers and operators on rows built here."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from sensorlake.functions.parsing import day_key
from sensorlake.operators import relational as rel
from sensorlake.operators.readings import cast_readings, drop_incomplete
from sensorlake.operators.regression import assemble_features


def test_day_key_formats(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23, 59, 59),)], "ts timestamp_ntz")
    row = df.select(day_key("ts").alias("a"), day_key("ts", "dd-MM-yy").alias("b")).first()
    assert (row.a, row.b) == ("2024-01-31", "31-01-24")


def test_text_filters(spark):
    # Made-up lines: the phrase in different cases and spacing, an empty line and a line of spaces.
    lines = ["There are two", "there are none", "There  are", "", "   ", "xThere arey"]
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    assert [r.value for r in rel.filter_contains(df, "value", "There are").collect()] == ["There are two", "xThere arey"]
    assert [r.value for r in rel.filter_non_empty(df, "value").collect()] == [s for s in lines if s]


def test_cast_then_drop(spark):
    df = spark.createDataFrame(
        [("2024-01-01 00:00:07.179", " 45 ", "12.7", "x"), ("2024-01-01 00:00:08", "1", "2", "3")],
        "ts string, humidity string, pressure string, temperature string",
    )
    typed = cast_readings(df, columns=["humidity", "pressure", "temperature"])
    assert [tuple(r) for r in typed.collect()] == [(1704067207, 45, 12, None), (1704067208, 1, 2, 3)]
    assert drop_incomplete(typed).count() == 1
    nan = spark.createDataFrame([(float("nan"), 1.0), (2.0, 3.0)], "a double, b double")
    assert drop_incomplete(nan).count() == 1


def test_assemble_features_keeps_order(spark):
    df = spark.createDataFrame([(1, 2.5, 3)], "ts bigint, humidity double, pressure int")
    vec = assemble_features(df, ["pressure", "ts", "humidity"]).first().features
    assert list(vec.toArray()) == [3.0, 1.0, 2.5]


def test_sum_of_empty_reduce_is_null_but_fold_is_identity(spark):
    df = spark.range(3).where(F.col("id") > 5).select(F.col("id").cast("double").alias("x"))
    assert rel.reduce_sum(df, "x").first().total is None
    assert rel.fold_sum(df, "x").first().total == 0.0
