"""Jobs over ``probe_readings``: dense time series of temperature probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.parsing import utc_day
from sensorlake.operators.indexing import index_within_groups
from sensorlake.sources.tables import read_table


def stuck_runs(readings: DataFrame, shortest: int = 10) -> DataFrame:
    """Runs of at least ``shortest`` consecutive equal temperatures within one sensor's UTC day.

    Readings are numbered in time order twice: within the day, and among the
    day's readings of the same temperature. The two numbers grow together
    exactly while a run lasts, so their difference names the run. Both numberings
    spread a busy sensor over many tasks. Readings without a sensor, time or
    temperature are skipped, and copies of a reading count once.
    """
    # Adding 0.0 turns -0.0 into 0.0.
    found = readings.where("sensor_id IS NOT NULL AND timestamp IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)").select(
        "sensor_id", utc_day("timestamp").alias("day"), "timestamp", (F.col("temperature") + 0.0).alias("temperature")
    ).distinct()
    numbered = index_within_groups(found, ["sensor_id", "day"], ["timestamp", "temperature"], "_sl_of_day")
    numbered = index_within_groups(numbered, ["sensor_id", "day", "temperature"], ["timestamp"], "_sl_of_value")
    run = (F.col("_sl_of_day") - F.col("_sl_of_value")).alias("_sl_run")
    return (
        numbered.groupBy("sensor_id", "day", "temperature", run)
        .agg(F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"), F.count(F.lit(1)).alias("readings"))
        .where(F.col("readings") >= shortest)
        .drop("_sl_run")
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stuck probes: per sensor and day, every run of ten or more identical temperatures."""
    return stuck_runs(read_table(spark, data_dir, "probe_readings"))


STUCK_SENSORS_SQL = """
WITH r AS (
  SELECT DISTINCT sensor_id, "timestamp" AS ts, temperature + 0.0 AS temperature,
         CAST(timezone('UTC', "timestamp") AS DATE) AS day
  FROM probe_readings
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
b AS (
  SELECT *, COALESCE(temperature <> lag(temperature) OVER w, TRUE) AS begins FROM r
  WINDOW w AS (PARTITION BY sensor_id, day ORDER BY ts, temperature)),
n AS (
  SELECT *, COUNT(*) FILTER (WHERE begins) OVER (
    PARTITION BY sensor_id, day ORDER BY ts, temperature ROWS UNBOUNDED PRECEDING) AS run FROM b)
SELECT sensor_id, day, MIN(temperature) AS temperature, MIN(ts) AS first_time, MAX(ts) AS last_time, COUNT(*) AS readings
FROM n GROUP BY sensor_id, day, run HAVING COUNT(*) >= 10
"""
