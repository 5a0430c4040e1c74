"""Jobs over ``reading_archive``, the Parquet archive of streamed sensor records.

Columns: ``sensor_id int, temperature double, humidity double, timestamp
timestamp``, all nullable. One sensor may send a large share of all rows;
every aggregation here combines partially before its shuffle, so a hot
sensor costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.parsing import utc_day
from sensorlake.operators import relational as rel
from sensorlake.operators import sampling
from sensorlake.operators.indexing import index_within_groups
from sensorlake.operators.messages import parse_records, record_json
from sensorlake.session import fresh_dir
from sensorlake.sources.tables import read_table, spread_narrow
from sensorlake.sources.topics import append_to_topic

ARCHIVE = "reading_archive"


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE)


def readings_not_from_sensor(spark: SparkSession, data_dir: str, sensor: int = 7) -> DataFrame:
    """Archived readings of every sensor but ``sensor``; readings without a sensor id are kept."""
    return rel.filter_not_equal(archive(spark, data_dir), "sensor_id", sensor)


READINGS_NOT_FROM_SENSOR_SQL = """
SELECT sensor_id, temperature, humidity, "timestamp"
FROM reading_archive WHERE sensor_id IS DISTINCT FROM 7
"""


def sensor_id_plus_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived reading's sensor id plus one, as bigint (null stays null)."""
    return rel.map_values(archive(spark, data_dir), F.col("sensor_id").cast("bigint") + 1)


SENSOR_ID_PLUS_ONE_SQL = "SELECT CAST(sensor_id AS BIGINT) + 1 AS value FROM reading_archive"


def sensor_id_and_offset_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per archived reading: its sensor id and the id plus five."""
    sid = F.col("sensor_id").cast("bigint")
    return rel.flat_map_values(archive(spark, data_dir), [sid, sid + 5])


SENSOR_ID_AND_OFFSET_ROWS_SQL = """
SELECT CAST(sensor_id AS BIGINT) AS value FROM reading_archive
UNION ALL
SELECT CAST(sensor_id AS BIGINT) + 5 AS value FROM reading_archive
"""


def sensor_id_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One two-element list per archived reading: the sensor id and the id plus five."""
    sid = F.col("sensor_id").cast("bigint")
    return rel.map_to_array(archive(spark, data_dir), [sid, sid + 5])


SENSOR_ID_PAIRS_SQL = """
SELECT [CAST(sensor_id AS BIGINT), CAST(sensor_id AS BIGINT) + 5] AS pair FROM reading_archive
"""


def _one_sensor(spark: SparkSession, data_dir: str, sensor: int) -> DataFrame:
    return archive(spark, data_dir).where(F.col("sensor_id") == sensor)


def sensor_humidity_fold(spark: SparkSession, data_dir: str, sensor: int = 7) -> DataFrame:
    """Total humidity of one sensor with identity zero: a sensor without readings gives 0.0."""
    return rel.fold_sum(_one_sensor(spark, data_dir, sensor), "humidity", 0.0)


SENSOR_HUMIDITY_FOLD_SQL = """
SELECT COALESCE(SUM(humidity), 0.0) AS total FROM reading_archive WHERE sensor_id = 7
"""


def sensor_humidity_reduce(spark: SparkSession, data_dir: str, sensor: int = 7) -> DataFrame:
    """Total humidity of one sensor without an identity: a sensor without readings gives null."""
    return rel.reduce_sum(_one_sensor(spark, data_dir, sensor), "humidity")


SENSOR_HUMIDITY_REDUCE_SQL = "SELECT SUM(humidity) AS total FROM reading_archive WHERE sensor_id = 7"


def humidity_sum_count_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and mean of archived humidity in one pass."""
    return rel.sum_count_mean(archive(spark, data_dir), "humidity")


HUMIDITY_SUM_COUNT_MEAN_SQL = """
SELECT SUM(humidity) AS total, COUNT(humidity) AS n, AVG(humidity) AS mean FROM reading_archive
"""


def readings_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of archived readings per sensor id, null ids counted as one group."""
    return rel.count_by_value(archive(spark, data_dir), "sensor_id", "readings")


READINGS_PER_SENSOR_SQL = """
SELECT sensor_id, COUNT(*) AS readings FROM reading_archive GROUP BY sensor_id
"""


def latest_readings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` archived readings that come first by the key minus-time: the latest ones."""
    key = -F.unix_micros(F.col("timestamp"))
    return rel.take_ordered(archive(spark, data_dir), n, key)


def hottest_temperatures(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest archived temperatures, duplicates kept, NaN and null skipped."""
    return rel.top_k(archive(spark, data_dir), "temperature", n)


HOTTEST_TEMPERATURES_SQL = """
SELECT temperature FROM reading_archive
WHERE temperature IS NOT NULL AND NOT isnan(temperature)
ORDER BY temperature DESC LIMIT 10
"""


def archive_sample(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 49) -> DataFrame:
    """A seeded Bernoulli sample of the archived readings, without replacement."""
    return sampling.sample_fraction(archive(spark, data_dir), fraction, seed, identity=sampling.FILE_ROW)


def archive_exact_sample(spark: SparkSession, data_dir: str, n: int = 1, seed: int = 49) -> DataFrame:
    """Exactly ``n`` archived readings drawn uniformly without replacement."""
    return sampling.sample_exact(archive(spark, data_dir), n, seed, identity=sampling.FILE_ROW)


def sensor_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day: readings, and sum, count and mean of temperature and humidity.

    Temperature statistics skip null and NaN values; humidity statistics skip
    nulls. One aggregation, combined per task before the shuffle.
    """
    df = archive(spark, data_dir)
    temp = F.when(~F.isnan("temperature"), F.col("temperature"))
    hum = F.col("humidity")
    return df.groupBy(F.col("sensor_id"), utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(temp).alias("temp_count"),
        F.sum(temp).alias("temp_sum"),
        F.avg(temp).alias("temp_mean"),
        F.count(hum).alias("hum_count"),
        F.sum(hum).alias("hum_sum"),
        F.avg(hum).alias("hum_mean"),
    )


SENSOR_DAILY_STATS_SQL = """
WITH r AS (
  SELECT sensor_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         CASE WHEN NOT isnan(temperature) THEN temperature END AS t, humidity AS h
  FROM reading_archive)
SELECT sensor_id, day, COUNT(*) AS readings,
       COUNT(t) AS temp_count, SUM(t) AS temp_sum, AVG(t) AS temp_mean,
       COUNT(h) AS hum_count, SUM(h) AS hum_sum, AVG(h) AS hum_mean
FROM r GROUP BY sensor_id, day
"""


def publish_record_messages(spark: SparkSession, data_dir: str, topic_dir: str | None = None, partitions: int = 4) -> DataFrame:
    """Publish every archived reading as one JSON record message keyed by its sensor id.

    Messages go to ``pmod(hash(key), partitions)`` with offsets numbered per
    partition in reading-time order (a hot sensor's partition is numbered
    by many tasks). Returns ``key, value`` of the published messages as text.
    """
    topic_dir = topic_dir or f"{fresh_dir(spark, 'publish-records')}/topic"
    published_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    row = {"_sl_file": F.col(sampling.FILE_ROW[0]), "_sl_row": F.col(sampling.FILE_ROW[1])}
    readings = archive(spark, data_dir).withColumns(row)
    topic = append_to_topic(
        readings,
        topic_dir,
        topic="sensor-records",
        partitions=partitions,
        value=record_json(),
        identity=list(row),
        key=F.col("sensor_id").cast("string"),
        order_cols=["timestamp"],
        published_at=published_at,
    )
    return topic.where(F.col("timestamp") == F.lit(published_at)).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def sensor_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC hour: readings, and count and mean of temperature (no NaN) and humidity.

    The hour is the reading time truncated to the hour in UTC; readings
    without a time form their own group. One aggregation, combined per task.
    """
    hour_us = F.lit(3_600_000_000)
    hour = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / hour_us) * hour_us)
    temp = F.when(~F.isnan("temperature"), F.col("temperature"))
    return archive(spark, data_dir).groupBy("sensor_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(temp).alias("temp_count"),
        F.avg(temp).alias("temp_mean"),
        F.count("humidity").alias("hum_count"),
        F.avg("humidity").alias("hum_mean"),
    )


SENSOR_HOURLY_STATS_SQL = """
WITH r AS (
  SELECT sensor_id, date_trunc('hour', timezone('UTC', "timestamp")) AS hour,
         CASE WHEN NOT isnan(temperature) THEN temperature END AS t, humidity AS h
  FROM reading_archive)
SELECT sensor_id, hour, COUNT(*) AS readings, COUNT(t) AS temp_count, AVG(t) AS temp_mean,
       COUNT(h) AS hum_count, AVG(h) AS hum_mean
FROM r GROUP BY sensor_id, hour
"""


def sensor_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: timestamped readings, first and last reading time, and the longest silence in seconds.

    A long silence flags a failing or disconnected sensor. Consecutive
    readings are paired without a per-sensor window (which would hand a busy
    sensor to one task): readings are numbered per sensor in time order by
    the range-partitioned numbering, and each is joined to its predecessor on
    (sensor, number), a key that spreads evenly. Replayed readings give a
    silence of 0. Readings without a sensor or a time are left out.
    """
    readings = archive(spark, data_dir).where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    timed = readings.select("sensor_id", F.unix_micros("timestamp").alias("_sl_us"))
    numbered = index_within_groups(timed, ["sensor_id"], ["_sl_us"], "_sl_n")
    previous = numbered.select("sensor_id", (F.col("_sl_n") + 1).alias("_sl_n"), F.col("_sl_us").alias("_sl_prev"))
    paired = numbered.join(previous, ["sensor_id", "_sl_n"], "left")
    return paired.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.timestamp_micros(F.min("_sl_us")).alias("first_seen"),
        F.timestamp_micros(F.max("_sl_us")).alias("last_seen"),
        (F.max(F.col("_sl_us") - F.col("_sl_prev")) / 1_000_000.0).alias("longest_gap_seconds"),
    )


SENSOR_GAP_REPORT_SQL = """
WITH r AS (
  SELECT sensor_id, "timestamp" AS ts FROM reading_archive
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL),
g AS (
  SELECT sensor_id, ts,
         (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts))) / 1000000.0 AS gap
  FROM r)
SELECT sensor_id, COUNT(*) AS readings, MIN(ts) AS first_seen, MAX(ts) AS last_seen,
       MAX(gap) AS longest_gap_seconds
FROM g GROUP BY sensor_id
"""


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and week: mean temperature beside the fleet's mean that week, and the difference.

    A sensor whose readings drift away from the fleet is likely out of
    calibration. Weeks start on Monday (UTC). Temperatures skip null and NaN;
    readings without a sensor or a time are left out. One aggregation per
    (sensor, week); the fleet means are summed from that table, not from a
    second scan, and joined back by broadcast (one row per week).
    """
    readings = archive(spark, data_dir).where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    day = utc_day("timestamp")
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    temp = F.when(~F.isnan("temperature"), F.col("temperature"))
    per_sensor = readings.groupBy("sensor_id", week.alias("week")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(temp).alias("_sl_n"), F.sum(temp).alias("_sl_sum")
    )
    fleet = per_sensor.groupBy("week").agg(
        F.try_divide(F.sum("_sl_sum"), F.sum("_sl_n")).alias("fleet_mean")
    )
    joined = per_sensor.join(F.broadcast(fleet), "week")
    mean = F.try_divide(F.col("_sl_sum"), F.col("_sl_n"))
    return joined.select(
        "sensor_id", "week", "readings", mean.alias("temp_mean"), "fleet_mean",
        (mean - F.col("fleet_mean")).alias("drift"),
    )


SENSOR_DRIFT_SQL = """
WITH r AS (
  SELECT sensor_id, CAST(date_trunc('week', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS week,
         CASE WHEN NOT isnan(temperature) THEN temperature END AS t
  FROM reading_archive WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT sensor_id, week, COUNT(*) AS readings, COUNT(t) AS n, SUM(t) AS sm FROM r GROUP BY 1, 2),
f AS (SELECT week, SUM(sm) / SUM(n) AS fleet_mean FROM s GROUP BY week)
SELECT s.sensor_id, s.week, s.readings, s.sm / s.n AS temp_mean, f.fleet_mean,
       s.sm / s.n - f.fleet_mean AS drift
FROM s JOIN f ON s.week = f.week
"""


def record_sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: sensors that sent well-formed record messages but have no archived reading that day.

    Catches readings lost between the record topic and the Parquet archive.
    The day is that of the reading time when it is usable: present and at
    most one day after the message's broker time (a reading cannot come from
    the future). Other records are reported under a null day. Both sides are
    first reduced to distinct (day, sensor) pairs, so the anti-join moves one
    row per pair and no sensor is a hot key. ``records`` counts the sensor's
    distinct messages that day.
    """
    messages = read_table(spark, data_dir, "record_messages").select(
        "partition", "offset", F.col("timestamp").alias("_sl_broker"), "value"
    )
    records = (
        parse_records(spread_narrow(messages))
        .dropDuplicates(["partition", "offset"])
        .where(~F.col("malformed") & F.col("sensor_id").isNotNull())
    )
    usable = F.unix_micros("timestamp") <= F.unix_micros("_sl_broker") + 86_400_000_000
    day = F.when(usable, utc_day("timestamp"))
    sent = records.groupBy(day.alias("day"), "sensor_id").agg(F.count(F.lit(1)).alias("records"))
    archived = (
        archive(spark, data_dir)
        .where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
        .select(utc_day("timestamp").alias("day"), "sensor_id")
        .distinct()
    )
    return sent.join(archived, ["day", "sensor_id"], "left_anti").select("day", "sensor_id", "records")
