"""Jobs over the two message topics, ``batch_messages`` and ``record_messages``.

Both use Kafka's record layout (``key, value, topic, partition, offset,
timestamp, timestampType``); ``(topic, partition, offset)`` names a message
and a message landed twice appears as identical rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.grading import air_quality_grade
from sensorlake.functions.parsing import utc_day, wall_clock_to_epoch_millis
from sensorlake.operators.messages import parse_records, unpack_column_json, with_validity
from sensorlake.session import fresh_dir
from sensorlake.sinks import write_day_csv
from sensorlake.schemas import PREPARED_CSV_SCHEMA, READING_COLUMNS
from sensorlake.sources.files import read_json_inferred
from sensorlake.sources.tables import read_table, spread_narrow

BATCHES = "batch_messages"
RECORDS = "record_messages"
TIMESTAMP_MS = "yyyy-MM-dd HH:mm:ss.SSS"


def batch_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed batch message reshaped into one typed reading per row index."""
    messages = read_table(spark, data_dir, BATCHES).select("partition", "offset", "value")
    return unpack_column_json(spread_narrow(messages))


def daily_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of all batch messages per reading day and air-quality grade.

    The grade is recomputed from each reading's inputs (the stored label is
    ignored); the day is the UTC date of the reading's time, null when the
    time is missing.
    """
    readings = batch_readings(spark, data_dir)
    graded = readings.select(
        F.to_date("ts").alias("day"),
        air_quality_grade().alias("air_quality"),
    )
    return graded.groupBy("day", "air_quality").agg(F.count(F.lit(1)).alias("readings"))


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole record topic decoded into typed reading columns, one row per message.

    Decoding happens before de-duplication so that only the small typed rows,
    not the message text, cross the shuffle.
    """
    messages = read_table(spark, data_dir, RECORDS).select("partition", "offset", "value")
    return parse_records(spread_narrow(messages)).dropDuplicates(["partition", "offset"])


def message_validity(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Both topics' messages flagged valid (one complete JSON document) or not.

    Writes one table partitioned by ``valid``: valid messages keep only their
    identity, invalid ones keep every column unchanged, so the
    ``valid=false`` folder is the quarantine. One pass over the input; the
    returned frame reads the identities back.
    """
    topics = read_table(spark, data_dir, BATCHES).unionByName(read_table(spark, data_dir, RECORDS))
    flagged = with_validity(spread_narrow(topics))
    kept = [F.when(~F.col("valid"), F.col(c)).alias(c) for c in ("key", "value", "timestamp", "timestampType")]
    out = flagged.select("topic", "partition", "offset", "valid", *kept).dropDuplicates(
        ["topic", "partition", "offset"]
    )
    root = quarantine or fresh_dir(spark, "message-validity")
    out.write.mode("overwrite").partitionBy("valid").parquet(root)
    # Partition values are text in folder names; the schema reads them back as boolean.
    return spark.read.schema(out.schema).parquet(root).select("topic", "partition", "offset", "valid")


def _messages_per_day(spark: SparkSession, data_dir: str, table: str, out: str) -> DataFrame:
    msgs = read_table(spark, data_dir, table).select("partition", "offset", utc_day("timestamp").alias("day"))
    return msgs.groupBy("day").agg(F.count_distinct("partition", "offset").alias(out))


def message_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, distinct batch messages beside distinct record messages; days in both topics.

    Each side is reduced to one row per calendar day before the join, so the
    join inputs are bounded by the number of days and are broadcast.
    """
    batches = _messages_per_day(spark, data_dir, BATCHES, "batch_messages_count")
    records = _messages_per_day(spark, data_dir, RECORDS, "records_count")
    return batches.join(F.broadcast(records), "day", "inner")


MESSAGE_DAY_COUNTS_SQL = """
WITH b AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
                  COUNT(DISTINCT (partition, "offset")) AS batch_messages_count
           FROM batch_messages GROUP BY 1),
     r AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
                  COUNT(DISTINCT (partition, "offset")) AS records_count
           FROM record_messages GROUP BY 1)
SELECT b.day, b.batch_messages_count, r.records_count FROM b JOIN r ON b.day = r.day
"""


def _day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def prepare_day_from_messages(messages: DataFrame, day: dt.date | str, root: str) -> DataFrame:
    """Convert one arrival day's raw batch messages into that day's prepared CSV under ``root``.

    Selects messages whose broker time falls on UTC ``day`` (a range filter
    pushed into the scan), unpacks them into typed readings, and writes them
    as CSV with a header under ``root/day=<day>``, replacing that day only, also when no message
    gives a row.
    Raises when the day has no raw message. Returns the rows read back from
    the written CSV.
    """
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    start, end = _day_bounds(day)
    raw = messages.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    if not raw.select("offset").head(1):
        raise ValueError(f"no raw batch message arrived on {day.isoformat()}")
    readings = unpack_column_json(spread_narrow(raw.select("partition", "offset", "value"))).select(*READING_COLUMNS)
    folder = write_day_csv(readings, root, day.isoformat())
    spark = messages.sparkSession
    return (
        spark.read.schema(PREPARED_CSV_SCHEMA)
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_MS)
        .csv(folder)
    )


def prepare_day(spark: SparkSession, data_dir: str, day: str | None = None, root: str | None = None) -> DataFrame:
    """Prepared CSV rows of one arrival day of the batch topic, written under a fresh folder.

    The default is the latest UTC day on which a message arrived.
    """
    messages = read_table(spark, data_dir, BATCHES)
    if day is None:
        day = messages.agg(utc_day(F.max("timestamp"))).first()[0]
        if day is None:
            raise ValueError("the batch topic holds no message")
    return prepare_day_from_messages(messages, day, root or fresh_dir(spark, "prepared"))


# The grade rule in SQL, over columns named as in a typed reading.
GRADE_CASE_SQL = """CASE WHEN carbon_monoxide = 1 THEN 6
     WHEN carbon = 1 AND temperature > 30 THEN 5
     WHEN carbon = 1 THEN 4
     WHEN nicotine = 1 THEN 3
     WHEN humidity > 80 AND pressure > 1080 THEN 2
     WHEN humidity > 40 AND pressure <= 1080 THEN 1
     ELSE 0 END"""

BATCH_READINGS_SQL = r"""
WITH m AS (
  SELECT DISTINCT partition, "offset", TRY(decode(value)) AS v FROM batch_messages WHERE value IS NOT NULL),
ok AS (
  SELECT * FROM m
  WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND NOT EXISTS (SELECT 1 FROM json_each(m.v) e WHERE e.type <> 'OBJECT')),
cells AS (
  SELECT partition, "offset", c.key AS member, x.key AS idx,
         json_extract_string(x.value, '$') AS txt
  FROM ok, json_each(ok.v) c, json_each(c.value) x),
num AS (
  SELECT partition, "offset", member, TRY_CAST(idx AS INTEGER) AS row_index,
         CASE WHEN regexp_full_match(txt, '\s*-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(txt) AS DOUBLE) END AS d
  FROM cells),
val AS (
  SELECT partition, "offset", member, row_index,
         CASE WHEN isfinite(d) AND d = trunc(d) THEN TRY_CAST(d AS BIGINT) END AS n
  FROM num)
SELECT partition, "offset", row_index,
       make_timestamp(MAX(n) FILTER (WHERE member = 'timestamp') * 1000) AS ts,
       TRY_CAST(MAX(n) FILTER (WHERE member = 'humidity') AS INTEGER) AS humidity,
       TRY_CAST(MAX(n) FILTER (WHERE member = 'pressure') AS INTEGER) AS pressure,
       TRY_CAST(MAX(n) FILTER (WHERE member = 'monoxyde_carbone') AS INTEGER) AS carbon_monoxide,
       TRY_CAST(MAX(n) FILTER (WHERE member = 'nicotine') AS INTEGER) AS nicotine,
       TRY_CAST(MAX(n) FILTER (WHERE member = 'carbone') AS INTEGER) AS carbon,
       TRY_CAST(MAX(n) FILTER (WHERE member = 'temperature') AS INTEGER) AS temperature,
       TRY_CAST(MAX(n) FILTER (WHERE member = 'air_quality') AS INTEGER) AS air_quality
FROM val GROUP BY partition, "offset", row_index
"""

DAILY_GRADE_COUNTS_SQL = (
    "WITH u AS (" + BATCH_READINGS_SQL + ")\n"
    "SELECT CAST(ts AS DATE) AS day, CAST(" + GRADE_CASE_SQL + " AS INTEGER) AS air_quality,\n"
    "       COUNT(*) AS readings\nFROM u GROUP BY 1, 2\n"
)


def late_batch_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: batch messages with readings, those carrying readings of an earlier day, and those readings.

    A message published hours after its readings can arrive on the next day;
    such messages are filed under their arrival day by the landing stream.
    This report shows how often that happens. One pass unpacks the messages
    with their arrival day; a per-message count is then reduced per day.
    """
    messages = read_table(spark, data_dir, BATCHES).select(
        utc_day("timestamp").alias("arrival_day"), "partition", "offset", "value"
    )
    readings = unpack_column_json(spread_narrow(messages), id_cols=("arrival_day", "partition", "offset"))
    per_message = readings.groupBy("arrival_day", "partition", "offset").agg(
        F.count_if(F.to_date("ts") < F.col("arrival_day")).alias("_sl_late")
    )
    return per_message.groupBy(F.col("arrival_day").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_sl_late") > 0).alias("late_messages"),
        F.sum("_sl_late").alias("late_readings"),
    )


LATE_BATCH_MESSAGES_SQL = (
    "WITH u AS (" + BATCH_READINGS_SQL + "),\n"
    "a AS (SELECT DISTINCT partition, \"offset\", CAST(timezone('UTC', \"timestamp\") AS DATE) AS arrival_day\n"
    "      FROM batch_messages),\n"
    "m AS (SELECT a.arrival_day, u.partition, u.\"offset\",\n"
    "             COUNT(*) FILTER (WHERE CAST(u.ts AS DATE) < a.arrival_day) AS late\n"
    "      FROM u JOIN a ON u.partition = a.partition AND u.\"offset\" = a.\"offset\" GROUP BY 1, 2, 3)\n"
    "SELECT arrival_day AS day, COUNT(*) AS messages, COUNT(*) FILTER (WHERE late > 0) AS late_messages,\n"
    "       SUM(late) AS late_readings FROM m GROUP BY 1\n"
)


def grade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading day and grade: readings and their share of the day's readings.

    Built on the daily grade counts; the day total is a window over that
    small table (at most seven rows per day), never over the readings.
    """
    counts = daily_grade_counts(spark, data_dir)
    day_total = F.sum("readings").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("readings") / day_total)


GRADE_TREND_SQL = (
    "WITH c AS (" + DAILY_GRADE_COUNTS_SQL + ")\n"
    "SELECT day, air_quality, readings, readings / SUM(readings) OVER (PARTITION BY day) AS share FROM c\n"
)


def message_latency(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per arrival day: readings with a time, and the median, 95th percentile and maximum publish delay in seconds.

    The delay of a reading is its message's broker time minus the reading's
    time; it sizes how late data can arrive. Quantiles come from Spark's
    mergeable quantile sketch (rank error about 1/``accuracy``): an exact
    percentile would hold a whole day's delays in one task. The maximum is exact.
    """
    messages = read_table(spark, data_dir, BATCHES).select(
        utc_day("timestamp").alias("arrival_day"),
        F.unix_millis("timestamp").alias("broker_ms"),
        "partition",
        "offset",
        "value",
    )
    readings = unpack_column_json(
        spread_narrow(messages), id_cols=("arrival_day", "broker_ms", "partition", "offset")
    )
    delay = ((F.col("broker_ms") - wall_clock_to_epoch_millis("ts")) / 1000.0).alias("delay")
    delays = readings.select("arrival_day", delay).where(F.col("delay").isNotNull())
    quantiles = F.percentile_approx("delay", [0.5, 0.95], accuracy)
    return (
        delays.groupBy(F.col("arrival_day").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), quantiles.alias("_sl_q"), F.max("delay").alias("max_delay_s"))
        .select(
            "day", "readings",
            F.col("_sl_q")[0].alias("median_delay_s"), F.col("_sl_q")[1].alias("p95_delay_s"), "max_delay_s",
        )
    )


def archive_records(messages: DataFrame, archive: str, quarantine: str) -> DataFrame:
    """File each real reading of the record topic once, under the UTC day on which it was measured.

    Messages without a sensor or a reading time after decoding go unchanged to
    the ``quarantine`` folder. Redelivered messages and retries give the same
    four values, so one copy of each distinct reading stays. Readings are spread
    by day, sensor and time before the write: a busy day or sensor becomes
    several files, a quiet day one. Both folders are replaced by a rerun.
    """
    kept = messages.columns
    decoded = parse_records(messages.select(F.struct(*kept).alias("_sl_message"), "value"), millis=True)
    usable = F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull()
    fields = ["sensor_id", "timestamp", "temperature", "humidity"]
    # Decoded once for both folders; of usable messages only the reading is held.
    held = decoded.select(*fields, F.when(~usable, F.col("_sl_message")).alias("_sl_message")).persist()
    try:
        held.where(~usable).select("_sl_message.*").write.mode("overwrite").parquet(quarantine)
        readings = held.where(usable).select(utc_day("timestamp").alias("day"), *fields).distinct()
        readings.repartitionByRange("day", "sensor_id", "timestamp").write.mode("overwrite").partitionBy("day").parquet(archive)
    finally:
        held.unpersist()
    schema = "sensor_id int, timestamp timestamp, temperature double, humidity double, day date"
    return messages.sparkSession.read.schema(schema).parquet(archive).select("day", *fields)


def clean_record_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record topic as an archive fit for analysis, written by day under a fresh folder."""
    work = fresh_dir(spark, "record-archive")
    return archive_records(spread_narrow(read_table(spark, data_dir, "record_messages")), f"{work}/archive", f"{work}/quarantine")


def record_values_inferred(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Record messages as JSON lines with an inferred schema, nested objects as structs.

    Reads the JSON-lines files under ``root``; by default the values of the record topic are written there first.
    """
    if root is None:
        root = fresh_dir(spark, "record-json-lines")
        read_table(spark, data_dir, "record_messages").select(F.col("value").cast("string")).dropna().write.text(root)
    return read_json_inferred(spark, root)
