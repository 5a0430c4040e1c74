"""Streams over message topics.

A job's ``source`` is a topic folder or a streaming DataFrame with Kafka's record
columns, such as ``stream_kafka_topic`` gives. Each job returns its
``StreamingQuery``. Bounded runs use ``trigger(availableNow=True)``: they process what
is in the topic and stop. A checkpoint records what was processed, and every
write is idempotent, so a restart neither loses nor duplicates a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.json_checks import is_json_document, message_text
from sensorlake.functions.parsing import utc_day, wall_clock_to_epoch_millis
from sensorlake.operators.messages import parse_records, unpack_column_json
from sensorlake.operators.regression import load_model, score
from sensorlake.schemas import FEATURES
from sensorlake.sources.tables import spread_narrow
from sensorlake.sources.topics import stream_topic
from sensorlake.streaming.sinks import append_batch, offset_log, run_name, write_new_messages

TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def _stream(spark: SparkSession, source: str | DataFrame, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    return source if isinstance(source, DataFrame) else stream_topic(spark, source, glob, max_files)


def record_stream(spark: SparkSession, source: str | DataFrame, glob: str | None = None) -> DataFrame:
    """Record messages of a topic as a stream of typed readings, from the earliest one.

    Columns: the message identity (``topic, partition, offset, timestamp``)
    and ``sensor_id, temperature, humidity, timestamp`` decoded with the
    record schema, plus ``malformed``; the broker time is kept as ``broker_time``.
    """
    stream = _stream(spark, source, glob).withColumnRenamed("timestamp", "broker_time")
    return parse_records(stream.select("topic", "partition", "offset", "broker_time", "value"))


def _start(df: DataFrame, checkpoint: str, write_batch, once: bool, output_mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def land_raw_messages(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    quarantine: str,
    checkpoint: str,
    glob: str | None = None,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """File every valid message under its arrival day; set invalid ones aside unchanged.

    Valid means UTF-8 text holding one complete JSON document. The day is
    the UTC date of the message's broker time, so a late message lands
    under the later day. The sink (``day, partition, offset, value``) is
    partitioned by day; every message of a day is kept, each once. The
    quarantine is partitioned in the same way.
    """
    run = run_name(spark, checkpoint)

    def write(rows: DataFrame, name: str) -> None:
        valid = rows.where("_sl_valid").select("day", "partition", "offset", message_text(F.col("value")).alias("value"))
        append_batch(valid, sink, name, by_day=True)
        append_batch(rows.where("not _sl_valid").select("day", *TOPIC_COLUMNS), quarantine, name, by_day=True)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        checked = {"day": utc_day("timestamp"), "_sl_valid": is_json_document(message_text(F.col("value")))}
        rows = spread_narrow(batch.select(*TOPIC_COLUMNS)).withColumns(checked)
        write_new_messages(rows, run, epoch, offset_log(sink), write)

    return _start(_stream(spark, source, glob, max_files_per_trigger), checkpoint, write_batch, once)


def keep_latest_per_day(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    glob: str | None = None,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep, per arrival day, only the valid message with the greatest (time, partition, offset).

    A streaming aggregation holds one message per day in its state and, in
    update mode, emits only the days a micro-batch touched; those day
    folders are overwritten, the others stay. Out-of-order input and
    restarts give the same final result.
    """
    stream = _stream(spark, source, glob, max_files_per_trigger)
    text = message_text(F.col("value"))
    valid = stream.where(is_json_document(text)).select(
        utc_day("timestamp").alias("day"),
        F.struct("timestamp", "partition", "offset", text.alias("value")).alias("m"),
    )
    latest = valid.groupBy("day").agg(F.max("m").alias("m"))

    def write_batch(batch: DataFrame, _epoch: int) -> None:
        rows = batch.select("day", "m.partition", "m.offset", "m.value", "m.timestamp")
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(sink)
        )

    return _start(latest, checkpoint, write_batch, once, output_mode="update")


def archive_records(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    glob: str | None = None,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Decode record messages with the record schema and append them to a Parquet archive.

    Every distinct message gives one row (``partition, offset`` and the four
    reading columns); a malformed value gives a row of nulls. Producer
    retries at other offsets stay.
    """

    run = run_name(spark, checkpoint)

    def write(rows: DataFrame, name: str) -> None:
        append_batch(rows.drop("topic", "malformed"), sink, name)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        parsed = parse_records(spread_narrow(batch.select("topic", "partition", "offset", "value")))
        write_new_messages(parsed, run, epoch, offset_log(sink), write)

    return _start(_stream(spark, source, glob, max_files_per_trigger), checkpoint, write_batch, once)


def score_messages(
    spark: SparkSession,
    source: str | DataFrame,
    model_path: str,
    sink: str,
    checkpoint: str,
    glob: str | None = None,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Predict the air quality of every reading in a stream of batch messages and append the predictions.

    Readings lacking one of the model's features are left out. The sink (``day,
    partition, offset, row_index, air_quality, prediction``) is partitioned by
    arrival day and holds each reading once, also after a restart. Raises
    ``FileNotFoundError`` before the stream starts when no model is at ``model_path``.
    """
    model = load_model(model_path)
    run = run_name(spark, checkpoint)

    def write(messages: DataFrame, name: str) -> None:
        readings = unpack_column_json(spread_narrow(messages), id_cols=["day", "partition", "offset"])
        seconds = F.floor(wall_clock_to_epoch_millis("ts") / 1000)
        scored = score(model, readings.withColumn("ts", seconds).dropna(subset=FEATURES))
        append_batch(scored.select("day", "partition", "offset", "row_index", "air_quality", "prediction"), sink, name, by_day=True)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        messages = batch.select(utc_day("timestamp").alias("day"), "topic", "partition", "offset", "value")
        write_new_messages(messages, run, epoch, offset_log(sink), write)

    return _start(_stream(spark, source, glob, max_files_per_trigger), checkpoint, write_batch, once)
