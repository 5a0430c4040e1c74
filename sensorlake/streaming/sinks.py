"""Writes of micro-batches that put every message into a sink once.

A stopped micro-batch is run again, and a topic may carry copies of a message. Beside
each sink lies a log of the offsets written so far: one bitmap for every 32,768
offsets of a topic partition. What is new in a micro-batch is read from
that log, never from the sink. Rows and log entries are filed under the name of
their micro-batch, so a second run of it replaces what the first one left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources.tables import read_if_exists

BATCH = "batch_id"
MESSAGE = ["topic", "partition", "offset"]
_RANGE = ["topic", "partition", "_sl_range"]
_LOG_SCHEMA = f"topic string, partition int, _sl_range bigint, _sl_written binary, {BATCH} string"


def run_name(spark: SparkSession, checkpoint: str) -> str:
    """A name that belongs to a stream's ``checkpoint``; a new checkpoint never repeats an older one's."""
    path = f"{checkpoint.rstrip('/')}/writer"
    for _ in range(2):
        known = read_if_exists(spark, path, "name string")
        name = known.agg(F.min("name")).first()[0] if known is not None else None
        if name:
            return name
        spark.createDataFrame([(f"run{uuid.uuid4().hex[:12]}",)], "name string").write.mode("append").parquet(path)
    raise RuntimeError(f"cannot keep the stream's name in {path}")


def offset_log(sink: str) -> str:
    return f"{sink.rstrip('/')}/_offsets"  # hidden from the sink's readers by its first character


def write_new_messages(rows: DataFrame, run: str, epoch: int, log: str, write: Callable[[DataFrame, str], None]) -> None:
    """Hand those ``rows`` to ``write`` whose messages no other micro-batch has written, then log their offsets.

    ``rows`` has one row for each message, named by ``topic, partition, offset``; copies count
    once. ``write`` also gets the name of the micro-batch.
    """
    spark = rows.sparkSession
    name = f"{run}-{epoch:09d}"
    place = F.bitmap_bit_position("offset")
    new = rows.dropDuplicates(MESSAGE).withColumn("_sl_range", F.bitmap_bucket_number("offset"))
    log_rows = read_if_exists(spark, log, _LOG_SCHEMA)
    if log_rows is not None:
        written = log_rows.where(F.col(BATCH) != name).groupBy(*_RANGE).agg(F.bitmap_or_agg("_sl_written").alias("_sl_written"))
        byte = F.conv(F.hex(F.substring("_sl_written", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        bit = F.getbit(byte, (place % 8).cast("int"))
        new = new.join(written, _RANGE, "left").where(F.coalesce(bit, F.lit(0)) == 0).drop("_sl_written")
    new = new.persist()
    try:
        write(new.drop("_sl_range"), name)
        entries = new.groupBy(*_RANGE).agg(F.bitmap_construct_agg(place).alias("_sl_written"))
        entries.write.mode("overwrite").parquet(f"{log}/{BATCH}={name}")
    finally:
        new.unpersist()


def append_batch(rows: DataFrame, sink: str, name: str, by_day: bool = False) -> None:
    """Add the rows of micro-batch ``name`` to a Parquet folder, under their ``day`` if asked for."""
    if by_day:
        writer = rows.withColumn(BATCH, F.lit(name)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day", BATCH).parquet(sink)
    else:
        rows.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/{BATCH}={name}")
