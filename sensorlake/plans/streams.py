"""Bounded runs of the streaming jobs over a data folder's topic files.

Each job streams its topic from the earliest file to the end, stops, and
returns the sink it wrote, read back as a batch table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans.model import train_model
from sensorlake.schemas import RECORD_SCHEMA
from sensorlake.session import fresh_dir
from sensorlake.sources.tables import read_if_exists, read_table, table_path
from sensorlake.streaming import landing

LANDED_SCHEMA = "day date, partition int, offset bigint, value string"
LANDED_COLUMNS = ["day", "partition", "offset", "value"]


def topic_source(spark: SparkSession, data_dir: str, table: str) -> str:
    """A pattern that matches just the table's path: Spark streams it alike whether it is a file or a folder.

    Raises when the table does not exist.
    """
    read_table(spark, data_dir, table)
    path = table_path(data_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def _read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """The sink a run wrote, or an empty table when the run landed nothing."""
    sink = read_if_exists(spark, path, schema)
    return sink if sink is not None else spark.createDataFrame([], schema)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land_raw(spark: SparkSession, data_dir: str, work: str | None = None, topic_dir: str | None = None) -> DataFrame:
    """Land every valid batch message under its arrival day; invalid ones go to a quarantine folder.

    Streams the data folder's ``batch_messages`` table, or ``topic_dir`` (every file in it) when given.
    """
    work = work or fresh_dir(spark, "land-raw")
    source = topic_dir or topic_source(spark, data_dir, "batch_messages")
    _run(
        landing.land_raw_messages(
            spark, source, f"{work}/raw", f"{work}/quarantine", f"{work}/checkpoint"
        )
    )
    return _read_sink(spark, f"{work}/raw", LANDED_SCHEMA).select(*LANDED_COLUMNS)


def latest_per_day(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The last valid batch message of each arrival day."""
    work = work or fresh_dir(spark, "latest-per-day")
    source = topic_source(spark, data_dir, "batch_messages")
    _run(landing.keep_latest_per_day(spark, source, f"{work}/latest", f"{work}/checkpoint"))
    return _read_sink(spark, f"{work}/latest", LANDED_SCHEMA).select(*LANDED_COLUMNS)


def records_to_parquet(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The record topic decoded and appended to a Parquet archive: ``sensor_id, temperature, humidity, timestamp``."""
    work = work or fresh_dir(spark, "record-archive")
    source = topic_source(spark, data_dir, "record_messages")
    _run(landing.archive_records(spark, source, f"{work}/archive", f"{work}/checkpoint"))
    archived = "partition int, offset bigint, " + RECORD_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")
    return _read_sink(spark, f"{work}/archive", archived).select("sensor_id", "temperature", "humidity", "timestamp")


def scored_messages(spark: SparkSession, data_dir: str, model_path: str | None = None, work: str | None = None) -> DataFrame:
    """Every complete reading of the batch topic with the saved model's prediction (trained first when no path is given)."""
    work = work or fresh_dir(spark, "scored-messages")
    path = model_path or train_model(spark, data_dir).model_path
    source = topic_source(spark, data_dir, "batch_messages")
    _run(landing.score_messages(spark, source, path, f"{work}/predictions", f"{work}/checkpoint"))
    columns = "day date, partition int, offset bigint, row_index int, air_quality int, prediction double"
    return _read_sink(spark, f"{work}/predictions", columns).select("partition", "offset", "row_index", "air_quality", "prediction")
