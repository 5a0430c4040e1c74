"""The sensor jobs run as one: publish, land, prepare, train and score.

1. Grade the prepared rows and publish them as batch messages to a topic folder.
2. Stream the topic and land every valid message under its arrival day.
3. Prepare every landed day: unpack the messages into daily CSV folders.
4. Train the air-quality model on the prepared CSV.
5. Score every clean prepared reading with the reloaded model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import regression as reg
from sensorlake.operators.messages import unpack_column_json
from sensorlake.operators.readings import clean_readings
from sensorlake.plans.model import train_from_rows
from sensorlake.plans.prepared import publish_batch_messages
from sensorlake.plans.streams import land_raw
from sensorlake.schemas import READING_COLUMNS
from sensorlake.session import fresh_dir
from sensorlake.sinks import write_daily_csv
from sensorlake.sources.files import read_csv_strings


def prepare_landed_days(landed: DataFrame, root: str) -> None:
    """Unpack landed raw messages (``day, partition, offset, value``) into daily prepared CSV folders."""
    readings = unpack_column_json(landed, id_cols=("day", "partition", "offset"))
    write_daily_csv(readings.select("day", *READING_COLUMNS), root)


def sensor_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every sensor job in turn from ``prepared_rows`` and return the scored readings."""
    work = fresh_dir(spark, "sensor-end-to-end")
    publish_batch_messages(spark, data_dir, topic_dir=f"{work}/topic")
    landed = land_raw(spark, data_dir, work=f"{work}/landing", topic_dir=f"{work}/topic")
    prepare_landed_days(landed, f"{work}/prepared")
    prepared_text = read_csv_strings(spark, f"{work}/prepared")
    trained = train_from_rows(prepared_text, f"{work}/training")
    model = reg.load_model(trained.model_path)
    clean = clean_readings(prepared_text).select("day", *READING_COLUMNS)
    return reg.score(model, clean)
