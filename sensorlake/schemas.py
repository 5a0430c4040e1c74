"""Schemas shared by the sensor jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# A reading sent as one JSON object per message, and the Parquet archive of them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.IntegerType(), True),
        T.StructField("temperature", T.DoubleType(), True),
        T.StructField("humidity", T.DoubleType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

# A message topic kept as a folder of files with Kafka's record columns.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Column names inside a batch message, paired with the names our tables use.
BATCH_MESSAGE_COLUMNS = [
    ("timestamp", "ts"),
    ("humidity", "humidity"),
    ("pressure", "pressure"),
    ("monoxyde_carbone", "carbon_monoxide"),
    ("nicotine", "nicotine"),
    ("carbone", "carbon"),
    ("temperature", "temperature"),
    ("air_quality", "air_quality"),
]

# The integer measurements of a reading, in table order.
MEASUREMENTS = ["humidity", "pressure", "carbon_monoxide", "nicotine", "carbon", "temperature"]

# Columns of a prepared (typed) reading, in table order.
READING_COLUMNS = ["ts"] + MEASUREMENTS + ["air_quality"]

# Regression features, in the order the model expects them.
FEATURES = ["ts", "humidity", "pressure", "temperature", "carbon_monoxide", "nicotine", "carbon"]
LABEL = "air_quality"

PREPARED_CSV_SCHEMA = T.StructType(
    [T.StructField("ts", T.TimestampNTZType(), True)]
    + [T.StructField(c, T.IntegerType(), True) for c in MEASUREMENTS + [LABEL]]
)

# The same rows as written, every value text.
PREPARED_TEXT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType(), True) for f in PREPARED_CSV_SCHEMA])
