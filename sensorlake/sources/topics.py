"""Message topics kept as folders of files with Kafka's record layout.

A topic folder holds Parquet files with the columns ``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``.
Readers see the same columns as Spark's Kafka source, so everything after the
source is identical for a broker and for a folder. ``(topic, partition,
offset)`` names one message; a message landed twice appears as identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.indexing import index_within_groups
from sensorlake.session import scratch_dir
from sensorlake.sources.tables import read_if_exists
from sensorlake.schemas import TOPIC_SCHEMA


def read_topic(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """All messages of a topic folder (batch). ``glob`` selects files inside the folder."""
    reader = spark.read.schema(TOPIC_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def stream_topic(
    spark: SparkSession, path: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A topic folder as a stream, from its earliest file; new files arrive as new micro-batches."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """A Kafka topic as a stream from its earliest offset, with the same columns as a topic folder.

    Needs Spark's Kafka connector on the classpath; credentials and other
    client settings pass through ``options`` (``kafka.``-prefixed keys).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .options(**options)
    )
    return reader.load().select(*TOPIC_SCHEMA.fieldNames())


LOG_END = "_log_end"  # hidden from topic readers: Spark skips names starting with "_"


def next_offsets(spark: SparkSession, topic_dir: str) -> DataFrame | None:
    """The next free offset of every partition of a topic folder (``partition, _sl_next``); None when empty.

    Publishing keeps a small log of each partition's end offset beside the
    messages, so this reads a handful of rows, not the topic. A topic written
    by other means is scanned once for its largest offsets.
    """
    log = read_if_exists(spark, f"{topic_dir.rstrip('/')}/{LOG_END}", "partition int, next_offset bigint")
    if log is not None:
        return log.groupBy("partition").agg(F.max("next_offset").alias("_sl_next"))
    current = read_if_exists(spark, topic_dir, TOPIC_SCHEMA)
    if current is None:
        return None
    return current.groupBy("partition").agg((F.max("offset") + 1).alias("_sl_next"))


def append_to_topic(
    messages: DataFrame,
    topic_dir: str,
    topic: str,
    partitions: int,
    value: Column,
    identity: list[str],
    key: Column | None = None,
    order_cols: list[str] | None = None,
    published_at=None,
    receipts: str | None = None,
) -> DataFrame:
    """Append messages to a topic folder, numbering offsets per partition after the existing ones.

    A keyed message goes to ``pmod(hash(key), partitions)``, so one sensor's
    messages stay in order in one partition; a keyless one is spread by a
    hash of its ``identity``, the columns that tell messages apart. ``order_cols`` fix the
    offset order within a partition; ties follow the identity.

    Only identities, keys and order columns are sorted and numbered. The offsets then join the
    messages, whose text is built and written once. End offsets are logged before that: a stopped publish
    leaves a gap, never an offset used twice. With ``receipts``, a table of identities with their
    ``partition`` and ``offset`` is left in that folder. Returns the whole topic folder as a lazy
    read. ``published_at`` sets the broker time of every message (default: the query's current time).
    """
    spark = messages.sparkSession
    key_text = key.cast("string") if key is not None else F.lit(None).cast("string")
    by_identity = F.xxhash64(*identity)
    spread = F.when(key_text.isNotNull(), F.xxhash64(key_text.cast("binary"))).otherwise(by_identity)
    order = [c for c in order_cols or [] if c not in identity]
    narrow = messages.select(*identity, *order, F.pmod(spread, F.lit(partitions)).cast("int").alias("partition"))
    with scratch_dir(spark, "publish") as scratch:
        numbered = index_within_groups(narrow, ["partition"], [*(order_cols or []), *identity], "_sl_idx", folder=f"{scratch}/rows")
        # One row per partition: fixed before writing, so the offsets and the end-offset log agree.
        current = next_offsets(spark, topic_dir)
        known = [(r.partition, r._sl_next) for r in current.collect()] if current is not None else []
        free = F.broadcast(spark.createDataFrame(known, "partition int, _sl_next bigint"))
        offset = (F.coalesce("_sl_next", F.lit(0)) + F.col("_sl_idx")).cast("bigint").alias("offset")
        placed_at = receipts or f"{scratch}/offsets"
        numbered.join(free, "partition", "left").select(*identity, "partition", offset).write.parquet(placed_at)
        placed = spark.read.parquet(placed_at)
        ends = placed.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
        ends.write.mode("append").parquet(f"{topic_dir.rstrip('/')}/{LOG_END}")
        texts = messages.select(*identity, key_text.cast("binary").alias("key"), value.cast("string").cast("binary").alias("value"))
        texts.join(placed, identity).select(
            "key",
            "value",
            F.lit(topic).alias("topic"),
            "partition",
            "offset",
            (F.lit(published_at) if published_at is not None else F.current_timestamp()).alias("timestamp"),
            F.lit(0).alias("timestampType"),
        ).write.mode("append").parquet(topic_dir)
    return read_topic(spark, topic_dir)
