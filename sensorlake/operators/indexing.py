"""Row numbering and row replication that stay balanced when one group holds most rows.

A window partitioned by a group key sends the whole group to one task. These
helpers instead range-partition the rows over many tasks, number them inside
each task, and add a small per-task offset table; they never gather a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import fresh_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def index_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list,
    index_col: str = "index",
    partitions: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Add ``index_col``: 0, 1, 2, ... within each group, following ``order_cols``.

    Rows are range-partitioned on (group, order) so a hot group spreads over
    many tasks. Each task numbers its rows; a table with one row per (task,
    group) pair -- at most tasks + groups rows, broadcast by Spark only while small --
    gives each task the count of earlier rows of the group. Ties in ``order_cols``
    are numbered in any order.

    The numbered rows are written once as Parquet to ``folder``, by default a fresh one under
    the shared checkpoint root, and read back: range bounds come from
    sampling, so the offset table and the rows must come from one
    materialized numbering. The offset table then reads only three narrow
    columns, and a lost executor recomputes nothing upstream.
    """
    n = _partitions(df, partitions)
    keys = [F.col(c) if isinstance(c, str) else c for c in list(group_cols) + list(order_cols)]
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = (
        ordered.withColumn("_sl_id", F.monotonically_increasing_id())
        .withColumn("_sl_task", F.shiftright("_sl_id", _POSITION_BITS))
        .withColumn("_sl_pos", F.col("_sl_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .drop("_sl_id")
    )
    spark = df.sparkSession
    folder = folder or fresh_dir(spark, "row-index")
    tagged.write.parquet(folder)
    tagged = spark.read.parquet(folder)
    runs = tagged.groupBy("_sl_task", *group_cols).agg(
        F.min("_sl_pos").alias("_sl_first"), F.count(F.lit(1)).alias("_sl_rows")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_sl_task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    runs = runs.withColumn("_sl_base", F.coalesce(F.sum("_sl_rows").over(earlier), F.lit(0))).drop("_sl_rows")
    runs = runs.select(
        F.col("_sl_task").alias("_sl_r_task"),
        *[F.col(c).alias(f"_sl_r_{i}") for i, c in enumerate(group_cols)],
        "_sl_first",
        "_sl_base",
    )
    # Null-safe on the group columns: a null group is a group of its own.
    cond = F.col("_sl_task") == F.col("_sl_r_task")
    for i, c in enumerate(group_cols):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_sl_r_{i}"))
    joined = tagged.join(runs, cond, "inner")
    return joined.withColumn(
        index_col, (F.col("_sl_base") + F.col("_sl_pos") - F.col("_sl_first")).cast("bigint")
    ).drop("_sl_task", "_sl_pos", "_sl_first", "_sl_base", "_sl_r_task", *[f"_sl_r_{i}" for i in range(len(group_cols))])


def replicate_rows(df: DataFrame, count_col: str, chunk: int = 4096, partitions: int | None = None) -> DataFrame:
    """Repeat each row ``count_col`` times (the column is dropped).

    Counts are cut into chunks of at most ``chunk`` copies and the chunks are
    spread round-robin before they are expanded, so a row repeated a billion
    times is expanded by every task, never held as one array.
    """
    n = _partitions(df, partitions)
    cnt = F.col(count_col).cast("bigint")
    chunks = df.where(cnt > 0).withColumn(
        "_sl_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((cnt - 1) / chunk).cast("bigint")))
    )
    sizes = chunks.withColumn(
        "_sl_size", F.least(F.lit(chunk).cast("bigint"), cnt - F.col("_sl_chunk") * chunk)
    ).repartition(n)
    out = sizes.withColumn("_sl_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_sl_size"))))
    return out.drop("_sl_chunk", "_sl_size", "_sl_copy", count_col)
