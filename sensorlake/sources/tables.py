"""Tables stored as one Parquet dataset each under a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_narrow(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it arrives in fewer partitions than there are cores.

    A small file stored as one row group is read by a single task; heavy
    per-row work (JSON parsing, regular expressions) would then run on one
    core. Large inputs already arrive in many splits and pass through
    unchanged, with no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        narrow = df.rdd.getNumPartitions() < cores
    except Exception:  # a remote session exposes no partition count; leave the plan as it is
        return df
    return df.repartition(cores) if narrow else df


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Parquet files at ``path`` read with ``schema``, or None when nothing was written there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.columns  # a remote session looks for the path only now
        return df
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
