"""Versioned tables on plain Parquet: every overwrite is a new, numbered, readable snapshot.

Layout under a root folder: ``snapshot_version=<n>/`` holds the rows of
version ``n`` (numbered from 0), and ``_versions/`` is a small log with one
row per committed version, appended only after that version's files are
committed. A version is readable once it is in the log, even when it holds
no rows. One writer at a time is assumed; there are no transactions beyond
Spark's own file commit.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sensorlake.sources.tables import read_if_exists

VERSION_COL = "snapshot_version"


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_COL}={version}"


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers, ascending; empty when nothing was written."""
    log = read_if_exists(spark, _log(root), "version int")
    if log is None:
        return []
    return sorted(r.version for r in log.select("version").distinct().collect())


def write_snapshot(df: DataFrame, root: str, name: str | None = None) -> int:
    """Write ``df`` as the next version of the table at ``root``; return its number.

    The rows are written as snappy-compressed Parquet into a new version
    folder; older versions stay untouched. A folder left by a stopped write is
    passed over, so its number is never used. With ``name``, the table is
    registered (or refreshed) in the session catalog for SQL.
    """
    spark = df.sparkSession
    versions = snapshot_versions(spark, root)
    version = versions[-1] + 1 if versions else 0
    writer = df.write.mode("errorifexists").option("compression", "snappy")
    while True:
        try:
            writer.parquet(version_path(root, version))
            break
        except AnalysisException as err:
            if err.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            version += 1
    spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(_log(root))
    if name:
        register_snapshots(spark, name, root, version)
    return version


def register_snapshots(spark: SparkSession, name: str, root: str, version: int | None = None) -> None:
    """Register all versions as the catalog table ``name``, partitioned by ``snapshot_version``."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=root, source="parquet")
        spark.sql("ALTER TABLE IDENTIFIER(:t) RECOVER PARTITIONS", args={"t": name})
    elif version is not None:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:t) ADD IF NOT EXISTS PARTITION ({VERSION_COL} = {int(version)})",
            args={"t": name},
        )
    spark.catalog.refreshTable(name)


def _resolve(spark: SparkSession, root: str, version: int | None) -> int:
    versions = snapshot_versions(spark, root)
    if not versions:
        raise ValueError(f"no snapshot has been written at {root}")
    if version is None:
        return versions[-1]
    if version not in versions:
        raise ValueError(f"version {version} of {root} was never written; versions are {versions}")
    return version


def read_snapshot(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The table at ``version`` (the latest when None), read with that version's own schema.

    Raises when the version was never written, instead of returning no rows.
    """
    return spark.read.parquet(version_path(root, _resolve(spark, root, version)))


def sql_snapshot_count(spark: SparkSession, name: str, root: str, version: int | None = None) -> DataFrame:
    """``SELECT COUNT(*)`` over the named table at one version; the version filter prunes folders."""
    v = _resolve(spark, root, version)
    return spark.sql(
        f"SELECT COUNT(*) AS num_records FROM IDENTIFIER(:t) WHERE {VERSION_COL} = :v",
        args={"t": name, "v": v},
    )
