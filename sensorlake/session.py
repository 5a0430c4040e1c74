"""Session helpers: shared work folders for jobs that write.

Jobs that write intermediate or final files put them under the folder named by
``spark.checkpoint.dir``: on a cluster this is shared storage every executor
sees. Only when the setting is absent and Spark runs in local mode does a job
create a folder of its own, the way tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset on a
    local master, a private folder is created and registered as the
    checkpoint directory; on a cluster an unset value is an error, because a
    machine-local folder would be invisible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getConf().get(CHECKPOINT_KEY, None)
        if not root and context.getCheckpointDir():
            # getCheckpointDir returns a per-application subfolder; its parent
            # is the shared folder that was set.
            root = context.getCheckpointDir().rsplit("/", 1)[0]
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local") or context is None:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; jobs that write need a shared folder on a cluster"
        )
    root = tempfile.mkdtemp(prefix="sensorlake-")
    context.setCheckpointDir(root)
    return root


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder for one run of ``job`` under the shared root.

    The folder is never removed by the library: DataFrames returned by a job
    read from it lazily and must outlive the call.
    """
    root = checkpoint_root(spark)
    path = f"{root}/{job}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/"):
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


@contextmanager
def scratch_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder for tables that nothing needs after the ``with`` block, where it is removed.

    A remote session can't remove files, so there the folder stays.
    """
    path = fresh_dir(spark, job)
    try:
        yield path
    finally:
        context = _context(spark)
        if context is not None:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
