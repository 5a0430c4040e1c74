"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Every round points the neighbours of each node at the smallest node it
    knows, first the larger neighbours and then the smaller ones. The links of a
    component so become a star around its smallest node in a number of rounds
    that grows with the logarithm of its size. Rounds are stored, so a lost
    executor costs one round at most. Links with a null end or of a node with
    itself are ignored.
    """
    spark = links.sparkSession
    path = fresh_dir(spark, "components")
    ends = links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    state, turn = None, 0
    while True:
        ends.distinct().write.parquet(f"{path}/{turn}")
        edges = spark.read.parquet(f"{path}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("to").alias("component")).union(edges.select("to", "to").distinct())
        state, turn = now, turn + 1
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        large = both.filter(F.col("to") > F.col("node")).join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(F.struct("node", F.col("least").alias("to")), F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("e"))
        ends = small.select("e.*").filter(F.col("node") != F.col("to"))
