"""Set operations on rows: union, intersection, subtraction and distinct.

The two inputs are tagged with their side and combined once, so each
operation is a single aggregation (partially combined before its shuffle)
instead of a join of both sides; hot keys are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.indexing import replicate_rows

LEFT, RIGHT = "left", "right"


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Both inputs, every occurrence kept; columns matched by name."""
    return a.unionByName(b)


def tag_sides(left: DataFrame, right: DataFrame, side: str = "_sl_side") -> DataFrame:
    """Stack two inputs with a column naming the side each row came from."""
    return left.withColumn(side, F.lit(LEFT)).unionByName(right.withColumn(side, F.lit(RIGHT)))


def intersect_tagged(tagged: DataFrame, side: str = "_sl_side") -> DataFrame:
    """Distinct rows present on both sides of a side-tagged input."""
    keys = [c for c in tagged.columns if c != side]
    return (
        tagged.groupBy(*keys)
        .agg(F.max(F.col(side) == LEFT).alias("_sl_l"), F.max(F.col(side) == RIGHT).alias("_sl_r"))
        .where("_sl_l AND _sl_r")
        .select(*keys)
    )


def subtract_tagged(tagged: DataFrame, side: str = "_sl_side") -> DataFrame:
    """Left rows whose value never occurs on the right, each kept as often as it occurs on the left.

    A value found on the right is removed entirely, however often it occurs;
    rows compare null-safe. Counts are taken per value, then the surviving
    values are expanded back to their multiplicity.
    """
    keys = [c for c in tagged.columns if c != side]
    counts = (
        tagged.groupBy(*keys)
        .agg(
            F.count_if(F.col(side) == LEFT).alias("_sl_n"),
            F.max(F.col(side) == RIGHT).alias("_sl_r"),
        )
        .where((F.col("_sl_n") > 0) & ~F.col("_sl_r"))
        .drop("_sl_r")
    )
    return replicate_rows(counts, "_sl_n")


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs."""
    return intersect_tagged(tag_sides(left, right))


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows absent from the right, left duplicates kept."""
    return subtract_tagged(tag_sides(left, right))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; nulls compare equal to nulls."""
    return df.distinct()
