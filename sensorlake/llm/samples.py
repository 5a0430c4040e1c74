"""Bounded, repeatable samples of labelled documents for fitting models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, most_chars: int) -> DataFrame:
    """Text and label of at most ``most`` documents of each class 0 and 1.

    The documents are those whose ids hash lowest, so the sample depends neither
    on partitioning nor on row order. Texts over ``most_chars`` characters are
    left out of the sample (models still score them whole).
    """
    one_each = labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    classes = [one_each.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    chosen = F.broadcast(reduce(DataFrame.union, classes))
    return docs.select("doc_id", "text").filter(F.length("text") <= most_chars).join(chosen, "doc_id")
