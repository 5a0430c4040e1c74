"""Carry whole rows through an operator on their text, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns in ``row``. The text, by far the largest part, is there once."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.struct(*(others or [F.lit(0).alias("none")])).alias("row"), "text")


def unpacked(rows: DataFrame, columns: list[str], *added: Column | str) -> DataFrame:
    """The ``columns`` that ``packed`` rows had, in their order, and those ``added``."""
    return rows.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns), *added)
