"""Word counts and line statistics over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.text import tokens
from sensorlake.sources.files import read_text_lines


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """How often each token occurs over all lines (``word``, ``count``)."""
    words = lines.select(F.explode(tokens(value)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def file_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of each text file under ``root``, where the folder ``path=<name>`` holds the file ``name``."""
    words = read_text_lines(spark, root).select("path", F.explode(tokens("value")).alias("word"))
    return words.groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))


def filtered_word_count(lines: DataFrame, phrase: str, value: str = "value") -> DataFrame:
    """Word counts over only the lines containing ``phrase`` (a literal, case-sensitive substring)."""
    return word_count(lines.where(F.col(value).contains(phrase)), value)


def join_word_counts(lines: DataFrame, phrase: str, value: str = "value") -> DataFrame:
    """Each word of the lines containing ``phrase``: its count there beside its count in all lines.

    One scan and one aggregation: every token carries a flag telling whether
    its line matches, and the two counts are a count and a conditional count
    of the same group. Only words with a phrase count above zero are kept.
    """
    # The flag is computed once per line, before the explode, so long lines are
    # searched once rather than once per token.
    per_line = lines.select(tokens(value).alias("_sl_tokens"), F.col(value).contains(phrase).alias("_sl_hit"))
    flagged = per_line.select(F.explode("_sl_tokens").alias("word"), "_sl_hit")
    counts = flagged.groupBy("word").agg(
        F.count(F.lit(1)).alias("count"), F.count_if("_sl_hit").alias("phrase_count")
    )
    return counts.where(F.col("phrase_count") > 0)


def line_flags(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per line holding only whether the line is non-empty (length above zero)."""
    return lines.select((F.length(value) > 0).alias("non_empty"))


def count_lines(flags: DataFrame) -> DataFrame:
    """All lines and non-empty lines of ``line_flags`` output, in one aggregation."""
    return flags.agg(F.count(F.lit(1)).alias("lines"), F.count_if("non_empty").alias("non_empty"))
