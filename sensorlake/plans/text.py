"""Jobs over ``text_lines``: lines of plain-text field notes (``line_id, path, value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import text as text_ops
from sensorlake.operators.relational import repartition_rows
from sensorlake.session import fresh_dir
from sensorlake.sources.tables import read_table, spread_narrow

LINES = "text_lines"
PHRASE = "There are"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word occurs across all text lines."""
    return text_ops.word_count(spread_narrow(lines(spark, data_dir).select("value")))


# Token = maximal run of characters outside the white-space set (see sensorlake.functions.text).
_TOKEN_RE2 = (
    r"[^\x{9}-\x{D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)
WORD_COUNTS_SQL = (
    "SELECT word, COUNT(*) AS count FROM (SELECT unnest(regexp_extract_all(value, '"
    + _TOKEN_RE2 + "')) AS word FROM text_lines) GROUP BY word"
)


def phrase_word_counts(spark: SparkSession, data_dir: str, phrase: str = PHRASE) -> DataFrame:
    """Words of the lines containing ``phrase``: count in those lines beside count in all lines."""
    return text_ops.join_word_counts(spread_narrow(lines(spark, data_dir).select("value")), phrase).select(
        "word", "count", "phrase_count"
    )


PHRASE_WORD_COUNTS_SQL = (
    "WITH t AS (SELECT unnest(regexp_extract_all(value, '" + _TOKEN_RE2 + "')) AS word,\n"
    "  contains(value, 'There are') AS hit FROM text_lines)\n"
    "SELECT word, COUNT(*) AS count, COUNT(*) FILTER (WHERE hit) AS phrase_count FROM t\n"
    "GROUP BY word HAVING COUNT(*) FILTER (WHERE hit) > 0"
)


def line_stats(spark: SparkSession, data_dir: str, partitions: int = 10) -> DataFrame:
    """Spread the lines over ``partitions``, cache them, and count all and non-empty lines.

    Each line is reduced to its emptiness flag before it is spread, so the
    shuffle and the cache hold one byte per line, not the text; the number
    of rows is unchanged. Both counts come from one aggregation over the
    cached rows, and the cache is released before returning. The counts do
    not depend on ``partitions``.
    """
    spread = repartition_rows(text_ops.line_flags(lines(spark, data_dir)), partitions).cache()
    try:
        counts = text_ops.count_lines(spread).first()
    finally:
        spread.unpersist()
    return spark.createDataFrame([(counts.lines, counts.non_empty)], "lines bigint, non_empty bigint")


LINE_STATS_SQL = """
SELECT COUNT(*) AS lines, COUNT(*) FILTER (WHERE length(value) > 0) AS non_empty FROM text_lines
"""


def phrase_line_word_counts(spark: SparkSession, data_dir: str, phrase: str = PHRASE) -> DataFrame:
    """Word counts over only the lines containing ``phrase``; the filter runs before tokenizing."""
    return text_ops.filtered_word_count(spread_narrow(lines(spark, data_dir).select("value")), phrase)


PHRASE_LINE_WORD_COUNTS_SQL = (
    "SELECT word, COUNT(*) AS count FROM (SELECT unnest(regexp_extract_all(value, '"
    + _TOKEN_RE2 + "')) AS word FROM text_lines WHERE contains(value, 'There are')) GROUP BY word"
)


def write_text_files(lines: DataFrame, root: str) -> None:
    """Write text lines (``path``, ``value``) as plain text, in a folder ``path=<name>`` for each file."""
    lines.select("path", "value").write.partitionBy("path").text(root)


def file_word_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """How often each word occurs in each text file under ``root`` (default: the text lines, written as files first)."""
    if root is None:
        root = fresh_dir(spark, "text-files")
        write_text_files(lines(spark, data_dir), root)
    return text_ops.file_word_count(spark, root)


FILE_WORD_COUNTS_SQL = (
    "SELECT path, word, COUNT(*) AS count FROM (SELECT path, unnest(regexp_extract_all(value, '"
    + _TOKEN_RE2 + "')) AS word FROM text_lines) GROUP BY path, word"
)
