"""Tokens of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.util import as_col

# A token is a maximal run of characters that are not white space. White space
# is U+0009-U+000D, U+001C-U+001F, U+0085 and every Unicode space, line or
# paragraph separator (no-break space included): Java's Unicode \s plus
# U+001C-U+001F, the same set as Python's str.split().
TOKEN_PATTERN = r"(?U)[^\s\x{1C}-\x{1F}]+"


def tokens(text) -> Column:
    """The whitespace-separated tokens of a text column; case and punctuation kept."""
    return F.regexp_extract_all(as_col(text), F.lit(TOKEN_PATTERN), 0)
