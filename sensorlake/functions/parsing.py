"""Text-to-number and time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.util import as_col

# An integer written with ASCII digits and an optional minus, white space around it.
_INTEGER_TEXT = r"^\s*(-?[0-9]+)\s*$"
# A decimal written with ASCII digits; group 1 is its integer part (truncation toward zero).
_DECIMAL_TEXT = r"^\s*(-?[0-9]+)(?:\.[0-9]+)?\s*$"
# The wall-clock text layout of prepared readings: seconds, optionally milliseconds.
_WALL_CLOCK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?$"
_DATE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
_WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSS]X"
# Timestamps count microseconds in 64 bits.
_MOST_MILLIS = (2**63 - 1) // 1000



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _try_int(digits: Column) -> Column:
    # try_cast gives null for '' (no match) and for out-of-range integers, without failing under ANSI mode.
    return digits.try_cast("int")


def strict_int(c) -> Column:
    """The integer a text holds when, trimmed, it is ASCII digits with an optional minus; else null."""
    return _try_int(F.regexp_extract(as_col(c), _INTEGER_TEXT, 1))


def truncated_int(c) -> Column:
    """The integer part of an ASCII decimal text, truncated toward zero; else null.

    ``' 45 '`` gives 45, ``'12.7'`` gives 12, ``'-3.9'`` gives -3, and ``''``,
    ``'x'``, ``'NaN'``, ``'-'`` or full-width digits give null.
    """
    return _try_int(F.regexp_extract(as_col(c), _DECIMAL_TEXT, 1))


def wall_clock_utc(c) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.SSS]`` text, taken as UTC, to an instant; else null."""
    c = as_col(c)
    parsed = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(_WALL_CLOCK_FORMAT))
    return F.when(c.rlike(_WALL_CLOCK_TEXT), parsed)


def wall_clock_epoch_seconds(c) -> Column:
    """Whole epoch seconds of ``yyyy-MM-dd HH:mm:ss[.SSS]`` UTC text, as bigint; else null."""
    return F.unix_seconds(wall_clock_utc(c))


def strict_wall_clock(c) -> Column:
    """A real date and time written ``yyyy-MM-dd`` and ``HH:mm:ss``, joined by a space or ``T``, as ``timestamp_ntz``; else null.

    A fraction of up to six digits may follow; a zone may not.
    """
    c = as_col(c)
    return F.when(c.rlike(_DATE_TIME_TEXT), c.try_cast("timestamp_ntz"))


def utc_day(c) -> Column:
    """The UTC calendar date of an instant (``timestamp``), whatever the session time zone."""
    micros = F.unix_micros(as_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def epoch_millis_to_utc_wall_clock(c) -> Column:
    """Epoch milliseconds to the UTC wall clock as ``timestamp_ntz``; null beyond the range of timestamps."""
    millis = as_col(c).cast("bigint")
    return F.when(millis.between(-_MOST_MILLIS, _MOST_MILLIS), F.timestamp_add("MILLISECOND", millis, _epoch_ntz()))


def epoch_millis_to_instant(c) -> Column:
    """Epoch milliseconds to an instant (``timestamp``); null beyond the range of timestamps."""
    millis = as_col(c).cast("bigint")
    return F.when(millis.between(-_MOST_MILLIS, _MOST_MILLIS), F.timestamp_millis(millis))


def wall_clock_to_epoch_millis(c) -> Column:
    """A UTC wall clock (``timestamp_ntz``) to epoch milliseconds, microseconds truncated."""
    micros = F.timestamp_diff("MICROSECOND", _epoch_ntz(), as_col(c))
    return F.floor(micros / F.lit(1000)).cast("bigint")


def instant_to_utc_wall_clock(c) -> Column:
    """An instant (``timestamp``) to its UTC wall clock as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(as_col(c)), _epoch_ntz())


def iso_utc_micros(c) -> Column:
    """ISO-8601 text of an instant in UTC with microseconds and a ``Z`` zone."""
    wall = instant_to_utc_wall_clock(c)
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))


def day_key(c, fmt: str = "yyyy-MM-dd") -> Column:
    """The day a UTC wall clock is filed under, as text (``yyyy-MM-dd`` or ``dd-MM-yy``)."""
    return F.date_format(F.to_date(as_col(c)), fmt)
