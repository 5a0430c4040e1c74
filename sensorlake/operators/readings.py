"""Sensor readings: typing prepared text rows and grading them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.grading import air_quality_grade
from sensorlake.functions.parsing import strict_int, truncated_int, wall_clock_epoch_seconds
from sensorlake.schemas import LABEL, MEASUREMENTS, READING_COLUMNS


def cast_readings(df: DataFrame, ts: str = "ts", columns: list[str] | None = None) -> DataFrame:
    """Type the text columns of prepared rows in place.

    ``ts`` (``yyyy-MM-dd HH:mm:ss[.SSS]``, UTC) becomes whole epoch seconds
    (bigint); every other listed column, trimmed, must be an ASCII decimal
    and is truncated toward zero to int. Anything else becomes null.
    """
    columns = columns if columns is not None else MEASUREMENTS + [LABEL]
    typed = {ts: wall_clock_epoch_seconds(F.col(ts))}
    typed.update({c: truncated_int(F.col(c)) for c in columns})
    return df.withColumns(typed)


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``columns`` (all columns by default)."""
    return df.na.drop(how="any", subset=columns)


def select_complete(df: DataFrame, columns: dict[str, Column], required: list[str]) -> DataFrame:
    """Select named expressions and keep only rows where every ``required`` one is non-null.

    Each expression is evaluated once per row. A plain filter over the
    projection would be pushed below it, repeating every parse in the filter
    (and before any repartition); here the typed row is built once, kept by
    a higher-order filter, and unpacked with an explode, which the filter
    cannot be moved below.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])

    def complete(r: Column) -> Column:
        cond = F.lit(True)
        for name in required:
            cond = cond & r[name].isNotNull()
        return cond

    kept = df.select(F.explode(F.filter(F.array(row), complete)).alias("_sl_row"))
    return kept.select(*[F.col(f"_sl_row.{name}").alias(name) for name in columns])


def clean_readings(df: DataFrame) -> DataFrame:
    """Prepared text rows to the typed training table: cast first, then drop incomplete rows.

    Casting first means a bad value removes its row instead of slipping
    through as text. Repeated rows stay.
    """
    typed = {c: F.col(c) for c in df.columns if c not in READING_COLUMNS}
    typed["ts"] = wall_clock_epoch_seconds(F.col("ts"))
    typed.update({c: truncated_int(F.col(c)) for c in MEASUREMENTS + [LABEL]})
    return select_complete(df, typed, READING_COLUMNS)


def label_readings(df: DataFrame, out: str = "grade") -> DataFrame:
    """Add the air-quality grade computed from the text inputs, read as strict integers.

    The integers are selected as columns first: the grade rule uses some
    inputs in two conditions, and each text should be parsed once.
    """
    staged = {f"_sl_int_{c}": strict_int(F.col(c)) for c in MEASUREMENTS}
    graded = df.withColumns(staged).withColumn(
        out, air_quality_grade(**{c: F.col(f"_sl_int_{c}") for c in MEASUREMENTS})
    )
    return graded.drop(*staged)
