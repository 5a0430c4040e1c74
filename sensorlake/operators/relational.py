"""Row-level maps and filters, folds and reductions, top-k and frequency tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.util import as_col


def filter_not_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` is not ``value``; a null is not equal to ``value`` and is kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def filter_contains(df: DataFrame, column: str, phrase: str) -> DataFrame:
    """Rows whose text contains ``phrase`` as a literal, case-sensitive substring."""
    return df.where(F.col(column).contains(phrase))


def filter_non_empty(df: DataFrame, column: str) -> DataFrame:
    """Rows whose text has at least one character; a line of spaces is kept."""
    return df.where(F.length(column) > 0)


def map_values(df: DataFrame, expr: Column, out: str = "value") -> DataFrame:
    """One output value per row."""
    return df.select(expr.alias(out))


def flat_map_values(df: DataFrame, exprs: list[Column], out: str = "value") -> DataFrame:
    """Several output rows per row, one per expression, in order."""
    return df.select(F.explode(F.array(*exprs)).alias(out))


def map_to_array(df: DataFrame, exprs: list[Column], out: str = "pair") -> DataFrame:
    """One list per row holding each expression's value, in order."""
    return df.select(F.array(*exprs).alias(out))


def fold_sum(df: DataFrame, column, identity=0.0, out: str = "total") -> DataFrame:
    """Sum with an identity: no non-null value gives ``identity``, never null."""
    return df.agg(F.coalesce(F.sum(as_col(column)), F.lit(identity)).alias(out))


def fold_product(df: DataFrame, column, out: str = "total") -> DataFrame:
    """Product with identity 1."""
    return df.agg(F.coalesce(F.product(as_col(column)), F.lit(1.0)).alias(out))


def reduce_sum(df: DataFrame, column, out: str = "total") -> DataFrame:
    """Sum without an identity: no non-null value gives null."""
    return df.agg(F.sum(as_col(column)).alias(out))


def sum_count_mean(df: DataFrame, column, names=("total", "n", "mean")) -> DataFrame:
    """Sum, count and mean of the non-null values in one pass (partial, then final aggregation)."""
    c = as_col(column)
    return df.agg(F.sum(c).alias(names[0]), F.count(c).alias(names[1]), F.avg(c).alias(names[2]))


def count_rows(df: DataFrame, out: str = "rows") -> DataFrame:
    """The number of rows, as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias(out))


def count_by_value(df: DataFrame, column: str, out: str = "count") -> DataFrame:
    """Frequency of each value, null being a value of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(out))


def take_ordered(df: DataFrame, n: int, key: Column) -> DataFrame:
    """The ``n`` rows with the smallest ``key``; rows whose key is null are skipped.

    Planned as a per-task top-n followed by a merge (no full sort).
    """
    return df.where(key.isNotNull()).orderBy(key.asc()).limit(n)


def top_k(df: DataFrame, column: str, n: int) -> DataFrame:
    """The ``n`` largest non-null, non-NaN values of ``column``, duplicates kept."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~F.isnan(c)).select(column).orderBy(c.desc()).limit(n)


def pair_with_values(df: DataFrame, out: str, values: list) -> DataFrame:
    """Pair every row with each of a fixed list of values (a cross product with a literal list).

    The list is expanded inside each row, so no join or all-pairs exchange is planned.
    """
    return df.withColumn(out, F.explode(F.array(*[F.lit(v) for v in values])))


def repartition_rows(df: DataFrame, n: int) -> DataFrame:
    """Spread rows over ``n`` partitions; the rows themselves do not change."""
    return df.repartition(n)
