"""Random samples and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Names a row of a file for good, however the file is split into tasks.
FILE_ROW = ["_metadata.file_name", "_metadata.row_index"]


# Random keys are whole numbers below the first value; a round of an exact sample counts them in this many parts.
_KEYS, _PARTS = 1 << 52, 1 << 13


def sample_fraction(
    df: DataFrame, fraction: float, seed: int, with_replacement: bool = False, identity: list[str] | None = None
) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli); seeded.

    With ``identity``, columns that tell rows apart (``FILE_ROW`` for rows read
    from files), the same seed keeps the same rows whatever the partitioning.
    Without it, or with replacement, the draw follows the partitions.
    """
    if identity and not with_replacement:
        return df.where(hash_unit(identity, seed) < fraction)
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def sample_exact(df: DataFrame, n: int, seed: int, identity: list[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn uniformly without replacement.

    Every row draws a seeded random key, from ``identity`` as in
    ``sample_fraction``, and the ``n`` smallest keys win. Where they end is found by
    counting: each round counts the keys in equal parts of the range in which
    the last one lies, and goes on in the part that holds it. Rows are neither
    written, sorted nor moved. Rows that draw the same key draw again among themselves.
    """
    return _smallest(df, n, seed, identity, draws=3) if n > 0 else df.limit(0)


def _smallest(df: DataFrame, n: int, seed: int, identity: list[str] | None, draws: int) -> DataFrame:
    key = (hash_unit(identity, seed) if identity else F.rand(seed)) * float(_KEYS)
    keyed = df.withColumn("_sl_key", key.cast("bigint"))
    low, width, wanted = 0, _KEYS, n
    while True:
        width //= _PARTS
        part = F.floor((F.col("_sl_key") - low) / width).cast("int")
        inside = keyed.where(F.col("_sl_key").between(low, low + _PARTS * width - 1))
        counts = dict(map(tuple, inside.groupBy(part.alias("part")).agg(F.count(F.lit(1))).collect()))
        if low == 0 and width * _PARTS == _KEYS and sum(counts.values()) <= n:
            return df
        for part in sorted(counts):
            if counts[part] >= wanted:
                break
            wanted -= counts[part]
        low += part * width
        below = keyed.where(F.col("_sl_key") < low).drop("_sl_key")
        if counts[part] == wanted:
            return keyed.where(F.col("_sl_key") < low + width).drop("_sl_key")
        if width == 1:
            tied = keyed.where(F.col("_sl_key") == low).drop("_sl_key")
            return below.union(_smallest(tied, wanted, seed + 1, identity, draws - 1) if draws else tied.limit(wanted))


def hash_unit(columns: list[str], seed: int):
    """A number in [0, 1) drawn from a seeded 64-bit hash of the given columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)


def hash_split(df: DataFrame, columns: list[str], seed: int, fraction: float) -> tuple[DataFrame, DataFrame]:
    """Split rows into two disjoint, complete sides by a seeded hash of ``columns``.

    A row lands on the first side when its hash falls below ``fraction``; the
    split does not depend on partitioning, so re-reading or recomputing a
    lost partition puts every row on the same side again. Identical rows
    land on the same side.
    """
    tagged = df.withColumn("_sl_u", hash_unit(columns, seed))
    first = tagged.where(F.col("_sl_u") < fraction).drop("_sl_u")
    second = tagged.where(F.col("_sl_u") >= fraction).drop("_sl_u")
    return first, second
