"""The air-quality grade of a reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.util import as_col


def air_quality_grade(
    humidity="humidity",
    pressure="pressure",
    carbon_monoxide="carbon_monoxide",
    nicotine="nicotine",
    carbon="carbon",
    temperature="temperature",
) -> Column:
    """Grade a reading 0 to 6; the most severe matching condition wins.

    carbon monoxide present gives 6; carbon with temperature above 30 gives 5;
    carbon gives 4; nicotine gives 3; humidity above 80 with pressure above
    1080 gives 2; humidity above 40 with pressure at most 1080 gives 1;
    anything else gives 0. Humidity 41 to 80 above 1080 hPa is therefore 0.
    A null input makes each condition that uses it false, so the grade is
    never null.
    """
    h, p, m, n, c, t = (
        as_col(x) for x in (humidity, pressure, carbon_monoxide, nicotine, carbon, temperature)
    )

    def holds(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    return (
        F.when(holds(m == 1), 6)
        .when(holds((c == 1) & (t > 30)), 5)
        .when(holds(c == 1), 4)
        .when(holds(n == 1), 3)
        .when(holds((h > 80) & (p > 1080)), 2)
        .when(holds((h > 40) & (p <= 1080)), 1)
        .otherwise(0)
        .cast("int")
    )
