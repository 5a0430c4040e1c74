"""Jobs over ``order_rows``: the orders CSV with every column as text.

Set operations compare the customers of one purchase year with another.
Both sides come from one scan: each row is tagged with its side, so every
operation is a single aggregation combined per task before its shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.parsing import utc_day, wall_clock_utc
from sensorlake.operators import sets
from sensorlake.operators.snapshots import read_snapshot, sql_snapshot_count, write_snapshot
from sensorlake.session import fresh_dir
from sensorlake.sources.tables import read_table

ORDERS = "order_rows"
COLUMNS = ["order_id", "customer_id", "status", "purchased_at", "approved_at", "shipped_at", "delivered_at", "promised_at"]


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDERS)


def _year_sides(spark: SparkSession, data_dir: str, left: str, right: str) -> DataFrame:
    """``customer_id`` and the side of each order purchased in year ``left`` or ``right``."""
    bought = F.col("purchased_at")
    side = F.when(bought.startswith(f"{left}-"), F.lit(sets.LEFT)).when(
        bought.startswith(f"{right}-"), F.lit(sets.RIGHT)
    )
    either = bought.startswith(f"{left}-") | bought.startswith(f"{right}-")  # pushed into the scan
    return orders(spark, data_dir).where(either).select("customer_id", side.alias("_sl_side"))


def customers_of_both_years_all(spark: SparkSession, data_dir: str, left: str = "2024", right: str = "2025") -> DataFrame:
    """Customer ids of ``left``-year orders followed by those of ``right``-year orders, every occurrence kept.

    The two sides are disjoint filters of one table, so their union is the
    scan with either filter.
    """
    return _year_sides(spark, data_dir, left, right).select("customer_id")


CUSTOMERS_UNION_ALL_SQL = """
SELECT customer_id FROM order_rows WHERE purchased_at LIKE '2024-%'
UNION ALL
SELECT customer_id FROM order_rows WHERE purchased_at LIKE '2025-%'
"""


def customers_in_both_years(spark: SparkSession, data_dir: str, left: str = "2024", right: str = "2025") -> DataFrame:
    """Distinct customers who ordered both in ``left`` and in ``right``."""
    return sets.intersect_tagged(_year_sides(spark, data_dir, left, right))


CUSTOMERS_INTERSECT_SQL = """
SELECT customer_id FROM order_rows WHERE purchased_at LIKE '2024-%'
INTERSECT
SELECT customer_id FROM order_rows WHERE purchased_at LIKE '2025-%'
"""


def customers_lost_after_year(spark: SparkSession, data_dir: str, left: str = "2024", right: str = "2025") -> DataFrame:
    """``left``-year order customer ids of customers with no ``right``-year order, duplicates kept."""
    return sets.subtract_tagged(_year_sides(spark, data_dir, left, right))


CUSTOMERS_SUBTRACT_SQL = """
SELECT customer_id FROM order_rows
WHERE purchased_at LIKE '2024-%'
  AND customer_id NOT IN (SELECT customer_id FROM order_rows WHERE purchased_at LIKE '2025-%')
"""


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct order row; text compares exactly, nulls equal nulls."""
    return sets.distinct_rows(orders(spark, data_dir).select(*COLUMNS))


DISTINCT_ORDERS_SQL = "SELECT DISTINCT " + ", ".join(COLUMNS) + " FROM order_rows"


def write_order_versions(spark: SparkSession, data_dir: str, root: str, name: str) -> list[int]:
    """Save the orders as the named versioned table twice: every row, then ten rows."""
    rows = orders(spark, data_dir).select(*COLUMNS)
    first = write_snapshot(rows, root, name)
    second = write_snapshot(rows.limit(10), root, name)
    return [first, second]


def snapshot_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two versions of the orders table and count each by reader and by SQL.

    Raises when the two counts of a version disagree.
    """
    root = fresh_dir(spark, "order-snapshots")
    name = f"order_snapshots_{uuid.uuid4().hex[:8]}"
    out = []
    for v in write_order_versions(spark, data_dir, root, name):
        reader = read_snapshot(spark, root, v).count()
        sql = sql_snapshot_count(spark, name, root, v).first().num_records
        if reader != sql:
            raise RuntimeError(f"version {v}: reader counts {reader}, SQL counts {sql}")
        out.append((v, reader, sql))
    return spark.createDataFrame(out, "version int, reader_count bigint, sql_count bigint")


SNAPSHOT_ORDER_VERSIONS_SQL = """
SELECT 0 AS version, COUNT(*) AS reader_count, COUNT(*) AS sql_count FROM order_rows
UNION ALL
SELECT 1, LEAST(COUNT(*), 10), LEAST(COUNT(*), 10) FROM order_rows
"""


def order_snapshot(spark: SparkSession, data_dir: str, version: int | None = 0) -> DataFrame:
    """The versioned orders table as of ``version`` (None for the latest)."""
    root = fresh_dir(spark, "order-snapshots")
    write_order_versions(spark, data_dir, root, f"order_snapshots_{uuid.uuid4().hex[:8]}")
    return read_snapshot(spark, root, version)


ORDER_SNAPSHOT_SQL = "SELECT " + ", ".join(COLUMNS) + " FROM order_rows"


def order_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month: orders, canceled, delivered and late ones, and the mean days from purchase to delivery.

    Rows of one order are combined first: its earliest valid times count, and one
    canceled row cancels it. Orders without a valid purchase time form a null month.
    Late means delivered on a later date than promised.
    """

    def earliest(name: str) -> Column:
        return F.min(F.when(F.length(name) == 19, wall_clock_utc(name))).alias(name)

    canceled = F.coalesce(F.col("status").rlike(r"(?iU)^\s*canceled\s*$"), F.lit(False))
    each = orders(spark, data_dir).groupBy("order_id").agg(
        F.max(canceled).alias("canceled"), earliest("purchased_at"), earliest("delivered_at"), earliest("promised_at")
    )
    delivered = ~F.col("canceled") & F.col("delivered_at").isNotNull()
    days = (F.unix_micros("delivered_at") - F.unix_micros("purchased_at")) / 86_400_000_000
    return each.groupBy(F.trunc(utc_day("purchased_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("canceled").alias("canceled"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & (utc_day("delivered_at") > utc_day("promised_at"))).alias("late"),
        F.avg(F.when(delivered, days)).alias("mean_days"),
    )


ORDER_DELIVERY_REPORT_SQL = """
WITH t AS (
  SELECT order_id, regexp_full_match(status, '\\s*canceled\\s*', 'i') AS c,
         CASE WHEN length(purchased_at) = 19 THEN try_strptime(purchased_at, '%Y-%m-%d %H:%M:%S') END AS p,
         CASE WHEN length(delivered_at) = 19 THEN try_strptime(delivered_at, '%Y-%m-%d %H:%M:%S') END AS d,
         CASE WHEN length(promised_at) = 19 THEN try_strptime(promised_at, '%Y-%m-%d %H:%M:%S') END AS e
  FROM order_rows),
o AS (SELECT order_id, COALESCE(bool_or(c), FALSE) AS c, MIN(p) AS p, MIN(d) AS d, MIN(e) AS e FROM t GROUP BY order_id)
SELECT CAST(date_trunc('month', p) AS DATE) AS month, COUNT(*) AS orders, COUNT(*) FILTER (WHERE c) AS canceled,
       COUNT(*) FILTER (WHERE NOT c AND d IS NOT NULL) AS delivered,
       COUNT(*) FILTER (WHERE NOT c AND CAST(d AS DATE) > CAST(e AS DATE)) AS late,
       AVG((epoch_us(d) - epoch_us(p)) / 86400000000.0) FILTER (WHERE NOT c) AS mean_days
FROM o GROUP BY 1
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first order (``cohort``) and months since: how many of its customers ordered, and their share.

    Rows of one order are combined first: its earliest valid purchase time counts, for each
    customer named in its rows. Orders without one are left out.
    """
    bought = F.when(F.length("purchased_at") == 19, wall_clock_utc("purchased_at"))
    rows = orders(spark, data_dir).select("order_id", "customer_id", bought.alias("bought"))
    when = rows.groupBy("order_id").agg(F.trunc(utc_day(F.min("bought")), "month").alias("month")).where("month is not null")
    active = rows.select("order_id", "customer_id").distinct().join(when, "order_id").select("customer_id", "month").distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    months = ((F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")).cast("int")
    counts = active.join(first, "customer_id").groupBy("cohort", months.alias("months")).agg(F.count(F.lit(1)).alias("customers"))
    # Every customer of a cohort ordered in its first month; this table has a row for each pair of months.
    whole = F.max(F.when(F.col("months") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("customers") / whole)


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT order_id, MIN(CASE WHEN length(purchased_at) = 19 THEN try_strptime(purchased_at, '%Y-%m-%d %H:%M:%S') END) AS p
           FROM order_rows GROUP BY order_id),
a AS (SELECT DISTINCT r.customer_id, CAST(date_trunc('month', o.p) AS DATE) AS month
      FROM order_rows r JOIN o ON r.order_id = o.order_id WHERE o.p IS NOT NULL),
c AS (SELECT *, MIN(month) OVER (PARTITION BY customer_id) AS cohort FROM a),
n AS (SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months, COUNT(*) AS customers FROM c GROUP BY 1, 2)
SELECT cohort, months, customers, customers / MAX(customers) OVER (PARTITION BY cohort) AS share FROM n
"""
