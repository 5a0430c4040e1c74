"""Property tests: set semantics, replication and message round trips on generated rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake.functions.parsing import wall_clock_to_epoch_millis
from sensorlake.operators import sets
from sensorlake.operators.indexing import replicate_rows
from sensorlake.operators.messages import pack_column_json, unpack_column_json

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
small_ints = st.lists(st.one_of(st.none(), st.integers(-3, 3)), max_size=25)


def _df(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "x int")


@SETTINGS
@given(left=small_ints, right=small_ints)
def test_set_operations_match_multiset_semantics(spark, left, right):
    a, b = _df(spark, left), _df(spark, right)
    got_sub = Counter(r.x for r in sets.subtract_rows(a, b).collect())
    assert got_sub == Counter(x for x in left if x not in set(right))
    got_int = sorted((r.x for r in sets.intersect_distinct(a, b).collect()), key=str)
    assert got_int == sorted(set(left) & set(right), key=str)
    assert Counter(r.x for r in sets.union_all(a, b).collect()) == Counter(left) + Counter(right)


@SETTINGS
@given(counts=st.lists(st.integers(0, 9000), max_size=6), chunk=st.sampled_from([1, 7, 4096]))
def test_replicate_rows(spark, counts, chunk):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(counts)], "v int, n bigint")
    got = Counter(r.v for r in replicate_rows(df, "n", chunk=chunk, partitions=3).collect())
    assert got == Counter({i: n for i, n in enumerate(counts) if n > 0})


cells = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))


@SETTINGS
@given(batches=st.lists(st.lists(st.tuples(st.integers(0, 2**41), cells, cells), min_size=1, max_size=30), min_size=1, max_size=4))
def test_pack_unpack_round_trip(spark, batches):
    rows = [(b, i, ms, h, t) for b, batch in enumerate(batches) for i, (ms, h, t) in enumerate(batch)]
    df = spark.createDataFrame(rows, "batch int, i int, ms bigint, humidity int, temperature int")
    packed = pack_column_json(
        df, ["batch"], "i",
        [("timestamp", F.col("ms")), ("humidity", F.col("humidity")), ("temperature", F.col("temperature"))],
    )
    msgs = packed.select(F.col("batch").alias("partition"), F.lit(0).cast("bigint").alias("offset"), "value")
    back = unpack_column_json(msgs).select(
        "partition", "row_index", wall_clock_to_epoch_millis("ts").alias("ms"), "humidity", "temperature"
    )
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted(rows)


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 20)), max_size=60),
    partitions=st.integers(1, 9),
)
def test_index_within_groups_numbers_each_group(spark, rows, partitions):
    from sensorlake.operators.indexing import index_within_groups

    df = spark.createDataFrame(rows, "g string, k int")
    out = index_within_groups(df, ["g"], ["k"], "i", partitions=partitions).collect()
    groups: dict = {}
    for r in out:
        groups.setdefault(r.g, []).append((r.i, r.k))
    assert Counter(r.g for r in out) == Counter(g for g, _ in rows)
    for pairs in groups.values():
        pairs.sort()
        assert [i for i, _ in pairs] == list(range(len(pairs)))
        assert [k for _, k in pairs] == sorted(k for _, k in pairs)


def test_keyed_results_do_not_depend_on_partitioning(spark, sf0001):
    from sensorlake.operators.messages import unpack_column_json
    from sensorlake.operators.text import join_word_counts, word_count

    msgs = spark.read.parquet(f"{sf0001}/batch_messages.parquet").select("partition", "offset", "value")
    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet").select("value")
    orders = spark.read.parquet(f"{sf0001}/order_rows.parquet").select("customer_id", "purchased_at")

    def collected(df):
        return Counter(tuple(r) for r in df.collect())

    for build, source in (
        (unpack_column_json, msgs),
        (word_count, lines),
        (lambda d: join_word_counts(d, "There are"), lines),
        (lambda d: sets.subtract_rows(
            d.where(F.col("purchased_at").startswith("2024-")).select("customer_id"),
            d.where(F.col("purchased_at").startswith("2025-")).select("customer_id"),
        ), orders),
    ):
        results = [collected(build(source.repartition(n))) for n in (1, 5)]
        assert results[0] == results[1] == collected(build(source))
