"""Maps, folds, top-k, set operations and row numbering on literal collections and brute force."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from sensorlake.operators import relational as rel
from sensorlake.operators import sets
from sensorlake.operators.indexing import index_within_groups, replicate_rows
from sensorlake.operators.sampling import FILE_ROW, hash_split, sample_exact, sample_fraction


def values(spark, xs, t="bigint"):
    return spark.createDataFrame([(x,) for x in xs], f"x {t}")


def col_values(df):
    return [r[0] for r in df.collect()]


def test_maps_and_folds_of_sensor_ids(spark):
    df = values(spark, [40, -2, 17, 40, 0])
    x = F.col("x")
    assert sorted(col_values(rel.filter_not_equal(df, "x", 40))) == [-2, 0, 17]
    assert sorted(col_values(rel.map_values(df, x * 2))) == [-4, 0, 34, 80, 80]
    assert sorted(col_values(rel.map_to_array(df, [x, -x]))) == [[-2, 2], [0, 0], [17, -17], [40, -40], [40, -40]]
    assert sorted(col_values(rel.flat_map_values(df.filter(x > 0), [x, -x]))) == [-40, -40, -17, 17, 40, 40]
    assert rel.fold_sum(df, "x").first()[0] == rel.reduce_sum(df, "x").first()[0] == 95
    assert tuple(rel.sum_count_mean(df, "x").first()) == (95, 5, 19.0)
    assert sorted(col_values(rel.take_ordered(df, 2, x))) == [-2, 0]
    assert sorted(col_values(rel.top_k(df.select(x.cast("double").alias("x")), "x", 3))) == [17.0, 40.0, 40.0]
    assert dict(rel.count_by_value(df, "x").collect()) == {-2: 1, 0: 1, 17: 1, 40: 2}
    assert rel.count_rows(df).first()[0] == 5


def test_folds_on_empty_and_nulls(spark):
    empty = values(spark, [], "double")
    assert rel.fold_sum(empty, "x").first()[0] == 0.0
    assert rel.reduce_sum(empty, "x").first()[0] is None
    assert rel.fold_product(values(spark, [2.0, 3.0], "double"), "x").first()[0] == 6.0
    nulls = values(spark, [None, 7, None])
    assert sorted(col_values(rel.filter_not_equal(nulls, "x", 7)), key=str) == [None, None]
    assert dict(rel.count_by_value(nulls, "x").collect()) == {None: 2, 7: 1}


def test_set_operations_literal(spark):
    a, b = values(spark, [12, 7, 7, 30]), values(spark, [30, 12, 12, 55])
    assert sorted(col_values(sets.union_all(a, b))) == [7, 7, 12, 12, 12, 30, 30, 55]
    assert sorted(col_values(sets.intersect_distinct(a, b))) == [12, 30]
    assert sorted(col_values(sets.subtract_rows(a, b))) == [7, 7]
    left, right = values(spark, [1, 1, 2, 3, 3, None, None]), values(spark, [3, 4, None])
    assert sorted(col_values(sets.subtract_rows(left, right))) == [1, 1, 2]
    assert sorted(col_values(sets.distinct_rows(left)), key=str) == [1, 2, 3, None]


def test_inner_join_repeats_and_nulls(spark):
    places = spark.createDataFrame([(7, "roof"), (7, "cellar"), (None, "lost"), (9, "yard")], "sensor int, place string")
    grades = spark.createDataFrame([(7, 0), (7, 4), (None, 2), (11, 6)], "sensor int, grade int")
    got = sorted(tuple(r) for r in places.join(grades, "sensor", "inner").collect())
    assert got == [(7, "cellar", 0), (7, "cellar", 4), (7, "roof", 0), (7, "roof", 4)]


def test_pair_with_values(spark):
    days = values(spark, [1, 2, 2]).distinct()
    got = sorted(tuple(r) for r in rel.pair_with_values(days, "g", list(range(7))).collect())
    assert got == [(d, g) for d in (1, 2) for g in range(7)]


def test_index_within_groups_with_hot_group(spark):
    rng = random.Random(7)
    # A third of all rows in group "hot", many ties, and a null group.
    rows = [("hot", rng.randint(0, 50)) for _ in range(3000)] + [
        (rng.choice(["a", "b", None]), rng.randint(0, 1000)) for _ in range(6000)
    ]
    df = spark.createDataFrame(rows, "g string, k int")
    out = index_within_groups(df, ["g"], ["k"], "i", partitions=8).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.i, r.k))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [i for i, _ in pairs] == list(range(len(pairs)))
        ks = [k for _, k in pairs]
        assert ks == sorted(ks)
    assert Counter(r.g for r in out) == Counter(g for g, _ in rows)


def test_replicate_rows_matches_counts(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 10_000), ("d", 4097)], "v string, n bigint")
    got = Counter(r.v for r in replicate_rows(df, "n", chunk=4096, partitions=4).collect())
    assert got == Counter({"c": 10_000, "d": 4097, "b": 1})


def test_sampling_properties(spark):
    df = spark.range(20_000).withColumn("v", F.col("id") % 7)
    n = df.count()
    s = sample_fraction(df, 0.5, 49)
    size = s.count()
    assert abs(size - n * 0.5) <= 5 * (n * 0.25) ** 0.5 + 1
    assert s.join(df, ["id", "v"], "left_anti").count() == 0
    assert sorted(col_values(sample_fraction(df, 0.5, 49).select("id"))) == sorted(col_values(s.select("id")))
    exact = sample_exact(df, 5, 3)
    assert exact.count() == 5 and exact.select("id").distinct().count() == 5
    assert sample_exact(df.limit(3), 5, 3).count() == 3
    first, second = hash_split(df, ["id", "v"], 49, 0.7)
    assert first.count() + second.count() == n
    assert first.join(second, ["id", "v"]).count() == 0
    assert 0.65 < first.count() / n < 0.75


def test_sample_exact_distributed_path(spark):
    df = spark.range(5000).withColumn("v", F.col("id") % 13).repartition(6)
    a = sample_exact(df, 700, 11)
    rows = [tuple(r) for r in a.collect()]
    assert len(rows) == 700 and len(set(rows)) == 700
    assert a.join(df, ["id", "v"], "left_anti").count() == 0
    assert sample_exact(df, 6000, 11).count() == 5000


def test_samples_do_not_depend_on_file_splits(spark, tmp_path):
    spark.range(20_000).repartition(3).write.parquet(str(tmp_path / "rows"))
    found = []
    for size in ("8k", "64m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            df = spark.read.parquet(str(tmp_path / "rows"))
            found.append([sorted(col_values(s)) for s in (sample_fraction(df, 0.1, 4, identity=FILE_ROW), sample_exact(df, 50, 4, FILE_ROW))])
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1]
    assert 1_700 < len(found[0][0]) < 2_300 and len(found[0][1]) == 50
