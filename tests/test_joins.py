"""NULL-key-safe joins give the same rows as plain joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelens.functions.joins import anti_join_skip_nulls, left_join_skip_nulls, outer_by_inner_and_anti


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_left_join_skip_nulls_equals_left_join(spark):
    left = spark.createDataFrame([(1, "a", None), (2, None, "x"), (3, "b", "y"), (4, None, None), (5, "a", "y")], "id int, k1 string, k2 string")
    right = spark.createDataFrame([("a", None, 10), ("b", "y", 20), ("a", "y", 30), ("a", "y", 31)], "k1 string, k2 string, v int")
    plain = left.join(right, ["k1", "k2"], "left").select("id", "k1", "k2", "v")
    safe = left_join_skip_nulls(left, right, ["k1", "k2"])
    assert safe.columns == ["id", "k1", "k2", "v"]
    assert _rows(safe) == _rows(plain)


def test_anti_join_skip_nulls_equals_anti_join(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, "c")], "id int, k string")
    right = spark.createDataFrame([("a",), (None,), ("c",)], "k string")
    assert _rows(anti_join_skip_nulls(left, right, ["k"])) == _rows(left.join(right, ["k"], "left_anti").select(*left.columns))


def test_outer_by_inner_and_anti_equals_left_join(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, "c"), (4, "c")], "id int, k string")
    right = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("c", 4)], "k string, v int")
    plain = left.join(right, ["k"], "left").select("id", "k", "v")
    assert _rows(outer_by_inner_and_anti(left, right, ["k"])) == _rows(plain)



def test_null_key_rows_spread_over_partitions(spark):
    left = spark.createDataFrame([(i, None if i % 3 else f"k{i % 5}") for i in range(3000)], "id int, k string")
    right = spark.createDataFrame([(f"k{i}", i) for i in range(5)], "k string, v int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = left_join_skip_nulls(left, right, ["k"])
        assert _rows(joined) == _rows(left.join(right, ["k"], "left").select("id", "k", "v"))
        parts = joined.where("k IS NULL").select(F.spark_partition_id().alias("p")).distinct().count()
        assert parts > 1
        kept = anti_join_skip_nulls(left, right.where("v < 3"), ["k"])
        assert _rows(kept) == _rows(left.join(right.where("v < 3"), ["k"], "left_anti").select(*left.columns))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
