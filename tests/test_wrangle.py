import json

from pyspark.sql import functions as F

from quarry.operators import wrangle
from quarry.operators.ranking import equal_groups


def test_not_equal_keeps_missing(spark):
    # Made-up rows: a missing value counts as "not equal".
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k long, v string")
    got = sorted(r.k for r in df.filter(wrangle.not_equal_keep_nulls("v", "a")).collect())
    assert got == [2, 3]


def test_drop_nulls_subset_and_any(spark):
    # Made-up rows with nulls in different columns.
    df = spark.createDataFrame([(1, "a", 1.0), (2, None, 2.0), (3, "c", None)], "k long, s string, x double")
    assert sorted(r.k for r in wrangle.drop_nulls(df, ["s"]).collect()) == [1, 3]
    assert sorted(r.k for r in wrangle.drop_nulls(df).collect()) == [1]


def test_fill_mean_and_rows_at_max(spark):
    # Made-up rows: two nulls filled by the mean of the others; a tie at the maximum.
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 4.0), (4, 4.0), (5, None)], "k long, x double")
    filled = {r.k: r.x for r in wrangle.fill_mean(df, ["x"]).collect()}
    assert filled[2] == filled[5] == (2.0 + 4.0 + 4.0) / 3
    assert sorted(r.k for r in wrangle.rows_at_max(df, "x").collect()) == [3, 4]


def test_union_tagged_and_natural_join(spark):
    # Made-up frames with partly different columns.
    a = spark.createDataFrame([(1, "x")], "k long, a string")
    b = spark.createDataFrame([(2, 5)], "k long, b int")
    u = wrangle.union_tagged({"left": a, "right": b}).orderBy("k").collect()
    assert [(r.k, r.a, r.b, r.origin) for r in u] == [(1, "x", None, "left"), (2, None, 5, "right")]
    c = spark.createDataFrame([(1, "x", 7), (1, "y", 8)], "k long, a string, z int")
    j = wrangle.natural_join(a, c).collect()
    assert [(r.k, r.a, r.z) for r in j] == [(1, "x", 7)]
    assert wrangle.add_constant(a, "one", 1).select(F.sum("one")).first()[0] == 1


def test_equal_groups_over_ties(spark):
    # Made-up scores with many ties; also fewer rows than groups.
    df = spark.range(47).select("id", (F.col("id") % 3).alias("score"))
    rows = equal_groups(df, [F.desc("score")], 10).collect()
    sizes = [sum(r.group_no == g for r in rows) for g in range(1, 11)]
    assert sizes == [5] * 7 + [4] * 3
    ordered = sorted(rows, key=lambda r: r.group_no)
    assert all(a.score >= b.score for a, b in zip(ordered, ordered[1:]) if a.group_no < b.group_no)
    assert sorted(r.group_no for r in equal_groups(df.limit(3), ["id"], 10).collect()) == [1, 2, 3]
    assert equal_groups(df.limit(0), ["id"], 10).count() == 0
