"""Dense keys agree with a brute-force global row_number and do not depend on partitioning."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stowage.operators.keys import assign_dense_key


def brute(df, order, key):
    return df.withColumn(key, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def as_set(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_matches_row_number_on_strings_and_ties(spark):
    rnd = random.Random(7)
    names = ["Cedar Park", "Cedar Park ", "CEDAR PARK", "Zoë", "Åsa", "", None]
    rows = [(rnd.choice(names), rnd.randint(-5, 50), i) for i in range(700)]
    df = spark.createDataFrame(rows, "name string, n int, line bigint").repartition(5)
    order = ["name", "n", "line"]
    got = assign_dense_key(df, order, "k")
    assert got.rows == 700
    assert as_set(got.df, ["line", "k"]) == as_set(brute(df, order, "k"), ["line", "k"])


def test_independent_of_input_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"))
    a = assign_dense_key(df.repartition(1), ["v"], "k").df
    b = assign_dense_key(df.repartition(13), ["v"], "k").df
    assert as_set(a, ["v", "k"]) == as_set(b, ["v", "k"])
    stats = a.agg(F.min("k"), F.max("k"), F.count_distinct("k")).first()
    assert tuple(stats) == (1, 5000, 5000)


def test_dedup_start_and_prepare(spark):
    rows = [(i // 2, f"r{i // 2}") for i in range(20)]  # every line twice
    df = spark.createDataFrame(rows, "line_id bigint, t string")
    got = assign_dense_key(
        df, ["line_id"], "id", start=100, dedup_on=["line_id"], prepare=lambda d: d.withColumn("u", F.upper("t"))
    )
    assert got.rows == 10
    assert as_set(got.df, ["line_id", "id", "u"]) == [(i, 101 + i, f"R{i}") for i in range(10)]


def test_weighted_blocks(spark):
    rows = [(i, w) for i, w in enumerate([1, 3, 0, 2, 1])]
    df = spark.createDataFrame(rows, "line_id bigint, w int").repartition(3)
    got = assign_dense_key(df, ["line_id"], "first", weight="w")
    assert got.rows == 7
    assert as_set(got.df, ["line_id", "first"]) == [(0, 1), (1, 2), (2, 5), (3, 5), (4, 7)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "v bigint")
    got = assign_dense_key(df, ["v"], "k")
    assert got.rows == 0 and got.df.count() == 0
