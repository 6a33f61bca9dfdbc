"""The distributed global rank equals a brute-force single-task ranking,
including on heavily tied keys (one value holding a third of the rows)."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillstar.operators.ordering import surrogate_keys, with_global_rank


def test_rank_and_running_sum_match_brute_force(spark):
    rows = [(i, 7 if i % 3 == 0 else i % 50, float(i % 13)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v long, w double").repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = with_global_rank(df, order, "rank", sums={"cum_w": F.col("w")}).select("id", "rank", "cum_w")
    w = Window.orderBy(*order)
    want = df.select(
        "id", F.row_number().over(w).cast("long").alias("rank"),
        F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_w"),
    )
    assert sorted(got.collect()) == sorted(want.collect())


def test_surrogate_keys_are_dense_with_offset(spark):
    df = spark.createDataFrame([(c,) for c in "dbca"], "code string")
    keys = {r.code: r.k for r in surrogate_keys(df, [F.col("code")], "k", offset=10).collect()}
    assert keys == {"a": 11, "b": 12, "c": 13, "d": 14}


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long")
    assert with_global_rank(df, [F.col("id")], "rank").count() == 0
