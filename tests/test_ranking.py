"""The distributed rank equals a plain sort, also with one very hot key."""

from pyspark.sql import functions as F

from holdwise.operators.ranking import rank_rows


def test_rank_rows_matches_sorted_order_with_hot_key(spark):
    rows = [("hot" if i % 3 else f"k{i % 7}", i * 37 % 101, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, v int, id int")
    ranked = rank_rows(df, [F.col("v").desc(), F.col("id").asc()], keys=["key"], num_partitions=7)
    got = {(r["key"], r["id"]): r["rank"] for r in ranked.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (-r[1], r[2]))
        expected.update({(key, r[2]): i + 1 for i, r in enumerate(ordered)})
    assert got == expected


def test_global_rank(spark):
    df = spark.createDataFrame([(i % 5, i) for i in range(500)], "v int, id int")
    ranked = rank_rows(df, [F.col("v").asc(), F.col("id").asc()], num_partitions=4)
    got = [r["id"] for r in ranked.orderBy("rank").collect()]
    assert got == [r[1] for r in sorted(((i % 5, i) for i in range(500)))]
