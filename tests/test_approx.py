"""Approximate answers stay within their stated error of the exact ones."""

from pyspark.sql import functions as F

from holdwise.operators import news, ownership as own
from holdwise.plans.ownership import approx_foreign_share_quantiles


def test_news_reach_is_within_five_percent(spark, data_root):
    items = spark.read.parquet(f"{data_root}/sf0.01/news_items.parquet")
    approx = news.approx_news_reach(items)
    month = F.trunc(F.col("fetched_at"), "month")
    exact = items.groupBy("feed_url", month.alias("month")).agg(
        F.count_distinct(F.when(F.col("link") != "", F.col("link"))).alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, ["feed_url", "month"]).collect()
    assert rows and all(r["items"] == r["n"] for r in rows)
    assert all(abs(r["links"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)


def test_share_quartiles_have_near_exact_rank(spark, data_root):
    data = f"{data_root}/sf0.01"
    approx = {r["month"]: r for r in approx_foreign_share_quantiles(spark, data).collect()}
    s = own.monthly_summary(spark.read.parquet(f"{data}/holdings.parquet")).where(F.col("total") != 0)
    shares = {}
    for r in s.collect():
        shares.setdefault(r["month"], []).append(r["foreign"] / r["total"])
    for month, values in shares.items():
        values.sort()
        n = len(values)
        assert approx[month]["codes"] == n
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            rank = sum(1 for v in values if v <= approx[month][col])
            assert abs(rank - q * n) <= max(1, 0.01 * n) + 1
