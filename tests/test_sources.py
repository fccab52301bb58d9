"""Choosing feeds: chosen labels only, none means all."""

from pyspark.sql import functions as F

from holdwise.plans import news as plans


def test_chosen_labels_keep_only_their_feeds(spark, data_root):
    data = f"{data_root}/sf0.001"
    feeds = spark.read.parquet(f"{data}/feed_sources.parquet").orderBy("label").limit(2).collect()
    labels = [r["label"] for r in feeds]
    urls = {r["feed_url"] for r in feeds}
    chosen = plans.select_sources(spark, data, labels)
    items = spark.read.parquet(f"{data}/news_items.parquet")
    assert {r["feed_url"] for r in chosen.select("feed_url").distinct().collect()} <= urls
    assert chosen.count() == items.where(F.col("feed_url").isin(list(urls))).count()
    assert plans.select_sources(spark, data, []).count() == items.count()
