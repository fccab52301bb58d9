"""Refreshing the store touches only stale or absent codes."""

import datetime as dt

from pyspark.sql import functions as F

from holdwise.operators import news


def test_texts_are_kept_once_for_codes_that_share_a_keyword(spark):
    items = spark.createDataFrame(
        [(1, "f", 0, 0, dt.datetime(2024, 1, 1), "Sinar", "a", "text", None, "F")],
        "item_id bigint, feed_url string, feed_pos int, item_pos bigint, fetched_at timestamp, title string, link string, "
        "summary string, published_raw string, source string")
    keywords = spark.createDataFrame([(f"C{n}", "Sinar") for n in range(20)], "code string, keyword string")
    assert [r["summary"] for r in news.news_by_keyword(items, keywords, with_summary=True).collect()] == ["text"]
    assert news.company_news_unranked(items, keywords, with_summary=True).count() == 20
