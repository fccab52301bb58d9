"""Hand-worked news cases: keywords, whole-word matching, first copies, order."""

import datetime as dt

from pyspark.sql import functions as F

from holdwise.functions.dates import parse_published
from holdwise.operators import news

COMPANIES = "row_pos bigint, code string, company_name string"
WATCH = "code string, extra_keywords string"
ITEMS = ("item_id bigint, feed_url string, feed_pos int, item_pos bigint, fetched_at timestamp, title string, "
         "link string, summary string, published_raw string, source string")
T0 = dt.datetime(2024, 1, 10, 0, 0, 0)


def keywords(spark, companies, watch=()):
    return news.keyword_rows(spark.createDataFrame(companies, COMPANIES), spark.createDataFrame(list(watch), WATCH))


def item(item_id, title, summary="", link=None, feed_pos=0, item_pos=0, published=""):
    return (item_id, "https://feed.example/rss", feed_pos, item_pos, T0, title, link or f"https://x.example/{item_id}",
            summary, published, "Feed")


def test_keywords_of_a_company(spark):
    kw = news.expand_aliases(keywords(spark, [(1, "AAAA", "PT Bank Alfa Tbk."), (2, "BBBB", None)]))
    got = {r["code"]: r["keywords"] for r in kw.collect()}
    assert got == {"AAAA": "AAAA, Alfa, Bank, PT Bank Alfa", "BBBB": "BBBB"}


def test_later_line_wins_and_tbk_word_is_removed(spark):
    kw = news.expand_aliases(keywords(spark, [(1, " CCCC ", "PT Old"), (5, "CCCC", "PT Baru TBK.")]))
    assert kw.first()["keywords"] == "Baru, CCCC, PT Baru ."


def test_whole_word_case_blind_matching(spark):
    kw = keywords(spark, [(1, "AAAA", "PT Bank Alfa Tbk.")])
    items = spark.createDataFrame([item(1, "BANK rates rise"), item(2, "aaaa-linked fund"), item(3, "Banking news")],
                                  ITEMS)
    matched = sorted(r["item_id"] for r in news.match_news(items, kw).collect())
    assert matched == [1, 2]


def test_multi_word_and_punctuated_keywords(spark):
    kw = keywords(spark, [(1, "AAAA", None)], [("AAAA", "Alfa Beta, X.Y, &")])
    items = spark.createDataFrame([
        item(1, "news of alfa beta today"), item(2, "alfa  beta spaced"), item(3, "see x.y now"),
        item(4, "see x.yz"), item(5, "salt&pepper"), item(6, "salt & pepper")], ITEMS)
    matched = sorted(r["item_id"] for r in news.match_news(items, kw).collect())
    assert matched == [1, 3, 5]


def test_token_join_equals_regex_definition(spark):
    import re
    kw_rows = [(1, "AAAA", "PT Sinar Jaya Abadi Tbk"), (2, "BBBB", "PT Karya-Utama"), (3, "CCCC", "Étoile Nusa")]
    words = ["sinar", "jaya", "karya-utama", "pt", "aaaa", "étoile", "nusa", "karya", "x", "-", "."]
    import random
    rnd = random.Random(7)
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 8))) for _ in range(300)]
    items = spark.createDataFrame([item(i, t) for i, t in enumerate(texts)], ITEMS)
    kw = keywords(spark, kw_rows)
    got = {(r["code"], r["item_id"]) for r in news.match_news(items, kw).collect()}
    expected = set()
    for r in kw.collect():
        k = r["keyword"].lower()
        pat = re.compile(r"\b" + re.escape(k) + r"\b")
        expected |= {(r["code"], i) for i, t in enumerate(texts) if pat.search(t.lower() + " ")}
    assert got == expected


def test_first_copy_comes_from_earlier_feed(spark):
    kw = keywords(spark, [(1, "AAAA", None)])
    items = spark.createDataFrame([item(2, "AAAA up", link="https://x.example/a", feed_pos=1),
                                   item(1, "AAAA up", link="https://x.example/a", feed_pos=0)], ITEMS)
    ranked = news.company_news(items, kw).collect()
    assert [(r["item_id"], r["rank"]) for r in ranked] == [(1, 1)]


def test_newest_first_by_parsed_time(spark):
    kw = keywords(spark, [(1, "AAAA", None)])
    items = spark.createDataFrame([
        item(1, "AAAA wed", published="Wed, 03 Jan 2024 08:00:00 +0700"),
        item(2, "AAAA fri", published="Fri, 05 Jan 2024 08:00:00 +0700"),
        item(3, "AAAA none", published="")], ITEMS)
    ranked = sorted(news.company_news(items, kw).collect(), key=lambda r: r["rank"])
    assert [r["item_id"] for r in ranked] == [2, 1, 3]


def test_published_formats(spark):
    df = spark.createDataFrame([("Wed, 03 Jan 2024 08:00:00 +0700",), ("Mon, 12 Feb 2024 09:29:54 GMT",),
                                ("2024-05-20T19:42:43+07:00",), ("22/01/2024 04.39 WIB",), ("  ",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_published(F.col("s"))).collect()]
    assert got == [dt.datetime(2024, 1, 3, 1, 0), dt.datetime(2024, 2, 12, 9, 29, 54),
                   dt.datetime(2024, 5, 20, 12, 42, 43), None, None, None]


def test_top_news_keeps_k_per_code(spark):
    kw = keywords(spark, [(1, "AAAA", None)])
    items = spark.createDataFrame([item(i, f"AAAA story {i}", item_pos=i) for i in range(40)], ITEMS)
    top = news.top_news(items, kw, k=25)
    assert top.count() == 25
    assert sorted(r["rank"] for r in top.collect()) == list(range(1, 26))


def test_an_item_is_about_the_company_it_names_in_full(spark):
    kw = keywords(spark, [(1, "AAAA", "Bank Sinar Karya"), (2, "BBBB", "Bank Alfa"), (3, "CCCC", "BANK Alfa"), (4, "DDDD", "Karya Beta")])
    items = spark.createDataFrame([item(1, "Bank Sinar Karya grows"), item(2, "a bank"), item(3, "Bank Alfa and Karya"), item(4, "nothing")], ITEMS)
    got = sorted(tuple(r) for r in news.news_subjects(items, kw).collect())
    # The second item names no bank, so all stay.  In the third, 'karya' is explained by {bank, karya}, which other banks do not contain.
    assert got == [(1, "AAAA", 4, 4), (2, "AAAA", 1, 3), (2, "BBBB", 1, 3), (2, "CCCC", 1, 3),
                   (3, "AAAA", 2, 4), (3, "BBBB", 3, 4), (3, "CCCC", 3, 4)]
