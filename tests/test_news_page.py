"""The news page of each code and the plan of pages to fetch, over made-up tables."""

import datetime as dt
import os

import pytest

from holdwise.operators import news
from holdwise.plans import news as plans
from tests.helpers import rows_of

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
LONG = "text of the page " * 10
SEARCH = "<rss><channel>" + "".join(f"<item><title>{t}</title><link>{link}</link></item>" for t, link in
                                    [("", "https://s/1"), (" B&nbsp;", ""), ("C", "https://a/1")]) + "<item><title>cut"
TABLES = {
    "holdings": ("code string", [("AAAA",), ("AAAA",), ("BBBB",), ("CCCC",), ("DDDD",)]),
    "companies": ("row_pos bigint, code string, company_name string", [(1, "AAAA", "PT Sinar Tbk."), (2, "BBBB", "Tbk")]),
    "watchlist": ("code string, extra_keywords string", [("BBBB", None)]),
    "feed_sources": ("label string, feed_url string", [("one", "f1"), ("two", "f2")]),
    "news_items": ("item_id bigint, feed_url string, feed_pos int, item_pos bigint, fetched_at timestamp, title string, link string, "
                   "summary string, published_raw string, source string",
                   [(1, "f1", 0, 0, T1, " Sinar ", "https://a/1", "short", "2024-01-01T00:00:00Z", "F1"),
                    (2, "f2", 1, 0, T1, "", "https://a/2", "about AAAA", None, None),
                    (3, "f2", 1, 1, T1, "DDDD", "", "", "", "F2"), (4, "f2", 1, 2, T2, " Sinar ", "https://a/1", "", "", "F2")]),
    "search_payloads": ("code string, fetched_at timestamp, xml string",
                        [("BBBB", T1, "<rss/>"), ("BBBB", T2, SEARCH), ("BBBB", T2, "<!-- least text --><rss/>"), ("DDDD", T1, SEARCH), ("ZZZZ", T1, SEARCH)]),
    "article_responses": ("link string, status int, content_type string, html string, fetched_at timestamp",
                          [("https://a/1", 200, "text/html", f"<article>{LONG}</article>", T1), ("https://a/2", 500, "text/html", "x", T1),
                           ("https://a/2", 404, None, None, T2)]),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_page_shows_feeds_or_else_search_results(spark, folder):
    page = {(r["code"], r["rank"]): tuple(r)[2:] for r in plans.company_news_page(spark, folder).collect()}
    text = LONG.strip()
    assert page == {
        ("AAAA", 1): ("feed", "Sinar", "https://a/1", "F1", "2024-01-01T00:00:00Z", text),
        ("AAAA", 2): ("feed", "(tanpa judul)", "https://a/2", "", "", "about AAAA"),
        ("BBBB", 1): ("search", "(tanpa judul)", "https://s/1", "Google News", "", "Ringkasan tidak tersedia."),
        ("BBBB", 2): ("search", " B\xa0", "", "Google News", "", "Ringkasan tidak tersedia."),
        ("BBBB", 3): ("search", "C", "https://a/1", "Google News", "", text),
        ("DDDD", 1): ("feed", "DDDD", "", "F2", "", "Ringkasan tidak tersedia."),
    }


def test_only_chosen_feeds_are_matched(spark, folder):
    page = {(r["code"], r["origin"]) for r in plans.company_news_page(spark, folder, labels=["one"]).collect()}
    assert page == {("AAAA", "feed"), ("BBBB", "search"), ("DDDD", "search")}


def test_fetch_plan_lists_links_without_a_usable_page(spark, folder):
    plan = [tuple(r) for r in plans.article_fetch_plan(spark, folder).orderBy("rank").collect()]
    assert plan == [("https://s/1", 1, 1, 0, None, None), ("https://a/2", 2, 1, 2, T2, 404)]


def test_fallback_and_digest(spark, folder):
    # The latest search is cut short, and the fallback takes whole documents only.
    assert plans.news_fallback(spark, folder).count() == 0
    digest = {(r["code"], r["rank"]): r["content"] for r in plans.company_news_digest(spark, folder).collect()}
    assert digest == {("AAAA", 1): LONG.strip(), ("AAAA", 2): "about AAAA"}
    attached = {r["item_id"]: (r["content"], r["content_from"]) for r in plans.attach_content(spark, folder).collect()}
    assert attached == {1: (LONG.strip(), "article"), 2: ("about AAAA", "summary"),
                        3: ("Ringkasan tidak tersedia.", "placeholder"), 4: (LONG.strip(), "article")}


def test_many_keywords_are_matched_by_ids_with_the_same_pairs(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/odd/{name}.parquet")
    items, keywords = news.prepared_items(read("news_items")), news.keyword_rows(read("companies"), read("watchlist")).cache()
    few = news.match_pairs(items, keywords, ["title"], with_keyword=True).distinct()
    many = news.match_pairs(items, keywords, ["title"], with_keyword=True, max_broadcast=0)
    assert rows_of(few) == rows_of(many) and many.count() > 100
    ids = news.match_pairs(items, keywords, max_broadcast=0)._jdf.queryExecution().optimizedPlan().toString()
    # Texts are read for the tokens and for confirming only: no column of the token join holds them.
    token_join = ids[ids.index("Join Inner, (token"):].splitlines()
    assert not any(line.strip().startswith("Project") and " text" in line for line in token_join[1:3])
