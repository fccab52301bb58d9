"""News that many codes share by a common keyword is worked out for the keyword first; results stay those of the plain definition."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from holdwise.operators import news, stories
from holdwise.plans import news as plans
from tests.test_news_cases import ITEMS, item, keywords


def rows_into(monkeypatch, module, name):
    """The row counts of the tables that the function is given from now on."""
    counts, real = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda df, *args, **more: (counts.append(df.count()), real(df, *args, **more))[1])
    return counts


@pytest.fixture()
def banks(spark):
    """Thirty codes with the keyword 'bank' and twenty stories that say no more than that."""
    names = keywords(spark, [(i, f"A{i:03d}", f"Bank Nama{i:03d}") for i in range(30)])
    return spark.createDataFrame([item(i, f"a bank, story {i}", item_pos=i) for i in range(20)], ITEMS), names


def test_codes_meet_only_the_newest_stories_of_a_keyword(monkeypatch, banks):
    met = rows_into(monkeypatch, news, "for_codes")
    assert news.top_news(*banks, k=5).count() == 150
    assert met == [5]


def made_up_news(spark, count=160):
    """Copies of few stories whose summaries, and so keywords, and dates differ; all made up for the test."""
    rnd, words = random.Random(5), ["bank", "alfa", "beta", "karya", "aaaa", "none", "bank alfa"]
    rows = []
    for i in range(count):
        story = rnd.randrange(45)
        rows.append(item(i, f"story {story}", rnd.choice(words), f"https://x.example/{story}", rnd.randrange(3), rnd.randrange(9),
                         rnd.choice(["", *[f"2024-01-{d:02d}T08:00:00+07:00" for d in range(1, 29)]])))
    names = keywords(spark, [(1, "AAAA", "Bank Alfa"), (2, "BBBB", "Bank Beta"), (3, "CCCC", "Karya Beta"), (4, "DDDD", "Alfa")])
    return rows, spark.createDataFrame(rows, ITEMS), names


def ranked(rows, names):
    """(code, rank, item_id) by the plain definition."""
    words = {}
    for r in names.collect():
        words.setdefault(r["code"], set()).add(r["keyword"].lower())
    out = []
    for code, own in words.items():
        first = {}
        for r in sorted(rows, key=lambda r: (r[2], r[3], r[0])):
            if any(f" {w} " in f" {r[5]} {r[7]} ".lower() for w in own):
                first.setdefault((r[5], r[6]), r)
        arrived = sorted(first.values(), key=lambda r: (r[2], r[3], r[0]))
        newest = sorted(arrived, key=lambda r: r[8], reverse=True)
        out += [(code, place, r[0]) for place, r in enumerate(newest, 1)]
    return sorted(out)


@pytest.mark.parametrize("k", [1, 4, 25])
def test_newest_stories_of_codes_that_get_different_copies(spark, k):
    rows, items, names = made_up_news(spark)
    got = sorted((r["code"], r["rank"], r["item_id"]) for r in news.top_news(items, names, k).collect())
    assert got == [r for r in ranked(rows, names) if r[1] <= k]


def test_ranks_go_on_from_slice_to_slice(spark):
    rows, items, names = made_up_news(spark)
    got = sorted((r["code"], r["rank"], r["item_id"]) for r in news.company_news(items, names, slice_rows=9).collect())
    assert got == ranked(rows, names)


def test_monthly_stories_with_equal_keywords_meet_codes_once(spark, monkeypatch, banks):
    met = rows_into(monkeypatch, news, "for_codes")
    change = spark.createDataFrame([], "code string, month date, foreign_change bigint")
    assert {r["stories"] for r in news.news_mentions_monthly(*banks, change).collect()} == {20}
    assert met == [1]


def test_feeds_are_compared_without_a_row_for_each_code_and_item(spark, monkeypatch, banks):
    kept = rows_into(monkeypatch, stories, "saved")
    feeds = spark.createDataFrame([("Feed", "https://feed.example/rss")], "label string, feed_url string")
    row = stories.feed_contribution(*banks, feeds).first()
    assert (row["stories"], row["codes"], row["only_codes"]) == (20, 30, 30)
    assert max(kept) == 20


def test_audited_items_with_equal_keywords_meet_codes_once(monkeypatch, banks):
    met = rows_into(monkeypatch, news, "for_codes")
    found = [tuple(r)[2:] for r in news.keyword_audit(*banks).where("keyword = 'bank'").collect()]
    assert found == [(20, 20, 30)] * 30
    assert met == [1]


def test_subjects_are_worked_out_once_for_items_with_equal_keywords(monkeypatch, banks):
    sets = rows_into(monkeypatch, news, "by_keyword")
    assert news.news_subjects(*banks).count() == 600
    assert sets == [1]


def test_matches_of_a_shared_keyword_are_not_compared_with_each_other(banks):
    matches = news.match_news(*banks)
    assert matches.count() == matches.distinct().count() == 600
    above, join, _ = matches._jdf.queryExecution().optimizedPlan().toString().partition("Join ")
    assert join and "Aggregate" not in above


def test_codes_with_news(spark, banks):
    items, names = banks
    more = names.union(spark.createDataFrame([("ZZZZ", "zzzz")], "code string, keyword string"))
    assert news.codes_with_news(items, more).count() == 30


def test_matches_are_shuffled_without_texts(banks):
    assert {"title", "link", "source"}.isdisjoint(news.brief_tellings(*banks).schema.simpleString().replace("<", ",").replace(":", ",").split(","))


def test_texts_are_fetched_once_for_all_codes_that_show_an_item(monkeypatch, banks):
    shown = rows_into(monkeypatch, plans, "broadcast_if_small")
    top = plans.top_with_texts(*banks, k=5)
    assert {(r["rank"], r["title"]) for r in top.collect()} == {(n + 1, f"a bank, story {n}") for n in range(5)}
    assert (top.count(), shown) == (150, [5])


def test_news_of_periods_where_codes_get_different_copies(spark):
    rows, items, names = made_up_news(spark)
    whole = [(code, dt.date(2024, 1, 1), dt.date(2023, 12, 31), dt.date(2024, 1, 20)) for code in ("AAAA", "BBBB", "CCCC", "DDDD")]
    periods = spark.createDataFrame(whole, "code string, month date, since date, until date")
    plain = news.news_of_periods(news.company_news_unranked(items, names), periods, k=3)
    assert sorted(news.period_news(items, names, periods, k=3).collect()) == sorted(plain.collect())


def test_codes_meet_only_the_newest_titles_of_a_period(spark, monkeypatch, banks):
    items, names = banks
    items = items.withColumn("published_raw", F.lit("2024-01-05T08:00:00+07:00"))
    periods = names.select("code", F.lit(dt.date(2024, 1, 1)).alias("month"), F.lit(dt.date(2023, 12, 31)).alias("since"),
                           F.lit(dt.date(2024, 1, 31)).alias("until")).distinct()
    met = []
    real = news.for_codes
    monkeypatch.setattr(news, "for_codes", lambda df, *args: (met.append(df.count() if "title" in df.columns else 0), real(df, *args))[1])
    assert {r["stories"] for r in news.period_news(items, names, periods).collect()} == {20}
    assert max(met) == 5
