"""Stories against a plain search through all links.  All items are made up for the tests."""

import random
import statistics

import pytest

from holdwise.operators.stories import news_stories
from holdwise.plans import news as plans

SCHEMA = "item_id long, feed_url string, title string, link string"


def plain_stories(rows: list[tuple]) -> dict[int, tuple]:
    story = {r[0]: r[0] for r in rows}
    keys = {r[0]: {("t", " ".join((r[2] or "").split()).lower()), ("l", (r[3] or "").strip())} - {("t", ""), ("l", "")} for r in rows}
    changed = True
    while changed:
        changed = False
        for a in story:
            for b in story:
                if keys[a] & keys[b] and story[a] < story[b]:
                    story[b], changed = story[a], True
    feeds = {s: {r[1] for r in rows if story[r[0]] == s} for s in story.values()}
    return {k: (s, sum(x == s for x in story.values()), len(feeds[s])) for k, s in story.items()}


def test_stories_equal_a_plain_search(spark):
    some = random.Random(2)
    rows = [(k, f"f{k % 3}", some.choice([None, " ", "T 1", "t 1 ", *[f"t{n}" for n in range(30)]]),
             some.choice([None, "", " l1", "l1", *[f"l{n}" for n in range(40)]])) for k in range(90, 0, -1)]
    # A chain: neighbours share a link or a title in turn, its ends share nothing.
    rows += [(200 + k, "f", f"chain {k // 2}", f"chain {(k + 1) // 2}") for k in range(25)]
    found = {r["item_id"]: tuple(r)[1:] for r in news_stories(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert found == plain_stories(rows)


def test_a_very_common_title_is_one_story(spark):
    items = spark.range(30_000).selectExpr("id AS item_id", "concat('f', id % 7) AS feed_url", "'Market  today' AS title", "concat('l', id) AS link")
    assert [tuple(r) for r in news_stories(items).select("story_id", "items", "feeds").distinct().collect()] == [(0, 30_000, 7)]
    assert news_stories(items.limit(0)).count() == 0


def test_contribution_of_feeds_equals_a_plain_count(spark, data_root):
    data = f"{data_root}/odd"
    items = {r["item_id"]: r for r in plans.items(spark, data).collect()}
    matched = [tuple(r) for r in plans.match_news(spark, data).select("code", "item_id").collect()]
    story = {r["item_id"]: r["story_id"] for r in plans.news_stories(spark, data).collect()}
    arrival = lambda k: tuple(items[k][c] for c in ("fetched_at", "feed_pos", "item_pos", "item_id"))
    firsts, codes = {}, {}
    for code, k in matched:
        feeds, feed = firsts.setdefault(story[k], {}), items[k]["feed_url"]
        feeds[feed] = min(feeds.get(feed, arrival(k)), arrival(k))
        codes.setdefault(code, set()).add(feed)
    found = plans.feed_contribution(spark, data).collect()
    assert found and sum(r["first_stories"] for r in found) <= len(firsts)
    for r in found:
        feed = r["feed_url"]
        mine = [f for f in firsts.values() if feed in f]
        late = [(f[feed][0] - min(f.values())[0]).total_seconds() / 3600 for f in mine if f[feed] != min(f.values())]
        assert (r["stories"], r["only_stories"], r["first_stories"]) == (len(mine), sum(len(f) == 1 for f in mine), len(mine) - len(late))
        assert r["delay_hours"] == (pytest.approx(statistics.median(late)) if late else None)
        assert (r["codes"], r["only_codes"]) == (sum(feed in f for f in codes.values()), sum(f == {feed} for f in codes.values()))
