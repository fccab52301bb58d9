"""Stories: news items tied together by equal links or equal titles, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions.text import collapse_space, utrim
from holdwise.operators.components import connected_components
from holdwise.operators.news import keyword_hits, keyword_owners, prepared_items
from holdwise.sources.tables import saved


def story_ids(items: DataFrame) -> DataFrame:
    """(item_id, story_id) for every item; ``story_id`` is the smallest item_id of its story.

    Items that agree in link and title, such as the same entry in many polls,
    are one node from the start, named by their first item.  Each node is tied
    to the first node with its link and to the first with its title, so a link
    or title that very many items share gives one edge for each, never pairs.
    """
    empty = F.lit("")
    link = F.coalesce(utrim(F.col("link")), empty)
    title = F.coalesce(F.lower(utrim(collapse_space(F.col("title")))), empty)
    keyed = items.select("item_id", link.alias("link"), title.alias("title"))
    told = (F.col("link") != "") | (F.col("title") != "")
    nodes = saved(keyed.where(told).groupBy("link", "title").agg(F.min("item_id").alias("node")), "story-nodes")

    def ties(key: str) -> DataFrame:
        known = nodes.where(F.col(key) != "")
        firsts = known.groupBy(key).agg(F.min("node").alias("first"))
        return known.join(firsts, key).where("node <> first").select("node", "first")

    moved = connected_components(ties("link").union(ties("title")), "node", "first")
    named = nodes.join(moved, "node", "left").select("link", "title", F.coalesce("component", "node").alias("story_id"))
    return (keyed.where(told).join(named, ["link", "title"]).select("item_id", "story_id")
            .union(keyed.where(~told).select("item_id", F.col("item_id").alias("story_id"))))


def news_stories(items: DataFrame) -> DataFrame:
    """Per item: its story, and how many items and distinct feeds tell it."""
    stories = saved(items.select("item_id", "feed_url").join(story_ids(items), "item_id"), "stories")
    told = stories.groupBy("story_id").agg(F.count(F.lit(1)).alias("items"), F.count_distinct("feed_url").alias("feeds"))
    return stories.join(told, "story_id").select("item_id", "story_id", "items", "feeds")


def feed_contribution(items: DataFrame, keywords: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Per registered feed: company stories it carries, brings alone, brings first or brings late, and the codes it covers.

    Only items that match a code count.  They are reduced to one row for each
    story and feed, so the windows hold a story's feeds and a code's feeds.
    ``delay_hours`` is the median delay behind the first feed of a story.
    """
    arrival = ["fetched_at", "feed_pos", "item_pos"]
    hits = saved(keyword_hits(prepared_items(items), keywords, ["feed_url", *arrival]), "company-items")
    first = F.min(F.struct(*arrival, "item_id")).alias("first")
    told = hits.drop("keyword").distinct().join(story_ids(items), "item_id").groupBy("story_id", "feed_url").agg(first)
    story, code = Window.partitionBy("story_id"), Window.partitionBy("code")
    ranked = told.withColumn("earliest", F.min("first").over(story)).withColumn("feeds", F.count(F.lit(1)).over(story))
    own = F.col("first") == F.col("earliest")
    late = (F.unix_micros("first.fetched_at") - F.unix_micros("earliest.fetched_at")) / 3.6e9
    stories = ranked.groupBy("feed_url").agg(
        F.count(F.lit(1)).alias("stories"), F.count_if(F.col("feeds") == 1).alias("only_stories"),
        F.count_if(own).alias("first_stories"), F.median(F.when(~own, late)).alias("delay_hours"))
    found = hits.select("keyword", "feed_url").distinct().join(keyword_owners(keywords), "keyword")
    covered = (found.select("code", "feed_url").distinct().withColumn("feeds", F.count(F.lit(1)).over(code))
               .groupBy("feed_url").agg(F.count(F.lit(1)).alias("codes"), F.count_if(F.col("feeds") == 1).alias("only_codes")))
    counts = ["stories", "only_stories", "first_stories", "codes", "only_codes"]
    return (feed_sources.join(stories, "feed_url", "left").join(covered, "feed_url", "left").fillna(0, counts)
            .select("label", "feed_url", *counts[:3], "delay_hours", *counts[3:]))
