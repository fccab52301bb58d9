"""News jobs of (spark, data_dir): keywords, matching, ranking, feeds and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.functions.dates import parse_published
from holdwise.functions.text import clean_company_name
from holdwise.operators import articles as art
from holdwise.operators import feeds
from holdwise.operators import news
from holdwise.operators import ownership as own
from holdwise.operators import stories
from holdwise.operators.joins import broadcast_if_small
from holdwise.operators.ranking import rank_rows
from holdwise.session import checkpoint_root, new_work_dir
from holdwise.sources.tables import read_table, saved


def keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """(code, keyword) rows, checkpointed: a job reads them several times (size
    check, index, join), and recomputing even a small plan costs a job each time."""
    checkpoint_root(spark)
    kw = news.keyword_rows(read_table(spark, data_dir, "companies"), read_table(spark, data_dir, "watchlist"))
    return kw.checkpoint(eager=True)


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_items")


def scan_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current name per trimmed code: later line wins, 'Tbk.' removed."""
    return news.current_companies(read_table(spark, data_dir, "companies")).select("code", "company_name")


def clean_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    companies = read_table(spark, data_dir, "companies")
    return companies.select("row_pos", clean_company_name(F.col("company_name")).alias("clean_name"))


def expand_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.expand_aliases(keywords(spark, data_dir))


def split_extra_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.split_extra_keywords(read_table(spark, data_dir, "watchlist"))


def lookup_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.lookup_company(read_table(spark, data_dir, "holdings"), read_table(spark, data_dir, "companies"))


def search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.search_queries(read_table(spark, data_dir, "companies"))


def select_sources(spark: SparkSession, data_dir: str, labels: list[str] | None = None) -> DataFrame:
    chosen = news.select_sources(items(spark, data_dir), read_table(spark, data_dir, "feed_sources"), labels)
    return chosen.select("item_id", "feed_url", "title", "link")


def match_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.match_news(items(spark, data_dir), keywords(spark, data_dir))


def company_news(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = news.company_news(items(spark, data_dir), keywords(spark, data_dir))
    return ranked.select("code", "rank", "item_id", "title", "link", "published_at")


def top_news(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    return news.top_news(items(spark, data_dir), keywords(spark, data_dir), k).select("code", "rank", "item_id")


def dedupe_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.dedupe_news(items(spark, data_dir))


def order_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.order_news(items(spark, data_dir))


def parse_published_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return items(spark, data_dir).select(
        "item_id", "published_raw", parse_published(F.col("published_raw")).alias("published_at"))


def news_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.news_digest(items(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.feed_health(items(spark, data_dir), read_table(spark, data_dir, "feed_sources"))


def approx_news_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.approx_news_reach(items(spark, data_dir))


def news_mentions_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = own.monthly_summary(read_table(spark, data_dir, "holdings"))
    w = Window.partitionBy("code").orderBy("month")
    change = summary.select("code", "month", (F.col("foreign") - F.lag("foreign").over(w)).alias("foreign_change"))
    return news.news_mentions_monthly(items(spark, data_dir), keywords(spark, data_dir), change)


def feed_payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched payloads that cannot be parsed, with the parser's reason, to monitor broken feeds."""
    columns = ["payload_id", "feed_url", "fetched_at", "xml"]
    fetched, polled = (read_table(spark, data_dir, name).select(F.lit(name).alias("origin"), *columns)
                       for name in ("feed_payloads", "feed_polls"))
    return feeds.rejected_payloads(fetched.union(polled))


def ingest_feed_payloads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse feed payloads, write the items and the rejected payload ids, return the items."""
    payloads = read_table(spark, data_dir, "feed_payloads")
    parsed = feeds.parse_feed_payloads(payloads)
    out = out_dir or new_work_dir(spark, "feed_ingest")
    parsed.write.mode("errorifexists").parquet(f"{out}/parsed")
    stored = spark.read.parquet(f"{out}/parsed")
    stored.where(F.col("kind") == "rejected").select("payload_id", "feed_url", "fetched_at") \
        .write.mode("errorifexists").parquet(f"{out}/rejects")
    result = feeds.feed_items(stored, read_table(spark, data_dir, "feed_sources"))
    result.write.mode("errorifexists").parquet(f"{out}/items")
    return spark.read.parquet(f"{out}/items")


def parse_search_items(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    parsed = feeds.parse_search_payloads(read_table(spark, data_dir, "search_payloads"), limit)
    return parsed.select("code", "fetched_at", "item_pos", "title", "link", "published_raw",
                         F.lit(news.SEARCH_SOURCE).alias("source"), F.lit("").alias("summary"))


def news_fallback(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """For searched codes without any matched item, the first items of their latest search."""
    payloads = read_table(spark, data_dir, "search_payloads")
    matched = news.codes_with_news(items(spark, data_dir), keywords(spark, data_dir))
    latest = (payloads.groupBy("code")
              .agg(F.max(F.struct("fetched_at", "xml")).alias("p"))
              .select("code", "p.fetched_at", "p.xml"))
    unmatched = latest.join(matched, "code", "left_anti")
    parsed = feeds.parse_search_payloads(unmatched, limit, lenient=False)
    return parsed.select("code", "item_pos", "title", "link", "published_raw",
                         F.lit(news.SEARCH_SOURCE).alias("source"), F.lit("").alias("summary"))


def attach_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """News items with article text by link, else the summary, else a placeholder.

    Only pages whose link belongs to an item are parsed.
    """
    it = news.prepared_items(items(spark, data_dir))
    responses = read_table(spark, data_dir, "article_responses")
    links = it.where(F.col("link") != "").select("link").distinct()
    wanted = responses.join(links, "link", "left_semi")
    best = art.best_article_per_link(wanted)
    return with_content(it, best).select("item_id", "title", "link", "content", "content_from")


def with_content(items_df: DataFrame, best: DataFrame) -> DataFrame:
    """Attach article text by link; items without a link bypass the join, so the
    many empty links never meet in one task."""
    has_link = F.coalesce(F.col("link") != "", F.lit(False))
    linked = items_df.where(has_link).join(best, "link", "left")
    unlinked = items_df.where(~has_link).withColumn("content", F.lit(None).cast("string"))
    joined = linked.unionByName(unlinked)
    summary = F.when(F.col("summary") != "", F.col("summary"))
    content = F.coalesce(F.col("content"), summary, F.lit(news.NO_SUMMARY))
    source = (F.when(F.col("content").isNotNull(), F.lit("article"))
              .when(summary.isNotNull(), F.lit("summary")).otherwise(F.lit("placeholder")))
    return joined.withColumn("content_from", source).withColumn("content", content)


def with_page_text(spark: SparkSession, data_dir: str, shown: DataFrame) -> DataFrame:
    """Items to show (link, summary, ...) with ``content``; only pages that they link to are parsed."""
    links = shown.where(F.col("link") != "").select("link").distinct()
    responses = read_table(spark, data_dir, "article_responses").where(F.col("link") != "")
    return with_content(shown, art.best_article_per_link(responses.join(broadcast_if_small(links), "link", "left_semi")))


def top_with_texts(all_items: DataFrame, keyword_rows: DataFrame, k: int) -> DataFrame:
    """The k newest matching items per code; texts are fetched for just these, once for all codes that show an item."""
    top = saved(news.top_news(all_items, keyword_rows, k), "top-news")
    texts = news.prepared_items(all_items).select("item_id", "title", "link", "source", "published_raw", "summary")
    return top.join(texts.join(broadcast_if_small(top.select("item_id").distinct()), "item_id", "left_semi"), "item_id")


def company_news_digest(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Per code, the k newest distinct matching items with article text or summary."""
    top = saved(top_with_texts(items(spark, data_dir), keywords(spark, data_dir), k), "digest-items")
    digest = with_page_text(spark, data_dir, top)
    return digest.select("code", F.col("rank").cast("int").alias("rank"), "title", "link", "source",
                         "published_at", "content")


def shown_news(spark: SparkSession, data_dir: str, labels: list[str] | None = None, k: int = 25, searched: int = 10) -> DataFrame:
    """What a reader sees for each code with holdings: its k newest items of the chosen feeds or else its search results.

    A code that neither the company list nor the watch list has is its own only keyword.
    """
    codes = saved(read_table(spark, data_dir, "holdings").select("code").distinct(), "codes")
    known = keywords(spark, data_dir).join(codes, "code", "left_semi")
    own_names = codes.join(known, "code", "left_anti").select("code", F.col("code").alias("keyword"))
    chosen = news.select_sources(items(spark, data_dir), read_table(spark, data_dir, "feed_sources"), labels)
    columns = ["code", "rank", "origin", "title", "link", "source", "published_raw", "summary"]
    matched = saved(top_with_texts(chosen, known.union(own_names), k).withColumn("origin", F.lit("feed"))
                    .select(*columns), "matched-news")
    searches = (read_table(spark, data_dir, "search_payloads").join(codes, "code", "left_semi").join(matched, "code", "left_anti")
                .groupBy("code").agg(F.max(F.struct("fetched_at", "xml")).alias("latest")).select("code", "latest.*"))
    results = feeds.parse_search_payloads(searches, searched).select(
        "code", (F.col("item_pos") + 1).cast("long").alias("rank"), F.lit("search").alias("origin"), "title", "link",
        F.lit(news.SEARCH_SOURCE).alias("source"), "published_raw", F.lit("").alias("summary"))
    return matched.union(results)


def company_news_page(spark: SparkSession, data_dir: str, labels: list[str] | None = None) -> DataFrame:
    """The news list of each code as a reader sees it, with article text; ``labels`` chooses feeds, none means all."""
    page = with_page_text(spark, data_dir, saved(shown_news(spark, data_dir, labels), "shown-news"))
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    return page.select("code", F.col("rank").cast("int").alias("rank"), "origin",
                       F.when(F.coalesce("title", F.lit("")) == "", news.NO_TITLE).otherwise(F.col("title")).alias("title"),
                       text("link"), text("source"), text("published_raw"), "content")


def article_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that readers are shown without a usable page so far, most wanted first."""
    wanted = shown_news(spark, data_dir).where("link <> ''").groupBy("link").agg(F.count_distinct("code").alias("codes"))
    served = F.coalesce((F.col("status") < 400) & F.col("content_type").contains("text/html") & F.col("html").isNotNull(), F.lit(False))
    tried = (read_table(spark, data_dir, "article_responses").groupBy("link")
             .agg(F.max(served).alias("served"), F.count(F.lit(1)).alias("attempts"), F.max(F.struct("fetched_at", "status")).alias("last")))
    open_ = (wanted.join(tried, "link", "left").where("served IS NULL OR NOT served")
             .select("link", "codes", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                     F.col("last.fetched_at").alias("last_fetched_at"), F.col("last.status").alias("last_status")))
    ranked = rank_rows(open_, [F.desc("codes"), F.asc("attempts"), F.asc("link")])
    return ranked.select("link", "rank", "codes", "attempts", "last_fetched_at", "last_status")


def news_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The story that each news item tells, and how widely it is told."""
    return stories.news_stories(items(spark, data_dir))


def keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each search keyword of a code finds, and what would be missed without it."""
    return news.keyword_audit(items(spark, data_dir), keywords(spark, data_dir))


def feed_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feed adds to the company news, to decide which feeds to follow."""
    return stories.feed_contribution(items(spark, data_dir), keywords(spark, data_dir), read_table(spark, data_dir, "feed_sources"))


def news_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The companies that each news item is really about, not those that only share a common word with it."""
    return news.news_subjects(items(spark, data_dir), keywords(spark, data_dir))


def ownership_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusually large monthly changes in who holds a share, with the company news that may explain them."""
    alerts = saved(own.unusual_changes(own.month_end_counts(read_table(spark, data_dir, "holdings"))), "unusual-changes")
    periods = alerts.select("code", "month", F.col("previous_date").alias("since"), F.col("snapshot_date").alias("until")).distinct()
    wanted = keywords(spark, data_dir).join(periods, "code", "left_semi")
    told = news.period_news(items(spark, data_dir), wanted, periods)
    return alerts.join(told, ["code", "month"], "left").select(
        "code", "month", "side", "category", "snapshot_date", "change", "usual", "score",
        F.coalesce("stories", F.lit(0)).cast("long").alias("stories"),
        F.coalesce("headlines", F.array().cast("array<string>")).alias("headlines"))
