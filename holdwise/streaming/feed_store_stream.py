"""The news store kept current from fetched feeds that arrive as a stream.

Each batch of payloads is parsed, its items are matched to keywords and given
their article text, and every match updates the store.  Updates are ordered by
fetch time, payload and position in the feed, so a payload that arrives late
never undoes a newer one.  Codes that share a keyword get its news when the
store is read, so batches grow with the news, not with codes times news.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.operators import articles, feeds, news
from holdwise.operators.joins import broadcast_if_small
from holdwise.operators.store import store_rows
from holdwise.plans.news import keywords
from holdwise.plans.store import news_store
from holdwise.session import new_work_dir
from holdwise.sources.tables import read_table
from holdwise.streaming import bucketed_store
from holdwise.streaming.common import table_stream


def feed_updates(parsed: DataFrame, keyword_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Store rows with ``update_id``, one for each code that an item of the parsed payloads matches."""
    items = (parsed.where("kind = 'item'").withColumn("item_id", F.struct("payload_id", "item_pos"))
             .withColumn("feed_pos", F.lit(None).cast("int")))
    pairs = news.match_pairs(news.prepared_items(items), keyword_rows).distinct()
    links = items.where("link <> ''").select("link").distinct()
    pages = articles.usable_responses(responses).join(broadcast_if_small(links), "link", "left_semi")
    found = items.join(articles.best_article_per_link(pages), "link", "left")
    updates = (pairs.join(found, "item_id").join(broadcast_if_small(news.expand_aliases(keyword_rows)), "code")
               .withColumn("update_id", bucketed_store.update_order("fetched_at", "payload_id", "item_pos"))
               .withColumn("batch_at", F.col("fetched_at")))
    return store_rows(updates)


def start(payloads_stream: DataFrame, initial: DataFrame, keyword_rows: DataFrame, responses: DataFrame, work: str,
          available_now: bool = True):
    """Fold the payloads (payload_id, feed_url, fetched_at, xml) into a copy of the store ``initial`` under ``work``."""
    store = f"{work}/store"
    kept = f"{store}/keywords-{uuid.uuid4().hex[:8]}"
    keyword_rows.write.parquet(kept)
    bucketed_store.create(initial, store, keywords=kept)
    words = news.keywords_as_codes(keyword_rows.sparkSession.read.parquet(kept))

    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        if bucketed_store.is_applied(batch.sparkSession, store, batch_id):
            return
        parsed = feeds.parse_feed_payloads(batch).persist()
        try:
            faulty = batch.join(parsed.where("kind = 'rejected'").select("payload_id"), "payload_id", "left_semi")
            rejects = f"{work}/rejects/{batch_id}-{uuid.uuid4().hex[:8]}"
            feeds.rejected_payloads(faulty.withColumn("origin", F.lit("stream"))).drop("origin").write.parquet(rejects)
            updates = feed_updates(parsed, words, responses).withColumnRenamed("update_id", "applied")
            bucketed_store.fold(updates, store, batch_id, note=rejects, keywords=kept)
        finally:
            parsed.unpersist()

    writer = payloads_stream.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(fold_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def rejected(spark: SparkSession, work: str) -> DataFrame:
    """Payloads that could not be parsed in the committed batches, with the reason."""
    return spark.read.parquet(*bucketed_store.notes(spark, f"{work}/store"))


def stream_feeds_to_store(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Fold the stream of feed polls into the news store until drained, write the new snapshot and return it."""
    work = work_dir or new_work_dir(spark, "stream_feeds_to_store")
    start(table_stream(spark, data_dir, "feed_polls"), news_store(spark, data_dir), keywords(spark, data_dir),
          read_table(spark, data_dir, "article_responses"), work).awaitTermination()
    return bucketed_store.current_store(spark, f"{work}/store", new_work_dir(spark, "news_store_from_feeds"))
