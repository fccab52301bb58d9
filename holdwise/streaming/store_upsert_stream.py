"""Staged store updates folded into the news store as a stream.

Updates may arrive in any order and spread over any files; the outcome is that
of one merge of all of them in update_id order.  See
:mod:`holdwise.streaming.bucketed_store` for how batches are applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdwise.operators.store import store_rows
from holdwise.plans.store import news_store, write_snapshot
from holdwise.session import new_work_dir
from holdwise.streaming import bucketed_store
from holdwise.streaming.common import table_stream


def start(updates_stream: DataFrame, initial: DataFrame, work: str, available_now: bool = True):
    """Fold the stream into a copy of the store ``initial`` kept under ``work``."""
    store = f"{work}/store"
    bucketed_store.create(initial, store)

    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        rows = store_rows(batch).withColumn("applied", bucketed_store.update_order(id_="update_id")).drop("update_id")
        bucketed_store.fold(rows, store, batch_id)

    writer = updates_stream.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(fold_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_store(spark: SparkSession, work: str) -> DataFrame:
    """The store with all updates committed so far."""
    return bucketed_store.current_store(spark, f"{work}/store")


def stream_store_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Fold the store_updates stream into the news store until drained, write the new snapshot and return it."""
    work = work_dir or new_work_dir(spark, "stream_store_upsert")
    start(table_stream(spark, data_dir, "store_updates"), news_store(spark, data_dir), work).awaitTermination()
    return write_snapshot(spark, current_store(spark, work), "news_store_streamed")
