"""Every state of the news store as one table of rows with the span of batches in which each held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.operators.joins import broadcast_if_small
from holdwise.operators.ranking import rank_rows
from holdwise.operators.store import KEY, STORE_COLUMNS, store_rows

# Columns whose changes are named, in this order.
AUDITED = ["title", "summary", "content", "source", "published_at", "keywords"]
HISTORY_COLUMNS = ["seq", "batch_id", "until_seq", "action", "changed", *STORE_COLUMNS]


def numbered_batches(updates: DataFrame) -> DataFrame:
    """(batch_id, seq): batches numbered from 1 in order of their first update."""
    firsts = updates.groupBy("batch_id").agg(F.min("update_id").alias("first"))
    return rank_rows(firsts, [F.asc("first")], rank_col="seq").select("batch_id", "seq")


def store_history(store: DataFrame, updates: DataFrame) -> DataFrame:
    """The stored rows (seq 0) and, for each key and batch that updated it, the row after that batch.

    The rules are those of :func:`holdwise.operators.store.upsert_refresh`.  Each
    batch's updates of a key are reduced to one row first, so a key has at most
    a row for each batch in the window that follows.  ``until_seq`` is the batch
    that replaced the row, NULL while it holds.
    """
    rows = store_rows(updates, keep=["batch_id"])
    fields = ["title", "link", "summary", "content", "source", "cached_at", "keywords"]
    dated = F.when(F.col("published_at").isNotNull(), F.col("update_id"))
    reduced = (rows.groupBy(*KEY, "batch_id")
               .agg(F.max_by(F.struct(*fields), "update_id").alias("row"), F.max_by("published_at", dated).alias("published_at"))
               .join(broadcast_if_small(numbered_batches(updates)), "batch_id")
               .select("seq", "batch_id", *KEY, "row.*", "published_at"))
    stored = store.select(F.lit(0).cast("long").alias("seq"), F.lit(None).cast("long").alias("batch_id"), *STORE_COLUMNS)
    in_order = Window.partitionBy(*KEY).orderBy("seq")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    states = (stored.unionByName(reduced)
              .withColumn("published_at", F.last("published_at", ignorenulls=True).over(so_far))
              .withColumn("link", F.first("link").over(so_far))
              .withColumn("until_seq", F.lead("seq").over(in_order))
              .withColumn("before", F.lag(F.struct(*AUDITED)).over(in_order)))
    changes = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in AUDITED]))
    action = (F.when(F.col("seq") == 0, "stored").when(F.col("before").isNull(), "inserted").otherwise("updated"))
    return states.select("seq", "batch_id", "until_seq", action.alias("action"),
                         F.when(F.col("before").isNull(), "").otherwise(F.array_join(changes, ",")).alias("changed"), *STORE_COLUMNS)


def snapshot(history: DataFrame, seq: int) -> DataFrame:
    """The store as it stood after batch ``seq`` (0: before any)."""
    return history.where((F.col("seq") <= seq) & (F.col("until_seq").isNull() | (F.col("until_seq") > seq))).select(*STORE_COLUMNS)
