"""Streams equal their batch form over several micro-batches and a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from holdwise.operators.ownership import monthly_summary
from holdwise.operators.feeds import parse_feed_payloads
from holdwise.operators.news import company_news_unranked, keyword_rows
from holdwise.streaming import monthly_summary_stream as mss
from holdwise.streaming import bucketed_store
from tests.helpers import rows_of


def split_into_files(df, folder, parts, key):
    rows = df.withColumn("_part", F.col(key) % parts)
    for p in range(parts):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))


def stage(folder, part, source):
    """Make one staged Parquet file visible to the stream."""
    src = os.path.join(folder, part)
    name = next(n for n in os.listdir(src) if n.endswith(".parquet"))
    os.rename(os.path.join(src, name), os.path.join(source, f"{part}.parquet"))


def test_monthly_summary_stream_survives_restart(spark, data_root, scratch):
    holdings = spark.read.parquet(f"{data_root}/sf0.001/holdings.parquet")
    staged = os.path.join(scratch, "staged")
    split_into_files(holdings, staged, 4, "row_no")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    stream = lambda: spark.readStream.schema(holdings.schema).option("maxFilesPerTrigger", 1).parquet(source)
    for p in range(2):
        stage(staged, f"part{p}", source)
    mss.start(spark, stream(), out, ckpt).awaitTermination()
    for p in range(2, 4):
        stage(staged, f"part{p}", source)
    mss.start(spark, stream(), out, ckpt).awaitTermination()
    assert rows_of(mss.latest_result(spark, out)) == rows_of(monthly_summary(holdings))


def test_a_small_batch_leaves_other_buckets_alone(spark, data_root, scratch):
    store = spark.read.parquet(f"{data_root}/sf0.001/news_store.parquet")
    root = os.path.join(scratch, "store")
    bucketed_store.create(store, root, buckets=8)
    files = lambda: set(bucketed_store.current_store(spark, root).inputFiles())
    before, row = files(), store.limit(1).withColumn("title", F.lit("new")).withColumn("published_at", F.lit(None).cast("timestamp"))
    for _ in range(2):  # the second time, the batch is known and skipped
        bucketed_store.fold(row.withColumn("n", F.lit(1)).withColumn("applied", bucketed_store.update_order(id_="n")).drop("n"), root, batch_id=0)
    assert len(before) > 4 and len(before - files()) == 1
    after = bucketed_store.current_store(spark, root)
    changed = after.exceptAll(store.select(*after.columns)).collect()
    assert len(changed) == 1 and after.count() == store.count()
    assert changed[0]["title"] == "new" and changed[0]["published_at"] == store.first()["published_at"]
