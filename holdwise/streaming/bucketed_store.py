"""A news store that streams fold updates into, kept in buckets by key.

A batch rewrites only the buckets that its keys fall into; all others keep
their files.  Each key's row remembers which update set it and which one set its
date, so updates may arrive in any order: the outcome is that of applying them
in theirs.  A commit, a small file named by the batch and written last, lists
the current folder of each bucket.  After a restart a committed batch is
skipped, and what a failed batch left behind is never read.

Where updates are news that many codes share, the buckets keep them by keyword,
beside the rows stored before, and codes get them when the store is read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.operators import shared_store
from holdwise.operators.store import KEY, STORE_COLUMNS
from holdwise.session import new_work_dir
from holdwise.streaming.common import list_names, path_exists, read_text, write_text

BUCKETS = 64
# What an update sets, besides the date.
FIELDS = ["title", "summary", "content", "source", "cached_at", "keywords"]


def update_order(at: str | None = None, id_: str | None = None, pos: str | None = None) -> Column:
    """Place of an update among all, from columns compared in this order; one left out comes before all values."""
    parts = [("at", at, "timestamp"), ("id", id_, "bigint"), ("pos", pos, "bigint")]
    return F.struct(*[(F.col(column) if column else F.lit(None)).cast(type_).alias(name) for name, column, type_ in parts])


def _commits(spark: SparkSession, root: str) -> list[int]:
    return [int(name) for name in list_names(spark, f"{root}/commits") if name.isdigit()]


def _current(spark: SparkSession, root: str) -> dict:
    return json.loads(read_text(spark, f"{root}/commits/{max(_commits(spark, root))}"))


def create(store: DataFrame, root: str, buckets: int = BUCKETS, keywords: str | None = None) -> None:
    """Put a store's rows into buckets under ``root``; does nothing where that is done already.

    With ``keywords``, a folder of (code, keyword) rows, the buckets are left to updates that have a keyword as their code.
    """
    if _commits(store.sparkSession, root):
        return
    if keywords:
        stored = f"{root}/stored-{uuid.uuid4().hex[:8]}"
        store.select(*STORE_COLUMNS).write.parquet(stored)
        _commit(store.sparkSession, root, 0, {"buckets": buckets, "folders": {}, "notes": [], "stored": stored, "keywords": keywords})
    else:
        rows = store.select(*STORE_COLUMNS).withColumn("applied", update_order())
        _replace(rows.withColumn("dated", F.when(F.col("published_at").isNotNull(), F.col("applied"))), root, 0,
                 {"buckets": buckets, "folders": {}, "notes": []}, [])


def fold(updates: DataFrame, root: str, batch_id: int, note: str | None = None, keywords: str | None = None) -> None:
    """Apply the updates (store columns and ``applied``, an :func:`update_order`) of a stream's batch, once.

    ``note`` is kept with the commit, for what else the batch wrote, and so are the ``keywords`` that codes have by now.
    """
    spark = updates.sparkSession
    if is_applied(spark, root, batch_id):
        return
    now = _current(spark, root) | ({"keywords": keywords} if keywords else {})
    rows = updates.withColumn("dated", F.when(F.col("published_at").isNotNull(), F.col("applied"))).persist()
    try:
        touched = [str(r[0]) for r in rows.select(_bucket(now["buckets"])).distinct().collect()]
        old = [now["folders"][b] for b in touched if b in now["folders"]]
        stored = spark.read.schema(rows.schema).parquet(*old) if old else rows.limit(0)
        merged = (stored.withColumn("kept", F.lit(1)).unionByName(rows.withColumn("kept", F.lit(0))).groupBy(*KEY)
                  .agg(F.max_by(F.struct(*FIELDS), "applied").alias("row"), F.max_by("link", "kept").alias("link"),
                       F.max_by("published_at", "dated").alias("published_at"), F.max("applied").alias("applied"),
                       F.max("dated").alias("dated"))
                  .select(*KEY, "row.*", "link", "published_at", "applied", "dated"))
        _replace(merged, root, batch_id + 1, now, [note] if note else [])
    finally:
        rows.unpersist()


def is_applied(spark: SparkSession, root: str, batch_id: int) -> bool:
    return path_exists(spark, f"{root}/commits/{batch_id + 1}")


def current_store(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The store with all committed batches; if updates are kept by keyword, as a new snapshot in ``out_dir``."""
    now = _current(spark, root)
    if "keywords" not in now:
        return spark.read.parquet(*now["folders"].values()).select(*STORE_COLUMNS)
    stored = spark.read.parquet(now["stored"])
    if not now["folders"]:
        return stored
    news = spark.read.parquet(*now["folders"].values()).withColumnRenamed("code", "keyword")
    key = F.coalesce(shared_store.link_key(F.col("link_hash")), F.lit(b"")).alias("link_key")
    found = shared_store.telling(F.col("applied"), F.col("dated"), F.array().cast("array<string>"))
    texts = news.groupBy("applied").agg(F.first(F.struct("title", "link", "summary", "content", "source", "cached_at")).alias("item"))
    return shared_store.write(stored, news.groupBy(key).agg(F.collect_list(found).alias("tellings")), texts.select("applied", "item.*"),
                              spark.read.parquet(now["keywords"]), out_dir or new_work_dir(spark, "news_store"))


def notes(spark: SparkSession, root: str) -> list[str]:
    """The notes of all committed batches."""
    return _current(spark, root)["notes"]


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int").alias("bucket")


def _replace(rows: DataFrame, root: str, commit: int, now: dict, new_notes: list[str]) -> None:
    """Write the rows' buckets to a new folder and commit them in place of the old ones."""
    spark, target = rows.sparkSession, f"{root}/rows/{commit}-{uuid.uuid4().hex[:8]}"
    rows.withColumn("bucket", _bucket(now["buckets"])).repartition("bucket").write.partitionBy("bucket").parquet(target)
    written = {name.partition("=")[2]: f"{target}/{name}" for name in list_names(spark, target) if name.startswith("bucket=")}
    _commit(spark, root, commit, now | {"folders": now["folders"] | written, "notes": now["notes"] + new_notes})


def _commit(spark: SparkSession, root: str, commit: int, now: dict) -> None:
    write_text(spark, f"{root}/commits/{commit}", json.dumps(now))
