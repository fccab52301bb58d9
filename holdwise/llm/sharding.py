"""Shards of nearly equal size for groups that must not be divided.

Largest differencing (Karmarkar and Karp): a partial partition holds one part
per shard.  The two partial partitions with the largest spread between their
fullest and emptiest parts are combined in opposite order, fullest with
emptiest, until one is left.  Groups are dealt into buckets of bounded size
that tasks partition side by side; each bucket then is one partial partition,
and these few are combined in the same way.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.sources.tables import saved
from holdwise.operators.ranking import rank_rows
from holdwise.sources.tables import read_table

SHARDS = 16
# Groups that one task partitions at a time.
BUCKET_GROUPS = 50_000


def combine(partials: list[list[int]]) -> list[list[int]]:
    """For every partial partition, given as the sizes of its parts, the final part of each of its parts."""
    if not partials:
        return []
    shards = len(partials[0])
    heap, merged = [], []
    for number, sizes in enumerate(partials):
        order = sorted(range(shards), key=lambda k: -sizes[k])
        loads = [sizes[k] for k in order]
        merged.append((order, None))
        heap.append((loads[-1] - loads[0], number, loads))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, most = heapq.heappop(heap)
        _, b, next_most = heapq.heappop(heap)
        sums = [x + y for x, y in zip(most, reversed(next_most))]
        order = sorted(range(shards), key=lambda k: -sums[k])
        merged.append((order, (a, b)))
        loads = [sums[k] for k in order]
        heapq.heappush(heap, (loads[-1] - loads[0], len(merged) - 1, loads))
    # Walk back from the last one: where do the parts of each partial partition end up?
    out: list[list[int]] = [[] for _ in partials]
    open_ = [(heap[0][1], list(range(shards)))]
    while open_:
        node, final = open_.pop()  # final[r]: shard of this partition's r-th fullest part
        order, children = merged[node]
        by_part = [0] * shards
        for rank, part in enumerate(order):
            by_part[part] = final[rank]
        if children is None:
            out[node] = by_part
        else:
            open_.append((children[0], by_part))
            open_.append((children[1], by_part[::-1]))
    return out


def partition_sizes(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each of ``sizes``; each item alone in one part is the first partial partition."""
    rest = [0] * (shards - 1)
    return np.array([parts[0] for parts in combine([[size, *rest] for size in sizes.tolist()])], np.int64)


def assign_shards(rows: DataFrame, group: list[str], size: str, shards: int = SHARDS) -> DataFrame:
    """The columns of ``group`` and ``shard`` (0 to ``shards`` - 1) for every distinct group of ``rows``.

    Groups stay whole and the summed sizes of the shards are near equal, as far
    as the largest group lets them; nulls in a group column are equal, and a
    null size counts as 0.  An empty table gives an empty result.
    """
    sizes = rows.groupBy(*group).agg(F.sum(F.coalesce(size, F.lit(0))).cast("long").alias("_size"))
    sizes = saved(sizes, "group-sizes")
    buckets = sizes.count() // BUCKET_GROUPS + 1
    dealt = sizes.withColumn("_bucket", F.pmod(F.xxhash64(*group, F.lit(7)), F.lit(buckets)).cast("int"))

    def split(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["_size", *group], ascending=False)
        return part.assign(_part=partition_sizes(part["_size"].to_numpy(), shards).astype("int32"))

    schema = T.StructType([*dealt.schema.fields, T.StructField("_part", T.IntegerType())])
    parts = saved(dealt.groupBy("_bucket").applyInPandas(split, schema), "shard-parts")
    # One row for each bucket and shard: a thousandth of the groups at most.
    loads = {(r["_bucket"], r["_part"]): r["n"]
             for r in parts.groupBy("_bucket", "_part").agg(F.sum("_size").alias("n")).collect()}
    numbers = sorted({bucket for bucket, _ in loads})
    final = combine([[loads.get((bucket, k), 0) for k in range(shards)] for bucket in numbers])
    places = [(bucket, k, shard) for bucket, shares in zip(numbers, final) for k, shard in enumerate(shares)]
    table = rows.sparkSession.createDataFrame(places, "_bucket int, _part int, shard int")
    return parts.join(F.broadcast(table), ["_bucket", "_part"]).select(*group, "shard")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document; equal texts share a shard.

    ``size`` is the text's UTF-8 bytes plus 1, and ``slot`` counts the documents
    of a shard from 0 in doc_id order.  A null text counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("text_hash"))
    rows = saved(rows, "document-sizes")
    group = ["text_hash", "text_crc32", "size"]
    placed = rows.join(assign_shards(rows.withColumn("bytes", F.col("size")), group, "bytes", shards), group)
    return (rank_rows(placed, [F.col("doc_id")], ["shard"], "slot")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a place in it for every document, balanced by bytes."""
    return (shard_documents(read_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
