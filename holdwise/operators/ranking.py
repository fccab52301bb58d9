"""Sequential ranks that never put a whole group into one task.

A plain ``row_number().over(Window.partitionBy(key))`` sends every row of a key
to one task, and a window with no partition key sends the whole table there.
``rank_rows`` range-partitions on (key, order), so a hot key is split over many
tasks, numbers rows inside each partition, and adds the row counts of the
earlier partitions of the same key.  The counts table has at most one row per
(partition, key) segment.  The numbered rows are checkpointed once, so the
counts and the rows always come from the same numbering.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.session import checkpoint_root


def rank_rows(df: DataFrame, order: list[Column], keys: list[str] | None = None,
              rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... per ``keys`` (all rows when none) by ``order``.

    ``order`` must be a total order (end it with a unique column), so the
    numbering is the same when a task is re-run.
    """
    keys = list(keys or [])
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    numbered = (df.repartitionByRange(n, *sort_keys)
                .sortWithinPartitions(*sort_keys)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id()))
    # Range bounds come from a sample, so two evaluations could place rows in
    # different partitions; a reliable checkpoint fixes one numbering that both
    # the counts and the rows read, and survives the loss of an executor.
    checkpoint_root(spark)
    tagged = numbered.checkpoint(eager=True)
    segments = tagged.groupBy("_part", *keys).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_part").alias("_k_part"), "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    if not keys:
        # One row per partition: a bounded table, safe to broadcast.
        offsets = F.broadcast(offsets)
    cond = reduce(lambda a, b: a & b,
                  [tagged[k].eqNullSafe(offsets[f"_k_{k}"]) for k in keys] + [tagged["_part"] == offsets["_k_part"]])
    joined = tagged.join(offsets, cond)
    ranked = joined.withColumn(rank_col, F.col("_offset") + F.col("_row") - F.col("_first") + 1)
    return ranked.drop("_part", "_row", "_first", "_offset", "_k_part", *[f"_k_{k}" for k in keys])
