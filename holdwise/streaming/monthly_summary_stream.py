"""Monthly local/foreign totals kept current as holdings rows arrive.

The aggregate runs in complete mode with no watermark, so late rows for old
months still count; its state (one row per code and month) lives in the
checkpoint, and a restart resumes from the last committed batch without
counting a file twice.  Each batch writes the whole result to a fresh folder
and then a commit marker named by its batch id; a batch whose marker exists is
not written again, and readers take the highest committed batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from holdwise.operators.ownership import monthly_summary
from holdwise.session import new_work_dir
from holdwise.streaming.common import list_names, path_exists, read_text, table_stream, write_text


def start(spark: SparkSession, holdings_stream: DataFrame, out_dir: str, checkpoint: str,
          available_now: bool = True):
    summary = monthly_summary(holdings_stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        marker = f"{out_dir}/commits/{batch_id}"
        if path_exists(spark, marker):
            return
        target = f"{out_dir}/batches/{batch_id}-{uuid.uuid4().hex[:8]}"
        batch.write.mode("errorifexists").parquet(target)
        write_text(spark, marker, target)

    writer = (summary.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result of the highest committed batch."""
    done = [int(n) for n in list_names(spark, f"{out_dir}/commits") if n.isdigit()]
    path = read_text(spark, f"{out_dir}/commits/{max(done)}").strip()
    return spark.read.parquet(path).select("code", "month", "local", "foreign", "total")


def stream_monthly_summary(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stream over the holdings table until drained and return the totals."""
    work = work_dir or new_work_dir(spark, "stream_monthly_summary")
    query = start(spark, table_stream(spark, data_dir, "holdings"), f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return latest_result(spark, f"{work}/out")
