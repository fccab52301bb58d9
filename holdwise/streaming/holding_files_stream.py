"""The ownership change report kept current as raw holdings files land in a folder.

Files are read as a stream of lines.  Each batch sums its rows by code and
month, adds them to the sums of the batch before and writes the report anew, so
a late file changes its own month and the change of the next one, and no batch
reads earlier files again.  A batch counts once its marker is written: one that
is repeated after a restart starts from the same sums or is left out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.functions.categories import COUNT_COLUMNS
from holdwise.operators.ownership import monthly_changes, zero_if_null
from holdwise.session import new_work_dir
from holdwise.sources.holding_files import lines_by_file, number_lines, parse_holding_lines, without_blank_lines
from holdwise.sources.tables import saved
from holdwise.streaming.common import list_names, path_exists, read_text, write_text

SUMS = "code string, month date, " + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)
REJECTS = "file_name string, reason string"


def committed(spark: SparkSession, out_dir: str, before: int | None = None) -> str | None:
    """Folder of the last finished batch, or of the last one before batch ``before``."""
    done = [int(n) for n in list_names(spark, f"{out_dir}/commits") if n.isdigit() and (before is None or int(n) < before)]
    return read_text(spark, f"{out_dir}/commits/{max(done)}").strip() if done else None


def part(spark: SparkSession, folder: str | None, name: str, schema: str) -> DataFrame:
    """One of the tables of a batch; empty if there is no batch."""
    return spark.read.schema(schema).parquet(f"{folder}/{name}") if folder else spark.createDataFrame([], schema)


def start(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, max_files: int | None = None, available_now: bool = True):
    """Follow the ``*.txt`` files of ``folder``, at most ``max_files`` in a batch; files must appear whole, by a rename."""
    reader = spark.readStream.option("pathGlobFilter", "*.txt").option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def fold(batch: DataFrame, batch_id: int) -> None:
        marker = f"{out_dir}/commits/{batch_id}"
        if path_exists(spark, marker):
            return
        earlier = committed(spark, out_dir, batch_id)
        typed, rejects = parse_holding_lines(without_blank_lines(saved(number_lines(batch), "holding-lines")))
        rows = typed.where("snapshot_date IS NOT NULL AND code <> ''").select(
            "code", F.trunc("snapshot_date", "month").alias("month"), *[zero_if_null(c).alias(c) for c in COUNT_COLUMNS])
        target = f"{out_dir}/batches/{batch_id}-{uuid.uuid4().hex[:8]}"
        (part(spark, earlier, "sums", SUMS).union(rows).groupBy("code", "month")
         .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS]).write.parquet(f"{target}/sums"))
        part(spark, earlier, "rejects", REJECTS).union(rejects).write.parquet(f"{target}/rejects")
        monthly_changes(part(spark, target, "sums", SUMS)).write.parquet(f"{target}/report")
        write_text(spark, marker, target)

    writer = lines_by_file(reader.text(folder)).writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report over all files read so far."""
    folder = committed(spark, out_dir)
    return spark.read.parquet(f"{folder}/report") if folder else monthly_changes(part(spark, None, "sums", SUMS))


def rejected_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Files that were left out whole, each with the reason."""
    return part(spark, committed(spark, out_dir), "rejects", REJECTS)


def stream_files_to_report(spark: SparkSession, folder: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Read the files that are in ``folder`` now and were not read before into ``work_dir``; return the report."""
    work = work_dir or new_work_dir(spark, "stream_files_to_report")
    start(spark, folder, f"{work}/out", f"{work}/checkpoint", max_files).awaitTermination()
    return latest_report(spark, f"{work}/out")
