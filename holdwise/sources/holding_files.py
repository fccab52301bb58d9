"""Pipe-delimited holdings files: header-bound parsing and whole-file rejects.

Each file has a header line naming its fields.  Headers differ between files
(extra, dropped or swapped columns), so values are bound by header name, never
by position: a file's header is joined to its data lines and every output
column looks up the index of its field name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.functions.categories import CATEGORIES, SIDES, count_column
from holdwise.functions.dates import parse_day_first
from holdwise.operators.joins import broadcast_if_small
from holdwise.operators.ranking import rank_rows

# Header names of the count fields, by output column.
COUNT_FIELDS = {count_column(s, c): f"{s.capitalize()} {c}" for s in SIDES for c in CATEGORIES}

TYPED_COLUMNS = ["file_name", "line_no", "snapshot_date", "code", *COUNT_FIELDS, "reported_total"]


def read_holding_lines(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """Lines of every matching file directly in ``folder``, numbered from 1; they end in LF or CRLF.

    """
    return number_lines(lines_by_file(spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "false")
                                      .option("lineSep", "\n").text(folder)))


def lines_by_file(text: DataFrame) -> DataFrame:
    """Lines that are just being read, with their file and the start of their block in it."""
    return text.select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block_start"),
                       F.regexp_replace("value", r"\r$", "").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of :func:`lines_by_file` from 1 in each file.

    Numbers come from the scan order inside each file block and the block's
    start offset, ranked per file without gathering a file in one task.
    """
    raw = lines.withColumn("scan_pos", F.monotonically_increasing_id())
    numbered = rank_rows(raw, [F.col("block_start").asc(), F.col("scan_pos").asc()], keys=["file_name"],
                         rank_col="line_no")
    return numbered.select("file_name", F.col("line_no").cast("bigint"), "line")


def _field(fields: Column, header: Column, name: str) -> Column:
    idx = F.array_position(header, F.lit(name))
    return F.when(idx > 0, F.try_element_at(fields, idx.cast("int")))


def parse_holding_lines(lines: DataFrame, with_price: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed holdings rows and rejected files.

    The first line of a file is its header.  A file is rejected whole when the
    header has no 'Date' field or a data line has more fields than the header.
    ``with_price`` adds the 'Price' field as a number, NULL unless it is one.
    Returns ``(typed, rejects)``.
    """
    split = lines.select("file_name", "line_no", F.split(F.col("line"), r"\|", -1).alias("fields"))
    files = split.groupBy("file_name").agg(F.min("line_no").alias("first"), F.min_by("fields", "line_no").alias("header"),
                                           F.max(F.size("fields")).alias("widest"))
    reason = (F.when(~F.array_contains("header", "Date"), F.lit("no Date column"))
              .when(F.col("widest") > F.size("header"), F.lit("line has more fields than the header")))
    checked = files.select("file_name", "first", "header", reason.alias("reason"))
    rejects = checked.where(F.col("reason").isNotNull()).select("file_name", "reason")
    accepted = broadcast_if_small(checked.where(F.col("reason").isNull()).drop("reason"))
    data = split.join(accepted, "file_name").where("line_no > first")
    fields, header = F.col("fields"), F.col("header")
    price = _field(fields, header, "Price")
    typed = data.select(
        "file_name", "line_no",
        parse_day_first(_field(fields, header, "Date"), ["d/M/yyyy"]).alias("snapshot_date"),
        _field(fields, header, "Code").alias("code"),
        *[_field(fields, header, name).try_cast("bigint").alias(col) for col, name in COUNT_FIELDS.items()],
        _field(fields, header, "Total").try_cast("bigint").alias("reported_total"),
        *([F.when(price.rlike(r"^[0-9]+(\.[0-9]+)?$"), price.cast("double")).alias("price")] if with_price else []),
    )
    return typed, rejects


def without_blank_lines(lines: DataFrame) -> DataFrame:
    """Lines with more than white space; their numbers stay."""
    return lines.where(F.trim("line") != "")
