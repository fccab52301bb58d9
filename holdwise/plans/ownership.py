"""Ownership jobs: each takes a session and the folder holding the tables.

Jobs that produce files write them under a fresh folder of the shared
checkpoint root and return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.functions.categories import COUNT_COLUMNS, POSITIONAL_LABELS
from holdwise.functions.dates import month_label, parse_month
from holdwise.functions.formatting import percent_text
from holdwise.operators import ownership as own
from holdwise.operators.ranking import rank_rows
from holdwise.session import checkpoint_root, new_work_dir
from holdwise.sources.holding_files import TYPED_COLUMNS, parse_holding_lines, read_holding_lines, without_blank_lines
from holdwise.sources.tables import read_table, saved

REPORT_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("side", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("category_label", T.StringType()),
    T.StructField("shares", T.LongType()), T.StructField("delta", T.LongType()),
    T.StructField("side_total", T.LongType()), T.StructField("pct", T.DoubleType()),
    T.StructField("status", T.StringType()), T.StructField("code", T.StringType()),
])
REPORT_COLUMNS = ["code", "month", "side", "category", "category_label", "shares", "delta",
                  "side_total", "pct", "status"]


def holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdings")


def watched_codes(spark: SparkSession, data_dir: str) -> list[str]:
    """Distinct codes of the user's watch list (a small, fixed-size table)."""
    rows = read_table(spark, data_dir, "watchlist").select("code").distinct().collect()
    return sorted(r["code"] for r in rows)


def ownership_change_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per code, month, side and category: shares, delta, side total, percent and
    status, labelled by category; written as a table partitioned by code."""
    report = own.change_table(holdings(spark, data_dir))
    out = out_dir or new_work_dir(spark, "ownership_change_report")
    (report.sortWithinPartitions("code", "side", "category", "month")
     .write.mode("errorifexists").partitionBy("code").parquet(out))
    return spark.read.schema(REPORT_SCHEMA).parquet(out).select(*REPORT_COLUMNS)


def change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change report as a lazy plan, not written."""
    return own.change_table(holdings(spark, data_dir))


def filter_code(spark: SparkSession, data_dir: str, codes: list[str] | None = None) -> DataFrame:
    """Holdings rows of the given codes (the watch list when none are given).

    The code list becomes an IN filter pushed into the Parquet scan.
    """
    codes = codes if codes is not None else watched_codes(spark, data_dir)
    return holdings(spark, data_dir).where(F.col("code").isin(codes))


def monthly_category_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 count sums per code and valid month (wide)."""
    return own.monthly_wide(holdings(spark, data_dir))


def unpivot_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long table: shares per code, month, side and category, zeros kept."""
    return own.holdings_long(holdings(spark, data_dir))


def side_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return own.side_totals(holdings(spark, data_dir))


def category_series(spark: SparkSession, data_dir: str, side: str = "local", category: str = "ID") -> DataFrame:
    return own.category_series(holdings(spark, data_dir), side, category)


def flat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return own.flat_report(own.change_table(holdings(spark, data_dir)))


def label_categories_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    return own.label_positional(holdings(spark, data_dir), POSITIONAL_LABELS)


def distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct codes with their position in binary string order."""
    codes = own.distinct_code_values(holdings(spark, data_dir))
    ranked = rank_rows(codes, [F.col("code").asc()])
    return ranked.select("code", F.col("rank").cast("int").alias("rank"))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return own.monthly_summary(holdings(spark, data_dir))


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return own.summary_rollup(holdings(spark, data_dir))


def label_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return own.label_series(holdings(spark, data_dir))


def combined_category_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return own.combined_category_sums(holdings(spark, data_dir))


def combined_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return own.combined_change_table(holdings(spark, data_dir))


def month_keys(spark: SparkSession, change: DataFrame) -> list[str]:
    """Pivot column keys ``m<yyyyMM>`` of the months present, in date order.

    At most twelve a year, so the list is small whatever the data size.
    """
    rows = change.select(F.date_format("month", "yyyyMM").alias("k")).distinct().collect()
    return [f"m{r['k']}" for r in sorted(rows, key=lambda r: r["k"])]


def pivot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category by (month, metric) pivot of delta, shares and percent text per code,
    with both sides merged and the percent taken of the reported total.

    Columns are ``m<yyyyMM>_delta``, ``m<yyyyMM>_shares``, ``m<yyyyMM>_pct``,
    ordered by real date.  Each (code, category) row first gathers its months
    into a map (at most twelve entries a year); the map rows are checkpointed,
    so the wide projection is planned over a plain scan.
    """
    change = own.combined_change_table(holdings(spark, data_dir))
    keyed = change.select("code", "category", "category_label",
                          F.concat(F.lit("m"), F.date_format("month", "yyyyMM")).alias("mkey"),
                          F.struct("delta", "shares", percent_text(F.col("pct")).alias("pct")).alias("v"))
    keys = month_keys(spark, change)
    checkpoint_root(spark)
    months = (keyed.groupBy("code", "category", "category_label")
              .agg(F.map_from_entries(F.collect_list(F.struct("mkey", "v"))).alias("m"))
              .checkpoint(eager=True))
    cells = [months["m"][k][metric].alias(f"{k}_{metric}") for k in keys for metric in ("delta", "shares", "pct")]
    return months.select("code", "category", "category_label", *cells)


def legacy_pivot_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The pivot report written as one CSV report folder per code."""
    pivoted = pivot_report(spark, data_dir)
    out = out_dir or new_work_dir(spark, "pivot_reports")
    (pivoted.repartition("code").sortWithinPartitions("code", "category")
     .write.mode("errorifexists").partitionBy("code").option("header", True).csv(out))
    schema = T.StructType([f for f in pivoted.schema.fields if f.name != "code"]
                          + [T.StructField("code", T.StringType())])
    back = spark.read.schema(schema).option("header", True).csv(out)
    return back.select(*pivoted.columns)


def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = own.latest_month_rows(holdings(spark, data_dir))
    return rows.select("file_name", "row_no", "code", "date_text", "month")


def latest_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return own.latest_category_mix(holdings(spark, data_dir))


def latest_side_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return own.latest_side_mix(holdings(spark, data_dir))


def order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return own.order_months(holdings(spark, data_dir))


def share_of_reported_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return own.share_of_reported_total(holdings(spark, data_dir))


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return own.format_report(own.change_table(holdings(spark, data_dir)))


def sink_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flat export report as one folder per code, rows ordered by side,
    label and month inside; return the files and rows written per code."""
    change = own.change_table(holdings(spark, data_dir))
    flat = change.select("code", "side", "category_label", "month",
                         month_label(F.col("month")).alias("month_label"), "delta", "shares",
                         percent_text(F.col("pct")).alias("pct_text"))
    out = out_dir or new_work_dir(spark, "flat_reports")
    # The change table is already partitioned by code, so each code is written by one task.
    (flat.sortWithinPartitions("code", "side", "category_label", "month").drop("month")
     .write.mode("errorifexists").partitionBy("code").option("header", True).csv(out))
    schema = T.StructType([
        T.StructField("side", T.StringType()), T.StructField("category_label", T.StringType()),
        T.StructField("month_label", T.StringType()), T.StructField("delta", T.LongType()),
        T.StructField("shares", T.LongType()), T.StructField("pct_text", T.StringType()),
        T.StructField("code", T.StringType())])
    written = spark.read.schema(schema).option("header", True).csv(out)
    return (written.groupBy("code")
            .agg(F.count_distinct(F.col("_metadata.file_path")).alias("files"), F.count(F.lit(1)).alias("rows")))


def holdings_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, unreadable dates, NULL counts, NULL totals and repeated rows.

    Rows equal in (file_name, row_no) are copies of one line, so the distinct
    rows of a file are its distinct row numbers.
    """
    h = holdings(spark, data_dir)
    null_cells = sum((F.col(c).isNull().cast("bigint") for c in COUNT_COLUMNS), F.lit(0).cast("bigint"))
    return h.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(parse_month(F.col("date_text")).isNull().cast("bigint")).alias("bad_dates"),
        F.sum(null_cells).alias("null_cells"),
        F.sum(F.col("reported_total").isNull().cast("bigint")).alias("null_totals"),
        (F.count(F.lit(1)) - F.count_distinct("row_no")).alias("repeated"),
    )


def foreign_flow_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return own.foreign_flow_leaders(holdings(spark, data_dir), k)


def parse_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holdings row's date text read day first into a month and its label."""
    h = holdings(spark, data_dir)
    m = parse_month(F.col("date_text"))
    return h.select("file_name", "row_no", "date_text", m.alias("month"), month_label(m).alias("month_label"))


def approx_foreign_share_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per month, approximate quartiles of the codes' foreign share of holdings.

    ``percentile_approx`` merges partial sketches, so a month with many codes is
    not gathered in one task; rank error is about 1/accuracy.
    """
    s = own.monthly_summary(holdings(spark, data_dir))
    share = (s.where(F.col("total") != 0)
             .select("month", (F.col("foreign").cast("double") / F.col("total").cast("double")).alias("share")))
    q = share.groupBy("month").agg(
        F.count(F.lit(1)).alias("codes"),
        F.percentile_approx("share", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select("month", "codes", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"))


def ingest_holdings_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw holdings lines, write typed rows and rejected file names with
    a reason, and return the typed rows as written."""
    lines = read_table(spark, data_dir, "holding_lines")
    return ingest_holding_lines(spark, lines, out_dir)


def ingest_holding_lines(spark: SparkSession, lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    typed, rejects = parse_holding_lines(lines)
    out = out_dir or new_work_dir(spark, "holdings_ingest")
    typed.write.mode("errorifexists").parquet(f"{out}/holdings")
    rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/holdings").select(*TYPED_COLUMNS)


def holding_rejects(spark: SparkSession, ingest_dir: str) -> DataFrame:
    return spark.read.parquet(f"{ingest_dir}/rejects")



def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real month-end holdings, next to what adding all snapshots of a month overstates."""
    return own.month_end_balances(holdings(spark, data_dir))


def accumulation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of months in which an investor category kept buying or kept selling a share."""
    return own.accumulation_streaks(change_report(spark, data_dir))


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered lines of the raw ``*.txt`` holdings files directly in ``folder``, without blank ones."""
    return without_blank_lines(saved(read_holding_lines(spark, folder), "holding-lines"))


def ingest_holdings_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Read the files in ``folder``; write typed rows and rejected files with a reason, and return the rows."""
    return ingest_holding_lines(spark, folder_lines(spark, folder), out_dir)


def market_value_by_investor(spark: SparkSession, folder: str) -> DataFrame:
    """Market value of each investor category's holdings per month, from the raw holdings files in ``folder``."""
    return own.market_value_by_investor(parse_holding_lines(folder_lines(spark, folder), with_price=True)[0])
