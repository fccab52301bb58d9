"""Ownership analytics over holdings snapshots, for every code at once.

Shape of the work: rows are summed per (code, month) first, so the shuffle
carries one partially aggregated row per code, month and map task; changes are
taken with one window over the wide monthly rows (all 18 counts at once) and
the result is unpivoted last, which keeps the windowed data 18 times smaller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions.categories import (
    CATEGORIES, COUNT_COLUMNS, SIDES, count_column, label_of, side_columns, side_word,
)
from holdwise.functions.dates import month_label, parse_day_first, parse_month
from holdwise.functions.formatting import grouped_integer, percent_text, trend_status
from holdwise.operators.joins import broadcast_if_small


def zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("bigint"))


def side_sum(side: str) -> Column:
    """Row-wise sum of a side's nine counts, NULL counting as 0."""
    cols = [zero_if_null(c) for c in side_columns(side)]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def with_month(holdings: DataFrame) -> DataFrame:
    """Adds ``month``: the snapshot's month, NULL when the date text is unreadable."""
    return holdings.withColumn("month", parse_month(F.col("date_text")))


def side_totals(holdings: DataFrame) -> DataFrame:
    """Per holdings row, the local and foreign totals of the nine counts."""
    return holdings.select(
        "file_name", "row_no", "code", "date_text",
        side_sum("local").alias("local_total"), side_sum("foreign").alias("foreign_total"),
    )


def monthly_wide(holdings: DataFrame) -> DataFrame:
    """The 18 count sums per code and valid month; repeated rows and snapshots add up."""
    dated = with_month(holdings).where(F.col("month").isNotNull())
    return dated.groupBy("code", "month").agg(
        *[F.sum(zero_if_null(c)).alias(c) for c in COUNT_COLUMNS]
    )


def monthly_summary(holdings: DataFrame) -> DataFrame:
    """Local, foreign and combined shares per code and month."""
    dated = with_month(holdings).where(F.col("month").isNotNull())
    return (dated.groupBy("code", "month")
            .agg(F.sum(side_sum("local")).alias("local"), F.sum(side_sum("foreign")).alias("foreign"))
            .withColumn("total", F.col("local") + F.col("foreign")))


def summary_rollup(holdings: DataFrame) -> DataFrame:
    """Monthly summary plus a TOTAL row per code adding all its months.

    The TOTAL adds snapshots together, so it is not a balance.  It is summed
    from the monthly rows, which Spark computes once and reuses.
    """
    summary = monthly_summary(holdings)
    months = summary.select("code", F.date_format("month", "yyyy-MM").alias("month_label"),
                            "local", "foreign", "total")
    totals = summary.groupBy("code").agg(
        F.lit("TOTAL").alias("month_label"), F.sum("local").alias("local"),
        F.sum("foreign").alias("foreign"), F.sum("total").alias("total"))
    return months.unionByName(totals)


def unpivot_counts(wide: DataFrame, keep: list[str]) -> DataFrame:
    """Wide 18-count rows to long (side, category, shares) rows; zeros and NULLs kept."""
    pairs = ", ".join(f"'{s}', '{c}', `{count_column(s, c)}`" for s in SIDES for c in CATEGORIES)
    return wide.select(*keep, F.expr(f"stack({len(SIDES) * len(CATEGORIES)}, {pairs}) as (side, category, shares)"))


def holdings_long(holdings: DataFrame) -> DataFrame:
    """(code, month, side, category, shares): the central long table."""
    return unpivot_counts(monthly_wide(holdings), ["code", "month"])


def change_table(holdings: DataFrame) -> DataFrame:
    """Shares, change from the previous present month, side total, percent and status.

    One window partitioned by code runs over the wide monthly rows; the first
    month of a code has delta 0 and missing months are skipped, not filled.
    """
    return monthly_changes(monthly_wide(holdings))


def monthly_changes(wide: DataFrame) -> DataFrame:
    """The change table of rows that hold the 18 sums of a code and month."""
    w = Window.partitionBy("code").orderBy("month")
    deltas = [(F.col(c) - F.coalesce(F.lag(c).over(w), F.col(c))).alias(f"d_{c}") for c in COUNT_COLUMNS]
    totals = [sum((F.col(c) for c in side_columns(s)), F.lit(0).cast("bigint")).alias(f"t_{s}") for s in SIDES]
    enriched = wide.select("code", "month", *COUNT_COLUMNS, *deltas, *totals)
    items = ", ".join(
        f"'{s}', '{c}', `{count_column(s, c)}`, `d_{count_column(s, c)}`, `t_{s}`"
        for s in SIDES for c in CATEGORIES
    )
    long = enriched.select(
        "code", "month",
        F.expr(f"stack({len(SIDES) * len(CATEGORIES)}, {items}) as (side, category, shares, delta, side_total)"),
    )
    return long.select(
        "code", "month", "side", "category",
        label_of(F.col("category")).alias("category_label"),
        "shares", "delta", "side_total",
        (F.try_divide(F.col("shares").cast("double"), F.col("side_total").cast("double")) * 100).alias("pct"),
        trend_status(F.col("delta")).alias("status"),
    )


def label_positional(holdings: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Long table labelled with another category map (e.g. the positional one)."""
    long = holdings_long(holdings)
    return long.select("code", "month", "side", "category",
                       label_of(F.col("category"), labels).alias("category_label"), "shares")


def flat_report(change: DataFrame) -> DataFrame:
    """Export rows: label, month label, delta, shares and percent text per code and side."""
    return change.select(
        "code", "side", "category_label", month_label(F.col("month")).alias("month_label"),
        "delta", "shares", percent_text(F.col("pct")).alias("pct_text"),
    )


def format_report(change: DataFrame) -> DataFrame:
    """Display form: grouped thousands and percent text."""
    return change.select(
        "code", "month", "side", "category",
        grouped_integer(F.col("shares")).alias("shares_text"),
        grouped_integer(F.col("delta")).alias("delta_text"),
        percent_text(F.col("pct")).alias("pct_text"),
    )


def label_series(holdings: DataFrame) -> DataFrame:
    """Shares per code, month and 'Side - category' label; all 18 labels per code-month."""
    long = holdings_long(holdings)
    label = F.concat_ws(" - ", side_word(F.col("side")), label_of(F.col("category")))
    return long.select("code", "month", label.alias("label"), "shares")


def category_series(holdings: DataFrame, side: str, category: str) -> DataFrame:
    """Month-ordered shares of one side and category for every code."""
    column = count_column(side, category.upper())
    dated = with_month(holdings).where(F.col("month").isNotNull())
    sums = dated.groupBy("code", "month").agg(F.sum(zero_if_null(column)).alias("shares"))
    w = Window.partitionBy("code").orderBy("month")
    return sums.select("code", "month", "shares", F.row_number().over(w).cast("int").alias("month_rank"))


def order_months(holdings: DataFrame) -> DataFrame:
    """Chronological month rank per code (dense by real date) with labels."""
    months = with_month(holdings).where(F.col("month").isNotNull()).select("code", "month").distinct()
    w = Window.partitionBy("code").orderBy("month")
    return months.select("code", "month", F.dense_rank().over(w).cast("int").alias("month_rank"),
                         month_label(F.col("month")).alias("month_label"))


def latest_month_rows(holdings: DataFrame) -> DataFrame:
    """Holdings rows of each code's own latest valid month, month column added.

    The latest month per code (one row per code) is broadcast after a size
    check and joined back, so the holdings rows are never shuffled by code and
    no task has to hold a whole code's rows.
    """
    dated = with_month(holdings).where(F.col("month").isNotNull())
    latest = dated.groupBy("code").agg(F.max("month").alias("latest"))
    return (dated.join(broadcast_if_small(latest), "code")
            .where(F.col("month") == F.col("latest")).drop("latest"))


def latest_category_mix(holdings: DataFrame) -> DataFrame:
    """Each category's percent of its side total in each code's latest month."""
    latest = latest_month_rows(holdings)
    wide = latest.groupBy("code", "month").agg(*[F.sum(zero_if_null(c)).alias(c) for c in COUNT_COLUMNS])
    totals = [sum((F.col(c) for c in side_columns(s)), F.lit(0).cast("bigint")).alias(f"t_{s}") for s in SIDES]
    items = ", ".join(f"'{s}', '{c}', `{count_column(s, c)}`, `t_{s}`" for s in SIDES for c in CATEGORIES)
    long = wide.select("code", "month", *COUNT_COLUMNS, *totals).select(
        "code", "month", F.expr(f"stack(18, {items}) as (side, category, shares, side_total)"))
    return long.select(
        "code", "month", "side", "category", label_of(F.col("category")).alias("category_label"), "shares",
        (F.try_divide(F.col("shares").cast("double"), F.col("side_total").cast("double")) * 100).alias("pct"),
    )


def latest_side_mix(holdings: DataFrame) -> DataFrame:
    """Local and foreign totals and their fractions in each code's latest month."""
    latest = latest_month_rows(holdings)
    sums = latest.groupBy("code", "month").agg(F.sum(side_sum("local")).alias("local"),
                                               F.sum(side_sum("foreign")).alias("foreign"))
    both = F.col("local") + F.col("foreign")
    return sums.select(
        "code", "month",
        F.expr("stack(2, 'local', local, 'foreign', foreign) as (side, shares)"), both.alias("both"),
    ).select("code", "month", "side", "shares",
             F.try_divide(F.col("shares").cast("double"), F.col("both").cast("double")).alias("fraction"))


def share_of_reported_total(holdings: DataFrame) -> DataFrame:
    """Latest-month count per row, side and category as percent of the row's own total."""
    latest = latest_month_rows(holdings)
    items = ", ".join(f"'{s}', '{c}', coalesce(`{count_column(s, c)}`, 0L)" for s in SIDES for c in CATEGORIES)
    long = latest.select("file_name", "row_no", "code", "reported_total",
                         F.expr(f"stack(18, {items}) as (side, category, shares)"))
    pct = F.when(F.col("reported_total") != 0,
                 F.col("shares").cast("double") / F.col("reported_total").cast("double") * 100)
    return long.select("file_name", "row_no", "code", "side", "category", "shares", pct.alias("pct"))


def combined_category_sums(holdings: DataFrame) -> DataFrame:
    """Shares with both sides merged, and the reported total counted once per row."""
    dated = with_month(holdings).where(F.col("month").isNotNull())
    merged = [F.sum(zero_if_null(count_column("local", c)) + zero_if_null(count_column("foreign", c))).alias(c)
              for c in CATEGORIES]
    wide = dated.groupBy("code", "month").agg(*merged, F.sum(zero_if_null("reported_total")).alias("reported_total_sum"))
    items = ", ".join(f"'{c}', `{c}`" for c in CATEGORIES)
    long = wide.select("code", "month", "reported_total_sum",
                       F.expr(f"stack({len(CATEGORIES)}, {items}) as (category, shares)"))
    return long.select("code", "month", "category", label_of(F.col("category")).alias("category_label"),
                       "shares", "reported_total_sum")


def combined_change_table(holdings: DataFrame) -> DataFrame:
    """Per code and side-merged category: delta, percent of reported total and status."""
    dated = with_month(holdings).where(F.col("month").isNotNull())
    merged = [F.sum(zero_if_null(count_column("local", c)) + zero_if_null(count_column("foreign", c))).alias(c)
              for c in CATEGORIES]
    wide = dated.groupBy("code", "month").agg(*merged, F.sum(zero_if_null("reported_total")).alias("total"))
    w = Window.partitionBy("code").orderBy("month")
    deltas = [(F.col(c) - F.coalesce(F.lag(c).over(w), F.col(c))).alias(f"d_{c}") for c in CATEGORIES]
    items = ", ".join(f"'{c}', `{c}`, `d_{c}`" for c in CATEGORIES)
    long = wide.select("code", "month", "total", *CATEGORIES, *deltas).select(
        "code", "month", "total", F.expr(f"stack({len(CATEGORIES)}, {items}) as (category, shares, delta)"))
    return long.select(
        "code", "month", "category", label_of(F.col("category")).alias("category_label"), "shares", "total",
        (F.try_divide(F.col("shares").cast("double"), F.col("total").cast("double")) * 100).alias("pct"),
        "delta", trend_status(F.col("delta")).alias("status"),
    )


def foreign_flow_leaders(holdings: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the k codes with the largest rise and fall in foreign shares.

    The per-month top-k uses a window with a rank limit, which Spark plans as a
    group limit before the shuffle, so a month with many codes stays cheap.
    """
    sums = monthly_summary(holdings).select("code", "month", "foreign")
    w = Window.partitionBy("code").orderBy("month")
    changes = (sums.select("code", "month", (F.col("foreign") - F.lag("foreign").over(w)).alias("change"))
               .where(F.col("change").isNotNull()))
    rise = changes.where(F.col("change") > 0).withColumn("direction", F.lit("rise"))
    fall = changes.where(F.col("change") < 0).withColumn("direction", F.lit("fall"))
    ranked_rise = rise.withColumn("rank", F.row_number().over(
        Window.partitionBy("month", "direction").orderBy(F.desc("change"), F.asc("code"))))
    ranked_fall = fall.withColumn("rank", F.row_number().over(
        Window.partitionBy("month", "direction").orderBy(F.asc("change"), F.asc("code"))))
    out = ranked_rise.unionByName(ranked_fall).where(F.col("rank") <= k)
    return out.select("month", "direction", F.col("rank").cast("int").alias("rank"), "code", "change")


def distinct_code_values(holdings: DataFrame) -> DataFrame:
    return holdings.select("code").distinct()



def month_end_balances(holdings: DataFrame) -> DataFrame:
    """Per code and month, the holdings of its latest date, and by how much a sum over all rows overstates them.

    Repeated deliveries of a line (file_name, row_no) count once in a balance.
    """
    day = parse_day_first(F.col("date_text"))
    rows = holdings.select("code", day.alias("day"), "file_name", "row_no", side_sum("local").alias("local"), side_sum("foreign").alias("foreign"))
    lines = (rows.where("day IS NOT NULL").groupBy("code", "day", "file_name", "row_no")
             .agg(F.max("local").alias("local"), F.max("foreign").alias("foreign"), F.sum(F.col("local") + F.col("foreign")).alias("delivered")))
    days = lines.groupBy("code", "day").agg(*[F.sum(c).alias(c) for c in ("local", "foreign", "delivered")])
    months = (days.groupBy("code", F.trunc("day", "month").alias("month"))
              .agg(F.max(F.struct("day", "local", "foreign")).alias("last"), F.count(F.lit(1)).cast("int").alias("snapshots"),
                   F.sum("delivered").alias("delivered")))
    return months.select("code", "month", F.col("last.day").alias("snapshot_date"), "last.local", "last.foreign", "snapshots",
                         (F.col("delivered") - F.col("last.local") - F.col("last.foreign")).alias("overstated"))


def month_end_counts(holdings: DataFrame) -> DataFrame:
    """Per code and month, ``snapshot_date``, its latest date, and the 18 counts of that date.

    Repeated deliveries of a line (file_name, row_no) count once.
    """
    day = parse_day_first(F.col("date_text"))
    rows = (holdings.select("code", day.alias("snapshot_date"), F.trunc(day, "month").alias("month"), "file_name", "row_no",
                            *[zero_if_null(c).alias(c) for c in COUNT_COLUMNS]).where("snapshot_date IS NOT NULL"))
    latest = rows.groupBy("code", "month").agg(F.max("snapshot_date").alias("snapshot_date"))
    date = ["code", "month", "snapshot_date"]
    lines = rows.join(broadcast_if_small(latest), date).dropDuplicates([*date, "file_name", "row_no"])
    return lines.groupBy(*date).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])


def unusual_changes(balances: DataFrame, earlier: int = 12, deviations: float = 3.0) -> DataFrame:
    """Changes of :func:`month_end_counts` that stand out from those of the ``earlier`` months before them.

    A change stands out if it is more than ``deviations`` sample standard
    deviations from their mean, ``usual``; ``score`` is that distance in standard
    deviations, NULL where the earlier changes are all equal.  Codes with fewer
    months give no row.  ``previous_date`` is the date of the month before.
    """
    months = Window.partitionBy("code").orderBy("month")
    before = months.rowsBetween(-earlier, -1)
    moves = balances.select("code", "month", "snapshot_date", F.lag("snapshot_date").over(months).alias("previous_date"),
                            F.row_number().over(months).alias("n"), *[(F.col(c) - F.lag(c).over(months)).alias(c) for c in COUNT_COLUMNS])
    series = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(category).alias("category"), F.col(c).alias("change"),
                                F.avg(c).over(before).alias("usual"), F.stddev_samp(c).over(before).alias("spread"))
                       for side in SIDES for category in CATEGORIES for c in [count_column(side, category)]])
    # The first month has no change, so the first one with enough of them before it is the second after those.
    long = moves.withColumn("series", series).where(F.col("n") > earlier + 1).select(
        "code", "month", "snapshot_date", "previous_date", F.inline("series"))
    distance = F.col("change") - F.col("usual")
    return (long.where(F.abs(distance) > deviations * F.col("spread"))
            .withColumn("score", F.try_divide(distance, F.col("spread"))).drop("spread"))


def accumulation_streaks(changes: DataFrame) -> DataFrame:
    """Runs of months in which the holdings of a code, side and category only rose or only fell.

    ``changes`` is a :func:`change_table`.  A month without change ends a run; a
    month missing from the data does not.
    """
    series = ["code", "side", "category"]
    months = Window.partitionBy(*series).orderBy("month")
    direction = F.when(F.col("delta") > 0, "up").when(F.col("delta") < 0, "down")
    rows = (changes.select(*series, "month", "shares", "delta", direction.alias("direction"))
            .withColumn("turn", (~F.col("direction").eqNullSafe(F.lag("direction").over(months))).cast("int"))
            .withColumn("run", F.sum("turn").over(months))
            .withColumn("before", F.lag("shares").over(months))
            .withColumn("latest", F.max("month").over(Window.partitionBy(*series))))
    runs = (rows.where("direction IS NOT NULL").groupBy(*series, "run", "direction")
            .agg(F.min("month").alias("start_month"), F.max("month").alias("end_month"), F.count(F.lit(1)).cast("int").alias("months"),
                 F.sum("delta").alias("change"), F.min_by("before", "month").alias("before"), F.max("latest").alias("latest")))
    pct_change = F.try_divide(F.col("change").cast("double"), F.col("before").cast("double")) * 100
    return runs.select(*series, "start_month", "end_month", "direction", "months", "change", pct_change.alias("pct_change"),
                       (F.col("end_month") == F.col("latest")).alias("current"))


def market_value_by_investor(priced: DataFrame) -> DataFrame:
    """Per month, side and category: value at the rows' own prices, its percent, shares without a price, and codes held.

    ``priced`` has snapshot_date, code, the 18 counts and ``price`` (double, NULL
    for none).  Rows are summed by code first, so codes are counted without
    gathering them.
    """
    dated = priced.where("snapshot_date IS NOT NULL").withColumn("month", F.trunc("snapshot_date", "month"))
    by_code = dated.groupBy("month", "code").agg(*[f(c) for c in COUNT_COLUMNS for f in (
        lambda c: F.sum(F.coalesce(F.col(c) * F.col("price"), F.lit(0.0))).alias(f"value_{c}"),
        lambda c: F.sum(F.when(F.col("price").isNull(), zero_if_null(c)).otherwise(0)).alias(f"unpriced_{c}"),
        lambda c: F.max((zero_if_null(c) > 0) & F.col("code").isNotNull()).cast("long").alias(f"codes_{c}"))])
    sums = by_code.groupBy("month").agg(*[F.sum(c).alias(c) for c in by_code.columns[2:]])
    total = sum((F.col(f"value_{c}") for c in COUNT_COLUMNS), F.lit(0.0))
    investors = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(category).alias("category"),
                                   *[F.col(f"{kind}_{count_column(side, category)}").alias(kind) for kind in ("value", "unpriced", "codes")])
                          for side in SIDES for category in CATEGORIES])
    long = sums.select("month", total.alias("total"), F.inline(investors))
    return long.select("month", "side", "category", "value", (F.try_divide("value", "total") * 100).alias("pct"),
                       F.col("unpriced").alias("unpriced_shares"), "codes")
