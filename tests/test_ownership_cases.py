"""Hand-worked ownership cases: one code, three valid months, one impossible date."""

import pytest
from pyspark.sql import functions as F

from holdwise.functions.categories import COUNT_COLUMNS, POSITIONAL_LABELS
from holdwise.functions.formatting import grouped_integer, percent_text
from holdwise.operators import ownership as own

SCHEMA = ("file_name string, row_no bigint, date_text string, code string, "
          + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS) + ", reported_total bigint")


def holding(row_no, date_text, local_is, local_id, foreign_mf, total):
    counts = {c: 0 for c in COUNT_COLUMNS}
    counts.update(local_is=local_is, local_id=local_id, foreign_mf=foreign_mf)
    return ("f.txt", row_no, date_text, "AAAA", *[counts[c] for c in COUNT_COLUMNS], total)


@pytest.fixture()
def holdings(spark):
    rows = [holding(1, "31/01/2024", 100, 300, 600, 1000),
            holding(2, "29/02/2024", 250, 250, 500, 1000),
            holding(3, "30/04/2024", 250, 750, 0, 1000),
            holding(4, "31/02/2024", 9, 9, 9, 27)]
    return spark.createDataFrame(rows, SCHEMA)


def series(df, side, category, col):
    rows = df.where((F.col("side") == side) & (F.col("category") == category)).orderBy("month").collect()
    return [r[col] for r in rows]


def test_long_table_leaves_out_impossible_date(holdings):
    assert own.holdings_long(holdings).count() == 54


def test_change_table_deltas_percents_and_status(holdings):
    ct = own.change_table(holdings)
    assert series(ct, "local", "IS", "delta") == [0, 150, 0]
    assert series(ct, "local", "IS", "pct") == [25.0, 50.0, 25.0]
    assert series(ct, "local", "IS", "status") == ["flat", "up", "flat"]
    assert series(ct, "local", "ID", "delta") == [0, -50, 500]
    assert series(ct, "local", "ID", "pct") == [75.0, 50.0, 75.0]
    assert series(ct, "local", "ID", "status") == ["flat", "down", "up"]
    assert series(ct, "foreign", "MF", "delta") == [0, -100, -500]
    assert series(ct, "foreign", "MF", "pct") == [100.0, 100.0, None]


def test_labels_by_key_and_by_position(holdings):
    ct = own.change_table(holdings)
    assert set(series(ct, "local", "IS", "category_label")) == {"insurance"}
    positional = own.label_positional(holdings, POSITIONAL_LABELS)
    assert set(series(positional, "local", "IS", "category_label")) == {"individual"}


def test_total_row_adds_all_months(holdings):
    total = own.summary_rollup(holdings).where(F.col("month_label") == "TOTAL").collect()
    assert [(r["local"], r["foreign"], r["total"]) for r in total] == [(1900, 1100, 3000)]


def test_combined_percent_takes_reported_total_once(holdings):
    cc = own.combined_change_table(holdings)
    jan = cc.where((F.col("category") == "IS") & (F.col("month") == "2024-01-01")).collect()
    assert jan[0]["pct"] == pytest.approx(10.0)


def test_formatting(spark):
    row = spark.range(1).select(percent_text(F.lit(3.125)).alias("p"),
                                grouped_integer(F.lit(-1234567)).alias("g")).first()
    assert (row["p"], row["g"]) == ("3.12%", "-1,234,567")


def test_latest_month_per_code(holdings):
    latest = own.latest_month_rows(holdings).select("row_no").collect()
    assert [r["row_no"] for r in latest] == [3]


def test_shares_are_conserved_by_unpivot(holdings):
    wide_total = own.monthly_summary(holdings).agg(F.sum("total")).first()[0]
    long_total = own.holdings_long(holdings).agg(F.sum("shares")).first()[0]
    assert wide_total == long_total


def test_deltas_sum_to_last_minus_first(holdings):
    ct = own.change_table(holdings)
    for side, cat in [("local", "IS"), ("local", "ID"), ("foreign", "MF")]:
        shares = series(ct, side, cat, "shares")
        assert sum(series(ct, side, cat, "delta")) == shares[-1] - shares[0]
