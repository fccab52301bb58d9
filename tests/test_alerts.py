"""Unusual ownership changes and the news that goes with them, on small hand-worked tables."""

import datetime as dt

from pyspark.sql import functions as F

from holdwise.functions.categories import COUNT_COLUMNS
from holdwise.operators import news, ownership as own

ROWS = "code string, date_text string, file_name string, row_no bigint, " + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)


def holdings(spark, rows):
    """Rows of (code, date, row number, shares of local insurers); the other counts are unknown."""
    return spark.createDataFrame([(code, date, f"{date}.txt", n, shares, *[None] * (len(COUNT_COLUMNS) - 1)) for code, date, n, shares in rows], ROWS)


def monthly(balances, code="AAAA"):
    return [(code, f"28/{m % 12 + 1:02d}/{2022 + m // 12}", 1, shares) for m, shares in enumerate(balances)]


def alerts(spark, rows):
    found = own.unusual_changes(own.month_end_counts(holdings(spark, rows)))
    return [(r["code"], r["month"], r["change"], r["usual"], r["score"]) for r in found.collect()]


def test_month_end_counts_each_line_of_the_last_date_once(spark):
    rows = [("AAAA", "10/01/2024", 1, 5), ("AAAA", "31/01/2024", 1, 7), ("AAAA", "31/01/2024", 1, 7), ("AAAA", "31/01/2024", 2, 1),
            ("AAAA", "no date", 3, 100)]
    got = own.month_end_counts(holdings(spark, rows)).select("month", "snapshot_date", "local_is", "foreign_ot").collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 1, 1), dt.date(2024, 1, 31), 8, 0)]


def test_a_change_after_equal_ones_has_no_score(spark):
    steady = [100 + 10 * m for m in range(13)]
    assert alerts(spark, monthly(steady + [230])) == []
    assert alerts(spark, monthly(steady + [231])) == [("AAAA", dt.date(2023, 2, 1), 11, 10.0, None)]


def test_a_change_needs_twelve_before_it(spark):
    steady = [100 + 10 * m for m in range(12)]
    assert alerts(spark, monthly(steady + [9_999])) == []


def test_score_counts_sample_deviations(spark):
    balances = [0]
    for m in range(12):
        balances.append(balances[-1] + (9 if m % 2 else 11))
    spread = (12 / 11) ** 0.5
    inside, outside = 10 + int(3 * spread), 10 + int(3 * spread) + 1
    assert alerts(spark, monthly(balances + [balances[-1] + inside])) == []
    [(_, _, change, usual, score)] = alerts(spark, monthly(balances + [balances[-1] + outside]))
    assert (change, usual) == (outside, 10.0)
    assert abs(score - (outside - 10) / spread) < 1e-9


def test_news_of_a_period_leaves_out_its_first_day(spark):
    days = [dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 29, 23), dt.datetime(2024, 3, 30), None]
    found = spark.createDataFrame([("AAAA", f"story {n}", day, days[0], 0, n, n) for n, day in enumerate(days)],
                                  "code string, title string, published_at timestamp, fetched_at timestamp, feed_pos int, item_pos bigint, item_id bigint")
    periods = spark.createDataFrame([("AAAA", dt.date(2024, 3, 1), dt.date(2024, 1, 31), dt.date(2024, 3, 29)),
                                     ("BBBB", dt.date(2024, 3, 1), dt.date(2024, 1, 31), dt.date(2024, 3, 29))],
                                    "code string, month date, since date, until date")
    got = [tuple(r) for r in news.news_of_periods(found, periods).collect()]
    assert got == [("AAAA", dt.date(2024, 3, 1), 2, ["story 2", "story 1"])]
    assert news.news_of_periods(found, periods, k=1).first()["headlines"] == ["story 2"]
    assert news.news_of_periods(found.where(F.lit(False)), periods).count() == 0
