"""Reports agree with the tables they are built from."""

import os

from pyspark.sql import functions as F

from holdwise.functions.formatting import percent_text
from holdwise.operators import ownership as own
from holdwise.plans import ownership as plans


def test_pivot_cells_equal_the_change_table(spark, data_root):
    data = f"{data_root}/sf0.001"
    pivot = {(r["code"], r["category"]): r.asDict() for r in plans.pivot_report(spark, data).collect()}
    change = own.combined_change_table(plans.holdings(spark, data)).select(
        "code", "category", F.date_format("month", "yyyyMM").alias("k"), "delta", "shares",
        percent_text(F.col("pct")).alias("pct")).collect()
    assert change
    for r in change:
        row = pivot[(r["code"], r["category"])]
        assert (row[f"m{r['k']}_delta"], row[f"m{r['k']}_shares"], row[f"m{r['k']}_pct"]) == (
            r["delta"], r["shares"], r["pct"])
    months = [c.split("_")[0] for c in next(iter(pivot.values())) if c.startswith("m")]
    assert months == sorted(months)


def test_flat_reports_are_one_folder_per_code(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    out = os.path.join(scratch, "reports")
    written = {r["code"]: (r["files"], r["rows"]) for r in plans.sink_reports(spark, data, out).collect()}
    expected = {r["code"]: r["count"] for r in plans.flat_report(spark, data).groupBy("code").count().collect()}
    assert {c: n for c, (_, n) in written.items()} == expected
    assert all(files >= 1 for files, _ in written.values())
    assert sorted(d for d in os.listdir(out) if d.startswith("code=")) == sorted(f"code={c}" for c in expected)
