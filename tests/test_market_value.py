"""Holdings files with prices.  All files are made up for the tests."""

import os

from holdwise.functions.categories import CATEGORIES
from holdwise.plans import ownership

COUNTS = [f"{side} {c}" for side in ("Local", "Foreign") for c in CATEGORIES]


def write(folder: str, name: str, rows: list[list[str]], end: str = "\n"):
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(end.join("|".join(row) for row in rows))


def test_files_of_a_folder(spark, scratch):
    head, counts = ["Date", "Code", "Price", *COUNTS, "Total"], ["2", "3"] + [""] * 15 + ["5"]
    os.makedirs(os.path.join(scratch, "old"))
    write(scratch, "a.txt", [[], head, ["31/01/2024", "AAAA", "1.5", *counts, "9"], [" "], ["31/01/2024", "BBBB", "", *counts, "9"]], "\r\n")
    write(scratch, "b.txt", [head, ["15/01/2024", "AAAA", "2", *counts], ["31/02/2024", "AAAA", "2", *counts], ["1/2/2024", "AAAA", "-1", *counts]])
    write(scratch, "c.txt", [head, ["31/01/2024", "AAAA", "1", *counts, "9", "more"]])
    write(scratch, "d.txt", [head])
    write(scratch, "e.txt.bak", [head, ["31/01/2024", "AAAA", "1", *counts, "9"]])
    write(os.path.join(scratch, "old"), "f.txt", [head, ["31/01/2024", "AAAA", "1", *counts, "9"]])
    out = os.path.join(scratch, "out", "ingest")
    rows = {(r["file_name"], r["line_no"]): r for r in ownership.ingest_holdings_folder(spark, scratch, out).collect()}
    assert set(rows) == {("a.txt", 3), ("a.txt", 5), ("b.txt", 2), ("b.txt", 3), ("b.txt", 4)}
    assert rows["a.txt", 3]["reported_total"] == 9 and rows["b.txt", 2]["reported_total"] is None
    assert [tuple(r) for r in ownership.holding_rejects(spark, out).collect()] == [("c.txt", "line has more fields than the header")]

    value = {(str(r["month"]), r["side"], r["category"]): tuple(r)[3:] for r in ownership.market_value_by_investor(spark, scratch).collect()}
    assert len(value) == 36
    assert value["2024-01-01", "local", "IS"] == (7.0, 20.0, 2, 2)  # of 35 = (1.5 + 2) * (2 + 3 + 5)
    assert value["2024-01-01", "foreign", "OT"] == (17.5, 50.0, 5, 2)
    assert value["2024-01-01", "local", "OT"] == (0.0, 0.0, 0, 0)
    assert value["2024-02-01", "local", "IS"] == (0.0, None, 2, 1)
