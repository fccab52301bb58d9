"""Raw holdings files: header-bound values and whole-file rejects, through real files."""

import os

from holdwise.functions.categories import CATEGORIES
from holdwise.plans.ownership import ingest_holding_lines
from holdwise.sources.holding_files import parse_holding_lines, read_holding_lines

HEADER = ["Date", "Code"] + [f"Local {c}" for c in CATEGORIES] + [f"Foreign {c}" for c in CATEGORIES] + ["Total"]


def write(folder, name, lines):
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def line(values):
    return "|".join(values)


def test_files_round_trip_by_header_name(spark, scratch):
    counts = [str(i) for i in range(1, 19)]
    write(scratch, "a.txt", [line(HEADER), line(["31/01/2024", "AAAA", *counts, "999"])])
    swapped = HEADER.copy()
    swapped[2], swapped[3] = swapped[3], swapped[2]
    swapped_counts = counts.copy()
    swapped_counts[0], swapped_counts[1] = swapped_counts[1], swapped_counts[0]
    write(scratch, "b.txt", [line(swapped), line(["29/02/2024", "AAAA", *swapped_counts, "999"])])
    write(scratch, "c.txt", [line(HEADER[1:]), line(["AAAA", *counts, "1"])])
    write(scratch, "d.txt", [line(HEADER), line(["31/03/2024", "AAAA", *counts, "1", "EXTRA"])])
    write(scratch, "e.txt", [line(HEADER + ["Total"]), line(["31/02/2024", "BBBB", "", "x", *counts[2:], "5", "6"]),
                             line(["1/4/2024", "BBBB"])])
    write(scratch, "notes.csv", ["ignored"])

    lines = read_holding_lines(spark, scratch)
    assert lines.where("line_no = 1").count() == 5
    typed, rejects = parse_holding_lines(lines)
    assert {(r["file_name"], r["reason"]) for r in rejects.collect()} == {
        ("c.txt", "no Date column"), ("d.txt", "line has more fields than the header")}
    rows = {(r["file_name"], r["line_no"]): r for r in typed.collect()}
    assert set(rows) == {("a.txt", 2), ("b.txt", 2), ("e.txt", 2), ("e.txt", 3)}
    for key in [("a.txt", 2), ("b.txt", 2)]:
        assert (rows[key]["local_is"], rows[key]["local_cp"], rows[key]["foreign_ot"]) == (1, 2, 18)
    bad = rows[("e.txt", 2)]
    assert (bad["snapshot_date"], bad["local_is"], bad["local_cp"], bad["reported_total"]) == (None, None, None, 5)
    short = rows[("e.txt", 3)]
    assert str(short["snapshot_date"]) == "2024-04-01" and short["local_is"] is None


def test_ingest_writes_typed_rows(spark, scratch):
    data = os.path.join(scratch, "in")
    os.makedirs(data)
    write(data, "a.txt", [line(HEADER), line(["31/01/2024", "AAAA", *[str(i) for i in range(18)], "7"])])
    out = os.path.join(scratch, "out")
    typed = ingest_holding_lines(spark, read_holding_lines(spark, data), out)
    assert typed.count() == 1 and typed.first()["reported_total"] == 7
    assert spark.read.parquet(f"{out}/rejects").count() == 0
