"""Command line: ``python -m holdwise <job> <data_dir> [--out DIR] [--show N]``.

Runs one job over the tables in ``data_dir`` and writes its result as Parquet
to ``--out`` or shows the first rows.
"""

from __future__ import annotations

import argparse

from holdwise.plans.catalog import JOBS
from holdwise.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="holdwise")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
