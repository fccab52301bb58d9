"""Registry of the reference SQL kept beside the jobs (``*_sql.py`` modules).

Each entry is plain SQL over the tables registered as views under their own
names; the tests run it in DuckDB and compare the rows with the Spark job.
"""

from __future__ import annotations

import importlib

MODULES = ["holdwise.plans.ownership_sql", "holdwise.plans.news_sql", "holdwise.plans.store_sql"]


def all_reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for name in MODULES:
        try:
            module = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        out.update(module.REFERENCE_SQL)
    return out


def reference_sql(name: str) -> str:
    return all_reference_sql()[name]


def available() -> list[str]:
    return sorted(all_reference_sql())
