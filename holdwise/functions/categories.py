"""Investor categories and sides of the ownership snapshots."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Investor category codes in the column order of the holdings files.
CATEGORIES = ["IS", "CP", "PF", "IB", "ID", "MF", "SC", "FD", "OT"]

SIDES = ["local", "foreign"]

# Label of each investor category, by category code.
CATEGORY_LABELS = {
    "IS": "insurance",
    "CP": "corporate",
    "PF": "pension fund",
    "IB": "financial institution",
    "ID": "individual",
    "MF": "mutual fund",
    "SC": "securities company",
    "FD": "foundation",
    "OT": "others",
}

# Labels assigned by column position with the label list in another order, so
# five categories carry another category's label.  Offered only as an opt-in
# view, for comparison with reports that label columns by position.
POSITIONAL_LABELS = {
    "IS": "individual",
    "CP": "corporate",
    "PF": "mutual fund",
    "IB": "financial institution",
    "ID": "insurance",
    "MF": "securities company",
    "SC": "pension fund",
    "FD": "foundation",
    "OT": "others",
}


def count_column(side: str, category: str) -> str:
    """Name of the holdings count column, e.g. ``local_is``."""
    return f"{side}_{category.lower()}"


def side_columns(side: str) -> list[str]:
    return [count_column(side, c) for c in CATEGORIES]


COUNT_COLUMNS = side_columns("local") + side_columns("foreign")


def label_of(category: Column, labels: dict[str, str] | None = None) -> Column:
    """Look a category code up in a label map, NULL when unknown."""
    labels = labels or CATEGORY_LABELS
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(labels.items())])
    return F.try_element_at(mapping, category)


def side_word(side: Column) -> Column:
    """'Local' or 'Foreign' for a side value."""
    return F.when(side == "local", F.lit("Local")).when(side == "foreign", F.lit("Foreign"))
