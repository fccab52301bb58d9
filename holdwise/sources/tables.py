"""Parquet tables of a data folder, one file or folder per table name, and tables that a job writes for itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdwise.session import new_work_dir

TABLES = [
    "holdings", "holding_lines", "companies", "watchlist", "feed_sources", "feed_payloads",
    "news_items", "search_payloads", "article_responses", "news_store", "store_updates", "holding_files", "feed_polls",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    It cuts the lineage: what is built on the result neither repeats the work
    nor depends on the executors that did it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
