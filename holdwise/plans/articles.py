"""Article jobs of (spark, data_dir) over fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.operators import articles as art
from holdwise.sources.tables import read_table


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_responses")


def filter_html_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return art.usable_responses(responses(spark, data_dir)).select(
        "link", "status", "content_type", "html", "fetched_at")


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses(spark, data_dir).select("link", "fetched_at", art.strip_html(F.col("html")).alias("text"))


def extract_by_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = art.with_page_texts(responses(spark, data_dir))
    return parsed.select("link", "fetched_at", F.col("texts.selector").alias("text"))


def extract_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = art.with_page_texts(responses(spark, data_dir))
    return parsed.select("link", "fetched_at", F.col("texts.paragraphs").alias("text"))


def extract_main_content(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = art.with_page_texts(responses(spark, data_dir))
    return parsed.select("link", "fetched_at", F.col("texts.main").alias("text"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return art.extract_articles(responses(spark, data_dir))
