"""Landed tables, read from one folder of Parquet tables.

``<data_dir>/<table>.parquet`` holds, per feed, the records of every landed file
exactly as landed (all strings, plus ``file_path`` and ``file_modified``), the
listing of landed files, captured web pages and alert subscriptions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotdesk.feeds import FEEDS, Feed

LANDED_FILES = "landed_files"
CAPTURED_PAGES = "captured_pages"
SUBSCRIPTIONS = "subscriptions"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def feed_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """All landed rows of one feed, every snapshot."""
    return read_table(spark, data_dir, feed.table)


def all_feed_rows(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {f.name: feed_rows(spark, data_dir, f) for f in FEEDS}


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDED_FILES)


def captured_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CAPTURED_PAGES)


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBSCRIPTIONS)
