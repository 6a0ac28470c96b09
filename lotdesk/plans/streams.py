"""Streaming jobs in the ``(spark, data_dir)`` form: each runs to the end of available input."""

from pyspark.sql import DataFrame, SparkSession

from lotdesk.streaming import pages
from lotdesk.streaming.ingest import ingest_snapshots_stream
from lotdesk.streaming.validate import validate_landed_files_stream

__all__ = ["extract_all_captured_pages", "ingest_snapshots_stream", "validate_landed_files_stream"]


def extract_all_captured_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of a finished capture: the table holds every page, so open crawls are complete."""
    return pages.stream_extract_pages(spark, data_dir, end_of_input=True)
