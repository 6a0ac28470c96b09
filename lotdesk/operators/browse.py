"""Browse-screen queries over the combined listings: source choice, day range, preview."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotdesk.feeds import FEEDS, LISTING_COLUMNS
from lotdesk.operators.ordering import first_rows

ALL_SOURCES = "All"


def filter_source(listings: DataFrame, source: str = ALL_SOURCES) -> DataFrame:
    """Exact match on source (case matters); ``All`` keeps every row."""
    return listings if source == ALL_SOURCES else listings.where(F.col("source") == F.lit(source))


def filter_days_range(listings: DataFrame, lo: int, hi: int) -> DataFrame:
    """Inclusive range on days left; rows without days drop out."""
    return listings.where(F.col("days_until_submission").between(lo, hi))


def browse(listings: DataFrame, source: str = ALL_SOURCES, days: tuple[int, int] | None = None) -> DataFrame:
    """Source filter, then the day range when one is given (expired and undated rows stay otherwise)."""
    out = filter_source(listings, source)
    return filter_days_range(out, *days) if days is not None else out


def filter_open(listings: DataFrame, as_of: dt.date, within: int | None = None) -> DataFrame:
    """Deadline on or after ``as_of`` and, with ``within``, before ``as_of + within`` days."""
    cond = F.col("deadline") >= F.lit(as_of)
    if within is not None:
        cond = cond & (F.col("deadline") < F.date_add(F.lit(as_of), within))
    return listings.where(cond)


def distinct_sources(listings: DataFrame) -> DataFrame:
    """``All`` at position 0, then the distinct non-null sources in code-point order."""
    spark = listings.sparkSession
    sources = listings.where(F.col("source").isNotNull()).select("source").distinct()
    numbered = sources.withColumn(
        "position", F.row_number().over(_by_code_point("source")).cast("int")
    )
    head = spark.sql(f"SELECT 0 AS position, '{ALL_SOURCES}' AS source")
    return head.unionByName(numbered.select("position", "source"))


def _by_code_point(col: str):
    from pyspark.sql import Window

    return Window.orderBy(F.col(col).cast("binary"))


def days_bounds(listings: DataFrame) -> DataFrame:
    """Slider range per source choice: ``lo = max(min, 0)``, ``hi = max(max, lo + 1)``; null without days.

    One partial-plus-final aggregate per source; the ``All`` row is folded from
    those per-source rows, so the listings are scanned once.
    """
    per_source = listings.where(F.col("source").isNotNull()).groupBy("source").agg(
        F.min("days_until_submission").alias("mn"), F.max("days_until_submission").alias("mx")
    )
    everything = per_source.agg(F.min("mn").alias("mn"), F.max("mx").alias("mx")).select(
        F.lit(ALL_SOURCES).alias("source"), "mn", "mx"
    )
    lo = F.when(F.col("mn").isNotNull(), F.greatest(F.col("mn"), F.lit(0)))
    hi = F.when(F.col("mx").isNotNull(), F.greatest(F.col("mx"), lo + 1))
    return everything.unionByName(per_source).select(
        "source", lo.cast("int").alias("lo"), hi.cast("int").alias("hi")
    )


def source_rank(col: str = "source") -> Column:
    rank = F.lit(len(FEEDS))
    for i, f in reversed(list(enumerate(FEEDS))):
        rank = F.when(F.col(col) == f.source_label, F.lit(i)).otherwise(rank)
    return rank


def preview(listings: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in feed order, then by every column (nulls first, text by code point)."""
    order = [source_rank().asc()] + [
        (F.col(c).cast("binary") if c not in ("deadline", "days_until_submission") else F.col(c)).asc_nulls_first()
        for c in LISTING_COLUMNS
        if c != "source"
    ]
    return first_rows(listings, order, n)
