"""Summaries of the combined listings: by organisation, location, category, day and price."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotdesk.functions.amounts import parse_amount
from lotdesk.functions.text import name_key

QUANTILE_ACCURACY = 10_000  # rank error at most 1/accuracy of the group size


def _open():
    return F.col("days_until_submission") >= 0


def expired_listings(listings: DataFrame) -> DataFrame:
    """Per (source, days) with days < 0: rows and distinct ids."""
    return (
        listings.where(F.col("days_until_submission") < 0)
        .groupBy("source", "days_until_submission")
        .agg(F.count("*").alias("listings"), F.count_distinct("auction_id").alias("distinct_ids"))
    )


def organisation_listing_counts(listings: DataFrame) -> DataFrame:
    """Per (source, organisation): listings, open listings and dense rank by listings within the source.

    The rank runs over the distinct listing counts of a source, which are few
    even where almost every organisation is listed once.
    """
    counts = listings.groupBy("source", "organisation").agg(
        F.count("*").alias("listings"), F.count_if(_open()).alias("open_listings")
    )
    rank = F.dense_rank().over(Window.partitionBy("source").orderBy(F.col("listings").desc()))
    ranks = counts.select("source", "listings").distinct().withColumn("rank", rank.cast("int"))
    return counts.join(ranks, ["source", "listings"]).select("source", "organisation", "listings", "open_listings", "rank")


def location_summary(listings: DataFrame) -> DataFrame:
    """Per normalised location: sorted sources, listings, due within 7 days and raw spellings."""
    keyed = listings.withColumn("location_key", name_key("location")).where(
        F.col("location_key").isNotNull() & ~F.col("location_key").isin("", "-")
    )
    pre = keyed.groupBy("location_key", "location", "source").agg(
        F.count("*").alias("n"), F.count_if(F.col("days_until_submission").between(0, 7)).alias("d7")
    )
    return pre.groupBy("location_key").agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.sum("n").cast("bigint").alias("listings"),
        F.sum("d7").cast("bigint").alias("due_7"),
        F.count_distinct("location").alias("spellings"),
    )


def deadline_calendar(listings: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Per (deadline, source) for deadlines in ``as_of .. as_of + days``: rows and distinct ids."""
    return (
        listings.where(F.col("deadline").between(F.lit(as_of), F.date_add(F.lit(as_of), days)))
        .groupBy("deadline", "source")
        .agg(F.count("*").alias("listings"), F.count_distinct("auction_id").alias("distinct_ids"))
    )


def category_summary(listings: DataFrame) -> DataFrame:
    """Per (source, category): listings, open listings and undated rows."""
    return listings.groupBy("source", "category").agg(
        F.count("*").alias("listings"),
        F.count_if(_open()).alias("open_listings"),
        F.count_if(F.col("deadline").isNull()).alias("undated"),
    )


def reserve_quantiles(listings: DataFrame) -> DataFrame:
    """Approximate quartiles of parsed reserve prices per source, with priced and unpriced counts."""
    amount = parse_amount("reserve_price").cast("double")
    qs = F.percentile_approx(amount, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = listings.groupBy("source").agg(
        qs.alias("q"),
        F.count(amount).alias("priced"),
        F.count_if(amount.isNull()).alias("unpriced"),
    )
    return agg.where(F.col("priced") > 0).select(
        "source",
        F.get("q", 0).alias("q25"),
        F.get("q", 1).alias("q50"),
        F.get("q", 2).alias("q75"),
        "priced",
        "unpriced",
    )
