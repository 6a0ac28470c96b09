"""Alerts that name each auction once: when it first comes due for a threshold, again only if its deadline moves.

A listing is shown on some days with fewer and fewer days left. It is new for a
threshold on the first day on which its days left are within it, so a day's
showing is new for the thresholds from its own days left up to, but not
including, those of the showing before. Counting these ranges serves all
subscriptions at once; listings and subscriptions are never paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotdesk.feeds import LISTING_COLUMNS

_DETAILS = ("organisation", "location", "reserve_price", "emd", "category")


def due_showings(daily_tables: DataFrame) -> DataFrame:
    """One row per listing and day with a deadline still ahead, and the days left at its showing before (``days_before``).

    Listings with an id are the same when source, id and deadline are equal;
    without one (null, empty or ``-``) all their details must be equal too. Of
    the equal rows of a day the least details are shown.
    """
    details = F.struct(*_DETAILS)
    unnamed = F.coalesce(F.col("auction_id").isin("", "-"), F.lit(True))
    listing = ["source", "auction_id", "deadline", "told_by"]
    daily = (
        daily_tables.where("days_until_submission >= 0").withColumn("told_by", F.when(unnamed, details))
        .groupBy(*listing, "combined_date", "days_until_submission").agg(F.min(details).alias("details"))
    )
    before = F.lag("days_until_submission").over(Window.partitionBy(*listing).orderBy("combined_date"))
    return daily.withColumn("days_before", before).select(
        "combined_date", *[f"details.{c}" if c in _DETAILS else c for c in LISTING_COLUMNS], "days_before"
    )


def new_counts(showings: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per subscription and day with a new listing: ``new_count`` and ``due_count``, all listings due that day.

    ``subscriptions`` holds ``subscription_id, recipients, threshold``.
    """
    ranges = showings.groupBy("combined_date", "days_until_submission", "days_before").agg(F.count("*").alias("n"))
    # A running sum over the thresholds: a range adds its listings where it begins and takes them back where it ends.
    steps = ranges.select("combined_date", F.inline(F.filter(F.array(
        F.struct(F.col("days_until_submission").alias("threshold"), F.col("n").alias("new"), F.col("n").alias("due")),
        F.struct(F.col("days_before").alias("threshold"), (-F.col("n")).alias("new"), F.lit(0).cast("long").alias("due")),
    ), lambda step: step["threshold"].isNotNull())))
    asked = subscriptions.select("threshold").distinct().withColumn("days", ranges.select(F.collect_set("combined_date")).scalar())
    asked = asked.select(F.explode("days").alias("combined_date"), "threshold")
    upto = Window.partitionBy("combined_date").orderBy("threshold").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counts = (
        steps.withColumn("asked", F.lit(False))
        .unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
        .withColumns({"new_count": F.sum("new").over(upto), "due_count": F.sum("due").over(upto)})
        .where("asked and new_count > 0")
    )
    return subscriptions.join(counts, "threshold").select(
        "subscription_id", F.col("combined_date").alias("alert_date"), "recipients", "threshold", "new_count", "due_count"
    )


def new_listings(showings: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The listings that are new for each threshold in use: ``alert_date, threshold`` and the listing columns."""
    thresholds = subscriptions.select(F.collect_set("threshold")).scalar()
    is_new = lambda t: (t >= F.col("days_until_submission")) & (F.col("days_before").isNull() | (t < F.col("days_before")))
    return showings.withColumn("thresholds", thresholds).select(
        F.col("combined_date").alias("alert_date"), F.explode(F.filter("thresholds", is_new)).alias("threshold"), *LISTING_COLUMNS
    )
