"""The conformed listings over time: the combined table of every past day, and each listing's versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotdesk.feeds import FEEDS, LISTING_COLUMNS
from lotdesk.functions.names import snapshot_date_of
from lotdesk.operators.conform import conform, union_sources
from lotdesk.operators.snapshots import feed_status_history

CONFORMED = LISTING_COLUMNS[:-1]  # all but the days left, which depend on the day of reading


def newest_snapshots(landed: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per day and feed the snapshot that was the newest then: ``combined_date, feed, snapshot_date, status, reason``.

    A snapshot is the newest from its own date until its feed's next one, be that
    one good or bad. Days before a feed's first snapshot have no row for it.
    """
    until = F.lead("snapshot_date").over(Window.partitionBy("feed").orderBy("snapshot_date"))
    periods = feed_status_history(landed).withColumn("until", F.coalesce(F.date_sub(until, 1), F.lit(last)))
    shown = periods.withColumns({"since": F.greatest("snapshot_date", F.lit(first)), "until": F.least("until", F.lit(last))})
    return shown.where("since <= until").select(
        F.explode(F.sequence("since", "until")).alias("combined_date"), "feed", "snapshot_date", "status", "reason"
    )


def dated_listings(frames: list[DataFrame]) -> DataFrame:
    """Conformed listings of several feeds with ``combined_date``, from which their days left are counted."""
    return union_sources(frames).select(
        "combined_date", *CONFORMED, F.datediff("deadline", "combined_date").alias("days_until_submission")
    )


def daily_tables(rows_by_feed: dict[str, DataFrame], newest: DataFrame) -> DataFrame:
    """The combined listings of every day in ``newest``, with ``combined_date``.

    A row appears on each day on which its snapshot was the newest and could
    load. The days of one feed, at most as many as asked for, are broadcast;
    listing rows are read once and never shuffled.
    """
    loaded = newest.where("status = 'loaded'")
    frames = []
    for feed in FEEDS:
        days = loaded.where(F.col("feed") == feed.name).select("combined_date", "snapshot_date")
        rows = conform(feed, rows_by_feed[feed.name], dt.date.min, carry=("file_path",))
        frames.append(rows.withColumn("snapshot_date", snapshot_date_of("file_path")).join(F.broadcast(days), "snapshot_date"))
    return dated_listings(frames)


def listing_versions(rows_by_feed: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Every version of a listing with the unbroken run of snapshots that showed it.

    Returns the conformed columns, ``valid_from`` (the run's first date),
    ``valid_to`` (the feed's next snapshot date after the run, null if none) and
    ``snapshots`` (dates in the run). Equal rows of one date count once. Rows are
    reduced to one per version before they meet, with the numbers of its dates.
    """
    rows = union_sources(
        [conform(feed, rows_by_feed[feed.name], as_of, carry=("file_path",)) for feed in FEEDS]
    ).withColumn("snapshot_date", snapshot_date_of("file_path"))
    days = union_sources([
        rows_by_feed[feed.name].select(F.lit(feed.source_label).alias("source"), snapshot_date_of("file_path").alias("snapshot_date"))
        for feed in FEEDS
    ])
    # One row per feed: its snapshot dates, ascending. At most as many as there are days.
    dates = F.broadcast(
        days.where(F.col("snapshot_date") <= F.lit(as_of)).groupBy("source").agg(F.array_sort(F.collect_set("snapshot_date")).alias("dates"))
    )
    numbers = F.broadcast(dates.select("source", F.posexplode("dates").alias("number", "snapshot_date")))
    versions = rows.join(numbers, ["source", "snapshot_date"]).groupBy(*CONFORMED).agg(F.array_sort(F.collect_set("number")).alias("shown"))
    runs = F.expr(
        """arrays_zip(
            filter(shown, (n, i) -> i = 0 or shown[i - 1] < n - 1),
            filter(shown, (n, i) -> i = size(shown) - 1 or shown[i + 1] > n + 1))"""
    )
    return (
        versions.select(*CONFORMED, F.explode(runs).alias("run"))
        .select(*CONFORMED, F.col("run.0").alias("first"), F.col("run.1").alias("last"))
        .join(dates, "source")
        .selectExpr(
            *CONFORMED, "dates[first] as valid_from", "get(dates, last + 1) as valid_to", "cast(last - first + 1 as bigint) as snapshots"
        )
    )
