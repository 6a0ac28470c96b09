"""Combined tables of past days and listing versions, on small rows made up for the tests and on the sample tables."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotdesk.feeds import ALBION, FEEDS
from lotdesk.functions.names import snapshot_date_of
from lotdesk.operators import timeline
from lotdesk.operators.conform import conform
from lotdesk.plans import history, listings
from lotdesk.sources import tables

DAY = dt.date(2025, 6, 1)
HEADER = ",".join(ALBION.needed_headers)


def albion_rows(spark, shown):
    """Rows (auction id, day of June) as landed albion files; the other feeds are empty."""
    columns = "file_path string, file_modified timestamp, "
    rows = {f.name: spark.createDataFrame([], columns + ", ".join(f"{c} string" for c in f.record_columns)) for f in FEEDS}
    landed = [(f"e/albion_auctions_202506{day:02d}.csv", None, i, "Flat in X", "Goa", "Bank", "5", "05/06/2025") for i, day in shown]
    rows["albion"] = spark.createDataFrame(landed, rows["albion"].schema)
    return rows


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_a_snapshot_is_shown_until_the_next_one(spark):
    files = [("e/albion_auctions_20250602.csv", HEADER), ("e/albion_auctions_20250604.csv", ""), ("e/albion_auctions_20250605.csv", HEADER), ("notes.txt", None)]
    landed = spark.createDataFrame([(p, h, dt.datetime(2025, 6, 1), 1) for p, h in files], "file_path string, header string, modified_at timestamp, size_bytes long")
    newest = timeline.newest_snapshots(landed, DAY, dt.date(2025, 6, 6))
    rows = albion_rows(spark, [("a", 2), ("a", 2), ("b", 4), ("c", 5), ("d", 9)])
    found = [(r.combined_date.day, r.auction_id, r.days_until_submission) for r in timeline.daily_tables(rows, newest).collect()]
    # The bad snapshot of the 4th hides the good one before it.
    assert sorted(found) == [(2, "a", 3), (2, "a", 3), (3, "a", 2), (3, "a", 2), (5, "c", 0), (6, "c", -1)]


def test_versions_are_unbroken_runs(spark):
    shown = [("a", 1), ("a", 1), ("a", 3), ("a", 7), ("b", 3), ("b", 4), (None, 4), ("c", 7), ("late", 9)]
    found = timeline.listing_versions(albion_rows(spark, shown), dt.date(2025, 6, 8)).collect()
    runs = {(r.auction_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.snapshots) for r in found}
    assert runs == {("a", 1, 4, 2), ("a", 7, None, 1), ("b", 3, 7, 2), (None, 4, 7, 1), ("c", 7, None, 1)} and len(found) == 5


def test_versions_give_back_every_snapshot(spark, sf001):
    as_of = dt.date(2025, 6, 30)
    versions = history.listing_versions(spark, sf001).cache()
    for feed in FEEDS:
        rows = conform(feed, tables.feed_rows(spark, sf001, feed), as_of, carry=("file_path",)).withColumn("day", snapshot_date_of("file_path"))
        rows = rows.where(F.col("day") <= F.lit(as_of)).select("day", *timeline.CONFORMED).distinct()
        days = rows.select("day").distinct()
        own = versions.where(F.col("source") == feed.source_label)
        again = own.join(days, (own.valid_from <= days.day) & (own.valid_to.isNull() | (own.valid_to > days.day)))
        assert bag(again.select("day", *timeline.CONFORMED)) == bag(rows)
