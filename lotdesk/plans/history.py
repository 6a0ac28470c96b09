"""Jobs over every landed snapshot: history, changes, data quality, amounts and sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotdesk.feeds import BANK_E, DEFAULT_AS_OF, FEEDS
from lotdesk.functions.amounts import parse_amount
from lotdesk.functions.names import snapshot_date_of
from lotdesk.operators import history, quality, similar_texts, timeline
from lotdesk.operators.conform import rows_of_days
from lotdesk.session import ensure_checkpoint_dir
from lotdesk.sources import tables


def _days(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    """The (feed, day, id) reduction, checkpointed: every report reads it from several branches.

    It holds five narrow columns per distinct listing-day, so storing it once is
    cheaper than rescanning and re-aggregating the raw rows for each branch.
    """
    ensure_checkpoint_dir(spark)
    return history.id_days(history.feed_history(tables.all_feed_rows(spark, data_dir), as_of)).checkpoint(eager=True)


def listing_history(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per feed and auction id: first and last listing, how often, last known deadline."""
    return history.listing_history(_days(spark, data_dir, as_of))


def new_listings_by_day(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per feed and snapshot day: ids listed, newly listed and gone since the previous snapshot."""
    return history.new_listings_by_day(_days(spark, data_dir, as_of))


def delisted_before_deadline(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Auctions withdrawn early: gone from their feed before their deadline passed."""
    return history.delisted_before_deadline(_days(spark, data_dir, as_of))


def deadline_changes(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Deadline extensions and advances between an auction's consecutive listings."""
    return history.deadline_changes(_days(spark, data_dir, as_of))


def lead_time_profile(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Histogram of days from snapshot to deadline, per feed."""
    rows = tables.all_feed_rows(spark, data_dir)
    return history.lead_time_profile(history.feed_history(rows, as_of, ids_only=False))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Approximate deciles and quartiles of lead days per feed."""
    rows = tables.all_feed_rows(spark, data_dir)
    return history.lead_time_quantiles(history.feed_history(rows, as_of, ids_only=False))


def snapshot_diff_latest(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per feed, ids added, removed, kept and changed between its two newest snapshots.

    The two days are found from the file names of rows with an id (two narrow
    columns); only those days' records are then read.
    """
    rows = tables.all_feed_rows(spark, data_dir)
    found = history.snapshot_pair(history.feed_history(rows, as_of, with_deadline=False)).collect()
    days = {r.feed: [r.latest, r.previous] for r in found}
    narrowed = {f.name: rows_of_days(f, rows[f.name], days.get(f.name, [])) for f in FEEDS}
    records = history.feed_history(narrowed, as_of, with_deadline=False, with_digest=True)
    return history.snapshot_diff(records, spark.createDataFrame(found, "feed string, latest date, previous date"))


def listing_versions(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every version of every listing, with the unbroken run of snapshots that showed it."""
    return timeline.listing_versions(tables.all_feed_rows(spark, data_dir), as_of)


def property_descriptions(bank_e_rows: DataFrame) -> DataFrame:
    """Each bank_e auction's description in its newest snapshot: ``id, text``."""
    dated = bank_e_rows.withColumn("snapshot_date", snapshot_date_of("file_path"))
    return similar_texts.latest_descriptions(dated, "snapshot_date", "asset_on_auction")


def readvertised_properties(descriptions: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of auctions whose descriptions are nearly equal: the same property advertised again under another id."""
    pairs = similar_texts.similar_pairs(descriptions, threshold)
    return pairs.withColumnsRenamed({"first_id": "auction_a", "second_id": "auction_b"})


def property_auctions(bank_e_rows: DataFrame) -> DataFrame:
    """Each bank_e auction with its newest description and price: ``id, text, price, first_shown``.

    The price is the greatest readable one of the newest snapshot, null if none is.
    Rows without an auction id or a description are left out.
    """
    rows = bank_e_rows.where("auction_id != '' and asset_on_auction is not null").select(
        F.col("auction_id").alias("id"), snapshot_date_of("file_path").alias("day"), parse_amount("reserve_price").alias("price")
    )
    # The newest day comes first in this order, and on it the greatest price; null prices sort below all others.
    prices = rows.groupBy("id").agg(F.max(F.struct("day", "price")).alias("newest"), F.min("day").alias("first_shown"))
    return property_descriptions(bank_e_rows).join(prices, "id").select("id", "text", F.col("newest.price").cast("double").alias("price"), "first_shown")


def property_price_rounds(auctions: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Properties advertised in two or more auctions, with their first and last reserve price.

    ``auctions`` is the table of ``property_auctions``. Auctions with nearly equal
    descriptions advertise one property, and so do those linked through others.
    One property's auctions are gathered in one row, in the order of their first day.
    """
    grouped = similar_texts.similar_groups(auctions.select("id", "text"), threshold).join(auctions.drop("text"), "id")
    rounds = grouped.groupBy("group").agg(F.array_sort(F.collect_list(F.struct("first_shown", "id", "price"))).alias("rounds"))
    return rounds.select(
        F.col("group").alias("property_id"), F.col("rounds.id").alias("auctions"), F.size("rounds").cast("long").alias("rounds"),
        F.element_at("rounds", 1)["price"].alias("first_price"), F.element_at("rounds", -1)["price"].alias("last_price"),
    )


def count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per landed file and per feed snapshot day."""
    return quality.count_records(tables.all_feed_rows(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats of a record within the same landed file."""
    return quality.duplicate_records(tables.all_feed_rows(spark, data_dir))


def conflicting_ids(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Auction ids with differing records within one snapshot of a feed."""
    return quality.conflicting_ids(tables.all_feed_rows(spark, data_dir), as_of)


def parse_feed_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw deadline text of every snapshot, parsed with its feed's format."""
    return quality.parse_feed_deadlines(tables.all_feed_rows(spark, data_dir))


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every money text of every feed read as a number (Indian grouping, rupee prefixes, Lakh, Crore)."""
    return quality.parse_amounts(tables.all_feed_rows(spark, data_dir))


def organisation_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lender names spelled several ways across all snapshots."""
    return quality.organisation_name_variants(tables.all_feed_rows(spark, data_dir))


def approx_distinct_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct auction ids per feed and snapshot day."""
    return quality.approx_distinct_auctions(tables.all_feed_rows(spark, data_dir))


def approx_top_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenders holding a large share of all bank_e rows."""
    return quality.top_organisations(tables.feed_rows(spark, data_dir, BANK_E), "bank_organisation_name")
