"""Jobs over the combined listings: conform, combine, browse, alert and summarise.

Every function here takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame. ``data_dir`` holds the landed tables as Parquet. Jobs whose
result others read as files write it below ``out_root`` and return the stored rows.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotdesk.feeds import ALBION, BANK_E, DEFAULT_AS_OF, FEEDS, IBBI, WEB3, Feed
from lotdesk.functions.names import snapshot_date_of
from lotdesk.operators import alerts, browse, conform, new_alerts, price_comparison, snapshots, summaries, timeline
from lotdesk.operators.ordering import number_rows
from lotdesk.plans import outputs
from lotdesk.session import new_work_dir
from lotdesk.sources import sinks, tables

log = logging.getLogger(__name__)


def _normalize(spark: SparkSession, data_dir: str, feed: Feed, as_of: dt.date) -> DataFrame:
    return conform.normalize_latest(feed, tables.feed_rows(spark, data_dir, feed), as_of)


def normalize_ibbi(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest ibbi liquidation-notice snapshot as listings."""
    return _normalize(spark, data_dir, IBBI, as_of)


def normalize_albion(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest albion property-card snapshot as listings."""
    return _normalize(spark, data_dir, ALBION, as_of)


def normalize_bank_e(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest bank_e e-auction snapshot as listings."""
    return _normalize(spark, data_dir, BANK_E, as_of)


def normalize_web3(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest web3 government e-auction snapshot as listings."""
    return _normalize(spark, data_dir, WEB3, as_of)


def combined(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    listings, _ = conform.combine_latest(
        spark, tables.all_feed_rows(spark, data_dir), tables.landed_files(spark, data_dir), as_of
    )
    return listings


def combine_latest_snapshots(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, out_root: str | None = None, by: str = "name"
) -> DataFrame:
    """Latest snapshot of every loadable feed, conformed and unioned, with days left to each deadline.

    Writes the typed table and its CSV below ``out_root``, or nothing when no
    feed can load, and returns the stored rows.
    """
    root = out_root or new_work_dir(spark, "combined")
    if outputs.write_combined_snapshot(spark, data_dir, root, as_of, by) is None:
        return conform.empty_listings(spark)
    return sinks.read_combined(spark, root, as_of)


def combine_by_file_time(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, out_root: str | None = None
) -> DataFrame:
    """As ``combine_latest_snapshots``, with each feed's most recently modified snapshot; logs where that differs."""
    choices = snapshots.latest_snapshot_by_mtime(snapshots.snapshot_files(tables.landed_files(spark, data_dir)), as_of)
    for r in choices.where("differs").collect():
        log.warning("feed %s: snapshot of %s was modified last, the newest is of %s", r.feed, r.mtime_date, r.name_date)
    return combine_latest_snapshots(spark, data_dir, as_of, out_root, by="mtime")


def bank_e_due_this_week(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """bank_e auctions closing within seven days of ``as_of``, most urgent first, numbered."""
    due = alerts.filter_upcoming(normalize_bank_e(spark, data_dir, as_of), 7)
    order = [F.col("days_until_submission").asc_nulls_first()] + [
        F.col(c).cast("binary").asc_nulls_first()
        for c in ("auction_id", "organisation", "location", "reserve_price", "emd", "category")
    ]
    return number_rows(due, order, "position")


def audit_dates(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per source, rows whose deadline is missing or unparseable (they stay in the table); logs each such source."""
    audit = sinks.store(conform.audit_dates(combined(spark, data_dir, as_of)), new_work_dir(spark, "date_audit"))
    conform.warn_bad_dates([(r.source, r.rows, r.bad_dates) for r in audit.collect()])
    return audit


def distinct_sources(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Browse-screen source choices: All, then the sources in code-point order."""
    return browse.distinct_sources(combined(spark, data_dir, as_of))


def days_bounds(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Clamped days-left slider range for every source choice."""
    return browse.days_bounds(combined(spark, data_dir, as_of))


def count_upcoming(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Listings due within 0, 3, 7, 14 and 30 days."""
    return alerts.count_upcoming(combined(spark, data_dir, as_of))


def preview_listings(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """First ``n`` combined rows in feed order, shown before any filter."""
    return browse.preview(combined(spark, data_dir, as_of), n)


def filter_open_listings(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, within: int | None = 7
) -> DataFrame:
    """Listings open on ``as_of`` and closing within ``within`` days (upper bound exclusive)."""
    return browse.filter_open(combined(spark, data_dir, as_of), as_of, within)


def browse_listings(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    source: str = browse.ALL_SOURCES,
    days: tuple[int, int] | None = (0, 21),
) -> DataFrame:
    """Combined listings filtered by source and an inclusive days-left range."""
    return browse.browse(combined(spark, data_dir, as_of), source, days)


def upcoming_alerts(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, days_threshold: int = alerts.DEFAULT_THRESHOLD,
    out_root: str | None = None,
) -> DataFrame:
    """Alert rows with their urgency rank, also written as the attachment ``upcoming_auctions.csv``."""
    root = out_root or new_work_dir(spark, "upcoming")
    due = sinks.store(alerts.upcoming_alerts(combined(spark, data_dir, as_of), days_threshold), f"{root}/rows")
    sinks.export_csv(alerts.sort_by_urgency(due.drop("urgency_rank")), f"{root}/upcoming_auctions.csv")
    return due


def alert_digest(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, out_root: str | None = None
) -> DataFrame:
    """One outbox row per sendable subscription; writes the outbox and its attachments."""
    root = out_root or new_work_dir(spark, "alerts")
    listings = sinks.store(combined(spark, data_dir, as_of).where("days_until_submission >= 0"), f"{root}/open_listings")
    subs = tables.subscriptions(spark, data_dir)
    outputs.write_subscription_attachments(listings, subs, f"{root}/attachments")
    return sinks.store(alerts.alert_digest(listings, subs, as_of), f"{root}/outbox")


def alerts_from_stored_table(
    spark: SparkSession, subscriptions: DataFrame, folder: str, as_of: dt.date = DEFAULT_AS_OF, out_root: str | None = None
) -> DataFrame:
    """One outbox row per sendable subscription from the newest combined table stored in ``folder``.

    Nothing is combined again: listings count by the days stored with them, which
    run from the table's own date (``table_date``). Writes the outbox and one
    attachment per subscription with due rows. A folder without a table is
    reported and gives no rows.
    """
    root = out_root or new_work_dir(spark, "stored_table_alerts")
    try:
        _, table_date = sinks.newest_combined(spark, folder)
    except FileNotFoundError as error:
        log.warning("no alerts sent: %s", error)
        empty = alerts.alert_digest(conform.empty_listings(spark), subscriptions, as_of).where("false")
        return empty.select("subscription_id", F.lit(None).cast("date").alias("table_date"), *empty.columns[1:])
    opened = sinks.open_newest_combined(spark, folder).drop("combined_date")
    stored = sinks.store(opened.where("days_until_submission >= 0"), f"{root}/open_listings")
    outputs.write_subscription_attachments(stored, subscriptions, f"{root}/attachments")
    outbox = alerts.alert_digest(stored, subscriptions, as_of)
    return sinks.store(outbox.select("subscription_id", F.lit(table_date).alias("table_date"), *outbox.columns[1:]), f"{root}/outbox")


def alert_only_new_auctions(
    spark: SparkSession, data_dir: str, first: dt.date = dt.date(2025, 5, 1), last: dt.date = DEFAULT_AS_OF, out_root: str | None = None
) -> DataFrame:
    """The alerts of every day from ``first`` to ``last`` if each names an auction only when it first comes due.

    One row per sendable subscription and day with a new listing. An auction counts
    as new again when its deadline moves, not when it merely returns. Writes one
    attachment of new listings per day and threshold below ``out_root``.
    """
    root = out_root or new_work_dir(spark, "new_alerts")
    newest = timeline.newest_snapshots(tables.landed_files(spark, data_dir), first, last)
    daily = timeline.daily_tables(tables.all_feed_rows(spark, data_dir), newest)
    showings = sinks.store(new_alerts.due_showings(daily), f"{root}/showings")
    subs = alerts.alertable_subscriptions(tables.subscriptions(spark, data_dir))
    sinks.write_attachments(new_alerts.new_listings(showings, subs), f"{root}/attachments", ("alert_date", "threshold"))
    return new_alerts.new_counts(showings, subs)


def alerts_per_subscription(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, out_root: str | None = None
) -> DataFrame:
    """Attachment rows of every sendable subscription, within its own threshold; writes one attachment for each.

    Only the open listings are stored besides the attachments; the returned rows are paired from them when read.
    """
    root = out_root or new_work_dir(spark, "attachments")
    listings = sinks.store(combined(spark, data_dir, as_of).where("days_until_submission >= 0"), f"{root}/open_listings")
    subs = tables.subscriptions(spark, data_dir)
    outputs.write_subscription_attachments(listings, subs, f"{root}/attachments")
    return alerts.alerts_per_subscription(listings, subs)


def validate_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipient lists split into addresses, with validity and the reason for rejection."""
    return alerts.validate_recipients(tables.subscriptions(spark, data_dir)).select(
        "subscription_id", "addresses", "valid", "reason"
    )


def recipient_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid alert addresses (case ignored) with the subscriptions sending to them."""
    return alerts.recipient_directory(tables.subscriptions(spark, data_dir))


def expired_listings(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Listings past their deadline, per source and days overdue."""
    return summaries.expired_listings(combined(spark, data_dir, as_of))


def organisation_listing_counts(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Listings and open listings per organisation, ranked within each source."""
    return summaries.organisation_listing_counts(combined(spark, data_dir, as_of))


def location_summary(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Listings per location across feeds, spelling differences ignored."""
    return summaries.location_summary(combined(spark, data_dir, as_of))


def deadline_calendar(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Listings closing on each of the next 31 days, per source."""
    return summaries.deadline_calendar(combined(spark, data_dir, as_of), as_of)


def category_summary(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Listings per source and category, placeholders and missing categories included."""
    return summaries.category_summary(combined(spark, data_dir, as_of))


def compare_reserve_prices(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open offers beside all offers of the same category in the same place, of any source and day up to ``as_of``."""
    rows = tables.all_feed_rows(spark, data_dir)
    ever = conform.union_sources([
        conform.conform(f, rows[f.name].where(snapshot_date_of("file_path") <= F.lit(as_of)), as_of) for f in FEEDS
    ])
    shown = combined(spark, data_dir, as_of).where("days_until_submission >= 0")
    return price_comparison.compare_prices(price_comparison.priced_offers(shown), price_comparison.priced_offers(ever))


def approx_reserve_quantiles(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Approximate reserve-price quartiles per source."""
    return summaries.reserve_quantiles(combined(spark, data_dir, as_of))

