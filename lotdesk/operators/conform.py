"""Conform each feed's raw rows to the nine listing columns, and combine the feeds.

Every conform step is a single ``select`` over the raw strings (rename, default,
derive, parse), so a feed's rows flow scan -> project in one codegen stage with no
shuffle. The union of the feeds is a plain ``UNION ALL``: repeats are kept.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotdesk.feeds import ALBION, BANK_E, FEEDS, IBBI, LISTING_COLUMNS, LISTING_SCHEMA, WEB3, Feed
from lotdesk.functions.dates import days_until_sql, deadline_date_sql
from lotdesk.functions.display import PLACEHOLDER
from lotdesk.functions.names import snapshot_date_of
from lotdesk.functions.sqltext import lit
from lotdesk.functions.text import extract_state_sql, first_word_sql, organisation_prefix_sql
from lotdesk.operators.snapshots import feed_status

log = logging.getLogger(__name__)


def _conform(raw: DataFrame, exprs: dict[str, str], as_of: dt.date, carry: tuple[str, ...]) -> DataFrame:
    """One projection: the eight conformed columns as SQL, then days left, then carried columns."""
    first = raw.selectExpr(*[f"{sql} AS {name}" for name, sql in exprs.items()], *carry)
    return first.selectExpr(
        *LISTING_COLUMNS[:-1], f"{days_until_sql('deadline', as_of)} AS days_until_submission", *carry
    )


def conform_ibbi(raw: DataFrame, as_of: dt.date, carry: tuple[str, ...] = ()) -> DataFrame:
    """Liquidation notices: the CIN is the id, the debtor the organisation; no location, EMD or category."""
    return _conform(
        raw,
        {
            "auction_id": "cin_no",
            "organisation": "name_of_corporate_debtor",
            "location": lit(PLACEHOLDER),
            "deadline": deadline_date_sql("last_date_of_submission", IBBI.deadline_format),
            "reserve_price": "reserve_price",
            "emd": lit(PLACEHOLDER),
            "category": lit(PLACEHOLDER),
            "source": lit(IBBI.source_label),
        },
        as_of,
        carry,
    )


def conform_albion(raw: DataFrame, as_of: dt.date, carry: tuple[str, ...] = ()) -> DataFrame:
    """Bank property cards: the auction date stands in for the deadline; category is the heading's first word."""
    return _conform(
        raw,
        {
            "auction_id": "auction_id",
            "organisation": "bank_name",
            "location": "location",
            "deadline": deadline_date_sql("auction_date", ALBION.deadline_format),
            "reserve_price": "reserve_price",
            "emd": lit(PLACEHOLDER),
            "category": first_word_sql("heading"),
            "source": lit(ALBION.source_label),
        },
        as_of,
        carry,
    )


def conform_bank_e(raw: DataFrame, as_of: dt.date, carry: tuple[str, ...] = ()) -> DataFrame:
    """Bank e-auction table: the category sits in unnamed column 13."""
    return _conform(
        raw,
        {
            "auction_id": "auction_id",
            "organisation": "bank_organisation_name",
            "location": "city_district",
            "deadline": deadline_date_sql("sealed_bid_submission_last_date", BANK_E.deadline_format),
            "reserve_price": "reserve_price",
            "emd": "emd",
            "category": "c13",
            "source": lit(BANK_E.source_label),
        },
        as_of,
        carry,
    )


def conform_web3(raw: DataFrame, as_of: dt.date, carry: tuple[str, ...] = ()) -> DataFrame:
    """Government e-auctions: shorten the organisation chain, take the state as location, fill nulls with ``-``."""
    organisation = organisation_prefix_sql("organisation_chain")
    dash = lit(PLACEHOLDER)
    return _conform(
        raw,
        {
            "auction_id": f"coalesce(auction_id, {dash})",
            "organisation": f"coalesce({organisation}, {dash})",
            "location": f"coalesce({extract_state_sql(organisation)}, {dash})",
            "deadline": deadline_date_sql("submission_end_date", WEB3.deadline_format),
            "reserve_price": f"coalesce(starting_price, {dash})",
            "emd": f"coalesce(emd_amount, {dash})",
            "category": f"coalesce(product_category, {dash})",
            "source": lit(WEB3.source_label),
        },
        as_of,
        carry,
    )


CONFORM = {
    IBBI.name: conform_ibbi,
    ALBION.name: conform_albion,
    BANK_E.name: conform_bank_e,
    WEB3.name: conform_web3,
}


def conform(feed: Feed, raw: DataFrame, as_of: dt.date, carry: tuple[str, ...] = ()) -> DataFrame:
    """Conform a feed's raw rows; ``carry`` names raw columns to keep after the nine listing columns."""
    return CONFORM[feed.name](raw, as_of, carry)


def empty_listings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LISTING_SCHEMA)


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; duplicates stay."""
    return reduce(DataFrame.unionByName, frames)


def rows_of_days(feed: Feed, rows: DataFrame, days: list[dt.date]) -> DataFrame:
    """The rows whose file name carries one of a few snapshot dates.

    The names are compared as ends of ``file_path``. The Parquet reader tests
    such a filter on its dictionaries, so it skips the row groups of all other
    days, however many files and folders a day has.
    """
    wanted = F.lit(False)
    for day in days:
        wanted = wanted | F.col("file_path").endswith(f"{feed.file_prefix}{day:%Y%m%d}{feed.file_ext}")
    return rows.where(wanted)


def normalize_latest(feed: Feed, rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Conform the rows of the feed's latest snapshot (by the dates in the rows' file names)."""
    day = snapshot_date_of("file_path")
    latest = rows.where(day <= F.lit(as_of)).select(F.max(day)).first()[0]
    return conform(feed, rows_of_days(feed, rows, [latest] if latest else []), as_of)


def combine_latest(
    spark: SparkSession, rows_by_feed: dict[str, DataFrame], landed: DataFrame, as_of: dt.date, by: str = "name"
) -> tuple[DataFrame, list]:
    """Union the conformed latest snapshot of every feed that can load.

    The latest snapshot of each feed, by name date or modification time, and its
    header check come from the file listing. A feed with no snapshot, or any
    latest file with a bad header, is left out whole (no fallback to an older
    day); the other feeds still load. Returns the combined listings and the
    per-feed status rows.
    """
    found = {r.feed: r for r in feed_status(spark, landed, as_of, by).collect()}
    report = [(f.name, found[f.name].status, found[f.name].reason) for f in FEEDS]
    for name, status, reason in report:
        if status != "loaded":
            log.warning("feed %s skipped for %s: %s", name, as_of, reason)
    frames = [
        conform(f, rows_of_days(f, rows_by_feed[f.name], [found[f.name].snapshot_date]), as_of)
        for f in FEEDS
        if found[f.name].status == "loaded"
    ]
    return union_sources(frames) if frames else empty_listings(spark), report


def audit_dates(listings: DataFrame) -> DataFrame:
    """Per source: rows, rows with a missing or unparseable deadline, and their share. Rows are kept."""
    return (
        listings.groupBy("source")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("deadline").isNull()).alias("bad_dates"),
        )
        .select(
            "source",
            "rows",
            "bad_dates",
            (F.col("bad_dates") > 0).alias("any_bad"),
            (F.col("bad_dates") / F.col("rows")).cast("double").alias("share_bad"),
        )
    )


def count_bad_dates(listings: DataFrame) -> tuple[DataFrame, Observation]:
    """The listings with a count of each source's rows and bad deadlines, taken while they are written."""
    counts = Observation()
    own = {f.source_label: F.col("source") == f.source_label for f in FEEDS}
    metrics = [F.count_if(is_own).alias(f"{label} rows") for label, is_own in own.items()]
    metrics += [F.count_if(is_own & F.col("deadline").isNull()).alias(f"{label} bad") for label, is_own in own.items()]
    return listings.observe(counts, *metrics), counts


def observed_bad_dates(counts: Observation) -> list[tuple[str, int, int]]:
    """Source, rows and bad deadlines, once the observed listings have been written."""
    found = counts.get
    return [(f.source_label, found.get(f"{f.source_label} rows", 0), found.get(f"{f.source_label} bad", 0)) for f in FEEDS]


def warn_bad_dates(counts: list[tuple[str, int, int]]) -> None:
    for source, rows, bad in counts:
        if bad:
            log.warning("source %s: %d of %d deadlines missing or unparseable", source, bad, rows)
