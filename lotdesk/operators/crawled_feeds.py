"""Crawls as feed snapshots: what a site's pages held on one day, in the shape of landed export files.

Each crawl becomes one file of its feed, named for the day of the crawl, with a
header line and its records as rows. The operators that choose, check, conform
and store landed snapshots then work on crawls as they do on files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotdesk.feeds import ALBION, BANK_E, FEEDS, IBBI, WEB3, Feed
from lotdesk.operators import crawl, extract
from lotdesk.sources.exports import HEADER_NAMES, NA_TOKENS

CRAWLED = tuple(f for f in FEEDS if f is not IBBI)


def parse_newest_crawls(pages: DataFrame, as_of: dt.date) -> DataFrame:
    """Parsed pages of each site's newest day of crawls not after ``as_of``.

    Only those pages are parsed. A bank_e day without any table row is no
    snapshot; the day before it is taken then.
    """
    parsed = []
    for feed in CRAWLED:
        own = pages.where((F.col("source") == feed.name) & (F.col("crawl_date") <= F.lit(as_of)))
        while day := own.select(F.max("crawl_date")).first()[0]:
            newest = extract.parse_pages_once(own.where(F.col("crawl_date") == F.lit(day)))
            if feed is not BANK_E or not headers(newest, crawl.truncate_crawls(newest)).isEmpty():
                parsed.append(newest)
                break
            own = own.where(F.col("crawl_date") < F.lit(day))
    if not parsed:
        return extract.parse_pages_once(pages.limit(0))
    found = parsed[0]
    for more in parsed[1:]:
        found = found.union(more)
    return found


def headers(parsed: DataFrame, truncated: DataFrame) -> DataFrame:
    """The first table row of every bank_e crawl: ``crawl_id, header``."""
    pages = crawl.kept_pages(extract.listing_pages(parsed, "bank_e"), truncated)
    rows = pages.select("crawl_id", "page_no", F.posexplode("table_rows").alias("row_no", "cells"))
    return rows.groupBy("crawl_id").agg(F.min_by("cells", F.struct("page_no", "row_no")).alias("header"))


def _file_path(feed: Feed) -> Column:
    return F.format_string(f"crawls/%d/{feed.file_prefix}%s{feed.file_ext}", "crawl_id", F.date_format("crawl_date", "yyyyMMdd"))


def crawl_files(parsed: DataFrame, header_rows: DataFrame) -> DataFrame:
    """One listing entry per crawl, as for a landed file; a bank_e crawl without a table row has none."""
    crawls = parsed.groupBy("crawl_id", "source", "crawl_date").agg(F.max("captured_at").alias("modified_at"), F.count("*").alias("pages"))
    files = []
    for feed in CRAWLED:
        own = crawls.where(F.col("source") == feed.name)
        if feed is BANK_E:
            # A comma inside a name would read as two names.
            line = F.array_join(F.transform("header", lambda name: F.replace(name, F.lit(","), F.lit(" "))), ",", "")
            own = own.join(header_rows, "crawl_id").withColumn("header", line)
        else:
            own = own.withColumn("header", F.lit(",".join(feed.needed_headers)))
        files.append(own.select(_file_path(feed).alias("file_path"), "modified_at", F.col("pages").alias("size_bytes"), "header"))
    return files[0].unionByName(files[1]).unionByName(files[2])


def crawl_rows(parsed: DataFrame, truncated: DataFrame, header_rows: DataFrame) -> dict[str, DataFrame]:
    """The records of all crawls as landed rows of their feeds; texts that mean "missing" become null.

    bank_e cells are bound by the names in their crawl's header row, those
    without a name by position.
    """
    table, _ = crawl.bank_e_rows(parsed, truncated)
    cells = F.array(*[f"c{i}" for i in range(crawl.BANK_E_WIDTH)])
    place = {
        column: F.lit(int(name[2:])) if name.startswith("_c") else F.array_position("header", F.lit(name)).cast("int") - 1
        for name, column in HEADER_NAMES["bank_e"].items()
    }
    named = table.withColumn("cells", cells).join(header_rows, "crawl_id").select(
        "crawl_id", "crawl_date",
        # A name that the header lacks has place -1, which holds nothing.
        *[F.when(place[c] >= 0, F.get("cells", place[c])).alias(c) for c in BANK_E.record_columns],
    )
    cards, _ = crawl.albion_cards(parsed, truncated)
    records = {ALBION: cards, BANK_E: named, WEB3: crawl.web3_records(parsed, truncated)}
    modified = F.lit(None).cast("timestamp").alias("file_modified")
    rows = {
        feed.name: found.select(
            _file_path(feed).alias("file_path"), modified, *[F.when(~F.col(c).isin(*NA_TOKENS), F.col(c)).alias(c) for c in feed.record_columns]
        )
        for feed, found in records.items()
    }
    nothing = parsed.where("false").select(F.lit("").alias("file_path"), modified, *[F.lit("").alias(c) for c in IBBI.record_columns])
    return {IBBI.name: nothing, **rows}
