"""Summaries and quality reports on small rows made up for the tests, with the expected rows written by hand."""

import datetime as dt

import pytest

from lotdesk.feeds import FEEDS, LISTING_SCHEMA
from lotdesk.operators import conform, quality, summaries

AS_OF = dt.date(2025, 6, 30)


@pytest.fixture(scope="module")
def listings(spark):
    """Source, id, organisation, location, category and days left; without days there is no deadline."""
    rows = [
        ("Albion", "1", "X", "Navi  Mumbai", "Flat", 0), ("Albion", "1", "X", "Navi  Mumbai", "Flat", 0), ("Albion", "2", "x", " navi mumbai ", None, 7),
        ("Albion", "3", None, "-", "-", -2), ("Albion", "4", None, None, "-", None), ("IBBI", "5", "X", "NAVI MUMBAI", "Flat", 8),
        ("IBBI", "6", "Y", " ", "flat", 30), ("IBBI", "7", "Z", "Goa", "Flat", 31), ("Albion", "3", "Y", "Goa", "-", -2), ("Albion", "8", "Y", "Goa", "-", -1),
    ]
    until = lambda days: None if days is None else AS_OF + dt.timedelta(days=days)
    return spark.createDataFrame([(i, org, place, until(n), "5", None, kind, source, n) for source, i, org, place, kind, n in rows], LISTING_SCHEMA)


def rows_of(df):
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(set(found)) == len(found)
    return set(found)


def test_audit_dates(listings):
    assert rows_of(conform.audit_dates(listings)) == {("Albion", 7, 1, True, 1 / 7), ("IBBI", 3, 0, False, 0.0)}


def test_expired_listings(listings):
    assert rows_of(summaries.expired_listings(listings)) == {("Albion", -2, 2, 1), ("Albion", -1, 1, 1)}


def test_organisation_listing_counts(listings):
    assert rows_of(summaries.organisation_listing_counts(listings)) == {
        ("Albion", "X", 2, 2, 1), ("Albion", "Y", 2, 0, 1), ("Albion", None, 2, 0, 1), ("Albion", "x", 1, 1, 2),
        ("IBBI", "X", 1, 1, 1), ("IBBI", "Y", 1, 1, 1), ("IBBI", "Z", 1, 1, 1),
    }


def test_location_summary(listings):
    assert rows_of(summaries.location_summary(listings)) == {("navi mumbai", ("Albion", "IBBI"), 4, 3, 3), ("goa", ("Albion", "IBBI"), 3, 0, 1)}


def test_deadline_calendar(listings):
    day = lambda n: AS_OF + dt.timedelta(days=n)
    assert rows_of(summaries.deadline_calendar(listings, AS_OF)) == {
        (day(0), "Albion", 2, 1), (day(7), "Albion", 1, 1), (day(8), "IBBI", 1, 1), (day(30), "IBBI", 1, 1),
    }


def test_category_summary(listings):
    assert rows_of(summaries.category_summary(listings)) == {
        ("Albion", "Flat", 2, 2, 0), ("Albion", None, 1, 1, 0), ("Albion", "-", 4, 0, 1), ("IBBI", "Flat", 2, 2, 0), ("IBBI", "flat", 1, 1, 0),
    }


def feed_tables(spark, **rows):
    """Tables of all feeds; a row names the columns that it fills."""
    return {
        f.name: spark.createDataFrame(
            [tuple(r.get(c) for c in ("file_path", *f.record_columns)) for r in rows.get(f.name, [])],
            ", ".join(f"{c} string" for c in ("file_path", *f.record_columns)),
        )
        for f in FEEDS
    }


def test_count_records(spark):
    file = "{}/albion_auctions_20250601.csv".format
    albion = [{"file_path": file(folder), "auction_id": i} for folder, i in (("a", "1"), ("a", "1"), ("a", None), ("a", "01"), ("b", "1"))]
    tables = feed_tables(spark, albion=albion, ibbi=[{"file_path": "a/ibbi_auctions_20250601.xls", "cin_no": None}])
    day = dt.date(2025, 6, 1)
    assert rows_of(quality.count_records(tables)) == {
        ("albion", day, file("a"), 4, 2, 5), ("albion", day, file("b"), 1, 1, 5), ("ibbi", day, "a/ibbi_auctions_20250601.xls", 1, 0, 1),
    }


def test_parse_feed_deadlines(spark):
    texts = {
        "ibbi": {"3-7-2025": (3, 0, 0), "03/07/2025": None, "31-02-2025": None, "03-07-25": None},
        "albion": {"03/07/2025": (3, 0, 0), "03/07/2025 ": None},
        "bank_e": {"03  Jul 2025": (3, 0, 0), " 03 Jul 2025": None, "3 JUL 2025": (3, 0, 0), "3 July 2025": None},
        "web3": {"01-Jul-2025 12:30 AM": (1, 0, 30), "01-jul-2025 1:05  pm": (1, 13, 5), "01-Jul-2025 13:05 PM": None, None: None},
    }
    column = {f.name: f.deadline_column for f in FEEDS}
    tables = feed_tables(spark, **{name: [{column[name]: raw} for raw in raws] * 2 for name, raws in texts.items()})
    assert rows_of(quality.parse_feed_deadlines(tables)) == {
        (name, raw, at and dt.datetime(2025, 7, *at), 2) for name, raws in texts.items() for raw, at in raws.items()
    }


def test_organisation_name_variants(spark):
    names = ["State Bank", "STATE  BANK", "State Bank", "Other Bank", None]
    tables = feed_tables(spark, bank_e=[{"bank_organisation_name": n} for n in names], albion=[{"bank_name": n} for n in ("state bank ", "Third")])
    assert rows_of(quality.organisation_name_variants(tables)) == {("state bank", ("STATE  BANK", "State Bank", "state bank "), 4)}
