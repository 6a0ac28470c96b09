"""Prices against comparable offers, and properties through their auctions; small rows are made up for the tests."""

import datetime as dt
import random
import statistics
from decimal import Decimal

from lotdesk.feeds import LISTING_SCHEMA
from lotdesk.operators import price_comparison
from lotdesk.operators.linked_groups import linked_groups
from lotdesk.plans import history, listings


def listing(i, place, category, price, source="Albion"):
    return (i, "Bank", place, dt.date(2025, 7, 1), price, None, category, source, 1)


def test_offers_ignore_case_spacing_and_repeats(spark):
    rows = [listing("1", " Navi  Mumbai", "Flat", "₹ 5,00,000"), listing("1", "navi mumbai ", "FLAT", "5 Lakh"), listing(None, "Goa", "Plot", "7.50")]
    rows += [listing("2", "-", "Flat", "5"), listing("2", "Goa", None, "5"), listing("2", "Goa", " ", "5"), listing("2", "Goa", "Flat", "on request")]
    found = price_comparison.priced_offers(spark.createDataFrame(rows, LISTING_SCHEMA)).collect()
    assert {tuple(r) for r in found} == {("Albion", "1", "navi mumbai", "flat", Decimal(500000)), ("Albion", None, "goa", "plot", Decimal("7.50"))}
    assert len(found) == 2


def test_ranks_and_medians_equal_a_sorted_list(spark):
    chance = random.Random(3)
    prices = {place: [Decimal(chance.choice([chance.randint(0, 99), chance.randint(1, 10**9), 99999, 100000])) / 100 for _ in range(n)] for place, n in (("a", 1), ("b", 2), ("c", 301), ("d", 500))}
    rows = [("S", str(i), place, "flat", price) for place, all_prices in prices.items() for i, price in enumerate(all_prices)]
    market = spark.createDataFrame(rows, "source string, auction_id string, place string, category string, amount decimal(20,2)")
    found = price_comparison.compare_prices(market, market).collect()
    assert len(found) == len(rows)
    for r in found:
        others = prices[r.place]
        assert (r.comparables, r.cheaper) == (len(others), sum(p < r.amount for p in others))
        assert abs(r.median_amount - float(statistics.median(others))) < 1e-6


def test_every_open_offer_is_compared(spark, sf001):
    shown = price_comparison.priced_offers(listings.combined(spark, sf001).where("days_until_submission >= 0"))
    found = listings.compare_reserve_prices(spark, sf001)
    assert found.count() == shown.count() > 50
    assert found.where("comparables < 1 or cheaper >= comparables or median_amount is null").count() == 0


def test_groups_of_long_chains_and_stars(spark):
    chain = [(f"{i:03d}", f"{i + 1:03d}") for i in range(60)]
    star = [(f"s{i}", "s") for i in range(50)]
    links = chain[::-1] + star + [("x", "x"), ("z", "y"), ("y", "z")]
    found = linked_groups(spark.createDataFrame(links, "a string, b string")).collect()
    expected = {f"{i:03d}": "000" for i in range(61)} | {f"s{i}": "s" for i in range(50)} | {"s": "s", "y": "y", "z": "y"}
    assert dict(map(tuple, found)) == expected and len(found) == len(expected)
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_rounds_of_a_property(spark):
    words = [f"w{i}" for i in range(60)]
    day = lambda n: dt.date(2025, 6, n)
    rows = [
        ("3", " ".join(words), 100.0, day(1)), ("2", " ".join(words[:54]), 90.0, day(2)),
        ("1", " ".join(words[:48]), None, day(2)),  # alike to 2 only
        ("copy-b", "same old flat", 5.0, day(4)), ("copy-a", "Same  old flat", 6.0, day(4)),
        ("alone", " ".join(reversed(words)), 1.0, day(1)), ("short", "a flat", 1.0, day(1)), ("short too", "a flat", 1.0, day(1)),
    ]
    found = history.property_price_rounds(spark.createDataFrame(rows, "id string, text string, price double, first_shown date"), 0.85)
    assert {tuple(map(str, r)) for r in found.collect()} == {
        ("1", "['3', '1', '2']", "3", "100.0", "90.0"), ("copy-a", "['copy-a', 'copy-b']", "2", "6.0", "5.0"),
    }


def test_the_newest_price_counts(spark):
    rows = [("1", "flat", "10", 1), ("1", "flat", "7", 2), ("1", "flat", "9", 2), ("1", None, "99", 3), ("2", "plot", "soon", 2), ("", "plot", "1", 2)]
    landed = [(i, text, price, f"e/bank_e_auctions_202506{n:02d}.csv") for i, text, price, n in rows]
    table = spark.createDataFrame(landed, "auction_id string, asset_on_auction string, reserve_price string, file_path string")
    found = {r.id: (r.text, r.price, r.first_shown.day) for r in history.property_auctions(table).collect()}
    assert found == {"1": ("flat", 9.0, 1), "2": ("plot", None, 2)}
