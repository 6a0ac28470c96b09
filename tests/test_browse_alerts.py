import datetime as dt

from lotdesk.feeds import LISTING_SCHEMA
from lotdesk.operators import browse
from lotdesk.operators.ordering import number_rows
from pyspark.sql import functions as F

AS_OF = dt.date(2025, 6, 30)


def listings(spark, rows):
    full = [
        (aid, "Org", "Loc", AS_OF + dt.timedelta(days=d) if d is not None else None, "1", "-", "cat", src, d)
        for aid, src, d in rows
    ]
    return spark.createDataFrame(full, LISTING_SCHEMA)


def test_days_bounds_clamps_like_the_browse_screen(spark):
    df = listings(spark, [("a", "A", -3), ("b", "A", 5), ("c", "B", 4), ("d", "C", -13), ("e", "C", -7), ("f", "D", None)])
    got = {r.source: (r.lo, r.hi) for r in browse.days_bounds(df).collect()}
    assert got == {"All": (0, 5), "A": (0, 5), "B": (4, 5), "C": (0, 1), "D": (None, None)}


def test_distinct_sources_all_first_then_code_point_order(spark):
    df = listings(spark, [("a", "link_of_e_auction", 1), ("b", "Albion", 1), ("c", "IBBI", 1), ("d", None, 1)])
    got = [(r.position, r.source) for r in browse.distinct_sources(df).orderBy("position").collect()]
    assert got == [(0, "All"), (1, "Albion"), (2, "IBBI"), (3, "link_of_e_auction")]


def test_browse_and_open_filters(spark):
    df = listings(spark, [("a", "IBBI", -1), ("b", "Albion", 0), ("c", "IBBI", 6), ("d", "IBBI", 7), ("e", "IBBI", None)])
    assert browse.browse(df, "All").count() == 5
    assert sorted(r.auction_id for r in browse.browse(df, "IBBI", (0, 21)).collect()) == ["c", "d"]
    assert browse.browse(df, "ibbi").count() == 0
    assert sorted(r.auction_id for r in browse.filter_open(df, AS_OF, 7).collect()) == ["b", "c"]
    assert sorted(r.auction_id for r in browse.filter_open(df, AS_OF).collect()) == ["b", "c", "d"]


def subs(spark, rows):
    return spark.createDataFrame(rows, "subscription_id bigint, sender string, recipients string, days_threshold int")


def test_number_rows_is_a_total_order_with_repeats(spark):
    rows = [(i % 7, f"id{(i * 37) % 11}") for i in range(500)] + [(3, "dup")] * 5
    df = spark.createDataFrame(rows, "d int, k string").repartition(13)
    got = number_rows(df, [F.col("d"), F.col("k")]).collect()
    assert sorted(r.position for r in got) == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r.position)
    assert [(r.d, r.k) for r in ordered] == sorted(rows)


def test_preview_orders_by_feed_then_columns(spark):
    df = listings(spark, [("b", "link_of_website_web3", 1), ("z", "Albion", 1), ("a", "Albion", 2), (None, "IBBI", 3)] * 2)
    got = [(r.position, r.auction_id, r.source) for r in browse.preview(df, 5).collect()]
    assert got == [(1, None, "IBBI"), (2, None, "IBBI"), (3, "a", "Albion"), (4, "a", "Albion"), (5, "z", "Albion")]
