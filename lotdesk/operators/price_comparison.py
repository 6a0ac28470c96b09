"""How an offer's reserve price compares with all offers of the same category in the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotdesk.functions.amounts import parse_amount
from lotdesk.functions.text import name_key

_MARKET = ["place", "category"]
_OFFER = ["source", "auction_id", *_MARKET, "amount"]


def priced_offers(listings: DataFrame) -> DataFrame:
    """Distinct offers: source, auction id, place, category and amount, however often they are listed.

    Case and spacing of place and category don't matter. Listings without a
    place, a category or a readable price are left out.
    """
    offers = listings.select(
        "source", "auction_id", name_key("location").alias("place"), name_key("category").alias("category"),
        parse_amount("reserve_price").alias("amount"),
    )
    return offers.where("place not in ('', '-') and category not in ('', '-') and amount is not null").distinct()


def price_ranks(offers: DataFrame) -> DataFrame:
    """Per place, category and amount: ``n`` offers, ``cheaper`` ones and ``comparables``, all offers there.

    Offers are counted per amount first. The running count then goes over bands
    of amounts with the same length and leading digits and, inside each band,
    over its amounts, so that a large market is not sorted in one task.
    """
    whole = F.floor("amount").cast("string")
    band = F.struct(F.length(whole).alias("length"), F.substring(whole, 1, 3).alias("leading"))
    amounts = offers.groupBy(*_MARKET, "amount").agg(F.count("*").alias("n")).withColumn("band", band)
    market = Window.partitionBy(*_MARKET)
    below = (Window.unboundedPreceding, -1)
    bands = amounts.groupBy(*_MARKET, "band").agg(F.sum("n").alias("in_band")).select(
        *_MARKET, "band", F.sum("in_band").over(market).alias("comparables"),
        F.coalesce(F.sum("in_band").over(market.orderBy("band").rowsBetween(*below)), F.lit(0)).alias("below_band"),
    )
    inside = F.sum("n").over(Window.partitionBy(*_MARKET, "band").orderBy("amount").rowsBetween(*below))
    return amounts.withColumn("inside", F.coalesce(inside, F.lit(0))).join(bands, [*_MARKET, "band"]).select(
        *_MARKET, "amount", "n", (F.col("below_band") + F.col("inside")).alias("cheaper"), "comparables"
    )


def compare_prices(offers: DataFrame, market: DataFrame) -> DataFrame:
    """Each of ``offers`` with the number of comparable and of cheaper offers in ``market`` and their median amount.

    ``market`` holds all ``offers`` and more, both from ``priced_offers``.
    """
    ranks = price_ranks(market)
    # The median lies at one place of the order, or halfway between two.
    covers = lambda place: F.max(F.when((F.col("cheaper") < place) & (place <= F.col("cheaper") + F.col("n")), F.col("amount")))
    lower, upper = (F.floor((F.col("comparables") + more) / 2) for more in (1, 2))
    medians = ranks.groupBy(*_MARKET).agg(((covers(lower) + covers(upper)).cast("double") / 2).alias("median_amount"))
    return offers.join(ranks, [*_MARKET, "amount"]).join(medians, _MARKET).select(*_OFFER, "comparables", "cheaper", "median_amount")
