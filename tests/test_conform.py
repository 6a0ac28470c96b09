import datetime as dt

from lotdesk.operators import conform

AS_OF = dt.date(2025, 6, 30)
TS = dt.datetime(2025, 6, 30)


def test_web3_fills_nulls_and_derives_state(spark):
    raw = spark.createDataFrame(
        [
            ("f", TS, "Govt of Goa ||Ports||North", None, None, "1,00,000", "x", "02-Jul-2025 03:00 PM", "y", None),
            ("f", TS, "Ministry of Defence||Army", "2025_XX_1", "5,000", None, "x", None, "y", "Timber"),
            ("f", TS, "A||B||Govt of Goa", "2025_XX_2", "1", "2", "x", "02-Jul-2025 13:00 PM", "y", "Sand"),
        ],
        "file_path string, file_modified timestamp, organisation_chain string, auction_id string, emd_amount string, "
        "starting_price string, submission_start_date string, submission_end_date string, "
        "auction_start_date string, product_category string",
    )
    got = [tuple(r) for r in conform.conform_web3(raw, AS_OF).collect()]
    assert got == [
        ("-", "Govt of Goa ||Ports", "Goa", dt.date(2025, 7, 2), "1,00,000", "-", "-", "link_of_website_web3", 2),
        ("2025_XX_1", "Ministry of Defence||Army", "-", None, "-", "5,000", "Timber", "link_of_website_web3", None),
        ("2025_XX_2", "A||B", "-", None, "2", "1", "Sand", "link_of_website_web3", None),
    ]


def test_bank_e_keeps_nulls_and_takes_category_from_column_13(spark):
    cols = ["c0", "auction_id", "bank_organisation_name", "asset_on_auction", "city_district",
            "sealed_bid_submission_last_date", "reserve_price", "emd", "event_type", "drt_name",
            "c10", "c11", "c12", "c13", "c14"]
    raw = spark.createDataFrame(
        [("f", TS, None, "100001", "Bank", "asset", " pune ", "03 Jul 2025", "1,00,000.00", None, "SARFAESI",
          "--", "1", "0", "Immovable", "Flat", "0")],
        "file_path string, file_modified timestamp, " + ", ".join(f"{c} string" for c in cols),
    )
    r = conform.conform_bank_e(raw, AS_OF).first()
    assert (r.location, r.emd, r.category, r.deadline, r.days_until_submission) == (
        " pune ", None, "Flat", dt.date(2025, 7, 3), 3
    )


def test_albion_category_is_first_word_and_ibbi_placeholders(spark):
    albion = spark.createDataFrame(
        [("f", TS, "002099", "  Villa in X, Y", "Pune", "Bank", None, "4/7/2025"), ("f", TS, "", "   ", "P", "B", "1", "TBA")],
        "file_path string, file_modified timestamp, auction_id string, heading string, location string, "
        "bank_name string, reserve_price string, auction_date string",
    )
    got = [(r.auction_id, r.category, r.emd, r.deadline) for r in conform.conform_albion(albion, AS_OF).collect()]
    assert got == [("002099", "Villa", "-", dt.date(2025, 7, 4)), ("", None, "-", None)]
    ibbi = spark.createDataFrame(
        [("f", TS, None, "Debtor", "s", "a", "2-7-2025", "12.50 Cr")],
        "file_path string, file_modified timestamp, cin_no string, name_of_corporate_debtor string, "
        "type_of_sale string, date_of_announcement string, last_date_of_submission string, reserve_price string",
    )
    r = conform.conform_ibbi(ibbi, AS_OF).first()
    assert (r.auction_id, r.location, r.emd, r.category, r.source, r.days_until_submission) == (
        None, "-", "-", "-", "IBBI", 2
    )


def test_union_keeps_duplicates(spark):
    df = spark.createDataFrame([("a",), ("a",)], "x string")
    assert conform.union_sources([df, df]).count() == 4


def test_normalize_latest_uses_rows_own_latest_day(spark):
    raw = spark.createDataFrame(
        [
            ("e/a/albion_auctions_20250628.csv", TS, "1", "Flat", "P", "B", "1", "01/07/2025"),
            ("e/b/albion_auctions_20250630.csv", TS, "2", "Flat", "P", "B", "1", "01/07/2025"),
            ("e/c/albion_auctions_20250630.csv", TS, "3", "Flat", "P", "B", "1", "01/07/2025"),
            ("e/a/albion_auctions_20250701.csv", TS, "4", "Flat", "P", "B", "1", "01/07/2025"),
        ],
        "file_path string, file_modified timestamp, auction_id string, heading string, location string, "
        "bank_name string, reserve_price string, auction_date string",
    )
    from lotdesk.feeds import ALBION

    got = sorted(r.auction_id for r in conform.normalize_latest(ALBION, raw, AS_OF).collect())
    assert got == ["2", "3"]
