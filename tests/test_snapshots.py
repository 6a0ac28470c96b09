import datetime as dt

from lotdesk.operators import conform, snapshots

AS_OF = dt.date(2025, 6, 30)
TS = dt.datetime

ALBION_HEADER = "Auction ID,Heading,Location,Bank Name,Reserve Price,Auction Date"
IBBI_HEADER = "CIN No.\tName of Corporate Debtor\tType of Sale\tDate of Announcement\tLast date of Submission\tReserve Price"
BANK_E_HEADER = (
    ",Auction ID,Bank/Organisation Name,Asset on Auction,City/District,Sealed Bid Submission last date,"
    "Reserve Price,EMD,Event Type,DRT Name,,,,,"
)
WEB3_HEADER = (
    "Organisation Chain,Auction ID,EMD Amount,Starting Price,Submission Start Date,Submission End Date,"
    "Auction Start Date,Product Category"
)


def landed(spark, rows):
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp, size_bytes bigint, header string")


def test_list_snapshots_keeps_exact_feed_names_only(spark):
    files = landed(
        spark,
        [
            ("e/a/albion_auctions_20250630.csv", TS(2025, 6, 30), 10, ALBION_HEADER),
            ("e/a/bank_e_auctions_20250612.csv.crdownload", TS(2025, 6, 12), 10, None),
            ("e/a/notes.txt", TS(2025, 6, 1), 10, None),
            ("e/a/web3_auctions_latest.csv", TS(2025, 6, 1), 10, None),
            ("e/a/combined_auctions_20250629.csv", TS(2025, 6, 29), 10, None),
            ("e/a/ibbi_auctions_20250627.csv", TS(2025, 6, 27), 10, IBBI_HEADER),
            ("e/a/Albion_auctions_20250630.csv", TS(2025, 6, 30), 10, ALBION_HEADER),
            ("e/a/albion_auctions_20250231.csv", TS(2025, 6, 30), 10, ALBION_HEADER),
            ("e/a/web3_auctions_20250605.csv", TS(2025, 6, 5), 1, ""),
        ],
    )
    got = {(r.feed, r.file_path) for r in snapshots.list_snapshots(files).collect()}
    assert got == {("albion", "e/a/albion_auctions_20250630.csv"), ("web3", "e/a/web3_auctions_20250605.csv")}


def test_latest_by_name_ignores_future_and_spans_folders(spark):
    files = landed(
        spark,
        [
            ("e/a/albion_auctions_20250628.csv", TS(2025, 6, 28), 1, ALBION_HEADER),
            ("e/a/albion_auctions_20250630.csv", TS(2025, 6, 30), 1, ALBION_HEADER),
            ("e/b/albion_auctions_20250630.csv", TS(2025, 6, 30), 1, ALBION_HEADER),
            ("e/a/albion_auctions_20250701.csv", TS(2025, 7, 1), 1, ALBION_HEADER),
        ],
    )
    latest = snapshots.latest_snapshot_files(snapshots.list_snapshots(files), AS_OF).collect()
    assert sorted(r.file_path for r in latest) == ["e/a/albion_auctions_20250630.csv", "e/b/albion_auctions_20250630.csv"]


def test_name_and_mtime_choices_differ_after_a_late_reland(spark):
    files = landed(
        spark,
        [
            ("e/a/ibbi_auctions_20250627.xls", TS(2025, 6, 30, 23), 1, IBBI_HEADER),
            ("e/a/ibbi_auctions_20250630.xls", TS(2025, 6, 30, 6), 1, IBBI_HEADER),
        ],
    )
    listing = snapshots.list_snapshots(files)
    by_mtime = snapshots.latest_snapshot_files(listing, AS_OF, by="mtime").collect()
    assert [r.file_path for r in by_mtime] == ["e/a/ibbi_auctions_20250627.xls"]
    row = snapshots.latest_snapshot_by_mtime(listing, AS_OF).first()
    assert (row.name_date, row.mtime_date, row.differs, row.mtime_file_count) == (
        dt.date(2025, 6, 30),
        dt.date(2025, 6, 27),
        True,
        1,
    )


def test_feed_status_reports_missing_failed_and_loaded(spark):
    files = landed(
        spark,
        [
            ("e/a/albion_auctions_20250630.csv", TS(2025, 6, 30), 1, ALBION_HEADER.replace("Auction Date", "Auction Dt")),
            ("e/a/bank_e_auctions_20250630.csv", TS(2025, 6, 30), 1, BANK_E_HEADER),
            ("e/a/web3_auctions_20250617.csv", TS(2025, 6, 17), 1, WEB3_HEADER),
            ("e/b/web3_auctions_20250617.csv", TS(2025, 6, 17), 1, ""),
        ],
    )
    got = {r.feed: (r.status, r.reason, r.files) for r in snapshots.feed_status(spark, files, AS_OF).collect()}
    assert got["ibbi"] == ("missing", "no snapshot", 0)
    assert got["albion"] == ("failed", "missing column: Auction Date", 1)
    assert got["bank_e"] == ("loaded", None, 1)
    assert got["web3"][0] == "failed" and got["web3"][2] == 2


def test_bank_e_header_needs_fourteen_fields(spark):
    short = ",".join(BANK_E_HEADER.split(",")[:12])
    files = landed(spark, [("e/a/bank_e_auctions_20250630.csv", TS(2025, 6, 30), 1, short)])
    got = {r.feed: r.status for r in snapshots.feed_status(spark, files, AS_OF).collect()}
    assert got["bank_e"] == "failed"


def test_freshness(spark):
    files = landed(
        spark,
        [
            ("e/a/albion_auctions_20250620.csv", TS(2025, 6, 20), 1, ALBION_HEADER),
            ("e/a/albion_auctions_20250624.csv", TS(2025, 6, 24), 1, ALBION_HEADER),
            ("e/a/albion_auctions_20250625.csv", TS(2025, 6, 25), 1, ALBION_HEADER),
            ("e/a/albion_auctions_20250701.csv", TS(2025, 7, 1), 1, ALBION_HEADER),
        ],
    )
    r = snapshots.feed_freshness(snapshots.list_snapshots(files), AS_OF).first()
    assert (r.first_date, r.latest_date, r.snapshot_days, r.age_days, r.largest_gap_days, r.future_files) == (
        dt.date(2025, 6, 20),
        dt.date(2025, 6, 25),
        3,
        5,
        4,
        1,
    )


def test_combine_skips_a_broken_feed_and_loads_the_others(spark):
    files = landed(
        spark,
        [
            ("e/a/albion_auctions_20250630.csv", TS(2025, 6, 30), 1, ALBION_HEADER.replace("Heading", "Title")),
            ("e/a/albion_auctions_20250628.csv", TS(2025, 6, 28), 1, ALBION_HEADER),
            ("e/a/ibbi_auctions_20250630.xls", TS(2025, 6, 30), 1, IBBI_HEADER),
        ],
    )
    ibbi = spark.createDataFrame(
        [
            ("e/a/ibbi_auctions_20250630.xls", TS(2025, 6, 30), "C1", "Debtor", "s", "a", "02-07-2025", "10"),
            ("e/a/ibbi_auctions_20250630.xls", TS(2025, 6, 30), "C1", "Debtor", "s", "a", "02-07-2025", "10"),
            ("e/a/ibbi_auctions_20250627.xls", TS(2025, 6, 27), "C0", "Old", "s", "a", "02-07-2025", "10"),
        ],
        "file_path string, file_modified timestamp, cin_no string, name_of_corporate_debtor string, "
        "type_of_sale string, date_of_announcement string, last_date_of_submission string, reserve_price string",
    )
    albion = spark.createDataFrame(
        [("e/a/albion_auctions_20250628.csv", TS(2025, 6, 28), "1", "Flat in X", "Pune", "Bank", "1", "01/07/2025")],
        "file_path string, file_modified timestamp, auction_id string, heading string, location string, "
        "bank_name string, reserve_price string, auction_date string",
    )
    empty = spark.createDataFrame([], "file_path string")
    rows = {"ibbi": ibbi, "albion": albion, "bank_e": empty, "web3": empty}
    combined, report = conform.combine_latest(spark, rows, files, AS_OF)
    got = combined.collect()
    assert [(r.auction_id, r.source, r.days_until_submission) for r in got] == [("C1", "IBBI", 2), ("C1", "IBBI", 2)]
    assert {feed: status for feed, status, _ in report} == {
        "ibbi": "loaded",
        "albion": "failed",
        "bank_e": "missing",
        "web3": "missing",
    }


def test_combine_with_no_feed_is_empty(spark):
    files = landed(spark, [("e/a/notes.txt", TS(2025, 6, 30), 1, None)])
    empty = spark.createDataFrame([], "file_path string")
    combined, report = conform.combine_latest(spark, {f: empty for f in ("ibbi", "albion", "bank_e", "web3")}, files, AS_OF)
    assert combined.count() == 0 and all(status == "missing" for _, status, _ in report)


def test_feed_status_history_per_day(spark):
    files = landed(
        spark,
        [
            ("e/a/albion_auctions_20250608.csv", TS(2025, 6, 8), 1, ALBION_HEADER),
            ("e/a/albion_auctions_20250610.csv", TS(2025, 6, 10), 1, ALBION_HEADER.replace("Auction Date", "Auction Dt")),
            ("e/b/albion_auctions_20250610.csv", TS(2025, 6, 10), 1, ALBION_HEADER),
            ("e/a/web3_auctions_20250605.csv", TS(2025, 6, 5), 1, ""),
        ],
    )
    got = {(r.feed, r.snapshot_date): (r.status, r.reason, r.files, r.failed_files) for r in snapshots.feed_status_history(files).collect()}
    assert got == {
        ("albion", dt.date(2025, 6, 8)): ("loaded", None, 1, 0),
        ("albion", dt.date(2025, 6, 10)): ("failed", "missing column: Auction Date", 2, 1),
        ("web3", dt.date(2025, 6, 5)): ("failed", "empty header", 1, 1),
    }
