import datetime as dt
import json

import pytest

from lotdesk.feeds import LISTING_SCHEMA
from lotdesk.sources import sinks

TS = dt.datetime(2025, 6, 30, 6)
SCHEMA = (
    "file_path string, file_modified timestamp, auction_id string, heading string, location string, "
    "bank_name string, reserve_price string, auction_date string"
)


def feeds(spark, albion_rows):
    rows = {"albion": spark.createDataFrame(albion_rows, SCHEMA)}
    for name, cols in (
        ("ibbi", ("cin_no", "name_of_corporate_debtor", "type_of_sale", "date_of_announcement", "last_date_of_submission", "reserve_price")),
        ("bank_e", ("c0", "auction_id", "bank_organisation_name", "asset_on_auction", "city_district", "sealed_bid_submission_last_date", "reserve_price", "emd", "event_type", "drt_name", "c10", "c11", "c12", "c13", "c14")),
        ("web3", ("organisation_chain", "auction_id", "emd_amount", "starting_price", "submission_start_date", "submission_end_date", "auction_start_date", "product_category")),
    ):
        rows[name] = spark.createDataFrame([], "file_path string, file_modified timestamp, " + ", ".join(f"{c} string" for c in cols))
    return rows


def stored(spark, root):
    return sorted((r.feed, r.snapshot_date, r.file_path, r.record) for r in sinks.read_raw_snapshots(spark, root).collect())


def test_batches_cut_short_are_not_read(spark, scratch):
    from lotdesk.streaming.common import read_batches, write_batch

    table = f"{scratch}/batches"
    rows = spark.range(10)
    rows.write.parquet(f"{scratch}/whole")
    # An attempt that left files but no success marker.
    spark.read.parquet(f"{scratch}/whole").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/batch_id=0/attempt=0")
    for _ in range(2):
        write_batch(rows, table, 0)
    assert read_batches(spark, table, "id long").count() == 10


def test_command_line_combine(spark, sf001, scratch):
    from lotdesk.__main__ import main

    assert main(["combine", "--data-dir", sf001, "--out", f"{scratch}/out", "--as-of", "2025-06-30"]) == 0
    assert sinks.read_combined(spark, f"{scratch}/out", dt.date(2025, 6, 30)).count() > 0


def test_newest_combined_table_is_found_by_its_name(spark, scratch):
    with pytest.raises(FileNotFoundError):
        sinks.open_newest_combined(spark, scratch)
    for day in (30, 12):
        row = ("1", f"of {day}", "", dt.date(2025, 7, 2), None, "-", None, "IBBI", 32 - day)
        sinks.export_csv(spark.createDataFrame([row], LISTING_SCHEMA), f"{scratch}/combined_auctions_202506{day}.csv")
    got = sinks.open_newest_combined(spark, scratch).collect()
    assert list(map(tuple, got)) == [(dt.date(2025, 6, 30), "1", "of 30", None, dt.date(2025, 7, 2), None, "-", None, "IBBI", 2)]
