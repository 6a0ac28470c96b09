"""Daily refreshes made up for several days in one pass; all files and rows are made up for the tests."""

import datetime as dt

from lotdesk.feeds import ALBION, FEEDS
from lotdesk.plans import replay
from lotdesk.sources import sinks

HEADER = ",".join(ALBION.needed_headers)


def at(day, hour=8):
    return dt.datetime(2025, 6, day, hour, tzinfo=dt.timezone.utc)


def landing(spark, versions):
    """(day in the file name, landed at, header, auction ids) as the listing of files and the feeds' rows."""
    path = "e/albion_auctions_202506{:02d}.csv".format
    listing = [(path(day), landed, 1, header) for day, landed, header, _ in versions] + [("notes.txt", at(1), 1, None)]
    columns = "file_path string, file_modified timestamp, "
    rows = {f.name: spark.createDataFrame([], columns + ", ".join(f"{c} string" for c in f.record_columns)) for f in FEEDS}
    records = [(path(day), landed, i, "Flat in X", "Goa", "Bank", "5", "05/06/2025") for day, landed, _, ids in versions for i in ids]
    rows["albion"] = spark.createDataFrame(records, rows["albion"].schema)
    return spark.createDataFrame(listing, "file_path string, modified_at timestamp, size_bytes long, header string"), rows


def report(df):
    found = df.where("feed = 'albion'").orderBy("run_date").collect()
    return [(r.run_date.day, r.files, r.rows_taken, r.rows_stored, r.snapshot_date and r.snapshot_date.day, r.status, r.listings) for r in found]


FILES = [
    (1, at(2), HEADER, "ab"), (1, at(4), HEADER, "abc"),  # lands again, with one row more
    (2, at(3, 0), HEADER, "d"), (2, at(3, 23), HEADER, "de"),  # both land before one run
    (5, at(4), HEADER, "f"),  # dated after the day it landed
    (6, at(6), "", ""), (9, at(10), HEADER, "late"),
]
EXPECTED = [
    (2, 1, 2, 2, 1, "loaded", 2), (3, 1, 2, 4, 2, "loaded", 2), (4, 2, 4, 6, 2, "loaded", 2),
    (5, 0, 0, 6, 5, "loaded", 1), (6, 1, 0, 6, 6, "failed", 0), (7, 0, 0, 6, 6, "failed", 0),
]


def test_each_run_takes_what_landed_since_the_last(spark, scratch, caplog):
    landed, rows = landing(spark, FILES)
    days = dt.date(2025, 6, 1), dt.date(2025, 6, 7)
    found = replay.replay_daily_refreshes(spark, landed, rows, *days, scratch)
    assert report(found) == [(1, 0, 0, 0, None, "missing", 0), *EXPECTED] and found.count() == 28
    assert any("albion left out of 2 runs" in m and "empty header" in m for m in caplog.messages)
    assert sorted(r.auction_id for r in sinks.read_combined(spark, scratch, dt.date(2025, 6, 3)).collect()) == ["d", "e"]
    raw = sinks.read_raw_snapshots(spark, f"{scratch}/raw")
    assert raw.count() == 6 and raw.where("snapshot_date = '2025-06-01'").count() == 3
    # The same days again: nothing is taken, stored or reported anew.
    runs = sinks.read_raw_runs(spark, f"{scratch}/raw").count()
    assert report(replay.replay_daily_refreshes(spark, landed, rows, *days, scratch)) == report(found)
    assert sinks.read_raw_runs(spark, f"{scratch}/raw").count() == runs


def test_days_in_parts_equal_all_days_at_once(spark, scratch):
    for last in (3, 5, 7):
        # Only what has landed by then is there, and the last part no longer holds rows taken before.
        landed, rows = landing(spark, [v for v in FILES if v[1].day <= last and (last < 7 or v[1].day > 5)])
        found = replay.replay_daily_refreshes(spark, landed, rows, dt.date(2025, 6, 2), dt.date(2025, 6, last), scratch)
    assert report(found) == EXPECTED
