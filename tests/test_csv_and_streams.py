import datetime as dt
import os
import shutil

from lotdesk.feeds import LISTING_SCHEMA
from lotdesk.plans import listings
from lotdesk.sources import sinks
from lotdesk.streaming import ingest, pages, validate

AS_OF = dt.date(2025, 6, 30)


def test_display_csv_round_trip_keeps_all_but_empty_texts(spark, scratch):
    rows = [
        ("", "Org, \"quoted\"", "Line\nbreak", AS_OF, None, "-", None, "IBBI", 0),
        (None, " padded ", "-", None, "1,00,000", "-", "Flat", "Albion", None),
    ]
    df = spark.createDataFrame(rows, LISTING_SCHEMA)
    sinks.export_csv(df, f"{scratch}/out.csv")
    back = sinks.read_display_csv(spark, f"{scratch}/out.csv")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.replace("", None).collect()))


def split_table(src, dst_dir, name, n):
    """Copy one Parquet table into a folder of n files, to play it as a stream of landings."""
    import pyarrow.parquet as pq

    os.makedirs(dst_dir, exist_ok=True)
    table = pq.read_table(src)
    step = -(-table.num_rows // n)
    for i in range(n):
        pq.write_table(table.slice(i * step, step), os.path.join(dst_dir, f"part-{i:03d}.parquet"))


def test_file_checks_resume_without_repeats(spark, sf001, scratch):
    data = f"{scratch}/data"
    src = os.path.join(sf001, "landed_files.parquet")
    split_table(src, f"{scratch}/all", "landed_files", 4)
    os.makedirs(f"{data}/landed_files.parquet")
    parts = sorted(os.listdir(f"{scratch}/all"))
    for p in parts[:2]:
        shutil.copy(f"{scratch}/all/{p}", f"{data}/landed_files.parquet/{p}")
    state = f"{scratch}/state"
    first = validate.validate_landed_files_stream(spark, data, state).count()
    for p in parts[2:]:
        shutil.copy(f"{scratch}/all/{p}", f"{data}/landed_files.parquet/{p}")
    again = validate.validate_landed_files_stream(spark, data, state)
    total = spark.read.parquet(src).count()
    assert 0 < first < total
    assert again.count() == total == again.select("file_path").distinct().count()
    statuses = {r.status for r in again.collect()}
    assert statuses <= {"ok", "ignored", "empty", "missing column"} and "ok" in statuses


def test_stream_ingest_equals_batch_combine(spark, sf001, scratch):
    streamed = ingest.ingest_snapshots_stream(spark, sf001, AS_OF, f"{scratch}/ingest")
    batch = listings.combine_latest_snapshots(spark, sf001, AS_OF)
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))


def test_files_that_land_again_replace_their_rows(spark, scratch):
    """Two albion files, made up for the test; one lands again, first broken, then right, then without rows."""
    from lotdesk.feeds import ALBION, FEEDS

    file = "file_path string, {} timestamp, "
    header = ",".join(ALBION.needed_headers)
    one, two = (f"e/{c}/albion_auctions_20250630.csv" for c in "ab")

    def land(path, hour, ids, header_line):
        at = dt.datetime(2025, 6, 30, hour)
        for feed in FEEDS:
            rows = [(path, at, i, "Flat", "Goa", "B", "5", "01/07/2025") for i in ids] if feed is ALBION else []
            schema = file.format("file_modified") + ", ".join(f"{c} string" for c in feed.record_columns)
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/data/{feed.table}.parquet")
        listing = spark.createDataFrame([(path, at, 1, header_line)], file.format("modified_at") + "size_bytes long, header string")
        listing.coalesce(1).write.mode("append").parquet(f"{scratch}/data/landed_files.parquet")
        return sorted(r.auction_id for r in ingest.ingest_snapshots_stream(spark, f"{scratch}/data", AS_OF, f"{scratch}/state").collect())

    assert land(one, 1, "12", header) == ["1", "2"]
    assert land(two, 2, "3", header) == ["1", "2", "3"]
    assert land(one, 3, "12", "Auction ID") == []
    assert land(one, 4, "14", header) == ["1", "3", "4"]
    assert land(one, 5, "", header) == ["3"]


def test_a_header_with_too_few_fields_is_set_aside(spark, scratch):
    from lotdesk.feeds import BANK_E

    short = ("e/bank_e_auctions_20250630.csv", dt.datetime(2025, 6, 30), 1, ",".join(BANK_E.needed_headers))
    listing = spark.createDataFrame([short], "file_path string, modified_at timestamp, size_bytes long, header string")
    listing.write.parquet(f"{scratch}/data/landed_files.parquet")
    assert validate.validate_landed_files_stream(spark, f"{scratch}/data", f"{scratch}/state").first().status == "ok"
    aside = spark.read.schema("feed string, problem string").option("recursiveFileLookup", "true").parquet(f"{scratch}/state/quarantine")
    assert [tuple(r) for r in aside.collect()] == [("bank_e", "too few header fields")]


def page(crawl, number, hour, *, last=False):
    """A made-up albion listing page with one card."""
    fields = "<p>Auction ID</p><p>{0}</p><p>Bank Name</p><div>B</div><p>Auction Date</p><p>01/07/2025</p>".format(100 * crawl + number)
    card = f'<div class="property-card"><h2>Flat</h2>{fields}<p class="property-location">Goa</p><p class="reserve_price">5</p></div>'
    more = "" if last else '<div class="pagination"><a class="next" href="#">next</a></div>'
    return 100 * crawl + number, crawl, "albion", AS_OF, number, f"http://x.invalid/{crawl}/{number}", card + more, dt.datetime(2025, 6, 30, hour)


def test_pages_of_an_emitted_crawl_may_still_land(spark, scratch):
    schema = "page_id long, crawl_id long, source string, crawl_date date, page_no int, url string, html string, captured_at timestamp"

    def land(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/data/captured_pages.parquet")
        found = pages.stream_extract_pages(spark, f"{scratch}/data", f"{scratch}/state").collect()
        return sorted((r.crawl_id, r.page_no) for r in found)

    assert land(page(1, 1, 0), page(1, 2, 1)) == []
    # Crawl 1 was quiet for six hours; crawl 2 is still open.
    assert land(page(2, 1, 8)) == [(1, 1), (1, 2)]
    # More of crawl 1, captured before it was emitted and long after.
    assert land(page(1, 3, 2)) == [(1, 1), (1, 2), (1, 3)]
    assert land(page(1, 4, 15, last=True)) == [(1, 1), (1, 2), (1, 3), (2, 1)]
    found = pages.stream_extract_pages(spark, f"{scratch}/data", f"{scratch}/state", end_of_input=True).collect()
    assert sorted((r.crawl_id, r.page_no) for r in found) == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1)]
