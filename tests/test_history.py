import datetime as dt
import random
from collections import defaultdict

from lotdesk.operators import  quality

D = dt.date


def build_rows(spark, seed=7):
    """Invented albion history: ids come and go, deadlines move, rows repeat, some ids are blank."""
    rng = random.Random(seed)
    days = [D(2025, 6, d) for d in (20, 22, 24, 26, 28, 30)]
    rows = []
    for day in days:
        for i in range(12):
            if rng.random() < 0.35:
                continue
            dl = day + dt.timedelta(days=rng.choice([-1, 3, 5, 9]))
            text = dl.strftime("%d/%m/%Y") if rng.random() > 0.1 else "TBA"
            aid = f"{i:03d}" if i != 11 else rng.choice(["", None])
            row = (f"e/a/albion_auctions_{day:%Y%m%d}.csv", dt.datetime(2025, 6, 30), aid, "Flat", "P", "B", "1", text)
            rows.append(row)
            if rng.random() < 0.2:
                rows.append(row)
    df = spark.createDataFrame(
        rows,
        "file_path string, file_modified timestamp, auction_id string, heading string, location string, "
        "bank_name string, reserve_price string, auction_date string",
    )
    others = {
        "ibbi": spark.createDataFrame([], "file_path string, file_modified timestamp, cin_no string, last_date_of_submission string, name_of_corporate_debtor string, type_of_sale string, date_of_announcement string, reserve_price string"),
        "bank_e": spark.createDataFrame([], "file_path string, file_modified timestamp, " + ", ".join(f"{c} string" for c in ("c0", "auction_id", "bank_organisation_name", "asset_on_auction", "city_district", "sealed_bid_submission_last_date", "reserve_price", "emd", "event_type", "drt_name", "c10", "c11", "c12", "c13", "c14"))),
        "web3": spark.createDataFrame([], "file_path string, file_modified timestamp, " + ", ".join(f"{c} string" for c in ("organisation_chain", "auction_id", "emd_amount", "starting_price", "submission_start_date", "submission_end_date", "auction_start_date", "product_category"))),
    }
    return {"albion": df, **others}, rows


def parse(text):
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y").date()
    except ValueError:
        return None


def brute(rows):
    per = defaultdict(lambda: defaultdict(list))
    for path, _, aid, *_rest, text in rows:
        if not aid:
            continue
        day = dt.datetime.strptime(path[-12:-4], "%Y%m%d").date()
        per[aid][day].append(parse(text))
    return per


def test_duplicates_and_conflicts(spark):
    rows_by_feed, rows = build_rows(spark)
    dup = {r.file_path: (r.rows, r.distinct_rows) for r in quality.duplicate_records(rows_by_feed).collect()}
    by_file = defaultdict(list)
    for row in rows:
        by_file[row[0]].append(row)
    assert dup == {p: (len(v), len(set(v))) for p, v in by_file.items()}
    assert quality.conflicting_ids(rows_by_feed, D(2025, 6, 30)).count() == 0
