"""History jobs on the sample tables checked against plain-Python versions."""

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from lotdesk.feeds import FEEDS
from lotdesk.plans import history as jobs

AS_OF = dt.date(2025, 6, 30)
FORMATS = {"dash": "%d-%m-%Y", "slash": "%d/%m/%Y", "month_name": "%d %b %Y", "ampm": "%d-%b-%Y %I:%M %p"}
SHAPES = {
    "dash": r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}",
    "slash": r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    "month_name": r"[0-9]{1,2} +[A-Za-z]{3} +[0-9]{4}",
    "ampm": r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4} +[0-9]{1,2}:[0-9]{2} +[AaPp][Mm]",
}


def parse(text, fmt):
    if text is None or not re.fullmatch(SHAPES[fmt], text):
        return None
    try:
        return dt.datetime.strptime(re.sub(" +", " ", text), FORMATS[fmt]).date()
    except ValueError:
        return None


def snapshot_day(path):
    m = re.search(r"([0-9]{8})\.[^./]+$", path.rsplit("/", 1)[-1])
    try:
        return dt.datetime.strptime(m.group(1), "%Y%m%d").date() if m else None
    except ValueError:
        return None


@pytest.fixture(scope="module")
def history_rows(sf001):
    out = []
    for f in FEEDS:
        for r in pq.read_table(os.path.join(sf001, f"{f.table}.parquet")).to_pylist():
            day = snapshot_day(r["file_path"])
            aid = r[f.id_column]
            if day is None or day > AS_OF or not aid:
                continue
            record = {c: r[c] for c in f.record_columns}
            out.append((f.name, aid, day, parse(r[f.deadline_column], f.deadline_format), record))
    return out


def test_snapshot_diff_latest(spark, sf001, history_rows):
    days = defaultdict(set)
    records = defaultdict(set)
    for feed, aid, day, _, record in history_rows:
        days[feed].add(day)
        records[(feed, day, aid)].add(json.dumps(record, sort_keys=True))
    want = {}
    for feed, ds in days.items():
        if len(ds) < 2:
            continue
        latest, previous = sorted(ds)[-1], sorted(ds)[-2]
        ids_l = {a for (f, d, a) in records if f == feed and d == latest}
        ids_p = {a for (f, d, a) in records if f == feed and d == previous}
        kept = ids_l & ids_p
        changed = sum(records[(feed, latest, a)] != records[(feed, previous, a)] for a in kept)
        want[feed] = (latest, previous, len(ids_l - ids_p), len(ids_p - ids_l), len(kept), changed)
    got = {r.feed: (r.latest, r.previous, r.added, r.removed, r.kept, r.changed) for r in jobs.snapshot_diff_latest(spark, sf001).collect()}
    assert got == want
