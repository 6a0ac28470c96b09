"""Approximate jobs held to their error bounds against exact answers; landing against the raw rows."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from lotdesk.feeds import BANK_E, FEEDS
from lotdesk.plans import history, listings


def day_of(path):
    m = re.search(r"([0-9]{8})\.[^./]+$", path.rsplit("/", 1)[-1])
    try:
        return dt.datetime.strptime(m.group(1), "%Y%m%d").date() if m else None
    except ValueError:
        return None


def rows_of(sf, feed):
    return pq.read_table(os.path.join(sf, f"{feed.table}.parquet")).to_pylist()


def test_distinct_auction_estimates_within_five_percent(spark, sf001):
    exact = defaultdict(set)
    counts = Counter()
    for f in FEEDS:
        for r in rows_of(sf001, f):
            key = (f.name, day_of(r["file_path"]))
            counts[key] += 1
            if r[f.id_column]:
                exact[key].add(r[f.id_column])
    got = {(r.feed, r.snapshot_date): (r.ids_estimate, r.rows) for r in history.approx_distinct_auctions(spark, sf001).collect()}
    assert set(got) == set(counts)
    for key, (estimate, n) in got.items():
        assert n == counts[key]
        assert abs(estimate - len(exact[key])) <= 0.05 * max(len(exact[key]), 1)


def test_top_organisations_respect_the_share_band(spark, sf001):
    names = Counter(r["bank_organisation_name"] for r in rows_of(sf001, BANK_E) if r["bank_organisation_name"] is not None)
    total = sum(names.values())
    got = {r.organisation: r for r in history.approx_top_organisations(spark, sf001).collect()}
    for name, n in names.items():
        if n / total > 0.02:
            assert name in got
        if n / total < 0.01:
            assert name not in got
    for name, r in got.items():
        assert abs(r.rows_estimate - names[name]) <= 0.05 * names[name]


def rank_ok(values, reported, fraction):
    """``reported`` sits at a rank within 1% of the group size of the exact rank."""
    values = sorted(values)
    n = len(values)
    target = fraction * n
    lo = sum(v < reported for v in values)
    hi = sum(v <= reported for v in values)
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_lead_time_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.feed: r for r in history.approx_lead_time_quantiles(spark, sf001).collect()}
    profile = defaultdict(list)
    for r in history.lead_time_profile(spark, sf001).collect():
        profile[r.feed].extend([r.lead_days] * r.rows)
    assert set(got) == set(profile)
    for feed, values in profile.items():
        r = got[feed]
        assert r.n == len(values)
        for name, q in (("q10", 0.1), ("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)):
            assert rank_ok(values, r[name], q)


def test_reserve_quantiles_within_one_percent_of_rank(spark, sf001):
    from lotdesk.plans import history as h

    amounts = {(r.feed, r.column, r.raw): r.amount for r in h.parse_amounts(spark, sf001).collect()}
    feed_of = {f.source_label: f.name for f in FEEDS}
    column_of = {"ibbi": "reserve_price", "albion": "reserve_price", "bank_e": "reserve_price", "web3": "starting_price"}
    by_source = defaultdict(list)
    unpriced = Counter()
    for r in listings.combine_latest_snapshots(spark, sf001).collect():
        feed = feed_of[r.source]
        amount = amounts.get((feed, column_of[feed], r.reserve_price))
        if amount is None:
            unpriced[r.source] += 1
        else:
            by_source[r.source].append(float(amount))
    got = {r.source: r for r in listings.approx_reserve_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_source)
    for source, values in by_source.items():
        r = got[source]
        assert (r.priced, r.unpriced) == (len(values), unpriced[source])
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert rank_ok(values, r[name], q)
