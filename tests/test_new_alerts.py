"""Alerts that name each auction once; small tables are made up for the tests."""

import datetime as dt
import os
from collections import defaultdict

from lotdesk.feeds import LISTING_COLUMNS, LISTING_SCHEMA
from lotdesk.operators import new_alerts, timeline
from lotdesk.plans import listings
from lotdesk.sources import tables

SUBSCRIPTIONS = "subscription_id long, recipients array<string>, threshold int"


def expected(daily, subscriptions):
    """(subscription, day) -> (new, due), by walking through the days once for every subscription."""
    found = {}
    for sub in subscriptions:
        seen, due = set(), defaultdict(set)
        for row in daily:
            if row["days_until_submission"] is not None and 0 <= row["days_until_submission"] <= sub["threshold"]:
                key = tuple(row[c] for c in timeline.CONFORMED)
                if row["auction_id"] not in (None, "", "-"):
                    key = (row["source"], row["auction_id"], row["deadline"])
                due[row["combined_date"]].add(key)
        for day in sorted(due):
            if fresh := due[day] - seen:
                found[sub["subscription_id"], day] = (len(fresh), len(due[day]))
            seen |= due[day]
    return found


def test_returning_and_moved_listings(spark):
    june = lambda day: dt.date(2025, 6, day)
    shown = [("a", 1, 5), ("a", 1, 5), ("a", 2, 5), ("a", 4, 5), ("a", 5, 9), ("-", 3, 4), (None, 3, 4), ("late", 6, 5), ("b", 2, 3)]
    rows = [(june(day), i, "Bank", "Goa", june(ends), "5", None, "Flat", "Albion", ends - day) for i, day, ends in shown]
    rows.append((june(3), "-", "Other bank", "Goa", june(4), "5", None, "Flat", "Albion", 1))
    rows.append((june(3), "undated", "Bank", "Goa", None, "5", None, "Flat", "Albion", None))
    daily = spark.createDataFrame(rows, f"combined_date date, {LISTING_SCHEMA}")
    subs = spark.createDataFrame([(1, ["a@x.example"], 3), (2, ["b@x.example"], 30), (3, ["c@x.example"], -1)], SUBSCRIPTIONS)
    showings = new_alerts.due_showings(daily)
    found = {(r.subscription_id, r.alert_date.day): (r.new_count, r.due_count) for r in new_alerts.new_counts(showings, subs).collect()}
    assert found == {(1, 2): (2, 2), (1, 3): (3, 3), (2, 1): (1, 1), (2, 2): (1, 2), (2, 3): (3, 3), (2, 5): (1, 1)}
    attached = new_alerts.new_listings(showings, subs)
    assert attached.columns == ["alert_date", "threshold", *LISTING_COLUMNS]
    assert sorted((r.alert_date.day, r.auction_id) for r in attached.where("threshold = 3 and auction_id in ('a', 'b')").collect()) == [(2, "a"), (2, "b")]
