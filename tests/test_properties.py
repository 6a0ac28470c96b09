"""Property tests: deadline parsing against a plain-Python statement of the rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lotdesk.functions.dates import parse_deadline_date

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
SEPARATORS = {"dash": "-", "slash": "/"}


def expected(text, fmt):
    """The rules: whole-text match, 1-2 digit day/month/hour, 4-digit year, spaces as runs, case-free names."""
    if text is None:
        return None
    shapes = {
        "dash": r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})",
        "slash": r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})",
        "month_name": r"([0-9]{1,2}) +([A-Za-z]{3}) +([0-9]{4})",
    }
    m = re.fullmatch(shapes[fmt], text)
    if not m:
        return None
    day, month, year = m.groups()
    if fmt == "month_name":
        names = [n.lower() for n in MONTHS]
        if month.lower() not in names:
            return None
        month = names.index(month.lower()) + 1
    try:
        return dt.date(int(year), int(month), int(day))
    except ValueError:
        return None


def numeric_texts(sep):
    part = st.integers(0, 40).map(str) | st.integers(0, 9).map(lambda d: f"0{d}")
    year = st.sampled_from(["2025", "25", "0999", "9999", "20250"])
    pad = st.sampled_from(["", "", "", " ", "x"])
    return st.builds(lambda a, b, y, p, q: f"{p}{a}{sep}{b}{sep}{y}{q}", part, part, year, pad, pad)


def month_texts():
    day = st.integers(0, 40).map(str) | st.integers(1, 9).map(lambda d: f"0{d}")
    month = st.sampled_from(MONTHS + ["JUL", "jul", "July", "Sept", "Jux"])
    gap = st.sampled_from([" ", " ", "  ", "\t"])
    return st.builds(lambda d, g1, m, g2, y: f"{d}{g1}{m}{g2}{y}", day, gap, month, gap, st.sampled_from(["2025", "25"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(numeric_texts("-"), min_size=20, max_size=40), st.lists(numeric_texts("/"), min_size=20, max_size=40), st.lists(month_texts(), min_size=20, max_size=40))
def test_parsing_follows_the_rules(spark, dash, slash, names):
    rows = [(t, "dash") for t in dash] + [(t, "slash") for t in slash] + [(t, "month_name") for t in names]
    df = spark.createDataFrame(rows, "t string, f string")
    got = df.select(
        "t",
        "f",
        parse_deadline_date("t", "dash").alias("dash"),
        parse_deadline_date("t", "slash").alias("slash"),
        parse_deadline_date("t", "month_name").alias("month_name"),
    ).collect()
    for r in got:
        assert r[r.f] == expected(r.t, r.f), (r.t, r.f)
