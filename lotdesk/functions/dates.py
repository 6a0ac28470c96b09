"""Deadline parsing.

Each feed writes its deadlines in one format. A text parses only when the whole
of it has the format's shape: day, month and hour may have one or two digits,
years exactly four, a space stands for one or more spaces, month abbreviations
and AM/PM ignore case. Anything else (leading or trailing blanks, trailing text,
two-digit years, full month names, impossible dates, null) gives null.

The shape is checked with an anchored regular expression; the calendar check is
``try_to_date`` / ``try_to_timestamp`` with one-letter fields, so ``2-7-2025`` is
accepted and ``31-02-2025`` is not. Both stay JVM-side and inside codegen.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotdesk.functions.sqltext import date_lit, ident, lit


@dataclass(frozen=True)
class DateFormat:
    shape: str  # anchored Java regex over the raw text
    pattern: str  # Spark datetime pattern over the text with space runs collapsed


# The four deadline formats of the feeds, by name.
DATE_FORMATS = {
    # 02-07-2025 (day-month-year with dashes)
    "dash": DateFormat(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    # 04/07/2025 (day/month/year)
    "slash": DateFormat(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    # 03 Jul 2025 (day, month abbreviation, year)
    "month_name": DateFormat(r"^[0-9]{1,2} +[A-Za-z]{3} +[0-9]{4}$", "d MMM yyyy"),
    # 02-Jul-2025 03:00 PM (12-hour clock)
    "ampm": DateFormat(
        r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4} +[0-9]{1,2}:[0-9]{2} +[AaPp][Mm]$", "d-MMM-yyyy h:mm a"
    ),
}


def _normalized_sql(c: str, fmt: DateFormat) -> str:
    c = ident(c)
    return f"CASE WHEN {c} RLIKE {lit(fmt.shape)} THEN regexp_replace({c}, ' +', ' ') END"


def deadline_date_sql(c: str, fmt_name: str) -> str:
    fmt = DATE_FORMATS[fmt_name]
    return f"try_to_date({_normalized_sql(c, fmt)}, {lit(fmt.pattern)})"


def deadline_timestamp_sql(c: str, fmt_name: str) -> str:
    fmt = DATE_FORMATS[fmt_name]
    return f"try_to_timestamp({_normalized_sql(c, fmt)}, {lit(fmt.pattern)})"


def days_until_sql(c: str, as_of: dt.date) -> str:
    return f"CAST(datediff({ident(c)}, {date_lit(as_of)}) AS INT)"


def parse_deadline_date(c: str, fmt_name: str) -> Column:
    """Parse a deadline text to a DATE (the date part when the format has a time)."""
    return F.expr(deadline_date_sql(c, fmt_name))


def parse_deadline_timestamp(c: str, fmt_name: str) -> Column:
    """Parse a deadline text to a TIMESTAMP; midnight when the format has no time."""
    return F.expr(deadline_timestamp_sql(c, fmt_name))


def days_until(c: str, as_of: dt.date) -> Column:
    """Whole calendar days from ``as_of`` to the date; negative when past, null for null."""
    return F.expr(days_until_sql(c, as_of))


def parse_dash_date(c: str) -> Column:
    """``02-07-2025`` style (ibbi)."""
    return parse_deadline_date(c, "dash")


def parse_slash_date(c: str) -> Column:
    """``04/07/2025`` style (albion)."""
    return parse_deadline_date(c, "slash")


def parse_month_name_date(c: str) -> Column:
    """``03 Jul 2025`` style (bank_e)."""
    return parse_deadline_date(c, "month_name")


def parse_ampm_timestamp(c: str) -> Column:
    """``02-Jul-2025 03:00 PM`` style (web3), as a timestamp."""
    return parse_deadline_timestamp(c, "ampm")
