"""Column-level functions: each takes and returns a Spark Column."""

from lotdesk.functions.amounts import parse_amount
from lotdesk.functions.dates import days_until, parse_deadline_date, parse_deadline_timestamp
from lotdesk.functions.display import coerce_days, to_display
from lotdesk.functions.names import file_name, snapshot_date_of
from lotdesk.functions.text import (
    collapse_blanks,
    extract_state,
    first_word,
    name_key,
    organisation_prefix,
    strip_blanks,
)

__all__ = [
    "coerce_days",
    "collapse_blanks",
    "days_until",
    "extract_state",
    "file_name",
    "first_word",
    "name_key",
    "organisation_prefix",
    "parse_amount",
    "parse_deadline_date",
    "parse_deadline_timestamp",
    "snapshot_date_of",
    "strip_blanks",
    "to_display",
]
