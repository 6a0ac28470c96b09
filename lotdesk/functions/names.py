"""File-name conventions of landed exports: ``<folder>/<feed>_auctions_YYYYMMDD.<ext>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotdesk.functions.sqltext import ident, lit


def file_name_sql(path: str) -> str:
    return f"substring_index({ident(path)}, '/', -1)"


def snapshot_date_sql(path: str) -> str:
    digits = f"regexp_extract({file_name_sql(path)}, {lit(r'([0-9]{8})\.[^.]+$')}, 1)"
    return f"try_to_date(nullif({digits}, ''), 'yyyyMMdd')"


def file_name(path: str) -> Column:
    """The part of a path after the last slash."""
    return F.expr(file_name_sql(path))


def folder_of(path: str) -> Column:
    """The part of a path before the last slash (empty for a bare name)."""
    return F.expr(f"regexp_extract({ident(path)}, {lit(r'^(.*)/[^/]*$')}, 1)")


def snapshot_date_of(path: str) -> Column:
    """The YYYYMMDD stamp just before the extension of the file name, as a DATE.

    Null when the name carries no such stamp or the digits are no valid date.
    """
    return F.expr(snapshot_date_sql(path))
