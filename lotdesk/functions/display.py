"""Typed listings <-> display form (the all-text form written to CSV)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotdesk.functions.sqltext import ident

PLACEHOLDER = "-"
DISPLAY_DATE_PATTERN = "dd-MM-yyyy"


def coerce_days(c: str) -> Column:
    """Day text to int: ``3`` and ``3.0`` give 3; ``-`` and other text give null."""
    return F.expr(f"try_cast(try_cast({ident(c)} AS DOUBLE) AS INT)")


def to_display(listings: DataFrame) -> DataFrame:
    """Deadline as ``DD-MM-YYYY`` and days as text; a null deadline or day count becomes ``-``."""
    return listings.withColumns(
        {
            "deadline": F.expr(f"coalesce(date_format(deadline, '{DISPLAY_DATE_PATTERN}'), '{PLACEHOLDER}')"),
            "days_until_submission": F.expr(f"coalesce(CAST(days_until_submission AS STRING), '{PLACEHOLDER}')"),
        }
    )
