"""Building Spark SQL expression text.

The column functions are written as SQL text and turned into Columns with one
``F.expr`` call, so a whole projection crosses from Python to the JVM once
instead of once per sub-expression.
"""

from __future__ import annotations

import datetime as dt


def lit(value: str) -> str:
    """A Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def date_lit(day: dt.date) -> str:
    return f"DATE'{day.isoformat()}'"


def ident(name: str) -> str:
    """A column reference; plain names are quoted, SQL expressions pass through."""
    return f"`{name}`" if name.replace("_", "").isalnum() else name
