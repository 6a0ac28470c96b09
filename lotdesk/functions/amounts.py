"""Money texts as numbers.

Rule: strip blanks; drop a leading rupee sign, ``Rs.`` or ``Rs`` (any case) and
the blanks after it. Then either digits and commas starting with a digit (no two
commas together) with an optional ``.`` and one or two decimals, read with the
commas removed; or a number followed by blanks and ``Lakh`` (x 100,000) or
``Cr`` (x 10,000,000), any case. Everything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotdesk.functions.sqltext import lit
from lotdesk.functions.text import BLANK_CLASS, strip_blanks_sql

AMOUNT_TYPE = "decimal(20,2)"
_WORK_TYPE = "decimal(38,10)"

LAKH = 100_000
CRORE = 10_000_000

_PREFIX = rf"(?iU)^(?:₹|rs\.?){BLANK_CLASS}*"
_GROUPED = r"^[0-9][0-9,]*(?:\.[0-9]{1,2})?$"
_SCALED = rf"(?iU)^([0-9]+(?:\.[0-9]+)?){BLANK_CLASS}+(lakh|cr)$"


def amount_sql(c: str) -> str:
    body = f"regexp_replace({strip_blanks_sql(c)}, {lit(_PREFIX)}, '')"
    grouped = (
        f"CASE WHEN {body} RLIKE {lit(_GROUPED)} AND NOT contains({body}, ',,') "
        f"THEN try_cast(replace({body}, ',', '') AS {_WORK_TYPE}) END"
    )
    number = f"try_cast(regexp_extract({body}, {lit(_SCALED)}, 1) AS {_WORK_TYPE})"
    unit = f"lower(regexp_extract({body}, {lit(_SCALED)}, 2))"
    scaled = (
        f"CASE WHEN {body} RLIKE {lit(_SCALED)} "
        f"THEN {number} * CASE WHEN {unit} = 'lakh' THEN {LAKH} ELSE {CRORE} END END"
    )
    return f"try_cast(coalesce({grouped}, {scaled}) AS {AMOUNT_TYPE})"


def parse_amount(c: str) -> Column:
    """Parse one money text to ``decimal(20,2)``; null when it follows neither form."""
    return F.expr(amount_sql(c))
