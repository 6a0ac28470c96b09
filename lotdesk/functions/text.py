"""Text cleaning expressions.

"Blank" follows Python's notion of whitespace (``str.split`` / ``str.strip``):
Unicode white space plus the ASCII separators U+001C..U+001F. Java's ``(?U)\\s``
covers the former; the latter are added explicitly.

Each function has a ``*_sql`` form returning Spark SQL text over a column name
or expression, and a Column form built from it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotdesk.functions.sqltext import ident, lit

# One blank character, for use inside a regular expression.
BLANK_CLASS = r"[\s\x1c-\x1f]"
NON_BLANK_CLASS = r"[^\s\x1c-\x1f]"


def strip_blanks_sql(c: str) -> str:
    return f"regexp_replace({ident(c)}, {lit(rf'(?U)^{BLANK_CLASS}+|{BLANK_CLASS}+$')}, '')"


def collapse_blanks_sql(c: str) -> str:
    return f"regexp_replace({ident(c)}, {lit(rf'(?U){BLANK_CLASS}+')}, ' ')"


def name_key_sql(c: str) -> str:
    return f"lower({collapse_blanks_sql(strip_blanks_sql(c))})"


def first_word_sql(c: str) -> str:
    return f"nullif(regexp_extract({ident(c)}, {lit(rf'(?U)({NON_BLANK_CLASS}+)')}, 1), '')"


def organisation_prefix_sql(c: str) -> str:
    return f"substring_index({ident(c)}, '|', 3)"


def extract_state_sql(c: str) -> str:
    c = ident(c)
    inner = f"regexp_extract({c}, {lit('Govt of ([^|]*)')}, 1)"
    return f"CASE WHEN contains({c}, 'Govt of ') THEN {strip_blanks_sql(inner)} END"


def strip_blanks(c: str) -> Column:
    """Remove blanks at both ends; null stays null."""
    return F.expr(strip_blanks_sql(c))


def collapse_blanks(c: str) -> Column:
    """Replace every run of blanks with one space."""
    return F.expr(collapse_blanks_sql(c))


def name_key(c: str) -> Column:
    """Case- and spacing-insensitive key: trimmed, inner runs made one space, lower-cased."""
    return F.expr(name_key_sql(c))


def first_word(c: str) -> Column:
    """First run of non-blank characters; null when the text is null or all blank."""
    return F.expr(first_word_sql(c))


def organisation_prefix(c: str) -> Column:
    """First three pieces of a chain split on a single pipe, rejoined: ``A||B||C`` -> ``A||B``."""
    return F.expr(organisation_prefix_sql(c))


def extract_state(c: str) -> Column:
    """Stripped text after the first ``Govt of `` up to the next pipe; null when absent."""
    return F.expr(extract_state_sql(c))
