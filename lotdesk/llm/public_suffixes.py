"""The rules of the Public Suffix List: names below which anyone can register a domain.

``public_suffix_list.dat`` is the unchanged list of publicsuffix.org; a newer one
can take its place.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path


@lru_cache
def suffix_rules() -> tuple[str, ...]:
    """All rules of more than one label, those with other letters also as they stand in addresses (``xn--``)."""
    lines = (Path(__file__).parent / "public_suffix_list.dat").read_text(encoding="utf-8").splitlines()
    rules = [line.split()[0].lower() for line in lines if line.strip() and not line.startswith("//")]
    encoded = [".".join(p if p.isascii() else "xn--" + p.encode("punycode").decode() for p in rule.split(".")) for rule in rules]
    return tuple(rule for rule in dict.fromkeys(rules + encoded) if "." in rule)
