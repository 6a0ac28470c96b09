"""Main text of web pages by wrappers inferred for each host.

A page is read as a stream of structural tags and text slots. The streams of one
host are aligned one after another: what agrees stays, a stretch that only some
pages have becomes an optional group, one that follows itself a repeated group,
and all text is a slot. The result is a union-free regular expression over tags,
the host's wrapper. Text is taken only from its slots. Groups that repeat are an
article's paragraphs if they are parts of a text, else records such as comments
and teasers. With the amount of text, the share of links and the constancy of
every slot this gives the element that holds the article in each template of the
host, a template being the slots that its pages have. Tags and class names that
speak for or against an article are hints among these.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotdesk.llm.shared import stored
from lotdesk.llm.url_reputation import host_of

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>?""", re.S)
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style title textarea noscript iframe template xmp".split())
# Start tags that end an open element of the same kind.
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# Elements that never hold article text, and words in class, id or role that say the same.
_OTHER_TAGS = frozenset("head nav footer aside form button select svg canvas object audio video dialog menu".split())
_OTHER_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login menu modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo promotion recommended related search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget hidden reply replies discussion responses".split()
)
# Words that say the opposite and outweigh them.
_TEXT_WORDS = frozenset("lead intro standfirst summary story content text paragraph entry".split())
# Elements around a page or its article, whatever their names say.
_PAGE_TAGS = frozenset("html body main article".split())
_STYLE = re.compile(r"""\bstyle\s*=\s*(?:"[^"]*"|'[^']*')""", re.I)
_ARTICLE = re.compile(r"(?:^|/)(?:article|main)\b|\brole=main\b")
_HEADER = re.compile(r"header\b|(?!body\b)\w+[.]header$")
# Elements that are parts of a text and never the place of an article.
_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption table caption thead tbody tfoot tr td th".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _hidden(attributes: str) -> bool:
    """Whether an element is not shown: by attribute, by a class of that name or by its style."""
    if "hidden" in attributes and re.search(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true)""", _STYLE.sub("", attributes)):
        return True
    return "display" in attributes and re.search(r"display:\s*none", attributes) is not None


def _label(name: str, attributes: str) -> str:
    """Tag name with the letters of its class, id and role; ``!`` marks what is no article text."""
    names = " ".join("".join(m).lower() for m in _NAMES.findall(attributes)) if attributes else ""
    words = re.findall("[a-z]+", names)
    # Only whole names count: "has-sidebar" is no sidebar.
    other = name not in _PAGE_TAGS and (
        name in _OTHER_TAGS or _TEXT_WORDS.isdisjoint(names.split()) and not _OTHER_WORDS.isdisjoint(names.split()) or _hidden(attributes)
    )
    main = " role=main" if "role" in attributes and "main" in words else ""
    return ("!" if other else "") + ".".join([name, *words]) + main


def text_slots(html: str) -> Iterator[tuple[str, str, bool]]:
    """Events of a page: (path, text, is_link) for text, (label, "", False) for the start of an element and the same after a slash for its end.

    Inline elements are part of the text around them. End tags may be missing;
    script, style and similar elements are skipped with their content.
    """
    stack: list[str] = []  # block elements only
    names: list[str] = []
    path, links, at = "", 0, 0

    def ended(count: int) -> Iterator[tuple[str, str, bool]]:
        nonlocal path
        for _ in range(count):
            names.pop()
            yield "/" + stack.pop(), "", False
        path = "/".join(stack)

    while at < len(html):
        found = _MARKUP.search(html, at)
        text = html[at : found.start()] if found else html[at:]
        if text:
            yield path, text, links > 0
        if not found:
            break
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if found[1]:
            if name == "a":
                links = max(0, links - 1)
            elif name in names:
                yield from ended(names[::-1].index(name) + 1)
            continue
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in _INLINE:
            links += name == "a"
            if name == "br":
                yield path, " ", False
            continue
        closes = _SIBLINGS.get(name, ("p",))
        if names and names[-1] == "p":
            yield from ended(1)
        while name in _SIBLINGS and names and names[-1] in closes:
            yield from ended(1)
        if name not in _VOID:
            links = 0
            names.append(name)
            stack.append(_label(name, found[3]))
            path = "/".join(stack)
            yield stack[-1], "", False
    yield from ended(len(names))


def folded(stream: list[str]) -> list:
    """Turn neighbours in one element that follow themselves into ["+", group], however long they are.

    Elements are the same if they differ only in how often their parts repeat.
    """
    # Open elements with their parts so far; a part is (keys, items), a repeated group having several keys.
    frames: list[tuple[str, list[tuple[tuple[int, ...], list]]]] = [("", [])]

    def add(parts: list[tuple[tuple[int, ...], list]], key: int, items: list) -> None:
        parts.append(((key,), items))
        size = 1
        while size < len(parts):
            before, last = parts[-size - 1][0], parts[-1][0]
            if before[-1] == last[-1]:
                keys = tuple(k for part, _ in parts[-size:] for k in part)
                group = [item for _, part in parts[-size:] for item in part]
                if before == keys:
                    held = parts[-size - 1][1]
                    known = held[0][1] if isinstance(held[0], list) and held[0][0] == "+" else held
                    merged = known if known == group else aligned(known, group)
                    parts[-size - 1 :] = [(keys, held if isinstance(held[0], str) and held[0][0] == "#" else [["+", merged]])]
                    size = 0
                elif size > 1 and tuple(k for part, _ in parts[-2 * size : -size] for k in part) == keys:
                    parts[-2 * size :] = [(keys, [["+", group]])]
                    size = 0
            size += 1

    for item in stream:
        if item[0] == "#":
            add(frames[-1][1], hash(item), [item])
        elif item[0] != "/":
            frames.append((item, []))
        else:
            label, parts = frames.pop()
            add(frames[-1][1], hash((label, tuple(k for k, _ in parts))), [label, *(i for _, items in parts for i in items), item])
    return [item for _, items in frames[0][1] for item in items]


def aligned(wrapper: list, stream: list) -> list:
    """Generalize ``wrapper`` until it also describes ``stream``."""
    if wrapper == stream:
        return wrapper
    bare = lambda items: [json.dumps(i[1] if i[0] == "?" else i) if isinstance(i, list) else i for i in items]
    optional = lambda items: [i if isinstance(i, list) and i[0] == "?" else ["?", i] for i in items]
    out: list = []
    for kind, a, b, c, d in SequenceMatcher(None, bare(wrapper), bare(stream), autojunk=False).get_opcodes():
        here, there = wrapper[a:b], stream[c:d]
        if kind == "equal":
            out += [there[i] if isinstance(x, list) and x[0] == "?" and isinstance(there[i], list) and there[i][0] == "?" else x for i, x in enumerate(here)]
        elif len(there) == 1 and there[0] == ["+", here]:
            out += there
        elif not (len(here) == 1 and here[0] == ["+", there]):
            out += optional(here) + optional(there)
        else:
            out += here
    return out


def wrapper_slots(wrapper: list) -> dict[str, bool]:
    """The paths of a wrapper's text slots, and whether each lies in a repeated record.

    A record is a repeated group of elements that are no parts of a text.
    """
    found: dict[str, bool] = {}

    def walk(items: list, record: bool) -> None:
        for item in items:
            if isinstance(item, list):
                inner = item[1] if isinstance(item[1], list) and item[0] == "+" else [item[1]]
                holder = isinstance(inner[0], str) and inner[0][0] not in "#/" and _tag(inner[0]) not in _TEXT_TAGS
                walk(inner, record or item[0] == "+" and holder)
            elif item[0] == "#":
                found[item[1:]] = found.get(item[1:], False) or record

    walk(wrapper, False)
    return found


def _tag(step: str) -> str:
    return re.split(r"\W", step.lstrip("!"), maxsplit=1)[0]


def known_slots(wrapper: list, slots: dict[str, dict], marked_weight: float = 4.0, record_weight: float = 0.1) -> dict[str, tuple[float, int, list[int], bool]]:
    """The wrapper's slots that may hold article text: weight, depth, barriers and whether in a record, by path.

    ``slots`` has chars, links (characters in links), pages and constant (the same
    text on different pages) by path. The weight is a page's mean text there, times
    ``marked_weight`` inside an article or main element and times ``record_weight``
    in a record outside of them. Depth counts the outer elements that can be an
    article's place, barriers are the depths of elements that by their names hold
    something else.
    """
    found = {}
    for path, record in wrapper_slots(wrapper).items():
        slot, steps = slots[path], path.split("/")
        article = next((n for n, step in enumerate(steps, 1) if re.match(r"article\b", step)), 0)
        main = next((n for n, step in enumerate(steps, 1) if _ARTICLE.search(step)), 0)
        barriers = [n for n, step in enumerate(steps, 1) if step[:1] == "!" or not (article or main) and _HEADER.match(step)]
        # Links alone are a list of teasers, unless they stand in an article.
        if not article and (slot["constant"] and not main or 2 * slot["links"] >= slot["chars"]):
            continue
        place = article or main
        depth = place or next((n for n, step in enumerate(steps) if _tag(step) in _TEXT_TAGS), len(steps))
        weight = marked_weight if place and not barriers else record_weight if record and not place else 1
        found[path] = (slot["chars"] / slot["pages"] * weight, depth, barriers, record and not place)
    return found


def article_slots(known: dict[str, tuple[float, int, list[int], bool]], present: frozenset[str], most: float = 0.7) -> frozenset[str]:
    """The article's slots in the template whose pages have text in the slots ``present``.

    The article's place is the innermost element that holds the share ``most`` of
    the text that varies. What is named as something else is left out, unless it
    holds more than half of that text, and so are records beside it.
    """
    here = {tuple(path.split("/")): known[path] for path in present if path in known}
    barred: dict[tuple[str, ...], float] = {}
    for steps, (weight, _, barriers, _) in here.items():
        for n in barriers:
            barred[steps[:n]] = barred.get(steps[:n], 0) + weight
    total = sum(weight for weight, *_ in here.values())
    inside = {steps: slot for steps, slot in here.items() if all(2 * barred[steps[:n]] > total for n in slot[2])}
    total = sum(weight for weight, *_ in inside.values())
    at = 0
    while inside:
        below: dict[str, float] = {}
        for steps, (weight, depth, *_) in inside.items():
            if depth > at:
                below[steps[at]] = below.get(steps[at], 0) + weight
        best = max(below, key=below.get, default="")
        if not below or below[best] < most * total:
            break
        inside = {steps: slot for steps, slot in inside.items() if len(steps) > at and steps[at] == best}
        at += 1
    records = sum(weight for weight, _, _, record in inside.values() if record)
    if 2 * records < sum(weight for weight, *_ in inside.values()):
        inside = {steps: slot for steps, slot in inside.items() if not slot[3]}
    return frozenset("/".join(steps) for steps in inside)


_SLOTS = "host string, wrapper string, path string, chars long, links long, pages long, low long, high long, first_page long, last_page long"


def infer_wrappers(pages: DataFrame, hosts_held: int = 2000) -> DataFrame:
    """One row per host: host, wrapper and slots, what ``known_slots`` says of it (both JSON).

    Each task aligns the pages it reads into one wrapper per host, keeping at
    most ``hosts_held`` hosts at a time; only these partial wrappers and the sums
    of their slots are shuffled, so a host may have any number of pages.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list] = {}
        slots: dict[str, dict[str, list[int]]] = {}

        def partial() -> pa.RecordBatch:
            rows = [(h, json.dumps(w), *[None] * 8) for h, w in wrappers.items()]
            rows += [(h, None, p, *numbers) for h, own in slots.items() for p, numbers in own.items()]
            kinds = [pa.string()] * 3 + [pa.int64()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[c.split()[0] for c in _SLOTS.split(", ")])

        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                stream: list = []
                texts: dict[str, list[int]] = {}
                for label, text, link in text_slots(html.as_py() or ""):
                    if text.strip():
                        stream.append("#" + label)
                        seen = texts.setdefault(label, [0, 0, 0])
                        seen[0] += len(text)
                        seen[1] += len(text) * link
                        seen[2] = zlib.crc32(text.encode(errors="replace"), seen[2])
                    elif not text:
                        stream.append(label)
                stream = folded(stream)
                wrappers[host] = aligned(wrappers[host], stream) if host in wrappers else stream
                own = slots.setdefault(host, {})
                page = zlib.crc32(repr([(path, numbers[2]) for path, numbers in texts.items()]).encode(errors="replace"))
                for path, (chars, links, mark) in texts.items():
                    sums = own.setdefault(path, [0, 0, 0, mark, mark, page, page])
                    own[path] = [
                        sums[0] + chars, sums[1] + links, sums[2] + 1, min(sums[3], mark), max(sums[4], mark), min(sums[5], page), max(sums[6], page)
                    ]
                if len(wrappers) >= hosts_held:
                    yield partial()
                    wrappers.clear()
                    slots.clear()
        if wrappers:
            yield partial()

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper: list = []
        for text in rows["wrapper"].dropna():
            wrapper = aligned(wrapper, json.loads(text)) if wrapper else json.loads(text)
        # Copies of one page say nothing about what is the same on all pages.
        slots = {r.path: {"chars": r.chars, "links": r.links, "pages": r.pages, "constant": r.low == r.high and r.first_page != r.last_page} for r in rows[rows["path"].notna()].itertuples()}
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(wrapper)], "slots": [json.dumps(known_slots(wrapper, slots))]})

    learned = pages.select("host", "html").mapInArrow(learn, _SLOTS)
    # Equal partial wrappers count once, slots are summed: what is left of a host is small.
    summed = learned.groupBy("host", "wrapper", "path").agg(
        F.sum("chars").alias("chars"), F.sum("links").alias("links"), F.sum("pages").alias("pages"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.min("first_page").alias("first_page"), F.max("last_page").alias("last_page"),
    )
    return summed.groupBy("host").applyInPandas(merge, "host string, wrapper string, slots string")


def joined_text(events: Iterable[tuple[str, str, bool]], main: frozenset[str]) -> str:
    """Text of the slots ``main`` in page order: references decoded, blanks collapsed, blocks joined by one blank."""
    parts = []
    for label, text, _ in events:
        if not text:
            parts.append(" ")
        elif label in main:
            parts.append(unescape(text))
    return " ".join("".join(parts).split())


def article_text(html: str, main: frozenset[str]) -> str:
    """Text of a page's slots ``main``."""
    return joined_text(text_slots(html), main)


def extract_articles(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    Null or empty pages and pages without an article have the empty text.
    Repeated rows are kept; pages without a host share one wrapper; other columns
    are ignored.
    """
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    wrappers = stored(infer_wrappers(hosted).select("host", "slots"), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(256)(json.loads)
        chosen = lru_cache(4096)(lambda slots, present: article_slots(known(slots), present))

        def read(html: str, slots: str) -> str:
            events = list(text_slots(html))
            return joined_text(events, chosen(slots, frozenset(label for label, text, _ in events if text and not text.isspace())))

        for batch in batches:
            texts = [read(h.as_py() or "", m.as_py() or "{}") for h, m in zip(batch.column("html"), batch.column("slots"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return (
        hosted.join(wrappers, "host", "left").select(F.col("page_id").cast("long"), "url", "html", "slots")
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
    )
