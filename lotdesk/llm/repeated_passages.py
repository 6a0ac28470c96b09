"""Removal of passages that repeat across documents: the first document keeps them.

Every document is a reference: its text is cut into blocks at fixed places, and
the blocks are the index. Every rolling window of the block's size, in every
document, probes it. A block is little more than half as long as the shortest
passage to remove, so each shared passage holds a whole block of the other
document and is hit. Hits are then extended: the words around them are compared
in windows of a passage's full length, and overlapping windows join to maximal
repeats.

Windows travel as hashes of 64 bits, in lists per part of the hash range, so no
text is shuffled before its repeats are known. Windows that several documents of
one task share are settled there and only one of them travels on, so a passage
found in any share of all documents stays a short list.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotdesk.llm.shared import stored
from lotdesk.llm.word_codes import WordCoder, mixed, text_slices, window_codes

_LISTS = "part int, ids binary, counts binary, places binary, codes binary"
_CELL = 16  # words; hits are reported by the stretch of this many words in which they start
_PART_BYTES = 16 << 20  # text whose windows one task compares


def planes(values: np.ndarray) -> bytes:
    """Numbers with the lowest bytes of all first, then the next ones: the high bytes of small numbers compress to nothing."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    parts = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(parts.T).view(kind).reshape(-1)


def pack(places: np.ndarray) -> bytes:
    """Numbers below 2^32, best ascending, as the gaps between them."""
    return planes(np.diff(places, prepend=0).astype(np.uint32))


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, np.uint32), dtype=np.uint32).astype(np.int64)


def _lists(part: np.ndarray, keys: np.ndarray, row: np.ndarray, place: np.ndarray, codes: np.ndarray | None) -> Iterator[tuple]:
    """Windows dealt to parts: for each part its documents' keys, windows per document, places and codes."""
    order = np.argsort(part.astype(np.min_scalar_type(int(part.max(initial=0)))), kind="stable")
    edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=1 << 31))
    for a, b in zip(edges, edges[1:]):
        chosen = order[a:b]
        fresh = np.flatnonzero(np.diff(row[chosen], prepend=-1))
        yield (
            int(part[chosen[0]]), planes(keys[row[chosen[fresh]]].T.reshape(-1)), planes(np.diff(fresh, append=b - a).astype(np.uint32)),
            pack(place[chosen]), None if codes is None else codes[chosen].tobytes(),
        )


def _as_batch(lists: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*lists)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(columns)], names=["part", "ids", "counts", "places", "codes"])


def _groups(codes: np.ndarray, ids: np.ndarray, first: np.ndarray, exact: bool = True) -> tuple[np.ndarray, ...]:
    """Windows ordered by code, those with ``first`` leading; start of each group, its lowest and highest document.

    Codes and numbers are sorted as one value where they fit, which is several
    times faster. If not ``exact``, long codes are cut to fit: now and then equal
    codes then fall into more than one group, but never different ones into one.
    """
    codes = codes | np.ones((), codes.dtype)
    if exact and codes.itemsize == 8:
        order = np.argsort(codes - first)
    else:
        bits = np.uint64(32 if codes.itemsize == 4 else len(codes).bit_length())
        keys = (codes - first).astype(np.uint64) if codes.itemsize == 4 else codes >> bits + np.uint64(1) << np.uint64(1) | ~first
        keys = np.sort(keys << bits | np.arange(len(codes), dtype=np.uint64))
        order = (keys & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, np.diff(codes[order]) != 0])
    return order, starts, np.minimum.reduceat(ids[order], starts), np.maximum.reduceat(ids[order], starts)


def _spread(values: np.ndarray, starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """One value per group as one value per window, in the windows' own order."""
    result = np.empty(len(order), values.dtype)
    result[order] = np.repeat(values, np.diff(starts, append=len(order)))
    return result


def _post_windows(documents: DataFrame, keys: list[str], parts: int, width: int, shortest: int, anchors: bool) -> DataFrame:
    """All windows of ``width`` words in lists per part; windows settled within a task come without codes.

    With ``anchors`` a window that two documents share is settled for both.
    Otherwise windows start in or just before the ``cells`` of a document, and one
    that a lower document of the task shares is settled.
    """
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder()
        for batch in batches:
            for rows in text_slices(batch.column("text")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                words, first = coder(part.column("text"))
                sizes = np.diff(first)
                row = np.repeat(np.arange(len(sizes)), sizes)
                place = np.arange(len(words)) - first[row]
                wanted = (place + width <= sizes[row]) & (sizes[row] >= shortest)
                if not anchors:
                    cells = [np.frombuffer(c, np.int32) for c in part.column("cells").to_pylist()]
                    starts = (np.repeat(first[:-1], [len(c) for c in cells]) + np.concatenate(cells) * _CELL)[:, None]
                    near = np.zeros(len(words) + 1, bool)
                    near[np.clip(starts + np.arange(-shortest // 2, _CELL), 0, len(words))] = True
                    wanted &= near[:-1]
                chosen = np.flatnonzero(wanted)
                if not len(chosen):
                    continue
                codes, row, place = window_codes(words, width)[chosen], row[chosen], place[chosen]
                ids = np.stack([part.column(k).to_numpy() for k in keys], axis=1)
                own = ids[row, 0]
                order, starts, low, high = _groups(codes, own, place % width == 0, exact=False)
                if anchors:
                    settled = _spread(low != high, starts, order)
                    leads = np.zeros(len(codes), bool)
                    leads[order[starts]] = True
                    travels = ~settled | leads
                else:
                    settled = _spread(low, starts, order) < own
                    travels = ~settled
                to = ((codes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                sent = codes.astype(np.uint32) if anchors else codes
                found = [*_lists(to[travels], ids, row[travels], place[travels], sent[travels])]
                found += _lists(row[settled] % parts, ids, row[settled], place[settled], None)
                yield _as_batch(found)

    columns = [*keys, "text"] + ([] if anchors else ["cells"])
    return documents.select(*columns).mapInArrow(post, _LISTS).repartitionById(parts, "part")


def _read_lists(batches: Iterator[pa.RecordBatch], keys: int, code: type) -> tuple[np.ndarray, ...]:
    """All lists of a task: document keys, and for each window its document, place and code; then those of settled windows."""
    ids, lists = [np.empty((0, keys), np.int64)], {True: [], False: []}
    total = 0
    for batch in batches:
        for row in batch.to_pylist():
            ids.append(from_planes(row["ids"], np.int64).reshape(keys, -1).T)
            owner = np.repeat(np.arange(len(ids[-1])) + total, from_planes(row["counts"], np.uint32))
            total += len(ids[-1])
            lists[row["codes"] is None].append((owner, unpack(row["places"]), np.frombuffer(row["codes"] or b"", code)))
    joined = lambda found, i: np.concatenate([f[i] for f in found]) if found else np.empty(0, code if i == 2 else np.int64)
    return np.concatenate(ids), *(joined(lists[False], i) for i in range(3)), *(joined(lists[True], i) for i in range(2))


def _by_document(found: DataFrame, keys: list[str], parts: int, column: str, write: Callable[[np.ndarray], bytes]) -> DataFrame:
    """Bring together what all parts found in each document: its keys, and as ``column`` what ``write`` makes of the places."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, _, _, _, owner, place = _read_lists(batches, len(keys), np.uint64)
        if len(owner):
            documents, number = np.unique(ids, axis=0, return_inverse=True)
            owner = number.reshape(-1)[owner]
            order = np.lexsort((place, owner))
            owner, place = owner[order], place[order]
            edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-2))
            written = [write(place[a:b]) for a, b in zip(edges, edges[1:])]
            columns = [pa.array(documents[owner[edges[:-1]], i]) for i in range(len(keys))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(written, pa.binary())], names=[*keys, column])

    return found.repartitionById(parts, "part").mapInArrow(join, ", ".join(f"{k} long" for k in keys) + f", {column} binary")


def _found(ids: np.ndarray, owner: np.ndarray, place: np.ndarray, parts: int) -> pa.RecordBatch:
    """Places found by one part, in one list for each part of the documents."""
    bucket = (mixed(np.ascontiguousarray(ids[:, 0]).view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    return _as_batch([*_lists(bucket[owner], ids, owner, place, None)])


def _hit_cells(anchors: DataFrame, width: int, parts: int) -> DataFrame:
    """Stretches of each document (doc_id, cells) in which a window hits a block of another document, or a block is hit."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, owner, place, codes, settled_owner, settled_place = _read_lists(batches, 1, np.uint32)
        if len(codes):
            block = place % width == 0
            order, starts, low, high = _groups(codes, ids[owner, 0], block)
            hit = _spread((low != high) & block[order[starts]], starts, order)
            owner, place = owner[hit], place[hit]
        cells = np.unique(np.r_[owner, settled_owner] << 32 | np.r_[place, settled_place] // _CELL)
        yield _found(ids, cells >> 32, cells & 0xFFFFFFFF, parts)

    return _by_document(anchors.mapInArrow(probe, _LISTS), ["doc_id"], parts, "cells", lambda cells: np.unique(cells).astype(np.int32).tobytes())


def _repeats(windows: DataFrame, width: int, parts: int) -> DataFrame:
    """Maximal stretches of each document (doc_id, print, limits) covered by windows that a lower document has as well."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, owner, place, codes, settled_owner, settled_place = _read_lists(batches, 2, np.uint64)
        if len(codes):
            order, starts, low, _ = _groups(codes, ids[owner, 0], np.zeros(len(codes), bool))
            later = _spread(low, starts, order) < ids[owner, 0]
            owner, place = owner[later], place[later]
        owner, place = np.r_[owner, settled_owner], np.r_[place, settled_place]
        order = np.lexsort((place, owner))
        yield _found(ids, owner[order], place[order], parts)

    def limits(place: np.ndarray) -> bytes:
        cuts = np.flatnonzero(np.diff(place) > width)
        return np.stack([place[np.r_[0, cuts + 1]], place[np.r_[cuts, -1]] + width], axis=1).astype(np.int32).tobytes()

    return _by_document(windows.mapInArrow(compare, _LISTS), ["doc_id", "print"], parts, "limits", limits)


def _small_side(table: DataFrame, size: str, limit: int) -> DataFrame:
    """Broadcast a stored table if its ``size`` sums to ``limit`` bytes at most; a larger one is joined by a shuffle."""
    total = table.agg(F.expr(f"coalesce(sum({size} + 32), 0)")).first()[0]
    return F.broadcast(table) if total <= limit else table


def remove_repeats(documents: DataFrame, words: int = 13, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept.

    A word goes if any ``words`` consecutive words around it also stand, in the
    same order, in a document with a smaller doc_id; all are judged on the texts
    as given. ``kept`` is what stays, joined by single spaces. Words are compared
    exactly, by 64-bit hashes of whole windows.

    Null, empty and blank texts have no words. Rows that share a doc_id are judged
    one by one but not against each other; rows with a null doc_id stay whole and
    count for nobody else. Texts may have any length. Columns other than doc_id
    and text are ignored.
    """
    width = (words + 1) // 2
    given = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("print"))
    known = given.where("doc_id is not null")
    parts = math.ceil((known.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / _PART_BYTES)
    anchors = _post_windows(known, ["doc_id"], parts, width, words, anchors=True)
    cells = _small_side(stored(_hit_cells(anchors, width, parts), "hit_cells"), "octet_length(cells)", broadcast_bytes)
    windows = _post_windows(known.join(cells, "doc_id"), ["doc_id", "print"], parts, words, words, anchors=False)
    repeats = _small_side(stored(_repeats(windows, words, parts), "repeats"), "octet_length(limits)", broadcast_bytes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, limits in zip(batch.column("text").cast(pa.binary()), batch.column("limits")):
                left = (text.as_py() or b"").split()
                counts.append(len(left))
                for start, stop in np.frombuffer(limits.as_py() or b"", np.int32).reshape(-1, 2)[::-1].tolist():
                    del left[start:stop]
                removed.append(counts[-1] - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return given.join(repeats, ["doc_id", "print"], "left").select("doc_id", "text", "limits").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string"
    )
