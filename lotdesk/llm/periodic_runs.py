"""Periodic runs inside texts: stretches in which the same words come round again and again.

A run is a stretch of words with smallest period *q* (words *q* apart are equal)
that repeats its period often enough and cannot be extended. Each word of a run
occurs about once in every period, so a word found too rarely in a segment
belongs to no run inside it and splits it. Splitting recurs on the parts until
none changes, which leaves little of ordinary text. The surviving segments are
scanned for lags at which their words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotdesk.llm.word_codes import WordCoder, mixed, text_slices

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def split_by_frequency(codes: np.ndarray, segment: np.ndarray, times: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words left when rare words have split all segments, and their segments.

    ``segment`` ascends. A word occurring fewer than ``times`` times in its
    segment splits it; parts of fewer than ``shortest`` words are left out.
    """
    order = np.argsort(codes, kind="stable")
    segment = segment.astype(np.int64) - len(codes) - segment.max(initial=0) - 1  # below all numbers given to parts
    settled = [np.empty(0, np.int64)]
    while len(order):
        # Equal words of one segment lie side by side: places ascend within each code.
        code, part = codes[order], segment[order]
        fresh = np.r_[True, (code[1:] != code[:-1]) | (part[1:] != part[:-1])]
        counts = np.diff(np.r_[np.flatnonzero(fresh), len(order)])
        often = np.repeat(counts, counts) >= times
        split = np.unique(part[~often])
        unchanged = ~np.isin(part, split)
        settled.append(order[unchanged])
        order = order[often & ~unchanged]
        places = np.sort(order)
        starts = np.flatnonzero(np.r_[True, (np.diff(places) > 1) | (np.diff(segment[places]) != 0)][: len(places)])
        lengths = np.diff(np.r_[starts, len(places)])
        segment[places] = np.repeat(places[starts], lengths) + len(codes)
        long_enough = np.zeros(len(codes), bool)
        long_enough[places] = np.repeat(lengths >= shortest, lengths)
        order = order[long_enough[order]]
    places = np.sort(np.concatenate(settled))
    return places, segment[places]


def scan_lags(codes: np.ndarray, segment: np.ndarray, times: int, shortest: int) -> np.ndarray:
    """Runs (start, length, period) inside segments of consecutive words.

    In a run of period q the next copy of any window of q to 2q - 1 words lies
    exactly q words on. So for windows of 1, 2, 4, ... words, a stretch of places
    with one distance to the next equal window, between half a window and a whole
    one, is a run. Work grows with the number of words times its logarithm.
    """
    found = [np.empty((0, 3), np.int64)]
    limits = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1], True]) if len(segment) else np.zeros(1, int)
    stops = np.repeat(limits[1:], np.diff(limits))
    left = stops - np.arange(len(codes))  # words from each place to the end of its segment
    length = np.repeat(np.diff(limits), np.diff(limits))
    width, windows = 1, codes
    while True:
        period = width // 2 + 1
        places = np.flatnonzero((length >= max(shortest, times * period)) & (left >= width))
        if not len(places):
            return np.concatenate(found)
        order = places[np.argsort(windows[places], kind="stable")]
        gap = np.zeros(len(codes) + 1, np.int64)
        same = (windows[order[1:]] == windows[order[:-1]]) & (stops[order[1:]] == stops[order[:-1]])
        gap[order[:-1][same]] = np.diff(order)[same]
        gap[(gap < period) | (gap > width)] = 0
        edges = np.flatnonzero(np.r_[True, gap[1:] != gap[:-1]])
        # Equal gaps on both sides of a segment's limit cannot meet: the last width places of a segment have none.
        lags, sizes = gap[edges], np.diff(np.r_[edges, len(gap)])
        total = sizes - 1 + width + lags
        good = (lags > 0) & (total >= np.maximum(shortest, times * lags))
        found.append(np.stack([edges[good], total[good], lags[good]], axis=1))
        grown = np.zeros(len(codes), np.uint64)
        grown[: len(codes) - width] = mixed(windows[: len(codes) - width] * np.uint64(0x9E3779B97F4A7C15) + windows[width:])
        width, windows = 2 * width, grown


def find_runs(codes: np.ndarray, first: np.ndarray, times: int = 4, shortest: int = 6) -> np.ndarray:
    """All runs (start, length, period) of many texts, ascending by start, then period.

    ``codes`` holds the words of all texts, text *r* from ``first[r]`` to
    ``first[r + 1]``. A run has at least ``shortest`` words and ``times`` periods.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    places, segment = split_by_frequency(codes, text, times, shortest)
    runs = scan_lags(codes[places], segment, times, shortest)
    runs[:, 0] = places[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    words = text.split()
    if not len(runs):
        return b" ".join(words)
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0))


def collapse_runs(documents: DataFrame, times: int = 4, shortest: int = 6) -> DataFrame:
    """One row per document: doc_id, n_words, runs, collapsed.

    ``runs`` lists every run of at least ``times`` (three or more) periods and
    ``shortest`` words as (start, length, period) in words from 0, by start, then
    period. ``collapsed`` is the text with one period of each run left, its words
    joined by single spaces. Null, empty and blank texts have no words, no runs
    and an empty result. Rows are judged alone, so repeated rows and null ids do
    not matter, and columns other than doc_id and text are ignored.
    """
    if times < 3:
        raise ValueError("a run needs three periods or more")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder()
        for batch in batches:
            for rows in text_slices(batch.column("text")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                texts = part.column("text").cast(pa.binary())
                codes, first = coder(part.column("text"))
                found = find_runs(codes, first, times, shortest)
                cuts = np.searchsorted(found[:, 0], first)
                found[:, 0] -= np.repeat(first[:-1], np.diff(cuts))
                collapsed = [_collapsed(t.as_py() or b"", found[a:b]) for t, a, b in zip(texts, cuts, cuts[1:])]
                runs = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(3)], fields=list(RUNS.value_type))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        collapse, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document the number of its runs, the one with most periods, and digests of all runs and of the collapsed text.

    Among runs of equally many periods the first counts, then the one with the
    shorter period; without runs its columns are null.
    """
    best = F.expr(
        """aggregate(runs, cast(null as struct<start:bigint,length:bigint,period:bigint>),
        (best, r) -> if(best is null or r.length * best.period > best.length * r.period, r, best))"""
    )
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return collapsed.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
