"""Periodic runs against a search of every stretch; all texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from lotdesk.llm import periodic_runs


def brute_runs(words, times=4, shortest=6):
    runs = []
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            size = j - i + q
            if j > i and size >= max(shortest, times * q) and not any(
                all(words[k] == words[k + p] for k in range(i, i + size - p)) for p in range(1, q)
            ):
                runs.append((i, size, q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def brute_collapse(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(seed, count):
    chance = random.Random(seed)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "a a b " * 9, "x" * 3000 + " y" * 7]
    for _ in range(count):
        words = []
        for _ in range(chance.randint(1, 5)):
            unit = [chance.choice("abcdé") for _ in range(chance.randint(1, 6))]
            stretch = unit * chance.randint(1, 9)
            words += stretch[: chance.randint(1, len(stretch))] + [chance.choice("abcxyz") for _ in range(chance.randint(0, 5))]
        texts.append("".join(w + chance.choice([" ", "  ", "\n", "\t", "\r\x0b"]) for w in words))
    return texts


def test_runs_equal_a_search_of_every_stretch(spark):
    texts = made_up_texts(4, 400) + ["a b " * 3] * 3
    rows = [(i if i else None, t, "x", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, runs int")
    found = {r["doc_id"] or 0: r for r in periodic_runs.collapse_runs(df).collect()}
    assert len(found) == len(texts)
    assert sum(bool(r["runs"]) for r in found.values()) > 100
    digests = {r["doc_id"] or 0: r for r in periodic_runs.run_digests(periodic_runs.collapse_runs(df)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs and found[i]["n_words"] == len(words)
        assert found[i]["collapsed"] == brute_collapse(words, runs)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        row = digests[i]
        assert (row["start"], row["length"], row["period"]) == best and row["n_runs"] == len(runs)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(found[i]["collapsed"].encode()).hexdigest()


def test_other_limits_and_a_very_long_text(spark):
    long = " ".join(f"w{i}" for i in range(300_000)) + " a b c" * 50_000 + " end"
    df = spark.createDataFrame([(1, long), (2, "a b a b a b c")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in periodic_runs.collapse_runs(df, times=3, shortest=3).collect()}
    assert [tuple(r) for r in found[1]["runs"]] == [(300_000, 150_000, 3)] and found[1]["collapsed"].endswith("w299999 a b c end")
    assert [tuple(r) for r in found[2]["runs"]] == [(0, 6, 2)]
    assert periodic_runs.collapse_runs(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(df, times=2)


def test_rare_words_split_segments_until_nothing_changes():
    codes = np.array([1, 2, 1, 2, 9, 1, 2, 1, 2, 1, 2, 1, 2, 3, 3, 3, 3], np.uint64)
    places, segment = periodic_runs.split_by_frequency(codes, np.zeros(len(codes), int), times=4, shortest=4)
    # 9 splits the text; the first part then holds each word too rarely.
    assert places.tolist() == list(range(5, 17)) and len(set(segment.tolist())) == 1
