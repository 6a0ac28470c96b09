"""Removal of repeated passages against a comparison of every window; all texts are made up for the tests."""

import random
import re

import numpy as np

from lotdesk.llm import repeated_passages


def brute_force(rows, size=13):
    """(doc_id, text) -> (words, removed, kept text)."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    lowest = {}
    for i, words in split:
        for s in range(len(words) - size + 1) if i is not None else ():
            window = tuple(words[s : s + size])
            lowest[window] = min(i, lowest.get(window, i))
    result = []
    for i, words in split:
        gone = set()
        for s in range(len(words) - size + 1) if i is not None else ():
            if lowest[tuple(words[s : s + size])] < i:
                gone |= set(range(s, s + size))
        result.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return result


def made_up(seed, count):
    chance = random.Random(seed)
    fresh = iter(range(10**9))
    passages = [[f"p{next(fresh)}" for _ in range(chance.choice([6, 7, 12, 13, 14, 20, 60]))] for _ in range(25)]
    for _ in range(count):
        words = []
        for _ in range(chance.randint(0, 6)):
            words += [f"w{next(fresh)}" for _ in range(chance.randint(0, 9))] + chance.choice(passages)[chance.randint(0, 3) :]
        yield "".join(w + chance.choice([" ", "  ", "\n", "\t\x0b"]) for w in words)


def as_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_removed_words_equal_a_comparison_of_every_window(spark, monkeypatch):
    texts = list(made_up(8, 500))
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(5000, texts[7]), (5001, texts[7]), (5002, None), (5003, " "), (5004, "same " * 40), (5005, "same " * 30)]
    rows += [(9, texts[20]), (9, texts[3]), (None, texts[30]), (-1, texts[40])]
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, kept string, cells int").repartition(7)
    wanted = sorted(brute_force(rows), key=repr)
    assert sum(r[2] > 0 for r in wanted) > 200
    assert as_rows(repeated_passages.remove_repeats(df)) == wanted
    # Many small parts and shuffled joins give the same.
    monkeypatch.setattr(repeated_passages, "_PART_BYTES", 20_000)
    assert as_rows(repeated_passages.remove_repeats(df, broadcast_bytes=0)) == wanted


def test_one_passage_in_most_documents_and_long_texts(spark):
    shared = " ".join(f"s{i}" for i in range(40))
    long = " ".join(f"l{i}" for i in range(200_000))
    rows = [(i, f"a{i} {shared} b{i}") for i in range(2000)] + [(3000, long), (3001, "x " + long + " y")]
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0]["n_removed"] == found[3000]["n_removed"] == 0
    assert all(found[i]["kept"] == f"a{i} b{i}" for i in range(1, 2000)) and found[3001]["kept"] == "x y"


def test_no_documents(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_places_pack_and_unpack():
    for places in ([], [0], [5, 6, 900, 70_000, 2**31]):
        assert repeated_passages.unpack(repeated_passages.pack(np.array(places, np.int64))).tolist() == places
