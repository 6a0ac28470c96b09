"""The similarity join against a comparison of all pairs; all texts are made up for the tests."""

import datetime as dt
import itertools
import random
import re

import pytest

from lotdesk.operators import similar_texts


def brute_force(rows, threshold):
    sets = {}
    for i, text in rows:
        words = re.findall(r"\S+", (text or "").lower())
        if len(words) >= 3:
            sets[i] = {tuple(words[k : k + 3]) for k in range(len(words) - 2)}
    pairs = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        similarity = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if similarity >= threshold:
            pairs[a, b] = similarity
    return pairs


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_no_pair_is_missed(spark, threshold):
    chance = random.Random(5)
    rows = [("none", None), ("", "a b c"), ("two", "a b"), ("blank", "  \n")]
    for family in range(30):
        text = [chance.choice("abcdefgh") + str(chance.randint(0, 9)) for _ in range(chance.randint(3, 40))]
        for copy in range(chance.randint(1, 6)):
            changed = [w for w in text if chance.random() > 0.03 * copy]
            rows.append((f"{family}-{copy}", chance.choice([" ", "  ", "\n"]).join(w.upper() if copy % 2 else w for w in changed)))
    df = spark.createDataFrame(rows, "id string, text string")
    found = {(r.first_id, r.second_id): r.similarity for r in similar_texts.similar_pairs(df, threshold).collect()}
    assert found == brute_force(rows, threshold) and len(found) > 10
    assert similar_texts.similar_pairs(df, threshold).count() == len(found)


def test_the_newest_description_counts(spark):
    day = dt.date(2025, 6, 2)
    rows = [("1", day, "b"), ("1", day, "a"), ("1", dt.date(2025, 6, 1), "A"), ("", day, "x"), (None, day, "x"), ("2", day, None), ("3", None, "x")]
    df = spark.createDataFrame(rows, "auction_id string, day date, asset string")
    assert [tuple(r) for r in similar_texts.latest_descriptions(df, "day", "asset").collect()] == [("1", "a")]
