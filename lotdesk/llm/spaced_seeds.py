"""Benchmark decontamination by spaced-seed hashing.

A mask lays over a window of tokens and lets some positions through. Windows of
a benchmark item and of a training text whose visible tokens hash to the same
value are a hit, whatever stands at the hidden positions. Around each hit the two
texts are compared token by token, and an overlap counts when enough tokens of
some stretch agree, substitutions included. All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from itertools import chain, combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotdesk.llm.shared import bounded_broadcast, stored


@lru_cache
def masks_for(length: int, misses: int, most: int = 3) -> tuple[str, ...]:
    """Masks of which one fits ``length`` aligned tokens wherever ``misses`` of them differ.

    1 stands for a token that is hashed, 0 for one that is ignored. Of all numbers
    of visible tokens the largest is taken for which at most ``most`` masks hit
    every possible choice of differing tokens, so chance hits are few.
    """
    # A long stretch has a part of 15 to 29 tokens with no more than its share of the misses.
    parts = max(1, length // 15)
    length, misses = length // parts, misses // parts
    choices = list(combinations(range(length), misses))
    spared = [sum(1 << n for n, choice in enumerate(choices) if at not in choice) for at in range(length)]
    best: tuple[str, ...] = ()
    for visible in range(1, length - misses + 1):
        hit_by: dict[str, int] = {}
        for places in combinations(range(length), visible):
            mask = "".join("01"[at in places] for at in range(places[0], places[-1] + 1))
            hit = (1 << len(choices)) - 1
            for at in places:
                hit &= spared[at]
            hit_by[mask] = hit_by.get(mask, 0) | hit
        found, left = [], (1 << len(choices)) - 1
        while left and len(found) < most:
            found.append(max(hit_by, key=lambda mask: (hit_by[mask] & left).bit_count()))
            left &= ~hit_by[found[-1]]
        if left:
            break
        best = tuple(found)
    return best


def tokens(text: Column) -> Column:
    """Small-letter words of a text; null and blank texts have none."""
    words = F.split(F.lower(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))), " ")
    return F.filter(words, lambda w: w != "")


def seeds(rows: DataFrame, key: str, masks: tuple[str, ...]) -> DataFrame:
    """One row per window and mask of every text: ``key``, at (first token) and seed."""
    hashed = []
    for mask in masks:
        seen = ", ".join(f"h[i + {at}]" for at, bit in enumerate(mask) if bit == "1")
        hashed.append(f"transform(h, (w, i) -> if(i + {len(mask)} <= words, xxhash64({int(mask, 2)}, {seen}), null))")
    return (
        rows.select(key, F.transform(tokens(F.col("text")), lambda w: F.xxhash64(w)).alias("h"))
        .select(key, "h", F.size("h").alias("words"))
        .select(key, "words", F.posexplode(F.expr(f"concat({', '.join(hashed)})")).alias("place", "seed"))
        .where("seed is not null")
        .select(key, (F.col("place") % F.col("words")).alias("at"), "seed")
    )


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, stretch: int = 15, agreement: float = 0.8, broadcast_rows: int = 1_000_000
) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, doc_start, item_start, length, matched.

    A document holds an item when, in some stretch of ``stretch`` aligned tokens
    (or the whole item, if shorter), at least the share ``agreement`` is equal.
    One row is returned for each such document and item, with the best aligned
    stretch. Null texts count as empty, and an empty item is in no document.
    doc_id and item_id must be unique; other columns are ignored.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null")
    # Items below the stretch have masks of their own; only those of lengths that occur are laid over the documents.
    length = F.least(F.lit(stretch), F.size(tokens(F.col("text"))))
    lengths = {stretch} | {r["n"] for r in items.select(length.alias("n")).distinct().collect() if r["n"]}
    masks = {n: masks_for(n, n - ceil(n * agreement)) for n in sorted(lengths)}
    wanted = stored(
        reduce(DataFrame.union, [seeds(items.where(length == n), "item_id", own) for n, own in masks.items()]).withColumnRenamed("at", "item_at"),
        "benchmark_seeds",
    )
    # Windows of frequent phrases stay, so a hit is lost to nothing; equal alignments are merged at once.
    hits = stored(
        seeds(documents.select("doc_id", "text"), "doc_id", tuple(dict.fromkeys(chain(*masks.values())))).join(bounded_broadcast(wanted, broadcast_rows), "seed")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct(),
        "seed_hits",
    )
    tokenized = items.select("item_id", tokens(F.col("text")).alias("item"))
    aligned = (
        documents.select("doc_id", "text").join(bounded_broadcast(hits, broadcast_rows), "doc_id")
        .select("doc_id", "item_id", "shift", tokens(F.col("text")).alias("words"))
        .join(tokenized, "item_id")
    )
    first = F.greatest(-F.col("shift"), F.lit(0))
    compared = aligned.select(
        "doc_id", "item_id", "shift", first.alias("first"),
        F.zip_with(
            F.slice("item", first + 1, F.size("item")),
            F.slice("words", F.greatest(F.col("shift"), F.lit(0)) + 1, F.size("item") - first),
            lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)),
        ).alias("same"),
        F.least(F.lit(stretch), F.size("item")).alias("length"),
    ).where(F.size("same") >= F.col("length"))
    stretches = F.expr("transform(sequence(0, size(same) - length), i -> struct(aggregate(slice(same, i + 1, length), 0, (s, x) -> s + x) as matched, -i as at))")
    best = compared.withColumn("best", F.array_max(stretches)).where(F.col("best.matched") >= F.ceil(F.col("length") * agreement))
    start = F.col("first") - F.col("best.at")
    return (
        best.select("doc_id", "item_id", F.struct(
            F.col("best.matched").alias("matched"), (start + F.col("shift")).alias("doc_start"), start.alias("item_start"), "length").alias("found"))
        .groupBy("doc_id", "item_id").agg(F.max("found").alias("found"))
        .select("doc_id", "item_id", "found.doc_start", "found.item_start", "found.length", "found.matched")
    )
