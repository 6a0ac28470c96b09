"""Pairs of texts that share most of their word triples: an exact set-similarity join.

Triples are ordered from rare to common. Two similar sets must share a triple
among the first few of each, so only those are joined, and pairs whose sizes or
places rule out enough overlap are left out before their full sets are compared.
No similar pair is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotdesk.operators.linked_groups import linked_groups

# Keeps rounding from shortening a prefix or raising a bound.
_SLACK = 1e-9


def latest_descriptions(rows: DataFrame, snapshot_date: str, text: str, auction_id: str = "auction_id") -> DataFrame:
    """Each auction's text on its greatest snapshot date, the least by code point if several: ``id, text``."""
    known = rows.where(F.col(text).isNotNull() & (F.col(auction_id) != "") & F.col(snapshot_date).isNotNull())
    newest = F.min(F.struct((-F.unix_date(snapshot_date)).alias("age"), F.col(text).alias("text")))
    return known.groupBy(F.col(auction_id).alias("id")).agg(newest.alias("newest")).select("id", "newest.text")


def _triples(texts: DataFrame) -> DataFrame:
    """``id, digest, grams``: a digest of the words and the distinct triples as numbers; shorter texts are left out."""
    worded = texts.select("id", F.expr(r"regexp_extract_all(lower(text), '(?U)\\S+', 0)").alias("words")).where("size(words) >= 3")
    return worded.select(
        "id", F.sha2(F.array_join("words", " "), 256).alias("digest"),
        F.expr("array_distinct(transform(sequence(1, size(words) - 2), i -> xxhash64(slice(words, i, 3))))").alias("grams"),
    )


def _classes(members: DataFrame) -> DataFrame:
    """One row per distinct text: ``digest``, its least id ``rep`` and its triples."""
    return members.groupBy("digest").agg(F.min("id").alias("rep"), F.min_by("grams", "id").alias("grams"))


def _similar_classes(classes: DataFrame, threshold: float) -> DataFrame:
    """All pairs of distinct texts with similarity ``threshold`` or more: ``rep_a, rep_b, similarity``."""
    sized = classes.select("rep", "grams", F.size("grams").alias("n"))
    held = sized.select("rep", "n", F.explode("grams").alias("gram"))
    # A triple of one text alone joins nothing, but takes its place in the order.
    counts = held.groupBy("gram").agg(F.count("*").alias("uses"))
    ordered = held.join(counts, "gram").groupBy("rep", "n").agg(F.array_sort(F.collect_list(F.struct("uses", "gram"))).alias("order"))
    reach = f"n - cast(ceil({threshold} * n - {_SLACK}) as int) + 1"
    prefixes = (
        ordered.select("rep", "n", F.posexplode(F.expr(f"slice(order, 1, {reach})")).alias("at", "t")).where("t.uses > 1")
        .select("rep", "n", (F.col("n") - F.col("at")).alias("left"), F.col("t.gram").alias("gram"))
    )
    a, b = (prefixes.select("gram", *[F.col(c).alias(f"{c}_{side}") for c in ("rep", "n", "left")]) for side in "ab")
    enough = F.expr(
        f"""rep_a < rep_b and n_a >= {threshold} * n_b - {_SLACK} and n_b >= {threshold} * n_a - {_SLACK}
        and (1 + {threshold}) * least(left_a, left_b) >= {threshold} * (n_a + n_b) - {_SLACK}"""
    )
    candidates = a.join(b, "gram").where(enough).select("rep_a", "rep_b").distinct()
    sets = lambda side: sized.select(F.col("rep").alias(f"rep_{side}"), F.col("grams").alias(f"grams_{side}"))
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    return candidates.join(sets("a"), "rep_a").join(sets("b"), "rep_b").select(
        "rep_a", "rep_b", (shared / (F.size("grams_a") + F.size("grams_b") - shared)).alias("similarity")
    ).where(F.col("similarity") >= threshold)


def similar_pairs(texts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All pairs of ``texts`` (id, text) with similarity ``threshold`` or more: ``first_id, second_id, similarity``.

    Similarity is the number of word triples in both texts divided by those in at
    least one. Words are runs of non-blank characters, case ignored. Null texts and
    those of fewer than three words match nothing. ``first_id`` precedes
    ``second_id``. Texts with equal words are compared with others once.
    """
    members = _triples(texts)
    classes = _classes(members)
    compared = _similar_classes(classes, threshold)

    # Every text of one class pairs with every one of the other, and with the others of its own.
    equal = classes.select(F.col("rep").alias("rep_a"), F.col("rep").alias("rep_b"), F.lit(1.0).alias("similarity"))
    of = members.join(classes.select("digest", "rep"), "digest")
    side = lambda s: of.select(F.col("rep").alias(f"rep_{s}"), F.col("id").alias(f"id_{s}"))
    return (
        compared.union(equal).join(side("a"), "rep_a").join(side("b"), "rep_b").where("rep_a != rep_b or id_a < id_b")
        .select(F.least("id_a", "id_b").alias("first_id"), F.greatest("id_a", "id_b").alias("second_id"), "similarity")
    )


def similar_groups(texts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Texts that are similar directly or through others: ``id, group``, the group named by its least id.

    Similarity is that of ``similar_pairs``. Texts that no other is similar to are
    left out. Only distinct texts are compared, so copies of one text never pair.
    """
    members = _triples(texts)
    classes = _classes(members)
    linked = linked_groups(_similar_classes(classes, threshold).select(F.col("rep_a").alias("a"), F.col("rep_b").alias("b")))
    copies = members.groupBy("digest").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    named = copies.join(linked, F.col("rep") == F.col("id"), "left").where("copies > 1 or group is not null")
    return members.select("id", "digest").join(named.select("digest", F.coalesce("group", "rep").alias("group")), "digest").select("id", "group")
