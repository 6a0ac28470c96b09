"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotdesk.session import ensure_checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``id, group`` for every id in ``links`` (columns ``a`` and ``b``); a group is named by its least id.

    Each step points an id's greater neighbours, then its smaller ones, at the
    least of them, until every id points at its group's least. Neighbours are
    never gathered: each step is a minimum per id and a join. Steps grow with the
    logarithm of the longest chain, and each is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pointers = links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).distinct().checkpoint()
    seen = None
    while (state := pointers.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        both = pointers.union(pointers.select("to", "id"))
        least = both.groupBy("id").agg(F.min("to").alias("least")).select("id", F.least("id", "least").alias("least"))
        greater = both.join(least, "id").where("to > id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        lowest = greater.groupBy("id").agg(F.min("to").alias("least"))
        others = greater.join(lowest, "id").where("to != least").select(F.col("to").alias("id"), F.col("least").alias("to"))
        pointers = others.union(lowest).distinct().checkpoint()
    return pointers.union(pointers.select("to", "to").distinct()).toDF("id", "group")
