"""Connected components of large graphs by local contraction."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotdesk.llm.shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: id, component (its smallest id).

    ``edges`` has long columns ``src`` and ``dst``. In every step each node joins
    its first neighbour in an order of ids that changes from step to step, and
    the graph shrinks to the nodes joined to. The number of steps grows with the
    logarithm of the graph's size; no neighbour list is ever gathered.
    """
    order = random.Random(7)
    edges = stored(edges.where("src != dst").distinct(), "edges")
    joined: list[DataFrame] = []
    mask = 0
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        heads = both.groupBy("src").agg(F.min(F.col("dst").bitwiseXOR(F.lit(mask))).alias("near")).select(
            F.col("src").alias("id"),
            F.least("near", F.col("src").bitwiseXOR(F.lit(mask))).bitwiseXOR(F.lit(mask)).alias("head"),
        )
        heads = stored(heads, "heads")
        joined.append(heads)
        at = lambda side: heads.select(F.col("id").alias(side), F.col("head").alias(f"{side}_head"))
        edges = stored(
            edges.join(at("src"), "src").join(at("dst"), "dst").where("src_head != dst_head")
            .select(F.least("src_head", "dst_head").alias("src"), F.greatest("src_head", "dst_head").alias("dst")).distinct(),
            "edges",
        )
        mask = order.getrandbits(62)
    if not joined:
        return edges.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    found = joined[0]
    for heads in joined[1:]:
        step = heads.select(F.col("id").alias("head"), F.col("head").alias("next"))
        found = found.join(step, "head", "left").select("id", F.coalesce("next", "head").alias("head"))
    found = stored(found, "components")
    smallest = stored(found.groupBy("head").agg(F.min("id").alias("component")), "components")
    return found.join(smallest, "head").select("id", "component")
