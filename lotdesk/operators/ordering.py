"""Total orders and numbered positions without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotdesk.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order``.

    The rows are range-partitioned and sorted by ``order`` (a distributed sort),
    tagged with ``monotonically_increasing_id`` (partition number in the high
    bits, position inside the partition in the low bits) and checkpointed so the
    tags are fixed. The per-partition row counts (one row per partition, a size
    bound set by the shuffle) give each partition its offset, which is broadcast
    back. Equal rows get consecutive positions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_rid", 33)
    offsets = (
        tagged.groupBy(part.alias("_part"))
        .agg(F.count("*").alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
    )
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        name, (F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("int")
    )
    return numbered.select(name, *df.columns)


def first_rows(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with positions 1..n (a distributed top-k, then a tiny window)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        name, *df.columns
    )
