"""Data-quality reports over landed rows: counts per file, exact repeats, conflicting ids, amounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotdesk.feeds import BANK_E, FEEDS, ALBION
from lotdesk.functions.amounts import parse_amount
from lotdesk.functions.dates import parse_deadline_timestamp
from lotdesk.functions.names import snapshot_date_of
from lotdesk.functions.text import name_key
from lotdesk.operators.history import record_digest


def count_records(rows_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Per landed file: records, distinct non-null ids, and the records of its whole snapshot day.

    Rows are reduced to (file, id) counts first; the snapshot date is then read
    from each file name once, on the small per-file table.
    """
    per_file = reduce(
        DataFrame.unionByName,
        [
            rows_by_feed[f.name]
            .groupBy("file_path", F.col(f.id_column).alias("auction_id"))
            .agg(F.count("*").alias("n"))
            .groupBy("file_path")
            .agg(F.sum("n").cast("bigint").alias("records"), F.count("auction_id").alias("distinct_ids"))
            .withColumn("feed", F.lit(f.name))
            for f in FEEDS
        ],
    ).withColumn("snapshot_date", snapshot_date_of("file_path"))
    w = Window.partitionBy("feed", "snapshot_date")
    return per_file.select(
        "feed",
        "snapshot_date",
        "file_path",
        "records",
        "distinct_ids",
        F.sum("records").over(w).cast("bigint").alias("snapshot_records"),
    )


def duplicate_records(rows_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Per landed file: rows, distinct rows (all columns, nulls equal, exact text) and repeats."""
    frames = []
    for f in FEEDS:
        digest = F.md5(
            F.to_json(F.struct(*[F.col(c) for c in rows_by_feed[f.name].columns]), {"ignoreNullFields": "false"})
        )
        frames.append(
            rows_by_feed[f.name]
            .groupBy("file_path", digest.alias("digest"))
            .agg(F.count("*").alias("n"))
            .groupBy("file_path")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count("*").alias("distinct_rows"))
            .withColumn("feed", F.lit(f.name))
        )
    return reduce(DataFrame.unionByName, frames).select(
        "file_path", "feed", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")
    )


def conflicting_ids(rows_by_feed: dict[str, DataFrame], as_of) -> DataFrame:
    """Ids carrying two or more distinct records on one snapshot day of a feed (all its files)."""
    frames = []
    for f in FEEDS:
        frames.append(
            rows_by_feed[f.name].select(
                F.lit(f.name).alias("feed"),
                snapshot_date_of("file_path").alias("snapshot_date"),
                F.col(f.id_column).alias("auction_id"),
                record_digest(f).alias("digest"),
            )
        )
    rows = reduce(DataFrame.unionByName, frames).where(
        (F.col("snapshot_date") <= F.lit(as_of)) & F.col("auction_id").isNotNull() & (F.col("auction_id") != "")
    )
    per_record = rows.groupBy("feed", "snapshot_date", "auction_id", "digest").agg(F.count("*").alias("n"))
    return (
        per_record.groupBy("feed", "snapshot_date", "auction_id")
        .agg(F.count("*").alias("distinct_records"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.col("distinct_records") >= 2)
    )


def parse_feed_deadlines(rows_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw deadline text per feed with its parsed timestamp and row count.

    Texts are counted first and parsed once each.
    """
    frames = [
        rows_by_feed[f.name]
        .groupBy(F.col(f.deadline_column).alias("raw"))
        .agg(F.count("*").alias("rows"))
        .select(
            F.lit(f.name).alias("feed"),
            "raw",
            parse_deadline_timestamp("raw", f.deadline_format).alias("deadline"),
            "rows",
        )
        for f in FEEDS
    ]
    return reduce(DataFrame.unionByName, frames)


def parse_amounts(rows_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Every distinct money text per feed and column with its parsed amount and row count.

    Each table is scanned once: its money columns are unpivoted with ``stack``,
    the texts counted, and each distinct text parsed once.
    """
    frames = []
    for f in FEEDS:
        pairs = ", ".join(f"'{c}', `{c}`" for c in f.amount_columns)
        unpivoted = rows_by_feed[f.name].selectExpr(f"stack({len(f.amount_columns)}, {pairs}) AS (`column`, raw)")
        frames.append(
            unpivoted.groupBy("column", "raw")
            .agg(F.count("*").alias("rows"))
            .select(F.lit(f.name).alias("feed"), "column", "raw", parse_amount("raw").alias("amount"), "rows")
        )
    return reduce(DataFrame.unionByName, frames)


def organisation_name_variants(rows_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Lender names spelled several ways (case and spacing ignored) across bank_e and albion rows."""
    names = (
        rows_by_feed[BANK_E.name]
        .select(F.col("bank_organisation_name").alias("name"))
        .unionByName(rows_by_feed[ALBION.name].select(F.col("bank_name").alias("name")))
        .where(F.col("name").isNotNull())
    )
    per_name = names.groupBy("name").agg(F.count("*").alias("n"))
    return (
        per_name.groupBy(name_key("name").alias("name_key"))
        .agg(F.array_sort(F.collect_list("name")).alias("variants"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.size("variants") >= 2)
    )


def approx_distinct_auctions(rows_by_feed: dict[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Approximate distinct ids per (feed, snapshot day) from mergeable HLL sketches, with exact row counts.

    One sketch per landed file (a partial aggregate next to the scan), merged per
    snapshot day; ``lg_k = 14`` keeps the relative error near 0.8%.
    """
    frames = [
        rows_by_feed[f.name]
        .groupBy("file_path")
        .agg(
            F.hll_sketch_agg(F.nullif(F.col(f.id_column), F.lit("")), lg_k).alias("sketch"),
            F.count("*").alias("rows"),
        )
        .withColumn("feed", F.lit(f.name))
        for f in FEEDS
    ]
    per_file = reduce(DataFrame.unionByName, frames).withColumn("snapshot_date", snapshot_date_of("file_path"))
    return (
        per_file.groupBy("feed", "snapshot_date")
        .agg(F.hll_union_agg("sketch").alias("sketch"), F.sum("rows").cast("bigint").alias("rows"))
        .select("feed", "snapshot_date", F.hll_sketch_estimate("sketch").cast("double").alias("ids_estimate"), "rows")
    )


def top_organisations(rows: DataFrame, column: str, min_share: float = 0.015) -> DataFrame:
    """Organisations holding at least ``min_share`` of the non-null rows, with their counts and shares.

    Counts come from a partial-plus-final aggregate, so they are exact; the total
    is a scalar subquery over the same counts.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("organisation")).agg(
        F.count("*").alias("n")
    )
    total = counts.select(F.sum("n")).scalar()
    return counts.select(
        "organisation",
        F.col("n").cast("double").alias("rows_estimate"),
        (F.col("n") / total).cast("double").alias("share_estimate"),
    ).where(F.col("share_estimate") >= min_share)
