"""Which version of each landed file a daily run takes, and what is stored after every run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotdesk.feeds import FEEDS
from lotdesk.operators.conform import conform
from lotdesk.operators.snapshots import feeds_frame, header_problems, snapshot_files
from lotdesk.operators.timeline import dated_listings

VERSION_SCHEMA = "feed string, snapshot_date date, file_path string, run_date date, modified_at timestamp, header string, run string"


def new_versions(landed: DataFrame, taken: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Snapshot files landed since the last run, each with the ``run_date`` of the run that takes it.

    A run closes its day and takes what landed by then; the run of ``first`` also
    takes everything older. Of several versions landed between two runs the newest
    counts. ``taken`` lists the versions that earlier runs took.
    """
    files = snapshot_files(landed).withColumn("run_date", F.greatest(F.to_date("modified_at"), F.lit(first))).where(F.col("run_date") <= F.lit(last))
    known = taken.groupBy("file_path").agg(F.max("modified_at").alias("taken_at"))
    fresh = files.join(known, "file_path", "left").where("taken_at is null or modified_at > taken_at")
    newest = fresh.groupBy("feed", "snapshot_date", "file_path", "run_date").agg(F.max(F.struct("modified_at", "header")).alias("newest"))
    return newest.select("feed", "snapshot_date", "file_path", "run_date", "newest.*")


def stored_by_day(versions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The versions stored after the run of each ``day``: a version stays until a later run takes the file again."""
    until = F.lead("run_date").over(Window.partitionBy("file_path").orderBy("run_date"))
    kept = versions.withColumn("until", F.coalesce(F.date_sub(until, 1), F.lit(last))).withColumns(
        {"since": F.greatest("run_date", F.lit(first)), "until": F.least("until", F.lit(last))}
    )
    return kept.where("since <= until").withColumn("day", F.explode(F.sequence("since", "until"))).drop("since", "until")


def status_by_day(stored: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per day and feed the newest snapshot stored by then and whether it can load: ``day, feed, snapshot_date, status, reason``."""
    checked = header_problems(stored.where("snapshot_date <= day")).groupBy("day", "feed", "snapshot_date").agg(
        F.min_by("problem", F.struct(F.col("problem").isNull(), F.col("file_path"))).alias("reason")
    )
    newest = checked.groupBy("day", "feed").agg(F.max(F.struct("snapshot_date", "reason")).alias("newest"))
    days = feeds_frame(stored.sparkSession).select("feed", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    status = F.when(F.col("snapshot_date").isNull(), "missing").when(F.col("reason").isNotNull(), "failed").otherwise("loaded")
    return days.join(newest, ["day", "feed"], "left").select("day", "feed", "newest.*").select(
        "day", "feed", "snapshot_date", status.alias("status"), F.when(F.col("snapshot_date").isNull(), "no snapshot").otherwise(F.col("reason")).alias("reason")
    )


def tables_by_day(raw: DataFrame, stored: DataFrame, status: DataFrame) -> DataFrame:
    """The combined listings of every day, made from the raw records (``raw``) of the versions stored by then."""
    loaded = status.where("status = 'loaded'").select("day", "feed", "snapshot_date")
    shown = stored.join(loaded, ["day", "feed", "snapshot_date"]).select("feed", "snapshot_date", "file_path", "run", F.col("day").alias("combined_date"))
    frames = []
    for feed in FEEDS:
        own = [df.where(F.col("feed") == feed.name).drop("feed") for df in (raw, shown)]
        record = F.from_json("record", ", ".join(f"{c} string" for c in feed.record_columns))
        rows = own[0].join(own[1], ["snapshot_date", "file_path", "run"]).select("combined_date", record.alias("record"))
        frames.append(conform(feed, rows.select("combined_date", "record.*"), dt.date.min, carry=("combined_date",)))
    return dated_listings(frames)
