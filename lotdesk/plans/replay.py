"""The daily refresh made up for many days at once, each run taking only what landed since the one before."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotdesk.feeds import DEFAULT_AS_OF, FEEDS
from lotdesk.operators import landing, replay
from lotdesk.session import new_work_dir
from lotdesk.sources import sinks
from lotdesk.sources.versions import RUN_COLUMN, new_run_id, path_exists

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "run_date date, feed string, files bigint, rows_taken bigint, rows_stored bigint, snapshot_date date, status string, listings bigint"
)


def replay_daily_refreshes(
    spark: SparkSession, landed: DataFrame, rows_by_feed: dict[str, DataFrame],
    first: dt.date = dt.date(2025, 5, 1), last: dt.date = DEFAULT_AS_OF, out_root: str | None = None,
) -> DataFrame:
    """Run the refresh of every day from ``first`` to ``last`` that was not run yet; one report row per day and feed.

    ``landed`` lists the landed files, a file landed again once for each version;
    ``rows_by_feed`` holds their rows, whose ``file_modified`` names the version.
    All days are worked through in one pass: each landed row is read and stored
    once, with the day of the run that took it, and the combined table of every
    day is made from what was stored by then. Below ``out_root`` stand the raw
    rows, the combined tables, the versions taken and the reports. Days already
    reported there are left alone, so running a day again takes nothing.
    """
    root = out_root or new_work_dir(spark, "replayed_refreshes")
    reports = f"{root}/reports"
    start = first
    if path_exists(spark, reports):
        done = spark.read.schema(REPORT_SCHEMA).parquet(reports).agg(F.max("run_date")).first()[0]
        start = max(first, done + dt.timedelta(days=1))
    if start <= last:
        _run_days(spark, landed, rows_by_feed, start, last, root).write.mode("append").parquet(reports)
    return spark.read.schema(REPORT_SCHEMA).parquet(reports).where(F.col("run_date").between(F.lit(first), F.lit(last)))


def _run_days(
    spark: SparkSession, landed: DataFrame, rows_by_feed: dict[str, DataFrame], first: dt.date, last: dt.date, root: str
) -> DataFrame:
    """Store what the runs take and make; returns their report. A pass cut short is made up for by the next one."""
    schema, path = f"{replay.VERSION_SCHEMA}, rows bigint", f"{root}/taken_files"
    taken = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    call = new_run_id()
    run = F.concat(F.date_format("run_date", "yyyyMMdd"), F.lit(f"-{call}"))
    fresh = sinks.store(replay.new_versions(landed, taken, first, last).withColumn(RUN_COLUMN, run), f"{root}/new_files/{call}")
    versions = fresh.select("file_path", F.col("modified_at").alias("file_modified"), RUN_COLUMN)
    rows = {f.name: rows_by_feed[f.name].join(versions, ["file_path", "file_modified"]) for f in FEEDS}
    sinks.write_raw_snapshots(landing.raw_snapshots(rows, carry=(RUN_COLUMN,)), f"{root}/raw")

    raw = sinks.read_raw_runs(spark, f"{root}/raw")
    counts = raw.where(F.col(RUN_COLUMN).endswith(call)).groupBy("file_path", RUN_COLUMN).agg(F.count("*").alias("rows"))
    counted = fresh.join(counts, ["file_path", RUN_COLUMN], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    counted.select(*taken.columns).write.mode("append").parquet(path)

    taken = spark.read.schema(schema).parquet(path)
    stored = sinks.store(replay.stored_by_day(taken, first, last), f"{root}/stored_by_day/{call}")
    status = sinks.store(replay.status_by_day(stored, first, last), f"{root}/status/{call}")
    for r in status.where("status != 'loaded'").groupBy("feed", "snapshot_date", "reason").agg(F.count("*").alias("days")).collect():
        log.warning("feed %s left out of %d runs, newest snapshot %s: %s", r.feed, r.days, r.snapshot_date, r.reason)
    tables = sinks.write_daily_tables(replay.tables_by_day(raw, stored, status), root)

    labels = F.create_map(*[F.lit(v) for f in FEEDS for v in (f.source_label, f.name)])
    listings = tables.groupBy(F.col("combined_date").alias("day"), labels[F.col("source")].alias("feed")).agg(F.count("*").alias("listings"))
    took = taken.groupBy(F.col("run_date").alias("day"), "feed").agg(F.count("*").alias("files"), F.sum("rows").alias("rows_taken"))
    held = stored.groupBy("day", "feed").agg(F.sum("rows").alias("rows_stored"))
    report = status
    for part in (took, held, listings):
        report = report.join(part, ["day", "feed"], "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return report.select(
        F.col("day").alias("run_date"), "feed", number("files"), number("rows_taken"), number("rows_stored"), "snapshot_date", "status", number("listings")
    )
