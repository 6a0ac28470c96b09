"""Incremental ingestion: conform each landed feed file once and publish the latest combined view.

Landed-file checks and the four feeds' rows arrive as separate streams. Rows are
stored conformed (without days left, which depend on the day of reading) by
feed and snapshot date; the published view picks each feed's newest day not
after ``as_of`` from the file checks, drops feeds with a failing file, and
derives days left on read. A late file with an older date is stored but never
becomes the latest. A file that lands again under its path replaces its old
version: rows keep the modification time they landed with, and only those of the
newest version are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotdesk.feeds import DEFAULT_AS_OF, FEEDS, LISTING_COLUMNS, LISTING_SCHEMA
from lotdesk.functions.dates import days_until
from lotdesk.functions.names import snapshot_date_of
from lotdesk.operators.conform import conform, rows_of_days
from lotdesk.session import new_work_dir
from lotdesk.streaming.common import read_batches, read_table_stream, run_available, write_batch
from lotdesk.streaming.validate import CHECK_SCHEMA, run_file_checks

STORED_SCHEMA = (
    "feed string, snapshot_date date, file_path string, file_modified timestamp, auction_id string, organisation string, "
    "location string, deadline date, reserve_price string, emd string, category string, source string"
)


def _store_feed(spark: SparkSession, data_dir: str, root: str, feed) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumns({"feed": F.lit(feed.name), "snapshot_date": snapshot_date_of("file_path")})
        listing = conform(feed, keyed, DEFAULT_AS_OF, carry=("feed", "snapshot_date", "file_path", "file_modified"))
        stored = listing.drop("days_until_submission")
        write_batch(stored, f"{root}/rows/{feed.name}", batch_id, partition_by=("snapshot_date",))

    run_available(read_table_stream(spark, data_dir, feed.table), handle, f"{root}/_checkpoints/{feed.name}")


def newest_versions(checks: DataFrame) -> DataFrame:
    """The check of each file's newest version; of equal times the one checked last."""
    checked = F.struct(*[c for c in checks.columns if c != "batch_id"])
    order = F.struct("modified_at", F.col("batch_id").cast("bigint"))
    return checks.groupBy("file_path").agg(F.max_by(checked, order).alias("newest")).select("newest.*")


def rows_of_newest_versions(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of each file's newest version, which may have none.

    A file's versions are told apart by modification time, both of the rows and of
    the file listing. Only file metadata is grouped.
    """
    listed = files.select("file_path", F.col("modified_at").alias("file_modified"))
    newest = rows.select("file_path", "file_modified").union(listed).groupBy("file_path").agg(F.max("file_modified").alias("file_modified"))
    return rows.join(newest, ["file_path", "file_modified"], "left_semi")


def publish_latest(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """The latest combined view from the stored file checks and conformed rows.

    The newest day of each feed comes from the file checks (one row per file);
    stored rows are partitioned by snapshot date, so only that day's partitions
    are read, and feeds with a failing file are left out.
    """
    checks = newest_versions(read_batches(spark, f"{root}/checks", CHECK_SCHEMA))
    eligible = checks.where(F.col("feed").isNotNull() & (F.col("snapshot_date") <= F.lit(as_of)))
    newest = eligible.withColumn("_newest", F.max("snapshot_date").over(Window.partitionBy("feed"))).where(
        F.col("snapshot_date") == F.col("_newest")
    )
    chosen = {r.feed: r for r in newest.groupBy("feed", "snapshot_date").agg(F.count("problem").alias("problems")).collect()}
    frames = []
    for f in FEEDS:
        if f.name in chosen and not chosen[f.name].problems:
            day = chosen[f.name].snapshot_date
            stored = read_batches(spark, f"{root}/rows/{f.name}", STORED_SCHEMA)
            landed = rows_of_days(f, stored.where(F.col("snapshot_date") == F.lit(day)), [day])
            frames.append(rows_of_newest_versions(landed, checks.where(F.col("snapshot_date") == F.lit(day))))
    if not frames:
        return spark.createDataFrame([], LISTING_SCHEMA)
    rows = frames[0]
    for frame in frames[1:]:
        rows = rows.unionByName(frame)
    return rows.withColumn("days_until_submission", days_until("deadline", as_of)).select(*LISTING_COLUMNS)


def ingest_snapshots_stream(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, state_root: str | None = None
) -> DataFrame:
    """Run the landing streams to the end of available input and return the latest combined view."""
    root = state_root or new_work_dir(spark, "ingest")
    run_file_checks(spark, data_dir, root)
    for feed in FEEDS:
        _store_feed(spark, data_dir, root, feed)
    return publish_latest(spark, root, as_of)
