"""Writers: raw snapshot partitions, the combined table, CSV exports and attachments.

All writes are append-only (see ``lotdesk.sources.versions``): the cumulative
datasets gain a ``run`` partition and readers take the newest run, so a rerun
supersedes exactly the partitions it rewrites and leaves every other day (and
folder) as it was. One-off outputs go to new paths and refuse to replace
anything that exists.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotdesk.feeds import DISPLAY_NAMES, LISTING_COLUMNS, LISTING_SCHEMA
from lotdesk.functions.display import coerce_days, to_display
from lotdesk.functions.names import folder_of
from lotdesk.sources.versions import RUN_COLUMN, committed, is_dir, matching_paths, new_run_id, newest_runs

# CSV dialect of exported listings: header row, doubled quotes, no trimming,
# null as an empty field and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def store(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and read it back with the same columns."""
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_raw_snapshots(snapshots: DataFrame, root: str, run_id: str | None = None) -> str:
    """Store landed records under ``feed=/snapshot_date=/run=`` with their folder; returns the run id.

    A rerun, or a file relanded for one folder and day, adds a newer run holding
    just those rows; ``read_raw_snapshots`` keeps the newest run of every
    (feed, day, folder), so the other folders of that day stay as they were. Rows
    that carry a ``run`` of their own keep it.
    """
    run_id = run_id or new_run_id()
    run = F.col(RUN_COLUMN) if RUN_COLUMN in snapshots.columns else F.lit(run_id)
    out = snapshots.withColumns({"folder": folder_of("file_path"), RUN_COLUMN: run})
    # Range partitioning on the layout columns plus a row hash keeps each small
    # (feed, day, folder) in one writer task and splits a hot one over several
    # tasks; the split is deterministic, so a retry repeats it.
    clustered = out.repartitionByRange("feed", "snapshot_date", "folder", F.xxhash64("file_path", "record"))
    # Every landed record is kept for good, so it is stored with the stronger codec.
    clustered.write.mode("append").option("compression", "zstd").partitionBy("feed", "snapshot_date", RUN_COLUMN).parquet(root)
    return run_id


def read_raw_runs(spark: SparkSession, root: str) -> DataFrame:
    """The stored snapshots of every run."""
    schema = "file_path string, record string, feed string, snapshot_date date, folder string, run string"
    return spark.read.schema(schema).parquet(root)


def read_raw_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The stored snapshots, newest run of each (feed, day, folder)."""
    return newest_runs(read_raw_runs(spark, root), ["feed", "snapshot_date", "folder"]).select("feed", "snapshot_date", "file_path", "record")


def write_combined(listings: DataFrame, root: str, as_of: dt.date, run_id: str | None = None) -> str:
    """Write the typed combined table for ``as_of`` and its display-form CSV export.

    The typed table gains a new run for that day (``read_combined`` takes the
    newest); the CSV goes to ``exports/<run>/combined_auctions_YYYYMMDD.csv``,
    whose path is returned, so each export holds the day's rows once.
    """
    run_id = run_id or new_run_id()
    typed = listings.withColumns({"as_of": F.lit(as_of), RUN_COLUMN: F.lit(run_id)})
    typed.write.mode("append").partitionBy("as_of", RUN_COLUMN).parquet(f"{root}/combined")
    csv_path = f"{root}/exports/{run_id}/combined_auctions_{as_of:%Y%m%d}.csv"
    stored = listings.sparkSession.read.schema(LISTING_SCHEMA).parquet(f"{root}/combined/as_of={as_of}/{RUN_COLUMN}={run_id}")
    export_csv(stored, csv_path)
    return csv_path


def read_combined(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """The typed combined table written for ``as_of`` by its newest run."""
    stored = spark.read.schema(f"{LISTING_SCHEMA}, as_of date, run string").parquet(f"{root}/combined")
    return newest_runs(stored.where(F.col("as_of") == F.lit(as_of)), ["as_of"]).drop("as_of")


def write_daily_tables(tables: DataFrame, root: str) -> DataFrame:
    """Write the typed combined table of every ``combined_date`` in one job and return what was written.

    Each day gains a new run beside its earlier ones, as in ``write_combined``;
    days without rows, and days not in ``tables``, stay as they were.
    """
    run_id = new_run_id()
    typed = tables.withColumnsRenamed({"combined_date": "as_of"}).withColumn(RUN_COLUMN, F.lit(run_id))
    # A row hash splits a large day over several writers, and a retry repeats the split.
    spread = typed.repartitionByRange("as_of", F.xxhash64(*LISTING_COLUMNS))
    spread.write.mode("append").partitionBy("as_of", RUN_COLUMN).parquet(f"{root}/combined")
    stored = tables.sparkSession.read.schema(f"{LISTING_SCHEMA}, as_of date, run string").parquet(f"{root}/combined")
    return stored.where(F.col(RUN_COLUMN) == run_id).select(F.col("as_of").alias("combined_date"), *LISTING_COLUMNS)


def display_frame(listings: DataFrame) -> DataFrame:
    """Display form with the display column names, in column order."""
    shown = to_display(listings)
    return shown.select(*[F.col(c).alias(n) for c, n in zip(LISTING_COLUMNS, DISPLAY_NAMES)])


def export_csv(listings: DataFrame, path: str, single_file: bool = False) -> None:
    """Export listings (typed, or already in display form) as CSV with display headers."""
    frame = display_frame(listings) if "deadline" in listings.columns else listings
    if single_file:
        frame = frame.coalesce(1)
    frame.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_display_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported listings CSV back into typed columns.

    Dates are ``DD-MM-YYYY`` (``-`` is null); day texts are read as numbers and
    cut to integers (``3`` and ``3.0`` give 3, anything else null); empty fields
    are null, quoted or not.
    """
    schema = ", ".join(f"`{n}` string" for n in DISPLAY_NAMES)
    raw = spark.read.options(**CSV_OPTIONS, multiLine="true").schema(schema).csv(path)
    texts = raw.select(*[F.nullif(F.col(f"`{n}`"), F.lit("")).alias(c) for n, c in zip(DISPLAY_NAMES, LISTING_COLUMNS)])
    return texts.withColumns(
        {
            "deadline": F.try_to_date(F.nullif(F.col("deadline"), F.lit("-")), "dd-MM-yyyy"),
            "days_until_submission": coerce_days("days_until_submission"),
        }
    ).select(*LISTING_COLUMNS)


def newest_combined(spark: SparkSession, folder: str) -> tuple[str, dt.date]:
    """Path and date of the exported table whose file name carries the greatest date.

    Tables lie in ``folder`` itself or where ``write_combined`` leaves them below
    it; of several for one day the newest run counts. An export that was cut short
    is left aside. Raises ``FileNotFoundError`` when there is no combined table.
    """
    name = "combined_auctions_*.csv"
    found = matching_paths(spark, f"{folder}/{name}") + matching_paths(spark, f"{folder}/exports/*/{name}")
    dated = [(m[1], i, path) for i, path in enumerate(found) if (m := re.search(r"/combined_auctions_([0-9]{8})\.csv$", path))]
    for day, _, path in sorted(dated, reverse=True):
        if not is_dir(spark, path) or committed(spark, path):
            return path, dt.datetime.strptime(day, "%Y%m%d").date()
    raise FileNotFoundError(f"{folder} holds no combined table")


def open_newest_combined(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the newest exported table, with the date in its name as ``combined_date``.

    Raises ``FileNotFoundError`` when the folder holds no combined table and
    ``ValueError`` when the table has no days column.
    """
    path, day = newest_combined(spark, folder)
    if DISPLAY_NAMES[-1] not in spark.read.options(**CSV_OPTIONS).csv(path).columns:
        raise ValueError(f"{path} has no column {DISPLAY_NAMES[-1]}")
    return read_display_csv(spark, path).select(F.lit(day).alias("combined_date"), *LISTING_COLUMNS)


def write_attachments(rows: DataFrame, root: str, by: tuple[str, ...] = ("subscription_id",), dealt: bool = False) -> None:
    """One display-form CSV attachment for each value of ``by`` (``subscription_id=<id>/``), by ascending days.

    Attachments repeat the due listings for every subscriber and outgrow all other
    outputs, so they are stored compressed (``.csv.gz``). Rows that are ``dealt``
    already lie in partitions by attachment and days and are not shuffled again.
    """
    # Range partitioning (ties broken by id) spreads one busy subscription over
    # several files that are ordered among themselves.
    keys = (*by, "days_until_submission", "auction_id")
    ordered = (rows if dealt else rows.repartitionByRange(*keys)).sortWithinPartitions(*keys)
    shown = to_display(ordered).select(*by, *[F.col(c).alias(n) for c, n in zip(LISTING_COLUMNS, DISPLAY_NAMES)])
    shown.write.mode("errorifexists").options(**CSV_OPTIONS, compression="gzip").partitionBy(*by).csv(root)
