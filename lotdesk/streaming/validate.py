"""Check each landed file as it arrives: feed, snapshot date and header; quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotdesk.operators.snapshots import classify_files, header_problems
from lotdesk.session import new_work_dir
from lotdesk.streaming.common import read_batches, read_table_stream, run_available, write_batch

CHECK_SCHEMA = (
    "file_path string, modified_at timestamp, feed string, snapshot_date date, status string, missing array<string>, problem string"
)


def check_files(files: DataFrame) -> DataFrame:
    """Per landed file: ``ignored`` (not a feed file), ``empty`` (no header), ``missing column`` or ``ok``.

    ``missing`` lists the feed's needed header names absent from the header;
    ``problem`` is the reason a feed file cannot load (also too few fields).
    """
    checked = header_problems(classify_files(files))
    empty = F.col("header").isNull() | (F.col("header") == "")
    status = (
        F.when(F.col("feed").isNull(), "ignored")
        .when(empty, "empty")
        .when(F.size("missing") > 0, "missing column")
        .otherwise("ok")
    )
    return checked.select(
        "file_path",
        "modified_at",
        "feed",
        "snapshot_date",
        status.alias("status"),
        F.when(status == "missing column", F.col("missing")).otherwise(F.array().cast("array<string>")).alias("missing"),
        F.when(F.col("feed").isNotNull(), F.col("problem")).alias("problem"),
    )


def run_file_checks(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Stream landed_files through ``check_files`` into ``root/checks`` and ``root/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = check_files(batch).persist()
        write_batch(checked, f"{root}/checks", batch_id)
        write_batch(checked.where("status != 'ok' or problem is not null"), f"{root}/quarantine", batch_id)
        checked.unpersist()

    run_available(read_table_stream(spark, data_dir, "landed_files"), handle, f"{root}/_checkpoints/files")
    return read_batches(spark, f"{root}/checks", CHECK_SCHEMA)


def validate_landed_files_stream(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Checks of every landed file so far; pass the same ``state_root`` to resume after a stop."""
    root = state_root or new_work_dir(spark, "landed_file_checks")
    return run_file_checks(spark, data_dir, root).select("file_path", "feed", "snapshot_date", "status", "missing")
