"""Stream sources and exactly-once batch folders shared by the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lotdesk.feeds import FEEDS
from lotdesk.sources.tables import table_path
from lotdesk.sources.versions import child_names, committed, is_dir, path_exists


def exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


# Fixed schemas of the landed tables read as streams: every record column is text.
STREAM_SCHEMAS = {
    **{
        f.table: "file_path string, file_modified timestamp, " + ", ".join(f"{c} string" for c in f.record_columns)
        for f in FEEDS
    },
    "landed_files": "file_path string, modified_at timestamp, size_bytes bigint, header string",
    "captured_pages": (
        "page_id bigint, crawl_id bigint, source string, crawl_date date, page_no int, url string, "
        "html string, captured_at timestamp"
    ),
}


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed Parquet table as a file stream with its fixed schema.

    A table stored as a folder streams its files; a single-file table streams
    from its parent folder restricted to that file name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def write_batch(df: DataFrame, table: str, batch_id, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch below ``table/batch_id=<id>`` so that it counts exactly once.

    Every attempt has a folder of its own. A batch with a committed attempt
    (``_SUCCESS``) is skipped on replay, and readers never open the files of an
    attempt that was cut short. Nothing is deleted.
    """
    batch = f"{table}/batch_id={batch_id}"
    if _committed_attempt(df.sparkSession, batch):
        return
    path = f"{batch}/attempt={uuid.uuid4().hex}"
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _committed_attempt(spark: SparkSession, batch: str) -> str | None:
    return next((f"{batch}/{a}" for a in sorted(child_names(spark, batch)) if committed(spark, f"{batch}/{a}")), None)


def run_available(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """The committed batches of a table with their ``batch_id``.

    Without any, an empty table of ``schema``, or None if no schema is given.
    """
    batches = [f"{table}/{name}" for name in sorted(child_names(spark, table)) if name.startswith("batch_id=")]
    paths = [path for path in (_committed_attempt(spark, b) for b in batches) if path]
    if not paths:
        return spark.createDataFrame([], schema + ", batch_id string") if schema else None
    reader = spark.read.option("basePath", table)
    if schema:
        reader = reader.schema(schema + ", batch_id string")
    return reader.parquet(*paths).drop("attempt")
