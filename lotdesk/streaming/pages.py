"""Extract records from captured pages as they arrive; emit a crawl's records once the crawl is complete.

One streaming query reads the pages. Each batch is parsed (the HTML is dropped
after parsing) and staged by crawl day, and a progress row per crawl notes how many
pages came and when the last was captured. A crawl is complete when a capture
``quiet`` later than its last page has been seen, of any crawl, or when the
caller says that the input has ended. Its staged pages are then turned into
records with the batch crawl operators.

Pages may land at any moment. If more of an emitted crawl arrive, the crawl is
emitted again with all its pages, and readers take each crawl's fullest emission.
So every record counts once, across stops and restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotdesk.functions import html as H
from lotdesk.operators import crawl, extract
from lotdesk.session import new_work_dir
from lotdesk.streaming.common import read_batches, read_table_stream, run_available, write_batch

RECORD_SCHEMA = "source string, crawl_id bigint, page_no int, record_no int, record string"
PROGRESS_SCHEMA = "crawl_id bigint, crawl_date date, pages bigint, last_capture timestamp"
EMITTED_SCHEMA = "crawl_id bigint, crawl_date date, pages bigint"
QUIET = dt.timedelta(hours=6)


def _json(*cols: str):
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def crawl_records(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of complete crawls as ``source, crawl_id, page_no, record_no, record``, and set-aside rows."""
    truncated = crawl.truncate_crawls(parsed)
    bank_rows, wide = crawl.bank_e_rows(parsed, truncated)
    cards, _ = crawl.albion_cards(parsed, truncated)
    web3 = crawl.web3_records(parsed, truncated)
    records = (
        bank_rows.select(
            F.lit("bank_e").alias("source"), "crawl_id", "page_no", F.col("row_no").alias("record_no"),
            _json(*[f"c{i}" for i in range(crawl.BANK_E_WIDTH)]).alias("record"),
        )
        .unionByName(
            cards.select(
                F.lit("albion").alias("source"), "crawl_id", "page_no", F.col("card_no").alias("record_no"),
                _json(*H.CARD_FIELDS).alias("record"),
            )
        )
        .unionByName(
            web3.select(
                F.lit("web3").alias("source"), "crawl_id", "page_no", F.col("link_no").alias("record_no"),
                _json(*[n for n, _ in H.DETAIL_LABELS]).alias("record"),
            )
        )
    )
    return records, wide


def _complete_crawls(spark: SparkSession, root: str, tag: str, quiet: dt.timedelta, ended: bool) -> DataFrame:
    """Crawls (crawl_id, crawl_date, pages) that are complete and have pages no other batch emitted."""
    progress = read_batches(spark, f"{root}/progress", PROGRESS_SCHEMA)
    crawls = progress.groupBy("crawl_id", "crawl_date").agg(F.sum("pages").alias("pages"), F.max("last_capture").alias("last_capture"))
    clock = progress.select(F.max("last_capture")).first()[0]
    if not ended:
        crawls = crawls.where(F.col("last_capture") <= F.lit(clock - quiet if clock else None))
    emitted = read_batches(spark, f"{root}/emitted", EMITTED_SCHEMA).where(F.col("batch_id") != tag)
    done = emitted.groupBy("crawl_id").agg(F.max("pages").alias("emitted_pages"))
    return crawls.join(done, "crawl_id", "left").where("pages > coalesce(emitted_pages, 0)").select("crawl_id", "crawl_date", "pages")


def _emit(spark: SparkSession, root: str, tag: str, quiet: dt.timedelta, ended: bool = False) -> None:
    """Write the records of all crawls that are complete by now, however many."""
    write_batch(_complete_crawls(spark, root, tag, quiet, ended), f"{root}/completed", tag)
    completed = read_batches(spark, f"{root}/completed", EMITTED_SCHEMA).where(F.col("batch_id") == tag).drop("batch_id")
    days = [r.crawl_date for r in completed.select("crawl_date").distinct().collect()]
    if not days:
        return
    staged = read_batches(spark, f"{root}/staged", extract.PARSED_SCHEMA).drop("batch_id")
    # Pages are staged by day, so only the completed crawls' days are read.
    pages = staged.where(F.col("crawl_date").isin(days)).join(completed.select("crawl_id"), "crawl_id", "left_semi")
    records, wide = crawl_records(pages)
    write_batch(records, f"{root}/records", tag)
    write_batch(wide, f"{root}/quarantine", tag)
    write_batch(completed, f"{root}/emitted", tag)


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """The records of every emitted crawl, from the emission with the most pages."""
    emitted = read_batches(spark, f"{root}/emitted", EMITTED_SCHEMA)
    fullest = emitted.groupBy("crawl_id").agg(F.max_by("batch_id", "pages").alias("batch_id"))
    records = read_batches(spark, f"{root}/records", RECORD_SCHEMA)
    return records.join(fullest, ["crawl_id", "batch_id"], "left_semi").select("source", "crawl_id", "page_no", "record_no", "record")


def stream_extract_pages(
    spark: SparkSession,
    data_dir: str,
    state_root: str | None = None,
    quiet: dt.timedelta = QUIET,
    max_files_per_batch: int | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Run page extraction over all pages available now and return every record emitted so far.

    A stop is not the end of the input: crawls that are still open wait for a
    later run. Only ``end_of_input`` says that the capture is over; then those
    crawls are complete too and are flushed.
    """
    root = state_root or new_work_dir(spark, "page_records")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(extract.parse_pages(batch), f"{root}/staged", batch_id, ("crawl_date",))
        own = read_batches(spark, f"{root}/staged", extract.PARSED_SCHEMA).where(F.col("batch_id") == str(batch_id))
        arrived = own.groupBy("crawl_id", "crawl_date").agg(F.count("*").alias("pages"), F.max("captured_at").alias("last_capture"))
        write_batch(arrived, f"{root}/progress", batch_id)
        _emit(spark, root, f"batch-{batch_id}", quiet)

    run_available(read_table_stream(spark, data_dir, "captured_pages", max_files_per_batch), handle, f"{root}/_checkpoints/pages")
    if end_of_input:
        last = read_batches(spark, f"{root}/progress", PROGRESS_SCHEMA).select(F.max(F.col("batch_id").cast("bigint"))).first()[0]
        # Tagged with the last batch, so a restart that brought new pages flushes again while a rerun finds it done.
        _emit(spark, root, f"end-{last}", quiet, ended=True)
    return read_records(spark, root)
