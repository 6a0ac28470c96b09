"""Snapshot files: which dated exports exist, which is latest, and whether it can load.

These operators work on the listing of landed files (one row per file), never on
the records, so they stay small whatever the data volume; the chosen dates are
then pushed into the record scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotdesk.feeds import FEEDS
from lotdesk.functions.names import file_name_sql
from lotdesk.functions.sqltext import lit


# One landed feed file name: <feed>_auctions_YYYYMMDD.<ext>, case-sensitive.
_FEED_FILE = "^(" + "|".join(f.name for f in FEEDS) + r")_auctions_([0-9]{8})(\.[a-z]+)$"


def _sql_map(values: dict) -> str:
    return "map(" + ", ".join(f"{k}, {v}" for k, v in values.items()) + ")"


def classify_files(landed: DataFrame) -> DataFrame:
    """Adds ``feed`` and ``snapshot_date`` to every landed file; both null for non-feed names.

    A feed file's name is exactly ``<prefix>YYYYMMDD<ext>`` for one feed, with a
    valid date; partial downloads, notes, combined outputs and undated names are
    not feed files.
    """
    name = file_name_sql("file_path")
    regex = lit(_FEED_FILE)
    prefix = f"regexp_extract({name}, {regex}, 1)"
    ext = f"regexp_extract({name}, {regex}, 3)"
    date = f"try_to_date(nullif(regexp_extract({name}, {regex}, 2), ''), 'yyyyMMdd')"
    exts = _sql_map({lit(f.name): lit(f.file_ext) for f in FEEDS})
    ok = f"({ext} = try_element_at({exts}, {prefix}) AND {date} IS NOT NULL)"
    return landed.selectExpr(
        "*", f"CASE WHEN {ok} THEN {prefix} END AS feed", f"CASE WHEN {ok} THEN {date} END AS snapshot_date"
    )


def snapshot_files(landed: DataFrame) -> DataFrame:
    """Feed files of the listing with every listing column kept (header included)."""
    return classify_files(landed).where(F.col("feed").isNotNull())


def list_snapshots(landed: DataFrame) -> DataFrame:
    """Dated snapshot files of every feed: ``feed, file_path, snapshot_date, modified_at, size_bytes``.

    Empty files are listed.
    """
    return snapshot_files(landed).select("feed", "file_path", "snapshot_date", "modified_at", "size_bytes")


def latest_snapshot_files(snapshots: DataFrame, as_of: dt.date, by: str = "name") -> DataFrame:
    """Per feed, every file carrying its latest snapshot date not after ``as_of``.

    ``by="name"`` takes the greatest date in the file names; ``by="mtime"`` the
    date of the most recently modified file (ties: the greater date), which a
    late re-landing of an old day can move backwards. Works on the file listing
    (one row per file), so the per-feed window is over file metadata only.
    """
    eligible = snapshots.where(F.col("snapshot_date") <= F.lit(as_of))
    w = Window.partitionBy("feed")
    if by == "name":
        newest = F.max("snapshot_date").over(w)
    elif by == "mtime":
        newest = F.max_by("snapshot_date", F.struct("modified_at", "snapshot_date")).over(w)
    else:
        raise ValueError(f"by must be 'name' or 'mtime', not {by!r}")
    keep = [c for c in snapshots.columns if c not in ("feed", "snapshot_date", "file_path")]
    return (
        eligible.withColumn("_newest", newest)
        .where(F.col("snapshot_date") == F.col("_newest"))
        .select("feed", "snapshot_date", "file_path", *keep)
    )


def latest_snapshot_by_mtime(snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest snapshot by modification time next to the latest by name date, per feed."""
    eligible = snapshots.where(F.col("snapshot_date") <= F.lit(as_of))
    per_feed = eligible.groupBy("feed").agg(
        F.max("snapshot_date").alias("name_date"),
        F.max_by("snapshot_date", F.struct("modified_at", "snapshot_date")).alias("mtime_date"),
    )
    counts = eligible.groupBy("feed", F.col("snapshot_date").alias("mtime_date")).agg(
        F.count("*").alias("mtime_file_count")
    )
    return per_feed.join(counts, ["feed", "mtime_date"], "left").select(
        "feed",
        "name_date",
        "mtime_date",
        (F.col("mtime_date") != F.col("name_date")).alias("differs"),
        "mtime_file_count",
    )


def header_problems(files: DataFrame) -> DataFrame:
    """Adds ``missing`` (needed header names absent, in the feed's order) and ``problem``.

    ``problem`` is null for a usable header, else ``empty header``,
    ``missing column: <name>`` naming the first absent name, or ``too few header
    fields``. Headers are split on tab for ibbi and on comma otherwise.
    """
    needed = _sql_map({lit(f.name): "array(" + ", ".join(map(lit, f.needed_headers)) + ")" for f in FEEDS})
    min_fields = _sql_map({lit(f.name): str(f.min_header_fields) for f in FEEDS})
    helpers = files.selectExpr(
        "*",
        f"CASE WHEN feed = 'ibbi' THEN split(header, {lit(chr(9))}) ELSE split(header, ',') END AS _fields",
        f"try_element_at({needed}, feed) AS _needed",
        f"try_element_at({min_fields}, feed) AS _min_fields",
        "(header IS NULL OR header = '') AS _empty",
    ).selectExpr("*", "filter(_needed, n -> NOT array_contains(_fields, n)) AS _missing")
    return helpers.selectExpr(
        *[f"`{c}`" for c in files.columns],
        "CASE WHEN _empty THEN CAST(array() AS ARRAY<STRING>) ELSE _missing END AS missing",
        "CASE WHEN _empty THEN 'empty header' "
        "WHEN size(_missing) > 0 THEN concat('missing column: ', get(_missing, 0)) "
        "WHEN size(_fields) < _min_fields THEN 'too few header fields' END AS problem",
    )


def feeds_frame(spark) -> DataFrame:
    """The fixed list of feeds, in source order (a four-row dimension table)."""
    rows = ", ".join(f"({i}, {lit(f.name)})" for i, f in enumerate(FEEDS))
    return spark.sql(f"SELECT * FROM VALUES {rows} AS feeds(feed_rank, feed)")


def feed_status(spark, landed: DataFrame, as_of: dt.date, by: str = "name") -> DataFrame:
    """Per feed: ``loaded``, ``failed`` (a latest file has a bad header) or ``missing`` (no snapshot)."""
    checked = header_problems(latest_snapshot_files(snapshot_files(landed), as_of, by))
    per_feed = checked.groupBy("feed").agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.count("*").alias("files"),
        F.min_by("problem", F.struct(F.col("problem").isNull(), F.col("file_path"))).alias("problem"),
    )
    return (
        feeds_frame(spark)
        .join(per_feed, "feed", "left")
        .select(
            "feed",
            F.when(F.col("files").isNull(), "missing")
            .when(F.col("problem").isNotNull(), "failed")
            .otherwise("loaded")
            .alias("status"),
            F.when(F.col("files").isNull(), "no snapshot").otherwise(F.col("problem")).alias("reason"),
            "snapshot_date",
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        )
    )


def feed_freshness(snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    """Per feed: first and latest date, distinct days, age, largest gap and files dated after ``as_of``."""
    eligible = snapshots.where(F.col("snapshot_date") <= F.lit(as_of))
    days = eligible.select("feed", "snapshot_date").distinct()
    gaps = days.withColumn(
        "gap",
        F.datediff(
            "snapshot_date",
            F.lag("snapshot_date").over(Window.partitionBy("feed").orderBy("snapshot_date")),
        ),
    )
    future = (
        snapshots.where(F.col("snapshot_date") > F.lit(as_of))
        .groupBy("feed")
        .agg(F.count("*").alias("future_files"))
    )
    return (
        gaps.groupBy("feed")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("latest_date"),
            F.count("*").alias("snapshot_days"),
            F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("largest_gap_days"),
        )
        .join(future, "feed", "left")
        .select(
            "feed",
            "first_date",
            "latest_date",
            "snapshot_days",
            F.datediff(F.lit(as_of), F.col("latest_date")).cast("int").alias("age_days"),
            "largest_gap_days",
            F.coalesce("future_files", F.lit(0)).cast("bigint").alias("future_files"),
        )
    )


def feed_status_history(landed: DataFrame) -> DataFrame:
    """Per feed and snapshot day: files, files with a bad header, and whether the day would load.

    ``status`` is ``loaded`` when every file of the day has a usable header and
    ``failed`` otherwise; ``reason`` names the first problem by file path.
    """
    checked = header_problems(snapshot_files(landed))
    return checked.groupBy("feed", "snapshot_date").agg(
        F.count("*").alias("files"),
        F.count("problem").alias("failed_files"),
        F.min_by("problem", F.struct(F.col("problem").isNull(), F.col("file_path"))).alias("reason"),
    ).select(
        "feed",
        "snapshot_date",
        F.when(F.col("failed_files") > 0, "failed").otherwise("loaded").alias("status"),
        "reason",
        "files",
        "failed_files",
    )
