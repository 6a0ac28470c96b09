"""Intermediate tables in the shared working folder, and pairwise work inside groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotdesk.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts lineage, so an executor lost later costs no recomputation, and the
    planner sees the table's real size when it chooses between join methods.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, rows: int) -> DataFrame:
    """Send a stored table to every executor if it has at most ``rows`` rows; a longer one is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def pair_blocks(rows: DataFrame, group: str, key: str, block: int) -> DataFrame:
    """Deal the rows of each group into blocks so that every two rows meet in one task.

    Groups of up to ``block`` rows stay whole; larger ones are split by a hash of
    ``key`` into blocks, and each pair of blocks becomes a task of its own. Rows
    gain ``low`` and ``high`` (the pair of blocks) and ``own`` (the row's block)
    and arrive sorted by group, low and high. Groups of one row are left out.
    """
    sizes = stored(rows.groupBy(group).agg(F.count("*").alias("size")).where("size > 1"), "group_sizes")
    blocks = F.ceil(F.col("size") / block).cast("int")
    return meet(rows.join(sizes, group).select(*rows.columns, F.pmod(F.xxhash64(key), blocks).cast("int").alias("own"), blocks.alias("others")), group)


def meet(rows: DataFrame, group: str) -> DataFrame:
    """Send each row to the tasks in which its block ``own`` meets the first ``others`` blocks of its group."""
    kept = [c for c in rows.columns if c != "others"]
    return (
        rows.select(*kept, F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias("other"))
        .select(*kept, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .repartition(group, "low", "high").sortWithinPartitions(group, "low", "high")
    )


def block_tables(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.Table]:
    """Cut batches sorted by group, low and high into one table per pair of blocks."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in (group, "low", "high")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            if held and last != tuple(keys[:, start]):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = tuple(keys[:, start])
    if held:
        yield pa.Table.from_batches(held)


def forest(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A few links that connect the same rows as the boolean matrix ``links`` does.

    Rows of the matrix stand for the ids ``left``, columns for ``right``. Returns
    pairs of ids, at most one for each id.
    """
    unseen_left, unseen_right = links.any(axis=1), links.any(axis=0)
    found: list[tuple[int, int]] = []
    while unseen_left.any():
        root = int(np.argmax(unseen_left))
        unseen_left[root] = False
        fresh_left = np.array([root])
        while len(fresh_left):
            reached = links[fresh_left] & unseen_right
            fresh_right = np.flatnonzero(reached.any(axis=0))
            found += zip(left[fresh_left[reached[:, fresh_right].argmax(axis=0)]], right[fresh_right])
            unseen_right[fresh_right] = False
            reached = links[:, fresh_right].T & unseen_left
            fresh_left = np.flatnonzero(reached.any(axis=0)) if len(fresh_right) else fresh_right
            if len(fresh_left):
                found += zip(left[fresh_left], right[fresh_right[reached[:, fresh_left].argmax(axis=0)]])
            unseen_left[fresh_left] = False
    return np.array(found, np.int64).reshape(-1, 2)
