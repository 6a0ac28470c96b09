"""Near-duplicate embeddings: an exact range join over pivot cells.

Unit vectors within cosine ``c`` lie within the distance sqrt(2 - 2c). Every
vector belongs to the cell of its nearest pivot. A partner in another cell can
only exist if the vector lies within that distance of the border between the two
cells, a bound that follows from the triangle inequality; only then is it copied
there. Each cell compares its own vectors with each other and with its guests,
in blocks of matrix products, and no pair is compared twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lotdesk.llm.components import connected_components
from lotdesk.llm.shared import block_tables, forest, meet, stored


def _units(batch: pa.RecordBatch | pa.Table, kind: str) -> np.ndarray:
    """The vectors of a batch as rows of length one in double precision."""
    vectors = np.stack([np.frombuffer(v.as_py(), kind) for v in batch.column("vector")]).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _checked(vectors: DataFrame, kind: str) -> DataFrame:
    """vec_id, dimension, vector as bytes and a digest of it; the last three null for unusable vectors."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = []
            for value in batch.column("embedding"):
                flat = np.array(value.as_py() or [], np.float64)
                usable = len(flat) and np.isfinite(flat).all() and flat.any()
                raw.append((flat + 0.0).astype(kind).tobytes() if usable else None)
            size = np.dtype(kind).itemsize
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([v and len(v) // size for v in raw], pa.int32()), pa.array(raw, pa.binary()),
                 pa.array([v and hashlib.blake2b(v, digest_size=16).digest() for v in raw], pa.binary())],
                names=["vec_id", "dimension", "vector", "digest"],
            )

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(check, "vec_id long, dimension int, vector binary, digest binary")


def _celled(classes: DataFrame, pivots: np.ndarray, radius: float, kind: str) -> DataFrame:
    """One row per vector and cell that it must be compared in: id, copies, vector, cell, guest."""
    gaps = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            squares = 2 - 2 * _units(batch, kind) @ pivots.T
            home = squares.argmin(axis=1)
            nearest = squares[np.arange(len(home)), home]
            # Distance to the border between the home cell and every other one; equal pivots share a border everywhere.
            border = (squares - nearest[:, None]) / (2 * np.maximum(gaps[home], 1e-12))
            # A pair of cells is joined in the one with the smaller number.
            member = (border <= radius + 1e-9) & (np.arange(len(pivots)) <= home[:, None])
            row, cell = np.nonzero(member)
            taken = batch.select(["id", "copies", "vector"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(cell.astype(np.int32)), pa.array(cell != home[row])], names=["id", "copies", "vector", "cell", "guest"]
            )

    return classes.mapInArrow(place, "id long, copies long, vector binary, cell int, guest boolean")


def _joined(celled: DataFrame, threshold: float, block: int, kind: str) -> DataFrame:
    """Rows (id, links, other) of all cells, as in the comparison of texts."""
    # One row per cell: its numbers of blocks of own vectors and of guests.
    counts = {(r["cell"], r["guest"]): -(-r["count"] // block) for r in celled.groupBy("cell", "guest").count().collect()}
    cells = max((c for c, _ in counts), default=0) + 1
    own = F.array(*[F.lit(counts.get((c, False), 0)) for c in range(cells)])[F.col("cell")]
    guests = F.array(*[F.lit(counts.get((c, True), 0)) for c in range(cells)])[F.col("cell")]
    dealt = F.xxhash64("id")
    rows = celled.where(own > 0).select(
        "id", "copies", "vector", "cell",
        F.when(F.col("guest"), own + F.pmod(dealt, F.greatest(guests, F.lit(1)))).otherwise(F.pmod(dealt, own)).cast("int").alias("own"),
        F.when(F.col("guest"), own).otherwise(own + guests).alias("others"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in block_tables(batches, "cell"):
            low, high = part.column("low")[0].as_py(), part.column("high")[0].as_py()
            placed = part.column("own").to_numpy()
            left, right = np.flatnonzero(placed == low), np.flatnonzero(placed == high)
            if not len(left) or not len(right):
                continue
            ids, copies, units = part.column("id").to_numpy(), part.column("copies").to_numpy(), _units(part, kind)
            single = units.astype(np.float32)
            cosine = single[left] @ single[right].T
            linked = cosine >= np.float32(threshold)
            # Single precision decides all but the closest cases, which are computed again in double.
            close = np.argwhere(np.abs(cosine - np.float32(threshold)) <= 4e-7 * (8 + units.shape[1]))
            for at in range(0, len(close), 1 << 16):
                a, b = close[at : at + (1 << 16)].T
                linked[a, b] = np.einsum("ij,ij->i", units[left[a]], units[right[b]]) >= threshold
            if low == high:
                np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            weigh = lambda table, weights: table.astype(np.float64) @ weights.astype(np.float64)
            sums = [(ids[left], weigh(linked, copies[right]))] + ([] if low == high else [(ids[right], weigh(linked.T, copies[left]))])
            edges = forest(linked, ids[left], ids[right])
            found = np.concatenate([edges[:, 0], *(i for i, _ in sums)])
            links = np.concatenate([np.zeros(len(edges)), *(n for _, n in sums)]).astype(np.int64)
            other = np.r_[edges[:, 1], np.full(len(found) - len(edges), -1)]
            is_edge = np.arange(len(found)) < len(edges)
            keep = is_edge | (links > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[keep]), pa.array(links[keep]), pa.array(other[keep], mask=~is_edge[keep])], names=["id", "links", "other"]
            )

    return meet(rows, "cell").mapInArrow(compare, "id long, links long, other long")


def linked_vectors(vectors: DataFrame, threshold: float = 0.95, pivots: int = 8, block: int = 4096) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors are linked when their cosine in double precision is at least
    ``threshold``. ``n_links`` counts direct links, ``component_id`` is the
    smallest vec_id reachable through links and ``kept`` marks that vector. A
    vector that is null, empty, zero or holds null or non-finite components links
    with nothing; neither do vectors of different length. vec_id must be unique
    and not null; other columns are ignored.
    """
    kind = "<f8" if isinstance(vectors.schema["embedding"].dataType.elementType, DoubleType) else "<f4"
    checked = stored(_checked(vectors, kind), "vectors")
    classes = stored(
        checked.where("digest is not null").groupBy("digest", "dimension")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "vector_classes",
    )
    radius = float(np.sqrt(2 - 2 * threshold))
    compared = None
    for (dimension,) in classes.select("dimension").distinct().collect():
        same = classes.where(F.col("dimension") == dimension)
        chosen = same.orderBy(F.xxhash64("id")).limit(pivots).toArrow()
        part = _joined(_celled(same.select("id", "copies", "vector"), _units(chosen, kind), radius, kind), threshold, block, kind)
        compared = part if compared is None else compared.union(part)
    if compared is None:
        compared = checked.where("false").select(F.col("vec_id").alias("id"), F.col("vec_id").alias("links"), F.col("vec_id").alias("other"))
    compared = stored(compared, "vector_links")
    together = connected_components(compared.where("other is not null").select(F.col("id").alias("src"), F.col("other").alias("dst")))
    links = compared.where("other is null").groupBy("id").agg(F.sum("links").alias("links"))
    merged = classes.join(links, "id", "left").join(together, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    result = checked.select("vec_id", "digest").join(stored(merged, "vector_classes"), "digest", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
