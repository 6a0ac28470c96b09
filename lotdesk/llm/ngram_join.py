"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding.

Every text becomes the set of its word n-grams and a MinHash signature, cut into
bands. Texts that agree in a whole band are candidates; the number of bands and
of rows in a band follows from the wanted recall at the threshold. Candidates are
first linked to groups, then every two texts of a group are compared on their
full n-gram sets. Texts with equal sets are compared once, as a class, so copies
cost nothing and add to the link counts of their partners.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotdesk.llm.components import connected_components
from lotdesk.llm.shared import block_tables, bounded_broadcast, forest, pair_blocks, stored

_BASE = 0x9E3779B97F4A7C15 | 1


def choose_bands(threshold: float, recall: float, hashes: int) -> tuple[int, int]:
    """(bands, rows per band): the most rows for which ``hashes`` values reach ``recall`` at ``threshold``."""
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - threshold**rows) ** bands >= recall:
            return bands, rows
    return hashes, 1


class Shingler:
    """Hashes the word n-grams of a text in a few array operations.

    A polynomial over the text's bytes gives every n-gram the value of its own
    bytes, wherever it stands: sums of byte * base^position between the word
    limits, divided by base^start modulo 2^64.
    """

    def __init__(self, words: int):
        self.words = words
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        powers = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
        self.powers, self.inverse = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))

    def __call__(self, text: str) -> np.ndarray:
        """Sorted distinct 64-bit n-gram hashes; a text of fewer words is one n-gram, one without words none."""
        data = np.frombuffer(" ".join(text.split()).encode(errors="replace"), np.uint8)
        if not len(data):
            return np.empty(0, np.uint64)
        if len(data) >= len(self.powers):
            self._grow(2 * len(data))
        sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)])]
        gaps = np.flatnonzero(data == 32)
        starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(data)]
        width = min(self.words, len(starts))
        starts, ends = starts[: len(starts) - width + 1], ends[width - 1 :]
        value = (sums[ends] - sums[starts]) * self.inverse[starts]
        value ^= value >> np.uint64(31)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        return np.unique(value ^ (value >> np.uint64(29)))


def signatures(documents: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """doc_id, digest of the n-gram set (null without words) and one bucket per band."""
    random = np.random.default_rng(11)
    odd = (random.integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
    shift = random.integers(0, 1 << 32, bands * rows, np.uint32)[:, None]
    mixers = random.integers(0, 1 << 62, (1, rows), np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        numbers = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            digests, buckets = [], []
            for text in batch.column("text"):
                codes = shingle(text.as_py() or "")
                if not len(codes):
                    digests.append(None)
                    buckets.append(None)
                    continue
                folded = (codes >> np.uint64(32)).astype(np.uint32)
                least = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
                for at in range(0, len(folded), 2048):
                    np.minimum(least, (folded[None, at : at + 2048] * odd ^ shift).min(axis=1), out=least)
                value = (least.reshape(bands, rows).astype(np.uint64) * mixers).sum(axis=1)
                value = (value ^ (value >> np.uint64(32))) * np.uint64(_BASE) + numbers
                digests.append(hashlib.blake2b(codes.tobytes(), digest_size=16).digest())
                buckets.append(value.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                names=["doc_id", "digest", "buckets"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, digest binary, buckets array<long>")


def _candidate_groups(classes: DataFrame, broadcast_rows: int) -> DataFrame:
    """Groups of classes (id, component) that share a bucket, directly or through others."""
    placed = classes.select(F.col("class_id").alias("src"), F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("src").alias("dst"), F.count("*").alias("size")).where("size > 1")
    shared = bounded_broadcast(stored(shared.select("bucket", "dst"), "buckets"), broadcast_rows)
    return connected_components(placed.join(shared, "bucket").select("src", "dst"))


def _overlaps(codes: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the n-gram sets ``left`` with the sets ``right``.

    N-grams that many sets share go through matrix products, rare ones through
    the short lists of the sets that hold them.
    """
    owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    _, column, held = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    place_left, place_right = np.full(len(codes), -1), np.full(len(codes), -1)
    place_left[left], place_right[right] = np.arange(len(left)), np.arange(len(right))
    size = np.zeros((len(left), len(right)), np.float32)
    many = held > max(8, len(codes) // 32)
    rare = owner[(held > 1)[column] & ~many[column]]
    lengths = held[(held > 1) & ~many]
    first = np.cumsum(lengths) - lengths
    for n in np.unique(lengths):
        sets = rare[first[lengths == n][:, None] + np.arange(n)]
        for i in range(n):
            rows = place_left[sets[:, i]]
            for j in range(n):
                if i != j:
                    columns = place_right[sets[:, j]]
                    both = (rows >= 0) & (columns >= 0)
                    np.add.at(size.reshape(-1), rows[both] * len(right) + columns[both], 1)
    often = np.flatnonzero(many)
    for at in range(0, len(often), 4096):
        chosen = np.full(len(held), -1)
        chosen[often[at : at + 4096]] = np.arange(len(often[at : at + 4096]))
        inside = chosen[column] >= 0
        table = np.zeros((len(codes), min(4096, len(often) - at)), np.float32)
        table[owner[inside], chosen[column[inside]]] = 1
        size += table[left] @ table[right].T
    return size


def _compare(texts: DataFrame, words: int, threshold: float, block: int) -> DataFrame:
    """Compare all texts of each group: rows (id, links, other), links counted with copies.

    Rows with ``other`` are links that connect the group; rows with ``links``
    hold the number of documents linked to ``id`` in one pair of blocks.
    """
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        for batch in batches:
            sets = pa.array([shingle(t.as_py() or "").tobytes() for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "component", "copies")), sets], names=["id", "component", "copies", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in block_tables(batches, "component"):
            ids, own, copies = (rows.column(c).to_numpy() for c in ("id", "own", "copies"))
            codes = [np.frombuffer(g.as_py(), np.uint64) for g in rows.column("grams")]
            within = rows.column("low")[0] == rows.column("high")[0]
            left = np.flatnonzero(own == rows.column("low")[0].as_py())
            right = np.flatnonzero(own == rows.column("high")[0].as_py())
            if not len(left) or not len(right):
                continue
            sizes = np.array([len(c) for c in codes], np.float32)
            shared = _overlaps(codes, left, right)
            linked = shared >= np.float32(threshold - 1e-6) * (sizes[left][:, None] + sizes[right] - shared)
            if within:
                np.fill_diagonal(linked, False)
            counts = [(ids[left], linked @ copies[right])] + ([] if within else [(ids[right], copies[left] @ linked)])
            edges = forest(linked, ids[left], ids[right])
            found = np.concatenate([edges[:, 0], *(i for i, _ in counts)])
            links = np.concatenate([np.zeros(len(edges), np.int64), *(n for _, n in counts)])
            other = np.r_[edges[:, 1], np.full(len(found) - len(edges), -1)]
            keep = (links > 0) | (np.arange(len(found)) < len(edges))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[keep]), pa.array(links[keep]), pa.array(other[keep], mask=np.arange(len(found))[keep] >= len(edges))],
                names=["id", "links", "other"],
            )

    grams = texts.mapInArrow(shingled, "id long, component long, copies long, grams binary")
    blocks = pair_blocks(grams, "component", "id", block)
    return blocks.mapInArrow(compare, "id long, links long, other long")


def near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.997, hashes: int = 256,
    block: int = 1024, broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """One row per document: doc_id, class_id, n_links.

    Two documents are linked when the Jaccard similarity of their word n-gram
    sets is at least ``threshold``; ``n_links`` counts a document's links and
    ``class_id`` is the smallest doc_id reachable through links. Texts without
    words (null, empty, blank) link with nothing. doc_id must be unique and not
    null; other columns are ignored. ``broadcast_rows`` bounds the lists of
    ids and buckets sent to every executor; longer ones are joined by a shuffle.
    """
    bands, rows = choose_bands(threshold, recall, hashes)
    signed = stored(signatures(documents, words, bands, rows), "signatures")
    classes = stored(
        signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies")), "classes"
    )
    first = bounded_broadcast(classes.select("class_id"), broadcast_rows)
    groups = stored(
        _candidate_groups(signed.join(first, signed["doc_id"] == first["class_id"]).select("class_id", "buckets"), broadcast_rows)
        .join(classes.select(F.col("class_id").alias("id"), "copies"), "id"),
        "groups",
    )
    texts = documents.select(F.col("doc_id").alias("id"), "text").join(bounded_broadcast(groups, broadcast_rows), "id")
    compared = stored(_compare(texts, words, threshold, block), "links")
    together = connected_components(compared.where("other is not null").select(F.col("id").alias("src"), F.col("other").alias("dst")))
    links = compared.where("other is null").groupBy("id").agg(F.sum("links").alias("links"))
    merged = (
        classes.join(links.withColumnRenamed("id", "class_id"), "class_id", "left")
        .join(together.withColumnRenamed("id", "class_id"), "class_id", "left")
        .select("digest", F.coalesce("component", "class_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return signed.select("doc_id", "digest").join(stored(merged, "classes"), "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
