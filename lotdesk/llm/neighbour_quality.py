"""Quality classifier: labelled neighbours vote in a latent-semantic space.

A text's terms are its hashed four-character sequences, which tell what it says,
and how it is written: pairs of neighbouring character kinds (letters, capitals,
digits, each mark of punctuation and so on) and counts of repeated words. Both
work in any script. The labelled sample spans the space by a truncated singular
value decomposition. Its latent vectors
go to every executor, each document is compared with all of them by blocked
cosine products, and the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Marks of punctuation that are kinds of their own.
_MARKS = b".,!?%$&*#|-:;\"'()/<>{}=_@\\+~"
_KINDS = 6 + len(_MARKS)
_KIND = np.full(256, 1, np.int64)  # small letters, and all bytes of letters beyond ASCII
_KIND[:128] = 0  # any other character
_KIND[ord("a") : ord("z") + 1] = 1
_KIND[ord("A") : ord("Z") + 1] = 2
_KIND[ord("0") : ord("9") + 1] = 3
_KIND[ord(" ")] = 4
_KIND[ord("\n")] = 5
_KIND[list(_MARKS)] = np.arange(6, _KINDS)
_STYLE = _KINDS * _KINDS + 2
_SEQUENCE = 4
_HASH_BITS = 12
TERMS = _STYLE + (1 << _HASH_BITS)


def sequence_counts(text: str) -> np.ndarray:
    """How often each hash of four neighbouring characters occurs, in small letters and with single blanks."""
    signs = np.frombuffer(f" {text} ".lower().encode("utf-32-le", errors="replace"), np.uint32)
    hashed = np.zeros(max(0, len(signs) - _SEQUENCE + 1), np.uint32)
    for at in range(_SEQUENCE):
        hashed *= np.uint32(0x01000193)
        hashed += signs[at : at + len(hashed)]
    hashed *= np.uint32(0x9E3779B1)
    return np.bincount(hashed >> np.uint32(32 - _HASH_BITS), minlength=1 << _HASH_BITS)


def terms(text: str) -> np.ndarray:
    """Square roots of the shares of all terms; zeros for a text without words."""
    counts = np.zeros(TERMS, np.float32)
    words = text.split()
    if words:
        kinds = _KIND[np.frombuffer(text.encode(errors="replace"), np.uint8)]
        pairs = np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=_STYLE)
        counts[:_STYLE] = pairs / max(1, pairs.sum())
        counts[_STYLE - 2] = sum(map(eq, words, words[1:])) / len(words)
        counts[_STYLE - 1] = max(0.0, 1 - len(set(words)) / len(words) - 0.4)
        sequences = sequence_counts(" ".join(words))
        counts[_STYLE:] = sequences / max(1, sequences.sum())
    return np.sqrt(counts)


@dataclass(frozen=True)
class NeighbourModel:
    """Projection into the latent space, the labelled latent vectors and their labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: list[str]) -> np.ndarray:
        """Weighted share of label 1 among the nearest labelled texts; 0 for texts without words."""
        found = np.stack([terms(t) for t in texts])
        latent = found @ self.projection
        length = np.linalg.norm(latent, axis=1, keepdims=True)
        cosine = (latent / np.maximum(length, 1e-12)) @ self.vectors.T
        near = np.argpartition(-cosine, self.neighbours - 1, axis=1)[:, : self.neighbours]
        weight = np.clip(np.take_along_axis(cosine, near, axis=1), 1e-3, 1) ** 8
        voted = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
        return np.where(length[:, 0] > 0, np.clip(voted, 0, 1), 0.0)


def latent_axes(found: np.ndarray, dimensions: int, rounds: int = 6) -> np.ndarray:
    """The leading right singular vectors of ``found`` as columns, by subspace iteration."""
    axes = np.random.default_rng(0).standard_normal((found.shape[1], min(dimensions + 16, *found.shape)), np.float32)
    for _ in range(rounds):
        axes, _ = np.linalg.qr(found.T @ (found @ axes))
    _, sizes, turned = np.linalg.svd(found @ axes, full_matrices=False)
    return (axes @ turned.T)[:, :dimensions][:, sizes[:dimensions] > 1e-5 * sizes[0]]


def fit(labelled: DataFrame, sample: int = 4096, dimensions: int = 96, neighbours: int = 15) -> NeighbourModel | None:
    """Learn from about ``sample`` rows (key, text, label) chosen by a hash of their key.

    Rows with null labels are left out. Without any labelled text there is no model.
    """
    usable = labelled.where("label is not null")
    share = min(1.0, sample / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(t.as_py() or "").astype(np.float16).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], names=["label", "terms"])

    rows = chosen.select(F.col("label").cast("double"), "text").mapInArrow(described, "label double, terms binary").toArrow()
    if not rows.num_rows:
        return None
    found = np.stack([np.frombuffer(t.as_py(), np.float16) for t in rows.column("terms")]).astype(np.float32)
    if not found.any():
        return None
    projection = latent_axes(found, dimensions)
    latent = found @ projection
    length = np.linalg.norm(latent, axis=1)
    used = length > 0
    return NeighbourModel(projection, latent[used] / length[used, None], rows.column("label").to_numpy()[used], min(neighbours, int(used.sum())))


def score_quality(documents: DataFrame, model: NeighbourModel | None, column: str = "score") -> DataFrame:
    """Add ``column`` (0 to 1, higher: label 1 likelier) to all columns of ``documents``.

    Whole texts are read. Null, empty and blank texts score 0; without a model
    every score is 0.5.
    """
    if model is None:
        return documents.withColumn(column, F.lit(0.5))
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                scores = sent.value.scores([t.as_py() or "" for t in part.column("text")])
                columns = [c for n, c in zip(part.schema.names, part.columns) if n != column]
                names = [n for n in part.schema.names if n != column]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(scores, pa.float64())], names=[*names, column])

    return documents.mapInArrow(score, documents.drop(column).withColumn(column, F.lit(0.0)).schema)
