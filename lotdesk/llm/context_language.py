"""Language identification by prediction by partial matching.

For every language the counts of bytes after each context of up to two bytes
form a context tree. A byte that its longest context has not seen escapes to the
shorter one, at a price that follows from how many different bytes the context
has seen (method C). With the counts frozen after learning, the code length of
any byte in any context is a fixed number, so a text's exact code length under
every language is a sum of table entries. The shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD_CHARACTER = re.compile(r"[^\W\d_]")  # letters, and numbers such as fractions
_STEP = 1 << 20


def _bytes(text: str) -> np.ndarray:
    """The text's bytes in small letters after two line feeds, the context of its start."""
    return np.frombuffer(("\n\n" + text.lower()).encode(errors="replace"), np.uint8)


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each byte after each two-byte context, from counts[first, second, byte].

    A byte unseen in a context costs an escape and its bits in the shorter context,
    from which the bytes seen in the longer one are excluded. So the probabilities
    of all bytes after a context sum to one.
    """
    chances = np.full(len(counts), 1 / len(counts))
    for level in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        seen = level > 0
        total, kinds = level.sum(axis=-1, keepdims=True), seen.sum(axis=-1, keepdims=True)
        left = np.where(seen, 0.0, chances).sum(axis=-1, keepdims=True)
        # Where every byte was seen there is nothing to escape to.
        kinds = np.where(seen.all(axis=-1, keepdims=True), 0, kinds)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        chances = np.where(seen, level / np.maximum(total + kinds, 1), escape * chances / np.maximum(left, 1e-300))
    return -np.log2(chances)


@dataclass(frozen=True)
class LanguageModel:
    """Code lengths of all three-byte windows over the bytes seen in learning."""

    languages: list[str]
    symbol: np.ndarray
    bits: np.ndarray

    def measure(self, text: str) -> np.ndarray:
        """Code length of the whole text in bits, by language."""
        symbols, size = self.symbol[_bytes(text)], int(self.symbol.max()) + 1
        total = np.zeros(len(self.languages))
        for at in range(0, len(symbols) - 2, _STEP):
            part = symbols[at : at + _STEP + 2]
            windows = (part[:-2] * size + part[1:-1]) * size + part[2:]
            total += np.take(self.bits, windows, axis=0).sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str) -> tuple[str, float]:
        """Language and its share of belief; ``und`` and 0 for a text without letters."""
        if not any(found[0].isalpha() for found in _WORD_CHARACTER.finditer(text)):
            return "und", 0.0
        total = self.measure(text)
        best = int(total.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(total[best] - total, -1000.0)).sum())


def fit(labelled: DataFrame, per_language: int = 2000) -> LanguageModel | None:
    """Learn from whole texts of about ``per_language`` rows (key, text, lang) of each language.

    Rows are chosen by a hash of their key; null texts and languages are left
    out. Without any there is no model.
    """
    usable = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 20))
    chosen = F.lit(False)
    for lang, size in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & (chance < int(min(1.0, per_language / size) * (1 << 20))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, dict[int, int]] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                data = _bytes(text.as_py()).astype(np.int64)
                codes, numbers = np.unique((data[:-2] << 16) + (data[1:-1] << 8) + data[2:], return_counts=True)
                own = seen.setdefault(lang, {})
                for code, number in zip(codes.tolist(), numbers.tolist()):
                    own[code] = own.get(code, 0) + number
        for lang, own in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(own), pa.string()), pa.array(list(own), pa.int32()), pa.array(list(own.values()), pa.int64())],
                names=["lang", "code", "n"],
            )

    counted = usable.where(chosen).select("lang", "text").mapInArrow(count, "lang string, code int, n long")
    rows = counted.groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(rows.column("lang").to_pylist()))
    codes = rows.column("code").to_numpy()
    parts = np.stack([codes >> 16, codes >> 8 & 255, codes & 255])
    known = np.unique(parts)
    # Bytes never seen in learning share the last symbol.
    symbol = np.full(256, len(known), np.int64)
    symbol[known] = np.arange(len(known))
    bits = np.empty((len(languages), *[len(known) + 1] * 3), np.float32)
    lang = np.array(rows.column("lang").to_pylist())
    for i, name in enumerate(languages):
        counts = np.zeros(bits.shape[1:])
        mine = lang == name
        counts[tuple(symbol[parts[:, mine]])] = rows.column("n").to_numpy()[mine]
        bits[i] = code_lengths(counts)
    return LanguageModel(languages, symbol, np.ascontiguousarray(bits.reshape(len(languages), -1).T))


def identify_languages(
    documents: DataFrame, model: LanguageModel | None, columns: tuple[str, str] = ("lang_pred", "score")
) -> DataFrame:
    """Add the language and its score (0 to 1) as ``columns`` to those of ``documents``.

    Whole texts are read. A null text or one without a letter is ``und`` with
    score 0, and so is every text when there is no model.
    """
    empty = documents.drop(*columns).withColumns({columns[0]: F.lit("und"), columns[1]: F.lit(0.0)})
    if model is None:
        return empty
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(t.as_py() or "") for t in batch.column("text")]
            names = [n for n in batch.schema.names if n not in columns]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*names, *columns],
            )

    return documents.mapInArrow(identify, empty.schema)
