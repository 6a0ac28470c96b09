"""Packing token sequences by reciprocal-capacity classes.

A bin holds ``capacity`` tokens. A piece whose length lies just below
``capacity / k`` belongs to class *k*, and a bin of that class is full with *k*
pieces: no search for a fitting bin is needed, and every worker fills its own
bins. Documents may be cut, so each is cut into pieces that lie close to a class
boundary, the largest first. What is left in unfinished bins at the end of a
task is laid end to end; its last, partial sequence is split into lengths that
are powers of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lotdesk.llm.token_ids import encoder as shared_encoder

PIECES = "doc_id long, start long, length int, ids binary, doc_tokens long, sequence_id long, offset int"


def class_cuts(tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Cut a document of ``tokens`` ids into (length, pieces per bin).

    A rest stays whole when it is at most 1/64 of the capacity shorter than its
    class allows; otherwise the next smaller class size is cut off first.
    """
    while tokens > 0:
        per_bin = max(1, capacity // tokens)
        size = min(tokens, capacity)
        if capacity // per_bin - size > capacity // 64:
            per_bin += 1
            size = capacity // per_bin
        yield size, per_bin
        tokens -= size


def _laid_end_to_end(pieces: list[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Cut (doc_id, start, ids, doc_tokens) pieces into full sequences, then into powers of two."""
    left = sum(len(p[2]) // 4 for p in pieces)
    queue, room, sequence = list(reversed(pieces)), 0, []
    while queue:
        if not room:
            if sequence:
                yield sequence
            room, sequence = (capacity if left >= capacity else 1 << (left.bit_length() - 1)), []
            left -= room
        doc_id, start, ids, total = queue.pop()
        taken = min(room, len(ids) // 4)
        sequence.append((doc_id, start, ids[: 4 * taken], total))
        room -= taken
        if len(ids) > 4 * taken:
            queue.append((doc_id, start + taken, ids[4 * taken :], total))
    if sequence:
        yield sequence


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Tokenize every ``text``, close it with ``end_id`` and pack all ids into sequences.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset in the sequence. Every id lies in exactly one piece. A null text
    counts as empty and still has its end id; repeated rows are packed each;
    other columns are ignored. A task keeps at most its unfinished bins.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 33
        bins: dict[int, list[tuple]] = defaultdict(list)
        rows: list[tuple] = []

        def close(sequence: list[tuple]) -> None:
            nonlocal number
            offset = 0
            for doc_id, start, ids, total in sequence:
                rows.append((doc_id, start, len(ids) // 4, ids, total, number, offset))
                offset += len(ids) // 4
            number += 1

        def packed() -> pa.RecordBatch:
            columns = list(zip(*rows))
            rows.clear()
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int32()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                start, total = 0, len(ids) // 4
                for size, per_bin in class_cuts(total, capacity):
                    bins[per_bin].append((doc_id, start, ids[4 * start : 4 * (start + size)], total))
                    start += size
                    if len(bins[per_bin]) == per_bin:
                        close(bins.pop(per_bin))
                if len(rows) >= 4096:
                    yield packed()
        for sequence in _laid_end_to_end([p for k in sorted(bins) for p in bins[k]], capacity):
            close(sequence)
        if rows:
            yield packed()

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)
