"""Token ids of all documents in Arrow files of equal-length sequences.

The ids of the documents, in ascending ``doc_id`` order and each closed by an end
id, form one long stream. Every file holds a range of documents as record batches
of fixed-size lists: ``ids`` and ``mask`` (false in the padding that closes a
file). All lists have the same length, so sequence *i* of a memory-mapped file is
a slice at a known offset, without copying or decoding. ``doc_ids`` and
``doc_ends`` list the documents that end in a sequence and where.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotdesk.llm.token_ids import encoder as shared_encoder

INDEX = "file_no int, path string, documents long, tokens long"


def _schema(length: int, wide: bool) -> pa.Schema:
    return pa.schema([
        ("ids", pa.list_(pa.uint32() if wide else pa.uint16(), length)),
        ("mask", pa.list_(pa.bool_(), length)),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_ends", pa.list_(pa.int32())),
    ])


class _Sequences:
    """Collects a token stream and writes it as batches of full sequences."""

    def __init__(self, writer: pa.RecordBatchFileWriter, schema: pa.Schema, length: int, batch: int):
        self.writer, self.schema, self.length, self.batch = writer, schema, length, batch
        self.buffer, self.ends, self.tokens = bytearray(), [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.buffer += ids
        self.tokens += len(ids) // 4
        self.ends.append((doc_id, len(self.buffer) // 4))
        full = len(self.buffer) // 4 // self.length
        if full >= self.batch:
            self.write(full)

    def write(self, sequences: int) -> None:
        length, size = self.length, sequences * self.length
        ids = np.zeros(size, self.schema.field("ids").type.value_type.to_pandas_dtype())
        taken = np.frombuffer(bytes(self.buffer[: size * 4]), "<u4")
        ids[: len(taken)] = taken
        del self.buffer[: size * 4]
        here = [e for e in self.ends if e[1] <= size]
        self.ends = [(d, e - size) for d, e in self.ends[len(here):]]
        at = [(end - 1) // length for _, end in here]
        offsets = pa.array(np.searchsorted(at, np.arange(sequences + 1)), pa.int32())
        self.writer.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < len(taken)), length),
            pa.ListArray.from_arrays(offsets, pa.array([d for d, _ in here], pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array([e - a * length for (_, e), a in zip(here, at)], pa.int32())),
        ], schema=self.schema))

    def close(self) -> None:
        if self.buffer:
            self.write(-(-len(self.buffer) // (4 * self.length)))


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, length: int = 2048, batch: int = 64
) -> DataFrame:
    """Write the ids of every ``text`` and return the index of files: file_no, path, documents, tokens.

    ``folder`` is a fresh folder that all executors reach (a path or URI). A null
    text counts as empty, a null doc_id comes first, and equal doc_ids stay
    together in any order. The index is stored beside the files and names only
    those of tasks that succeeded, so a retried task leaves no document twice.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = target = None
        documents = 0
        end = np.array([end_id], "<u4").tobytes()
        for rows in batches:
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text")):
                if target is None:
                    encoder = shared_encoder(tokenizer_file)
                    number = TaskContext.get().partitionId()
                    schema = _schema(length, max(encoder.vocabulary_size, end_id + 1) > 1 << 16)
                    store, root = fs.FileSystem.from_uri(folder)
                    path = f"{root}/{number:06d}-{uuid.uuid4().hex}.arrow"
                    sink = store.open_output_stream(path)
                    writer = pa.ipc.new_file(sink, schema)
                    target = _Sequences(writer, schema, length, batch)
                target.add(doc_id, encoder.encode(text.as_py() or "") + end)
                documents += 1
        if target is not None:
            target.close()
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{"file_no": number, "path": path.rpartition("/")[2], "documents": documents, "tokens": target.tokens}],
                                             schema=pa.schema([("file_no", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return documents.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def open_token_file(folder: str, name: str) -> pa.RecordBatchFileReader:
    """Open one file for random access; a local one is memory-mapped."""
    store, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    return pa.ipc.open_file(pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path))


def read_documents(folder: str, index: DataFrame) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for name, start in zip(rows.column("path").to_pylist(), rows.column("start").to_pylist()):
                reader = open_token_file(folder, name)
                found, crc, count = [], 0, 0
                for i in range(reader.num_record_batches):
                    part = reader.get_batch(i)
                    length = part.schema.field("ids").type.list_size
                    ids = part.column("ids").flatten().to_numpy().astype("<u4").data.cast("B")
                    used = part.column("mask").flatten().true_count
                    at = 0
                    ends = zip(part.column("doc_ids"), part.column("doc_ends"))
                    for k, (docs, stops) in enumerate(ends):
                        for doc_id, stop in zip(docs.as_py(), stops.as_py()):
                            stop += k * length
                            found.append((doc_id, start, count + stop - at, zlib.crc32(ids[4 * at : 4 * stop], crc)))
                            start += count + stop - at
                            at, crc, count = stop, 0, 0
                    crc, count = zlib.crc32(ids[4 * at : 4 * used], crc), count + used - at
                columns = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One small row per file, so one task may order them.
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = index.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    tasks = max(1, index.count())
    return starts.repartition(tasks, "file_no").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
