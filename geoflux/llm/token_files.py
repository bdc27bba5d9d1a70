"""Token ids of a corpus as Arrow files of equal-length sequences.

A file is an Arrow IPC file whose batches hold fixed-size lists, so sequence i of a memory-mapped file
is found by its position, without reading or copying anything else:

* ``ids``: the token ids, in the smallest unsigned type that holds the vocabulary;
* ``used``: one bit per id, false only for the padding at the end of a file;
* ``ends``: one bit per id, true for the last id of a document;
* ``documents``: the keys of the documents that end in the sequence.

Files cover consecutive ranges of keys, and documents follow each other in ascending order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoflux.llm import storage, tokens

BATCH_SEQUENCES = 256


def _schema(length: int, kind: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(kind, length)), ("used", pa.list_(pa.bool_(), length)),
                      ("ends", pa.list_(pa.bool_(), length)), ("documents", pa.list_(pa.int64()))])


def _batch(schema: pa.Schema, ids: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """A batch of whole sequences from ids, the positions of documents' last ids and their keys."""
    length = schema.field("ids").type.list_size
    size = -(-len(ids) // length) * length
    padded = np.zeros(size, dtype=ids.dtype)
    padded[:len(ids)] = ids
    last = np.zeros(size, dtype=bool)
    last[ends] = True
    first = np.searchsorted(ends, np.arange(0, size + 1, length))
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(a), length) for a in (padded, np.arange(size) < len(ids), last)]
    return pa.RecordBatch.from_arrays(
        [*lists, pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(keys, pa.int64()))], schema=schema)


def write(documents: DataFrame, folder: str, tokenizer: str, length: int, end_id: int, key: str = "doc_id",
          text: str = "text") -> DataFrame:
    """Write all texts' ids, each followed by ``end_id``, to ``folder``; returns (file, number, ids).

    ``folder`` is a URI that all executors can write to. A task writes one file under a name of its
    attempt and renames it when it is whole, so a repeated task leaves no half file. A null text counts
    as empty and gives the end id alone; an empty table gives no files.
    """
    storage.prepare(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer, 400_000, keep_older=True)
        kind = np.uint16 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
        schema = _schema(length, pa.from_numpy_dtype(kind))
        task = TaskContext.get()
        target, root = fs.FileSystem.from_uri(folder)
        name = f"part-{task.partitionId():06d}.arrow"
        draft = f"{root}/{name}.{task.taskAttemptId()}"
        end, number, writer, total = np.array([end_id], dtype="<u4").tobytes(), task.partitionId(), None, 0
        ids, ends, keys = np.zeros(0, dtype=kind), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        step = BATCH_SEQUENCES * length
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                if writer is None:
                    target.create_dir(root, recursive=True)
                    sink = target.open_output_stream(draft)
                    writer = ipc.new_file(sink, schema)
                rows = batch.slice(start, 500)
                found = [np.frombuffer(x + end, dtype="<u4") for x in encoder.encode(rows.column(1).to_pylist())]
                ends = np.r_[ends, len(ids) + np.cumsum([len(x) for x in found]) - 1]
                ids = np.concatenate([ids, *found], dtype=kind, casting="unsafe")
                keys = np.r_[keys, rows.column(0).to_numpy()]
                while len(ids) >= step:
                    here = int(np.searchsorted(ends, step))
                    writer.write_batch(_batch(schema, ids[:step], ends[:here], keys[:here]))
                    ids, ends, keys, total = ids[step:], ends[here:] - step, keys[here:], total + step
        if writer is None:
            return
        if len(ids):
            writer.write_batch(_batch(schema, ids, ends, keys))
        writer.close()
        sink.close()
        target.move(draft, f"{root}/{name}")
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([number], pa.int64()), pa.array(
            [total + len(ids)], pa.int64())], ["file", "number", "ids"])

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id")
    return storage.cut(rows.mapInArrow(run, "file string, number long, ids long"))


def documents_of(file: ipc.RecordBatchFileReader) -> Iterator[tuple[int, int, np.ndarray]]:
    """(key, position of the first id in the file, ids) of every document in a file, in order."""
    parts: list[np.ndarray] = []
    begun = start = 0
    for i in range(file.num_record_batches):
        batch = file.get_batch(i)
        ids = batch.column("ids").values.to_numpy()
        last = np.flatnonzero(batch.column("ends").values.to_numpy(zero_copy_only=False))
        at = 0
        for key, end in zip(batch.column("documents").values.to_pylist(), (last + 1).tolist()):
            yield key, begun, np.concatenate([*parts, ids[at:end]])
            parts, at, begun = [], end, start + end
        parts.append(ids[at:])
        start += len(ids)


def read(files: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """(key, start, ids): every document of ``files``, as returned by ``write``, read back from ``folder``.

    ``start`` is the number of ids in all documents before it; ``ids`` is binary, little-endian unsigned
    32-bit integers.
    """
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                source, root = fs.FileSystem.from_uri(folder)
                local = isinstance(source, fs.LocalFileSystem)
                with (pa.memory_map(f"{root}/{name}") if local else source.open_input_file(f"{root}/{name}")) as data:
                    rows: list[tuple[int, int, bytes]] = []
                    for id_, start, ids in documents_of(ipc.open_file(data)):
                        rows.append((id_, first + start, ids.astype("<u4").tobytes()))
                        if len(rows) == 1000:
                            yield table(rows)
                            rows = []
                    if rows:
                        yield table(rows)

    def table(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
            zip(*rows), (pa.int64(), pa.int64(), pa.binary()))], [key, "start", "ids"])

    tasks = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(tasks, files.count()), "file").mapInArrow(run, f"`{key}` long, start long, ids binary")


def new_folder(documents: DataFrame) -> str:
    """A folder of its own for one run's files, below the shared folder."""
    base = storage.shared_folder(documents.sparkSession).rstrip("/")
    return f"{base if '://' in base else base.replace('file:', 'file://', 1) if base.startswith('file:') else 'file://' + base}/tokens-{uuid.uuid4().hex}"
