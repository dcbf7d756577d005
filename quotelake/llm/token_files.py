"""Token ids in Arrow files of equal-length sequences, for training loaders that map files into memory.

Documents are sorted by key; each partition becomes one Arrow IPC file, whose record batches hold
``ids`` (a fixed-size list of sequence length), ``mask`` (the same, false where the last sequence is
filled up) and ``documents`` (key and token count of each document that starts in the
sequence). Lists of fixed size let a reader compute where any sequence lies and use it without a copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.encoding import encoder, text_slices
from quotelake.llm.order import kept

_BATCH = 512
FILES = "file string, part int, documents long, tokens long"
DOCUMENTS = "key long, file string, at long, ids binary"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path; Spark writes a local folder as ``file:/...``, Arrow reads ``file:///...``."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def _schema(length: int) -> pa.Schema:
    documents = pa.list_(pa.struct([("key", pa.int64()), ("tokens", pa.int64())]))
    return pa.schema(
        [("ids", pa.list_(pa.uint16(), length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", documents)]
    )


class _Sequences:
    """Collects ids and writes them as record batches of full sequences."""

    def __init__(self, writer: pa.RecordBatchWriter, schema: pa.Schema, length: int):
        self._writer, self._schema, self._length = writer, schema, length
        self._ids: list[np.ndarray] = []
        self._starts: list[tuple[int, int | None, int]] = []
        self._held = self.documents = self.tokens = 0

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self._starts.append((self._held, key, len(ids)))
        self._ids.append(ids)
        self._held += len(ids)
        self.documents += 1
        self.tokens += len(ids)
        if self._held >= _BATCH * self._length:
            self._write(self._held // self._length)

    def close(self) -> None:
        if self._held:
            self._write(-(-self._held // self._length))

    def _write(self, rows: int) -> None:
        ids, size = np.concatenate(self._ids), rows * self._length
        filled = np.zeros(size, np.uint16)
        filled[: min(size, len(ids))] = ids[:size]
        inside = [s for s in self._starts if s[0] < size]
        offsets = np.searchsorted([s[0] for s in inside], np.arange(rows + 1) * self._length).astype(np.int32)
        documents = pa.StructArray.from_arrays(
            [pa.array([s[1] for s in inside], pa.int64()), pa.array([s[2] for s in inside], pa.int64())], ["key", "tokens"]
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(filled), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < len(ids)), self._length),
            pa.ListArray.from_arrays(pa.array(offsets), documents),
        ]
        self._writer.write(pa.RecordBatch.from_arrays(columns, schema=self._schema))
        self._ids, self._held = [ids[size:]], max(0, len(ids) - size)
        self._starts = [(s[0] - size, *s[1:]) for s in self._starts[len(inside) :]]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", length: int = 2048
) -> DataFrame:
    """Write the ids of all ``docs`` to new files in ``folder`` and return one row per file.

    ``part`` orders the files; documents go by ``key`` (a long; nulls first) from file to file.
    Each document ends with ``end_id``, so a null or empty text gives one token; rows with equal keys lie next to each other
    and an empty table gives no files. The folder must be one that all executors reach. Each attempt of a task
    writes a file of its own, and only files of finished tasks are listed. Vocabularies of up
    to 65,536 ids fit.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, schema, part = encoder(tokenizer), _schema(length), TaskContext.get().partitionId()
        slices = text_slices(batches, "text")
        first = next(slices, None)
        if first is None:
            return
        store, root = _located(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{part:06}-{uuid.uuid4().hex[:12]}.arrow"
        with store.open_output_stream(f"{root}/{name}") as sink, pa.ipc.new_file(sink, schema) as writer:
            sequences = _Sequences(writer, schema, length)
            while first is not None:
                for k, ids in zip(first["key"].to_pylist(), encode(first["text"].to_pylist())):
                    wide = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
                    if wide.max() > 0xFFFF:
                        raise ValueError("this vocabulary needs more than 16 bits an id")
                    sequences.add(k, wide.astype(np.uint16))
                first = next(slices, None)
            sequences.close()
        yield pa.RecordBatch.from_pydict(
            {"file": [f"{folder.rstrip('/')}/{name}"], "part": pa.array([part], pa.int32()),
             "documents": [sequences.documents], "tokens": [sequences.tokens]}
        )

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return kept(rows.sort("key").mapInArrow(write, FILES))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document in ``files``: ``key``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids, put together from the sequences they span.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["file"].to_pylist():
                yield from _documents(file)

    # One row per file, so the window and the join stay small.
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = files.select("file", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("base"))
    spread = files.select("file").repartition(max(1, files.count()), "file")
    read_back = spread.mapInArrow(read, DOCUMENTS)
    return read_back.join(F.broadcast(base), "file").select("key", (F.col("base") + F.col("at")).alias("start"), "ids")


def _documents(file: str) -> Iterator[pa.RecordBatch]:
    store, path = _located(file)
    local = isinstance(store, fs.LocalFileSystem)
    with pa.memory_map(path) if local else store.open_input_file(path) as source:
        reader = pa.ipc.open_file(source)
        at, held, waiting = 0, np.empty(0, np.uint16), []
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            ids, mask = batch["ids"].flatten().to_numpy(), batch["mask"].flatten().to_numpy(zero_copy_only=False)
            held = np.concatenate([held, ids[mask]])
            waiting += batch["documents"].flatten().to_pylist()
            out, used, done = [], 0, 0
            for document in waiting:
                stop = used + document["tokens"]
                if stop > len(held):
                    break
                out.append((document["key"], at, held[used:stop].astype("<u4").tobytes()))
                at += document["tokens"]
                used, done = stop, done + 1
            held, waiting = held[used:], waiting[done:]
            if out:
                keys, places, values = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array([file] * len(out)), pa.array(places), pa.array(values, pa.binary())],
                    ["key", "file", "at", "ids"],
                )
