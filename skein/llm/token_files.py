"""Token streams as Arrow files of equal-length sequences.

The ids of all documents follow each other in order of ``doc_id`` and are cut into
sequences of one length.  In a file, sequences and their masks are fixed-size lists,
so a memory-mapped reader gets any sequence as a view of the file, without a copy.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.files import create, locate, read_each
from skein.llm.textbytes import slices
from skein.llm.tokens import TEXT_BYTES, chunk_tokenizer, encode_with_end, tokenizer_path
from skein.session import cut_lineage, work_path

#: Sequences in one record batch of a file.
BATCH = 256


class SequenceWriter:
    """Appends documents to a file of sequences of ``length`` ids.

    Ids take 16 bits where the vocabulary allows.  Each sequence also lists the
    documents that start in it and where; the last one is padded with zeros, which
    its mask marks."""

    def __init__(self, sink, length: int, wide: bool):
        self.length, self.kind = length, np.uint32 if wide else np.uint16
        start = pa.struct([("doc_id", pa.int64()), ("offset", pa.int32())])
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(self.kind), length)),
                                 ("mask", pa.list_(pa.bool_(), length)), ("documents", pa.list_(start))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.held: list[np.ndarray] = []
        self.docs: list[pa.Array] = []
        self.starts: list[np.ndarray] = []
        self.waiting = self.total = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray) -> None:
        """Documents whose ids begin at ``starts`` within ``ids``."""
        self.held.append(ids.astype(self.kind))
        self.docs.append(doc_ids)
        self.starts.append(starts + self.waiting)
        self.waiting += len(ids)
        self.total += len(ids)
        if self.waiting >= BATCH * self.length:
            self._write(self.waiting // self.length)

    def _write(self, rows: int) -> None:
        ids, starts, docs = *map(np.concatenate, (self.held, self.starts)), pa.concat_arrays(self.docs)
        size = rows * self.length
        full = np.zeros(size, self.kind)
        full[: min(size, len(ids))] = ids[:size]
        now = int(np.searchsorted(starts, size))
        row = starts[:now] // self.length
        documents = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()),
            pa.StructArray.from_arrays([docs[:now],
                                        pa.array(starts[:now] % self.length, pa.int32())],
                                       fields=list(self.schema.field("documents").type.value_type)))
        batch = pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(full), self.length),
             pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < len(ids)), self.length),
             documents], schema=self.schema)
        for at in range(0, rows, BATCH):
            self.file.write_batch(batch.slice(at, BATCH))
        self.held, self.docs, self.starts = [ids[size:]], [docs[now:]], [starts[now:] - size]
        self.waiting = len(self.held[0])

    def close(self) -> None:
        if self.waiting:
            self._write(-(-self.waiting // self.length))
        self.file.close()


class SequenceFile:
    """Random access to the sequences of a local file by memory map."""

    def __init__(self, path: str):
        self.reader = pa.ipc.open_file(pa.memory_map(path))

    def __len__(self) -> int:
        whole = self.reader.num_record_batches - 1
        return 0 if whole < 0 else whole * BATCH + self.reader.get_batch(whole).num_rows

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids (a view of the file) and mask of the ``i``-th sequence."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        batch, row = self.reader.get_batch(i // BATCH), i % BATCH
        return batch.column("ids")[row].values.to_numpy(), batch.column("mask")[row].values


def _write(path: str, folder: str, end_id: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, writer, count = chunk_tokenizer(path, False), None, 0
        for part in slices(batches, "text", TEXT_BYTES):
            if writer is None:
                uri, sink = create(folder, ".arrow")
                writer = SequenceWriter(sink, length, tokenizer.tokenizer.get_vocab_size() > 1 << 16)
            ids, at = encode_with_end(tokenizer, part.column("text"), end_id)
            writer.add(part.column("doc_id"), ids, at[:-1])
            count += part.num_rows
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [uri],
                                              "tokens": [writer.total], "documents": [count]})
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      length: int = 2048) -> DataFrame:
    """Write all documents (``doc_id``, ``text``) in ascending order of ``doc_id``.

    Gives one row for each file, in order of ``part``: ``path``, ``tokens`` and
    ``documents`` in it.  A file holds a range of ids of about equal weight.  Null
    and empty texts are just their end id; rows with equal ids stand next to each
    other; no rows give no files.  Other columns are ignored."""
    ordered = docs.select("doc_id", "text").orderBy("doc_id")
    return cut_lineage(ordered.mapInArrow(_write(tokenizer, folder, end_id, length),
                                          "part bigint, path string, tokens bigint, documents bigint"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for listed in batches:
        for part, path in zip(listed.column("part").to_pylist(), listed.column("path").to_pylist()):
            where, name = locate(path)
            with where.open_input_file(name) as source:
                file = pa.ipc.open_file(source)
                doc, start, size, crc, at = None, -1, 0, 0, 0
                for i in range(file.num_record_batches):
                    batch = file.get_batch(i)
                    mask = batch.column("mask").flatten().to_numpy(zero_copy_only=False)
                    ids = batch.column("ids").flatten().to_numpy()[mask].astype("<u4")
                    lists = batch.column("documents")
                    found = lists.flatten()
                    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                    begins = found.field("offset").to_numpy() + row * batch.schema.field("ids").type.list_size
                    rows = []
                    names = found.field("doc_id").to_pylist()
                    for k, (a, b) in enumerate(zip([0, *begins], [*begins, len(ids)])):
                        if k:
                            if start >= 0:
                                rows.append((part, doc, start, size, crc))
                            doc, start, size, crc = names[k - 1], at + int(a), 0, 0
                        size += int(b - a)
                        crc = zlib.crc32(ids[a:b], crc)
                    at += len(ids)
                    if i == file.num_record_batches - 1:
                        rows.append((part, doc, start, size, crc))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 5)],
                        ["part", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """One row for each document in the listed files: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens`` and ``ids_crc32`` of its ids as
    little-endian unsigned 32-bit integers."""
    # One row for each file: the ids before it.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    found = read_each(files.select("part", "path"), _read,
                      "part bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def store_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the tokens of all documents to Arrow files and list the documents as
    read back from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    files = write_token_files(docs, work_path(spark, "tokens"),
                              tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    return read_token_files(files)
