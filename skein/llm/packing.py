"""Token sequences of one length with next to no padding.

Documents are cut into full windows and a remainder.  Remainders are combined by
the minimum bin slack rule: a window starts with the longest remainder left, and a
bitset of reachable sums finds the other lengths that fill it most closely.  Only
the number of remainders of each length matters, so one solution is used for as
many windows as the counts allow, and the plan has a few rows for each length,
however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.textbytes import flat, slices
from skein.llm.tokens import TEXT_BYTES, chunk_tokenizer, encode_with_end, tokenizer_path
from skein.session import cut_lineage


def fill_window(counts: Mapping[int, int], room: int) -> dict[int, int]:
    """Lengths, and how often each, whose sum comes closest to ``room`` from below."""
    reach, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            take = min(times, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & ((2 << room) - 1)
            left, times = left - take, times * 2
        if reach >> room & 1:
            break
    at, used = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            used[length] = used.get(length, 0) + take
            at -= length * take
    return used


def window_plan(counts: Mapping[int, int], window: int) -> list[tuple[dict[int, int], int]]:
    """(lengths of one window, number of such windows) until all are placed."""
    left, plan = {k: v for k, v in counts.items() if v}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        pattern = fill_window({k: v for k, v in left.items() if v}, window - longest)
        left[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(left[k] // n for k, n in pattern.items())
        plan.append((pattern, times))
        left = {k: v - times * pattern.get(k, 0) for k, v in left.items()}
        left = {k: v for k, v in left.items() if v}
    return plan


def _cut(path: str, end_id: int, window: int):
    """Pieces of documents, each numbered among those of its length in its task.  Their
    ids take two bytes where the vocabulary allows, else four."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = chunk_tokenizer(path, True), TaskContext.get().partitionId()
        width = 2 if max(tokenizer.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        seen = np.zeros(window + 1, np.int64)
        for part in slices(batches, "text", TEXT_BYTES):
            ids, at = encode_with_end(tokenizer, part.column("text"), end_id)
            total = np.diff(at)
            pieces = -(-total // window)
            doc = np.repeat(np.arange(len(total)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(window, total[doc] - start)
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - np.searchsorted(ranked, ranked)
            nth += seen[length]
            seen += np.bincount(length, minlength=window + 1)
            raw, first = memoryview(ids.astype(f"<u{width}").tobytes()), at[doc] + start
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length),
                 pa.array(total[doc]), pa.array([raw[width * a : width * (a + n)] for a, n in zip(first, length)],
                                                pa.binary()),
                 pa.array(np.full(len(doc), task)), pa.array(nth)],
                ["doc_id", "start", "length", "doc_tokens", "ids", "task", "nth"])
    return run


def _place(plan: list[tuple[dict[int, int], int]], window: int):
    """Sequence and offset of the piece that is ``rank``-th of its length."""
    lines, used, sequence = [], {}, 0
    for pattern, times in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            lines.append((length, used.get(length, 0), count, sequence, offset))
            used[length] = used.get(length, 0) + count * times
            offset += length * count
        sequence += times
    lines.sort()
    length_, rank_, count_, sequence_, offset_ = np.array(lines, np.int64).reshape(-1, 5).T
    base = np.int64(1) << 48
    keys = length_ * base + rank_

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", TEXT_BYTES):
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            line = np.searchsorted(keys, length * base + rank, side="right") - 1
            turn, place = np.divmod(rank - rank_[line], count_[line])
            narrow, ends = flat(batch.column("ids"))[0], np.append(0, np.cumsum(length))
            ids = narrow.view(f"<u{len(narrow) // ends[-1]}").astype("<u4")
            wide = pa.Array.from_buffers(pa.binary(), len(length), [
                None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
            kept = batch.select(["doc_id", "start", "length", "doc_tokens"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, wide, pa.array(sequence_[line] + turn),
                 pa.array(offset_[line] + place * length)],
                [*kept.schema.names, "ids", "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all documents (``doc_id``, ``text``) with their places.

    One row for each piece: ``doc_id``, ``start`` (ids of the document before
    it), ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit token
    ids), ``sequence_id`` and ``offset``.  Every id of every document, and the
    ``end_id`` that closes it, lies in one piece; the pieces of a sequence follow
    each other from offset 0, and what is missing at its end is padding.

    A null or empty text is just its end id.  Repeated rows are packed as often
    as they occur.  Other columns are ignored; no rows give no pieces.
    """
    pieces = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        _cut(tokenizer, end_id, window),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, task bigint, nth bigint"),
        compression="zstd")
    counts = cut_lineage(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")))
    # At most one number for each length up to the window reaches the driver.
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["length", "task"]).select(
        "doc_id", "start", "length", "doc_tokens", "ids", (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(
        _place(window_plan(totals, window), window),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
        "sequence_id bigint, offset bigint")


def pack_all_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each
    piece instead of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    packed = pack_documents(docs, tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
