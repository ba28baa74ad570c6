"""Search for benchmark items inside documents, small edits included.

A random walk turns a sequence of words into another one in which few edits leave few
differing positions (the CGK embedding: each step copies the current word, and a hash of
step and word says whether to move on).  Sampling some positions of the walk then
works as a locality-sensitive hash for edit distance.  Item-sized windows of the documents
that fall into a bucket with an item, in any of several repetitions, are compared with it
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.textbytes import TO_LOWER, PrefixHash, Words, flat, mix, slices

#: Edited words that a copy of an item may have, as a share of the item's words.
EDITS = 0.1
#: Walks, and sampled positions of each.  A copy with one edit in ten words meets its item
#: in one of them with a probability above 0.95, a verbatim copy in all.
WALKS, SAMPLES = 32, 3
#: Items compared in one pass over the documents; their index takes some megabytes.
PASS_ITEMS = 20_000

_rng = np.random.default_rng(7)


class Level(NamedTuple):
    """Items of ``size`` to ``2 * size - 1`` words, and their buckets."""
    size: int
    grams: int      # windows of three words that any edited copy keeps
    longest: int    # words of the longest copy
    keys: np.ndarray
    items: np.ndarray


class ItemIndex(NamedTuple):
    ids: list
    words: list[np.ndarray]
    grams: np.ndarray
    levels: list[Level]


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, Words]:
    data, offsets = flat(column)
    data = TO_LOWER[data]
    words = Words(data, offsets)
    return PrefixHash(data).spans(words.start, words.end), words


def _grams(words: np.ndarray) -> np.ndarray:
    return mix(words[:-2] + mix(words[1:-1] + mix(words[2:]))) if len(words) > 2 else words[:0]


def walk_keys(words: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """The bucket of each sequence ``words[start:end]`` in each walk (a column each)."""
    steps = size * 3 // 2
    rng = np.random.default_rng(size)
    padded = np.append(words, np.uint64(0))
    keys = np.empty((len(start), WALKS), np.uint64)
    for turn in range(WALKS):
        moves = rng.integers(0, 1 << 63, steps, np.uint64) * np.uint64(2) + np.uint64(1)
        sampled = set(rng.choice(steps, min(SAMPLES, steps), replace=False).tolist())
        at, key = start.copy(), np.full(len(start), turn + 1, np.uint64)
        for step in range(max(sampled) + 1):
            word = padded[np.where(at < end, at, len(words))]
            if step in sampled:
                key = mix(key ^ (word + np.uint64(step)))
            at += (word * moves[step] >> np.uint64(63)).astype(np.int64)
        keys[:, turn] = key
    return keys


def allowed_edits(words: int) -> int:
    return int(words * EDITS)


def index_items(ids: Sequence, texts: Sequence[str | None]) -> ItemIndex:
    """Items of at least three words; shorter ones say too little to search for."""
    hashes, words = _word_hashes(pa.array(texts, pa.string()))
    count = np.diff(words.first)
    levels = []
    for size in sorted({1 << int(n).bit_length() - 1 for n in count if n > 2}):
        some = np.flatnonzero((count >= max(size, 3)) & (count < 2 * size))
        keys = walk_keys(hashes, words.first[some], words.first[some + 1], size)
        item = np.repeat(some, WALKS)
        order = np.argsort(keys.ravel(), kind="stable")
        kept = min(int(n) - 2 - 3 * allowed_edits(n) for n in count[some])
        levels.append(Level(size, max(1, kept), int(max(n + allowed_edits(n) for n in count[some])),
                            keys.ravel()[order], item[order]))
    lists = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    grams = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(_grams, lists)]))
    return ItemIndex(list(ids), lists, grams, levels)


def best_copy(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """(edits, start, end) of the part of ``text`` that takes the fewest inserted, dropped or
    changed words to become ``item``; the earliest end among equals."""
    # Costs and starts share one number, so that the smallest cost comes first.
    base = len(text) + 1
    row, step = np.arange(base, dtype=np.int64), np.arange(base) * base
    for word in item:
        nxt = np.minimum(row + base, np.append(row[0] + base, row[:-1] + (text != word) * base))
        row = np.minimum.accumulate(nxt - step) + step
    end = int(np.argmin(row // base))
    return int(row[end] // base), int(row[end] % base), end


def find_items(column: pa.Array, index: ItemIndex) -> list[tuple[int, int, int, int, int]]:
    """(text, item, edits, first byte, end byte) of the best copy of each item in each text."""
    hashes, words = _word_hashes(column)
    if len(hashes) < 3 or not len(index.grams):
        return []
    doc = words.documents()
    gram = _grams(hashes)
    near = np.minimum(np.searchsorted(index.grams, gram), len(index.grams) - 1)
    hit = (index.grams[near] == gram) & (doc[:-2] == doc[2:])
    if not hit.any():
        return []
    hits = np.concatenate([[0], np.cumsum(hit), [hit.sum()] * 2])
    last = words.first[doc + 1]
    pairs: set[tuple[int, int, int]] = set()
    for level in index.levels:
        # A window that shares too few word triples with all items can't be a copy.
        stop = np.minimum(np.arange(len(hashes)) + level.longest, last)
        start = np.flatnonzero(hits[stop] - hits[:-1] >= level.grams)
        for part in np.array_split(start, len(start) // 20_000 + 1):
            keys = walk_keys(hashes, part, last[part], level.size)
            begin, end = (np.searchsorted(level.keys, keys, side=s) for s in ("left", "right"))
            for row, turn in zip(*np.nonzero(end > begin)):
                for item in level.items[begin[row, turn] : end[row, turn]]:
                    pairs.add((int(doc[part[row]]), int(item), int(part[row])))
    # Neighbouring windows that met the same item are compared with it as one stretch.
    stretches: list[list[int]] = []
    for text, item, at in sorted(pairs):
        if stretches and stretches[-1][:2] == [text, item] and at - stretches[-1][3] <= len(index.words[item]):
            stretches[-1][3] = at
        else:
            stretches.append([text, item, at, at])
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for text, item, at, to in stretches:
        wanted = index.words[item]
        most = allowed_edits(len(wanted))
        begin = max(at - most, int(words.first[text]))
        edits, a, b = best_copy(wanted, hashes[begin : min(to + len(wanted) + 2 * most, int(last[at]))])
        if edits <= most and ((text, item) not in best or edits < best[text, item][0]):
            best[text, item] = edits, begin + a, begin + b
    offset = flat(column)[1]
    return [(text, item, edits, int(words.start[a] - offset[text]), int(words.end[b - 1] - offset[text]))
            for (text, item), (edits, a, b) in best.items()]


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for part in slices(batches, "text"):
            found = find_items(part.column("text"), index)
            text, item, *numbers = zip(*found) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text, pa.int64())),
                 pa.array([index.ids[i] for i in item], pa.int64()),
                 *(pa.array(x, pa.int64()) for x in numbers)],
                ["doc_id", "item_id", "edits", "start", "end"])
    return run


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Copies of benchmark ``items`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    One row for each document and item found in it: ``doc_id``, ``item_id``, ``edits`` (words
    inserted, dropped or changed, at most a tenth of the item's) and the bytes ``start``
    to ``end`` of the best copy.  Case of A-Z and the kind of white space don't count.

    Items go to the tasks 20,000 at a time, each time against all documents, so the index in a
    task has a fixed bound.  Null and empty texts contain nothing, and items of fewer than
    three words are in nothing.  Other columns are ignored; repeated rows are each found."""
    items = items.select(F.col("item_id").cast("bigint"), "text").filter("text IS NOT NULL")
    passes = -(-items.count() // PASS_ITEMS) or 1
    docs, found = docs.select(F.col("doc_id").cast("bigint"), "text"), None
    for turn in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).collect()
        index = index_items([r["item_id"] for r in rows], [r["text"] for r in rows])
        shared = docs.sparkSession.sparkContext.broadcast(index)
        some = docs.mapInArrow(_search(shared),
                               "doc_id bigint, item_id bigint, edits bigint, start bigint, end bigint")
        found = some if found is None else found.unionByName(some)
    return found


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
