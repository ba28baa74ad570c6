"""Spelling variants of the words of a corpus, found with a pair dictionary of trie nodes.

The vocabulary is read as a trie from its first letters and as another one from its
last letters, and the nodes of both are numbered.  A word cut at any place is then a
pair of integers: the node of what stands before the cut and the node of what stands
after it.  Leaving one letter out gives such a pair too.  Two words that differ by one
replaced letter agree in the pair that leaves it out; a word with one letter more
agrees, without that letter, with a cut of the shorter word.  So all neighbours at a
distance of one come from grouping pairs of integers, and no others do.

Both tries are numbered in a sorted scan whose tasks each hold one range of words.  A
prefix that reaches over the end of a range is numbered beforehand, from the first and
last word of each range, which are all that the driver sees.

A group holds words that differ in one given letter, so an alphabet bounds its size.
Counts and the most frequent neighbour come from aggregates over the group, never from
pairs of its members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.textbytes import TO_LOWER, Words, flat, slices, spelled
from skein.session import cut_lineage

#: Bytes of text whose words are counted at once.
COUNTED_BYTES = 1 << 22
#: Distinct words that a task holds before it hands them on.
HELD_WORDS = 1 << 19
#: A range of words has this many numbers for its words and nodes.
RANGE_BITS = 40

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = True


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to A-Z, a-z or U+00C0 to U+00FF.

    The latter are the two-byte characters that begin with C3."""
    lead = data == 0xC3
    solid = _IS_LETTER[data] | lead
    solid[1:] |= lead[:-1]
    return solid


def _merged(tables: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(tables).group_by("word").aggregate([("n", "sum")])
    return table.select(["word", "n_sum"]).rename_columns(["word", "n"])


def _count(least_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for part in slices(batches, "text", COUNTED_BYTES):
            data, offsets = flat(part.column("text"))
            data = TO_LOWER[data]
            solid = letters(data)
            found = spelled(data, solid, Words(data, offsets, solid))
            found = found.filter(pc.greater_equal(pc.utf8_length(found), least_length))
            counts = pc.value_counts(found)
            held.append(pa.table({"word": counts.field("values"), "n": counts.field("counts")}))
            if sum(map(len, held)) > 2 * HELD_WORDS:
                held = [_merged(held)]
                if len(held[0]) > HELD_WORDS:
                    yield from held.pop().to_batches()
        if held:
            yield from _merged(held).to_batches()
    return run


def _common(a: str, b: str) -> int:
    """How many letters the two words begin with in common."""
    n = min(len(a), len(b))
    return n if a[:n] == b[:n] else next(i for i in range(n) if a[i] != b[i])


def _trie(words: DataFrame, key) -> tuple[DataFrame, dict[str, int]]:
    """``words`` dealt out by ranges of ``key``, and the numbers of trie nodes that
    more than one range has a part of."""
    dealt = cut_lineage(words.withColumn("key", key).repartitionByRange("key")
                        .withColumn("range", F.spark_partition_id()))
    edges = sorted(dealt.groupBy("range").agg(F.min("key"), F.max("key")).collect())
    shared = {"": 0}
    for (_, _, last), (_, first, _) in zip(edges, edges[1:]):
        for end in range(1, _common(last, first) + 1):
            shared.setdefault(first[:end], len(shared))
    return dealt.repartition("range").sortWithinPartitions("range", "key"), shared


def _nodes(batches: Iterator[pa.RecordBatch], shared: dict[str, int]) \
        -> Iterator[tuple[pa.RecordBatch, list[int], list[list[int]]]]:
    """Each batch with numbers for its words, in the order of their keys, and with the
    trie nodes on the way to each of them, the root included."""
    current, before, path, words, free = None, "", [0], 0, 0
    for batch in batches:
        numbers, paths = [], []
        for part, key in zip(batch.column("range").to_pylist(), batch.column("key").to_pylist()):
            if part != current:
                current, before, path = part, "", [0]
                words = free = (part + 1) << RANGE_BITS
            depth = _common(before, key)
            path = path[: depth + 1]
            is_shared = path[-1] < 1 << RANGE_BITS
            for end in range(depth + 1, len(key) + 1):
                node = shared.get(key[:end]) if is_shared else None
                if node is None:
                    is_shared, node, free = False, free, free + 1
                path.append(node)
            numbers.append(words)
            paths.append(path)
            words, before = words + 1, key
        yield batch, numbers, paths


def _with_heads(shared: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, numbers, paths in _nodes(batches, shared):
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), batch.column("word"), batch.column("n"),
                 pa.array(paths, pa.list_(pa.int64()))], ["id", "word", "n", "heads"])
    return run


def _pairs(shared: dict[str, int]):
    """The pairs of nodes of each word: ``left_out`` is 0 for the whole word at a cut,
    1 for a letter left out, and 2 if that letter is the first of a run of equal ones.

    Leaving out any letter of such a run gives the same word, which must count once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, paths in _nodes(batches, shared):
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                head, tail, left_out, size = [], [], [], []
                for word, before, after in zip(part.column("word").to_pylist(), part.column("heads").to_pylist(),
                                               paths[at:]):
                    after = after[::-1]
                    head += before
                    tail += after
                    left_out += [0] * len(before)
                    head += before[:-1]
                    tail += after[1:]
                    left_out += [1 + (a != b) for a, b in zip(word, " " + word)]
                    size.append(2 * len(word) + 1)
                rows = np.repeat(np.arange(part.num_rows), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(head, pa.int64()), pa.array(tail, pa.int64()), pa.array(left_out, pa.int8()),
                     part.column("id").take(pa.array(rows)), part.column("n").take(pa.array(rows))],
                    ["head", "tail", "left_out", "id", "n"])
    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row of a group with others in it: how many neighbours it has there, and
    the most frequent one.  Rows come sorted by their pair of nodes."""
    held: list[pa.RecordBatch] = []
    for batch in (*batches, None):
        if batch is not None and not batch.num_rows:
            continue
        ready = held + ([batch] if batch is not None else [])
        if not ready:
            return
        table = pa.concat_batches(ready)
        head, tail, left_out, word, n = (x.to_numpy() for x in table.columns)
        start = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])]))
        if batch is not None:  # The last group may go on in the next batch.
            held = [table.slice(start[-1])]
        size = np.diff(np.append(start, len(head)))[: len(start) - (batch is not None)]
        rows = np.repeat(size > 1, size).nonzero()[0]
        size = size[size > 1]
        if not len(size):
            continue
        group = np.repeat(np.arange(len(size)), size)
        left_out, word, n = left_out[rows], word[rows], n[rows]
        # Letters left out come first, by frequency; the whole word, if there is one, last.
        order = np.lexsort((word, -n, left_out == 0, group))
        left_out, word, n = left_out[order], word[order], n[order]
        first = np.concatenate([[0], np.cumsum(size)[:-1]])
        last, place = first + size - 1, np.arange(len(word))
        replaced, longer = np.add.reduceat(left_out > 0, first, dtype=np.int64), \
            np.add.reduceat(left_out == 2, first, dtype=np.int64)
        best_longer = np.minimum.reduceat(np.where(left_out == 2, place, len(word)), first)
        whole = np.where(left_out[last] == 0, last, -1)

        is_whole = left_out == 0
        shorter = np.where(left_out == 2, whole[group], -1)
        near = np.where(is_whole, longer[group], replaced[group] - 1 + (shorter >= 0))
        other = np.where(place == first[group], first[group] + 1, first[group])
        other = np.where(is_whole, best_longer[group], np.where(replaced[group] > 1, other, shorter))
        found = near > 0
        near, other, shorter = near[found], other[found], shorter[found]
        ahead = (shorter >= 0) & ((n[shorter] > n[other]) | (n[shorter] == n[other]) & (word[shorter] < word[other]))
        other = np.where(ahead, shorter, other)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (word[found], near, n[other], word[other])],
                                         ["id", "near", "best_n", "best_id"])


def count_words(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """(``word``, ``n``) for every word of ``text`` with at least ``least_length``
    letters: runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case."""
    return (docs.select("text").mapInArrow(_count(least_length), "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def near_words(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All ``words`` (``word``, ``n``; each word once) with an ``id`` that grows in
    code-point order; and for each id with neighbours, words that differ by one inserted,
    deleted or replaced letter, their number ``n_near`` and the most frequent one as
    ``best`` (``n``, ``id``), the first in code-point order among equals."""
    def tagged(frame: DataFrame, key, run: Callable, schema: str) -> DataFrame:
        dealt, shared = _trie(frame, key)
        return dealt.mapInArrow(run(shared), schema)

    words = cut_lineage(tagged(words, F.col("word"), _with_heads,
                               "id bigint, word string, n bigint, heads array<bigint>"))
    pairs = tagged(words, F.reverse("word"), _pairs,
                   "head bigint, tail bigint, left_out tinyint, id bigint, n bigint")

    near = (pairs.repartition("head", "tail").sortWithinPartitions("head", "tail")
            .mapInArrow(_neighbours, "id bigint, near bigint, best_n bigint, best_id bigint")
            .groupBy("id").agg(F.sum("near").alias("n_near"),
                               F.max(F.struct("best_n", -F.col("best_id"))).alias("best")))
    return words.select("id", "word", "n"), near.select(
        "id", "n_near", F.struct(F.col("best.best_n").alias("n"), (-F.col("best.col2")).alias("id")).alias("best"))


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2,
                      times: int = 10) -> DataFrame:
    """Group the words of ``docs`` (``text``) under their usual spelling.

    Gives a row for each word of at least ``least_length`` letters that occurs
    ``least_count`` times: ``word``; ``form``, its most frequent neighbour at a distance
    of one letter if that occurs at least ``times`` as often, else null; ``root``, where
    forms followed from word to word end; ``n``, ``n_near`` (neighbours) and ``form_n``.

    Null and empty texts have no words, repeated rows count each time, other columns are
    ignored, and an empty table gives an empty result.
    """
    words, near = near_words(count_words(docs, least_length).filter(F.col("n") >= least_count))
    found = cut_lineage(words.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(F.col("best.n") >= times * F.col("n"), F.col("best")).alias("form")))
    # Each form is more frequent than its word, so that steps end; every round doubles them.
    steps = cut_lineage(found.filter("form IS NOT NULL").select("id", F.col("form.id").alias("root")))
    while True:
        further = steps.select(F.col("id").alias("root"), F.col("root").alias("next"))
        steps = cut_lineage(steps.join(further, "root", "left")
                            .select("id", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")))
        if steps.filter("moved").isEmpty():
            break
        steps = steps.drop("moved")
    name = words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    form = words.select(F.col("id").alias("form_id"), F.col("word").alias("form_word"))
    return (found.join(steps.select("id", "root"), "id", "left").join(name, "root", "left")
            .withColumn("form_id", F.col("form.id")).join(form, "form_id", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"),
                    "n", "n_near", F.col("form.n").alias("form_n")))
