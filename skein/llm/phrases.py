"""Phrases whose words stand together more often than they do apart, per language.

Occurrences of phrases of up to four words are counted in counting quotient filters.
The numbers of a phrase's words are packed into one integer, and a permutation that can
be undone spreads these evenly.  Its upper bits, the quotient, only say in which slot of
the filter an entry stands; the rest, the remainder, is stored in full with a counter, so
that counts are exact.  A block of text gives one sorted filter, cut by quotient into
parts.  The parts of all blocks meet by number and are merged like sorted runs.

A window of four words is filed under its first three, so one part knows the counts of
windows and of those three words; pairs have entries of their own.  Which numbers words
have is told to each block for its own words only, and words that are too rare to be in
any phrase that counts have none.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.textbytes import TO_LOWER, Words, flat, mix, slices, spelled
from skein.operators.relational import dense_index
from skein.session import cut_lineage

#: Words of a phrase at most.
LONGEST = 4
#: Bytes of text in a block, and entries that one part of the merged filters is made for.
BLOCK_BYTES, PART_ENTRIES = 1 << 23, 1 << 21
#: The candidates of a language are first ranked in so many shares.
SHARES = 64

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?\n\v\f\r"]] = True
_BLANK = np.zeros(256, bool)
_BLANK[[*b" \t"]] = True

_FACTOR = 0x9E3779B97F4A7C15


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of text of one language as numbers of their own distinct words, from 1; a 0
    stands where a piece ends."""
    for part in slices(batches, "text", BLOCK_BYTES):
        for lang in part.column("lang").unique():
            data, offsets = flat(part.column("text").filter(pa.compute.equal(part.column("lang"), lang)))
            data = TO_LOWER[data]
            ends = _ENDS_PIECE[data]
            solid = ~(ends | _BLANK[data])
            words = Words(data, offsets, solid)
            if not len(words.start):
                continue
            named = spelled(data, solid, words).dictionary_encode()
            number = named.indices.to_numpy().astype(np.int32) + 1
            before = np.concatenate([[0], np.cumsum(ends)])[words.start]
            first = np.concatenate([[True], before[1:] > before[:-1]])
            first[words.first[:-1][words.first[:-1] < len(first)]] = True
            tokens = np.zeros(len(number) + np.count_nonzero(first), np.int32)
            tokens[np.arange(len(number)) + np.cumsum(first)] = number
            times = np.bincount(number)[1:].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().hex]), pa.array([lang.as_py()]), pa.array([tokens.tobytes()], pa.binary()),
                 pa.ListArray.from_arrays([0, len(times)], named.dictionary),
                 pa.ListArray.from_arrays([0, len(times)], pa.array(times))], ["block", "lang", "tokens", "words", "times"])


class Permutation:
    """A bijection of the integers of ``bits`` bits, from shifts and products that can be
    undone; a second number of the caller's may stir it."""

    def __init__(self, bits: int):
        self.bits, self.half, self.mask = bits, np.uint64((bits + 1) // 2), np.uint64((1 << bits) - 1)
        self.factor, self.back = np.uint64(_FACTOR % (1 << bits)), np.uint64(pow(_FACTOR, -1, 1 << bits))

    def apply(self, x: np.ndarray, stir: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = ((x ^ (x >> self.half)) * self.factor) & self.mask
        return x ^ (x >> self.half) ^ (mix(stir + np.uint64(1)) & self.mask)

    def undo(self, x: np.ndarray, stir: np.ndarray) -> np.ndarray:
        x = x ^ (mix(stir + np.uint64(1)) & self.mask)
        x = x ^ (x >> self.half)
        for _ in range(2):
            x = (x * self.back) & self.mask
            x = x ^ (x >> self.half)
        return x


def _pack(values: np.ndarray) -> bytes:
    """Unsigned integers in as many bytes as the largest needs, lowest bytes first."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + planes.tobytes()


def _unpack(data: memoryview, count: int) -> tuple[np.ndarray, memoryview]:
    width = data[0]
    planes = np.zeros((count, 8), np.uint8)
    planes[:, :width] = np.frombuffer(data[1 : 1 + width * count], np.uint8).reshape(width, count).T
    return planes.view(np.uint64)[:, 0], data[1 + width * count :]


def _runs(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    new = np.zeros(len(sorted_columns[0]), bool)
    new[:1] = True
    for x in sorted_columns:
        new[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(new)


def merge(key: np.ndarray, third: np.ndarray, fourth: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Entries in order, equal ones added up."""
    order = np.lexsort((fourth, third, key))
    key, third, fourth = key[order], third[order], fourth[order]
    start = _runs(key, third, fourth)
    times = np.add.reduceat(times[order], start) if len(start) else times
    return key[start], third[start], fourth[start], times


def write_filter(key: np.ndarray, third: np.ndarray, fourth: np.ndarray, times: np.ndarray, bits: int) -> bytes:
    """Sorted entries whose keys have ``bits`` bits as one filter: how many entries each
    slot has, then remainders, the rest of the words, and counters."""
    slots = min(bits, len(key).bit_length())
    rest = np.uint64(bits - slots)
    filled = np.bincount((key >> rest).astype(np.int64), minlength=1 << slots)
    columns = [filled, key & np.uint64((1 << bits - slots) - 1), third, fourth, times]
    return np.array([len(key), slots], np.int64).tobytes() + b"".join(map(_pack, columns))


def read_filter(data: bytes, bits: int) -> tuple[np.ndarray, ...]:
    """The entries of a filter that ``write_filter`` made."""
    count, slots = np.frombuffer(data[:16], np.int64).tolist()
    filled, left = _unpack(memoryview(data)[16:], 1 << slots)
    key = np.repeat(np.arange(1 << slots, dtype=np.uint64), filled.astype(np.int64)) << np.uint64(bits - slots)
    columns = []
    for _ in range(4):
        column, left = _unpack(left, count)
        columns.append(column)
    return key | columns[0], *columns[1:]


def _filters(bits: int, part_bits: int):
    """One filter for each block and part.  A word's number has ``bits`` bits."""
    order, width = Permutation(2 * bits), np.uint64(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x.slice(i, 1) for x in batches for i in range(x.num_rows)):
            tokens = np.frombuffer(batch.column("tokens")[0].as_py(), np.int32)
            known = batch.column("known").flatten()
            at, number = (known.field(i).to_numpy() for i in (0, 1))
            numbers = np.zeros(tokens.max(initial=0) + 1, np.uint64)
            numbers[at + 1] = number
            word = np.concatenate([numbers[tokens], np.zeros(LONGEST - 1, np.uint64)])
            a, b, third, fourth = (word[i : len(word) - LONGEST + 1 + i] for i in range(LONGEST))
            pair = (a > 0) & (b > 0)
            a, b, third, fourth = a[pair], b[pair], third[pair], fourth[pair]
            pair, longer = (a << width) | b, third > 0
            none = np.zeros(len(pair), np.uint64)
            third = np.concatenate([none, third[longer]])
            pair, fourth = np.concatenate([pair, pair[longer]]), np.concatenate([none, fourth[longer]])
            entries = merge(order.apply(pair, third), third, fourth, np.ones(len(pair), np.uint64))
            rest = np.uint64(2 * bits - part_bits)
            part = (entries[0] >> rest).astype(np.int64)
            edges = np.append(_runs(part), len(part))
            filters = []
            for first, last in zip(edges[:-1], edges[1:]):
                key, *others = (x[first:last] for x in entries)
                filters.append(write_filter(key & np.uint64((1 << int(rest)) - 1), *others, int(rest)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[edges[:-1]], pa.int32()), pa.array(filters, pa.binary())], ["part", "filter"])
    return run


def _merged(bits: int, part_bits: int, least: int):
    """Phrases that occur ``least`` times, from all filters of a part."""
    order, rest = Permutation(2 * bits), 2 * bits - part_bits

    def run(table: pa.Table) -> pa.Table:
        high = np.uint64(table.column("part")[0].as_py() << rest)
        read = [read_filter(x.as_py(), rest) for x in table.column("filter")]
        key, third, fourth, times = merge(*(np.concatenate(x) for x in zip(*read)))
        key |= high
        start = _runs(key, third)
        shorter = key[start], third[start], np.zeros(len(start), np.uint64), np.add.reduceat(times, start)
        full = fourth > 0
        key, third, fourth, times = (np.concatenate([x, y[full]])
                                     for x, y in zip(shorter, (key, third, fourth, times)))
        often = times >= least
        key, third, fourth, times = key[often], third[often], fourth[often], times[often]
        pair = order.undo(key, third)
        words = np.stack([pair >> np.uint64(bits), pair & np.uint64((1 << bits) - 1), third, fourth], 1).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum((words > 0).sum(1))]).astype(np.int32)
        return pa.table({"words": pa.ListArray.from_arrays(offsets, words[words > 0]), "f": times.astype(np.int64)})
    return run


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(``lang``, ``n``) with the words of each language; (``id``, ``lang``, ``word``,
    ``f``) for words that occur ``least`` times in it; and (``words``, ``f``) for phrases
    of two to four of them that do, as lists of ids."""
    blocks = cut_lineage(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        _encoded, "block string, lang string, tokens binary, words array<string>, times array<bigint>"), "zstd")
    used = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "times"))).select(
        "block", "lang", F.col("pos").alias("at"), "col.words", "col.times").withColumnRenamed("words", "word")
    totals = blocks.groupBy("lang").agg(
        F.sum(F.aggregate("times", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    frequent = cut_lineage(used.groupBy("lang", "word").agg(F.sum("times").alias("f")).filter(F.col("f") >= least)
                           .withColumn("order", F.monotonically_increasing_id()))
    frequent = cut_lineage(dense_index(frequent, "order").select((F.col("row_index") + 1).alias("id"),
                                                                 "lang", "word", "f"))
    bits = max(2, frequent.count().bit_length())
    if bits > 32:
        raise ValueError("more than 2**32 frequent words")
    entries = 2 * (totals.agg(F.sum("n")).first()[0] or 0)
    part_bits = min(2 * bits - 1, max(1, (entries // PART_ENTRIES).bit_length()))
    known = (used.join(frequent, ["lang", "word"]).groupBy("block")
             .agg(F.collect_list(F.struct("at", "id")).alias("known")))
    phrases = (blocks.select("block", "tokens").join(known, "block")
               .mapInArrow(_filters(bits, part_bits), "part int, filter binary")
               .repartition(1 << part_bits, "part").groupBy("part")
               .applyInArrow(_merged(bits, part_bits, least), "words array<bigint>, f bigint"))
    return totals, frequent, cut_lineage(phrases)


def collocations(docs: DataFrame, least: int = 30, covered_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Words are runs of other than blanks and the marks ``.,;:!?`` or line ends, which also
    end a piece; A-Z count as lower case.  A phrase has two to four words of one piece and
    occurs ``a >= least`` times.  Cut in two parts that occur ``l`` and ``r`` times, it
    scores ``floor(2000000 * a / (l + r))``; its weakest cut counts, the first among
    equals.  Phrases that a longer one covers at least ``covered_percent`` of the time are
    left out.  Gives ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.

    A null language is ``und``.  Null and empty texts have no words, repeated rows count
    each time, other columns are ignored, and an empty table gives an empty result.
    """
    totals, words, phrases = count_phrases(docs, least)
    known = phrases.unionByName(words.select(F.array("id").alias("words"), "f"))
    size = F.size("words")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "words", F.col("f").alias("a"), "cut", F.slice("words", F.lit(1), F.col("cut")).alias("left"),
        F.slice("words", F.col("cut") + 1, size - F.col("cut")).alias("right"))
    parts = (cuts.join(known.select(F.col("words").alias("left"), F.col("f").alias("l")), "left")
             .join(known.select(F.col("words").alias("right"), F.col("f").alias("r")), "right"))
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = (parts.groupBy("words").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "cut", "l", "r"))
                                          .alias("weakest")))
    # What a longer phrase covers is also covered by one that is only a word longer.
    covers = phrases.filter(size > 2).select(
        F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"),
        "f").groupBy("words").agg(F.max("f").alias("longer"))
    kept = weakest.join(covers, "words", "left").filter(
        f"longer IS NULL OR 100 * CAST(longer AS DECIMAL(20, 0)) < {covered_percent} * CAST(a AS DECIMAL(20, 0))")
    named = (kept.select("words", "a", "weakest", F.posexplode("words").alias("at", "id"))
             .join(words.select("id", "lang", "word"), "id").groupBy("words")
             .agg(F.first("lang").alias("lang"), F.first("a").alias("a"), F.first("weakest").alias("weakest"),
                  F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
             .select("lang", F.array_join("spelled.word", " ").alias("phrase"), "a", "weakest.*"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    best = (named.withColumn("share", share)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
            .filter(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
            .filter(F.col("rank") <= top))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
