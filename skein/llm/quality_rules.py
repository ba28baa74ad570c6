"""Rule-based quality filter whose limits follow each language and source.

Fixed limits on symbols or repetition suit one kind of text and wreck another.
Here every group of documents gives its own: mergeable quantile sketches describe
what is usual in it, and a document goes when it lies far outside.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.textbytes import PrefixHash, Words, flat, mix, slices
from skein.session import cut_lineage

MIN_WORDS = 50
#: With so many documents, a group's own limits weigh as much as those of the level above.
HALF_WEIGHT = 200
#: Each measure with the least distance between a group's upper quartile and its limit.
MEASURES = {"symbols": 0.05, "repeats": 0.15, "lines": 0.15, "capitals": 0.1, "marks": 0.1}
#: Distances between the quartiles that a limit lies above the upper one.
FENCE = 4.0

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!?:;@^_=+~/\\")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]


def _repeated(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them are not the first."""
    coded = pa.array(key).dictionary_encode()
    group = coded.indices.to_numpy()
    first = np.empty(len(coded.dictionary), np.int64)
    first[group[::-1]] = np.arange(len(group))[::-1]
    return np.bincount(group, minlength=1)[group] > 1, first[group] != np.arange(len(group))


def count_features(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text: words (runs of other than ASCII white space) and
    their characters, symbols, lines with a word that repeat an earlier one, words in
    windows of three that occur twice or more, ASCII capitals and marks."""
    data, offsets = flat(column)
    words, hashed = Words(data, offsets), PrefixHash(data)
    n = len(offsets) - 1

    def total(flags: np.ndarray, at: np.ndarray = offsets) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, words.start, 1)
    np.add.at(inside, words.end, -1)
    solid = np.cumsum(inside[:-1]) > 0

    breaks = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))[: len(line_start)]
    line_end = line_end - (data[line_end - 1] == 10 if len(line_end) else 0)
    line_end = np.maximum(line_end, line_start)
    line_doc = np.searchsorted(offsets, line_start, side="right") - 1
    worded = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line = hashed.spans(line_start, line_end) ^ mix(line_doc.astype(np.uint64) + np.uint64(1))
    _, later = _repeated(line)

    doc = words.documents()
    word = hashed.spans(words.start, words.end)
    covered = np.zeros(len(word), bool)
    if len(word) > 2:
        window = mix(word[:-2] + mix(word[1:-1] + mix(word[2:]))) ^ mix(doc[:-2].astype(np.uint64))
        whole = np.flatnonzero(doc[:-2] == doc[2:])
        again = whole[_repeated(window[whole])[0]]
        for i in range(3):
            covered[again + i] = True
    return {"n_words": np.diff(words.first), "word_chars": total(solid & ((data & 0xC0) != 0x80)),
            "n_symbols": total(_SYMBOL[data]),
            "n_dup_lines": np.bincount(line_doc[later & worded], minlength=n),
            "n_repeat_words": total(covered, words.first), "n_capitals": total(_CAPITAL[data]),
            "n_marks": total(_MARK[data])}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        counts = count_features(part.column("text"))
        yield pa.RecordBatch.from_arrays(
            [*(part.column(c) for c in ("doc_id", "lang", "source")),
             *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)], ["doc_id", "lang", "source", *COUNTS])


def shares() -> dict[str, Column]:
    """What the limits apply to: counts as shares of a text's words or characters."""
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return {"symbols": F.col("n_symbols") / chars, "repeats": F.col("n_repeat_words") / words,
            "lines": F.col("n_dup_lines") * 10 / words, "capitals": F.col("n_capitals") / chars,
            "marks": F.col("n_marks") / chars}


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Upper limits of the measures for each (``lang``, ``source``) of ``measured``.

    One sketch of each measure is built for each group.  Its limits are blended with
    those of its language, and these with those of all documents, both from the same
    sketches merged: the more documents a group has, the more its own limits weigh."""
    own = cut_lineage(measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(k).alias(k) for k in MEASURES]))
    # One row for each level above a group: (lang, null) and (null, null).
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in MEASURES]]

    def limit(name: str, least: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(F.lit(least), FENCE * (high - low))).alias(name)

    def blend(n: str, own: Column, above: Column) -> Column:
        return (F.col(n) * own + HALF_WEIGHT * above) / (F.col(n) + HALF_WEIGHT)

    def limits(sketches: DataFrame, name: str, *keys: Column | str) -> DataFrame:
        return sketches.select(*keys, "n", F.struct(*[limit(*x) for x in MEASURES.items()]).alias(name))

    wide = limits(own.groupBy("lang").agg(*merged), "wide", F.col("lang").alias("_lang"))
    wide = wide.withColumnRenamed("n", "n_wide")
    # A single row, which every group may fall back on.
    whole = limits(own.agg(*merged), "whole", F.lit(1).alias("_one")).drop("n")
    return (limits(own, "own", "lang", "source")
            .join(wide, F.col("lang").eqNullSafe(F.col("_lang")))
            .withColumn("_one", F.lit(1)).join(F.broadcast(whole), "_one")
            .select("lang", "source", F.struct(*[
                blend("n", F.col(f"own.{x}"), blend("n_wide", F.col(f"wide.{x}"), F.col(f"whole.{x}"))).alias(x)
                for x in MEASURES]).alias("limits")))


def filter_by_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each of ``docs`` (``doc_id``, ``text``, ``lang``,
    ``source``).

    ``base_failed`` marks texts of fewer than 50 words, or with more than half of
    their words in repeated windows; the others set the limits of their group and are
    ``kept`` while no measure lies above its limit.

    A null or empty text has no words and fails; null languages and sources are
    groups of their own; other columns are ignored; no rows give no rows."""
    counted = cut_lineage(docs.select("doc_id", "text", "lang", "source").mapInArrow(
        _count, "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in COUNTS)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = counted.withColumns({"base_failed": failed, **shares()})
    limits = adaptive_limits(measured.filter("NOT base_failed")).withColumnsRenamed(
        {"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    usual = F.lit(True)
    for name in MEASURES:
        usual &= F.col(name) <= F.col(f"limits.{name}")
    return (measured.join(limits, same, "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))
            .select("doc_id", *COUNTS, "base_failed", "kept", *MEASURES, "limits"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the adaptive verdict for all documents."""
    judged = filter_by_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept")
