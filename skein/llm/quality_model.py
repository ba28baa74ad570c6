"""Quality classifier by compression.

One Zstandard dictionary is built from good and one from bad labelled text.  A text
that shares its habits with the good ones compresses better with theirs; the
difference of both sizes, relative to the size, is turned into a probability.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.textbytes import slices

DICTIONARY_BYTES = 112 << 10
#: Bytes of a text that are compressed at once, so that the dictionary counts throughout.
BLOCK = 2048
LEVEL = 3
#: Labelled documents of each kind that the model learns from, at most.
SAMPLE = 3000


class CompressionModel(NamedTuple):
    """Dictionaries for bad and good text, and the points of the score curve."""
    bad: bytes
    good: bytes
    difference: tuple[float, ...]
    score: tuple[float, ...]


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def size_difference(text: bytes, bad: bytes, good: bytes) -> float:
    """How much smaller ``text`` gets with the good dictionary, from -1 to 1."""
    parts = [text[i : i + BLOCK] for i in range(0, max(1, len(text)), BLOCK)]
    a, b = (sum(len(_compressor(d).compress(p)) for p in parts) for d in (bad, good))
    return (a - b) / (a + b)


def _dictionary(texts: Sequence[bytes]) -> bytes:
    blocks = [t[i : i + BLOCK] for t in texts for i in range(0, len(t), BLOCK)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:  # too few or too small samples
        return b"".join(blocks)[-DICTIONARY_BYTES:] or b"\0" * 8


def fit(good: Sequence[str], bad: Sequence[str]) -> CompressionModel:
    """Build the dictionaries from half of the texts of each kind and the score curve
    from the other half, weighing both kinds by their numbers.

    The curve is the share of good texts among those with a similar difference, made
    to rise throughout by pooling neighbours."""
    halves = [[[x.encode() for x in texts[i::2]] for i in (0, 1)] for texts in (bad, good)]
    bad_dictionary, good_dictionary = (_dictionary(x[0]) for x in halves)
    points = sorted((size_difference(t, bad_dictionary, good_dictionary), label)
                    for label, x in enumerate(halves) for t in (x[1] or x[0]))
    pools: list[list[float]] = []  # difference, share of good, number
    for at in range(0, len(points), 25):
        some = np.array(points[at : at + 25])
        pools.append([*some.mean(axis=0), len(some)])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            (x, p, n), (y, q, m) = pools.pop(-2), pools.pop()
            pools.append([(x * n + y * m) / (n + m), (p * n + q * m) / (n + m), n + m])
    pools = pools or [[0.0, 0.5, 1]]
    # One imagined text of each kind keeps scores off 0 and 1.
    return CompressionModel(bad_dictionary, good_dictionary, tuple(float(x) for x, _, _ in pools),
                            tuple(float((p * n + 1) / (n + 2)) for _, p, n in pools))


def fit_labelled(docs: DataFrame, labels: DataFrame, usable: Column) -> CompressionModel:
    """Learn ``quality`` from labelled documents for which ``usable`` holds.

    A fixed pseudo-random choice of up to 3,000 documents of each kind goes to the
    driver, with whole texts; their number doesn't grow with the corpus."""
    def texts(quality: int) -> DataFrame:
        known = labels.filter(usable & (F.col("quality") == quality)).select("doc_id")
        chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
        return docs.join(F.broadcast(chosen), "doc_id").select(
            F.lit(quality).alias("quality"), F.xxhash64("doc_id").alias("at"),
            F.coalesce("text", F.lit("")).alias("text"))

    kinds: tuple[list[str], list[str]] = ([], [])
    for row in sorted(texts(0).unionByName(texts(1)).collect()):
        kinds[row["quality"]].append(row["text"])
    return fit(kinds[1], kinds[0])


def _score(model: CompressionModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [size_difference((x or "").encode(), model.bad, model.good)
                     for x in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(np.interp(found, model.difference, model.score))],
                [*part.schema.names, "score"])
    return run


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1, higher where ``text`` is likelier good.

    Only the text counts.  Null and empty texts get the score of no difference; an
    input column named ``score`` is replaced."""
    docs = docs.drop("score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_score(model), f"{fields}, score double")


def held_out(name: str = "doc_id") -> Column:
    """A fifth of the documents, by the checksum of their id, that no model learns from."""
    return F.crc32(F.col(name).cast("string")) % 5 == 0


def classify_documents(spark: SparkSession, data_dir: str, least: float = 0.3) -> DataFrame:
    """Quality score of all documents, learned from the labels that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_quality(docs, fit_labelled(docs, labels, ~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))
