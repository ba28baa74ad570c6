"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept, as a DataFrame with the
columns of the documents table, and gives those that remain.  The last gives the
pieces of the token sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.decontaminate import find_contamination
from skein.llm.near_duplicates import near_duplicates
from skein.llm.packing import pack_documents
from skein.llm.quality_model import fit_labelled, held_out, score_quality
from skein.llm.repeats import remove_repeats
from skein.llm.tokens import tokenizer_path
from skein.session import cut_lineage

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Documents with a lower probability of good quality go.
LEAST_SCORE = 0.3
#: Documents that share at least this many per cent of their shingles count as copies.
COPY_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that compress like the badly rated ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_quality(docs.select(*COLUMNS), fit_labelled(docs, labels, ~held_out()))
    return scored.filter(F.col("score") >= LEAST_SCORE).select(*COLUMNS)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-copies, keep the document with the smallest id."""
    copies = (near_duplicates(docs, percent=COPY_PERCENT).filter("doc_id <> component_id")
              .select("doc_id").distinct())
    return docs.select(*COLUMNS).join(copies, "doc_id", "left_anti").select(*COLUMNS)


def without_spans(text: str, removed: str) -> Column:
    """The column ``text`` without the byte spans in ``removed``, which are in order.  A character
    that a span covers in part goes whole."""
    data, size = F.col(text).cast("binary"), F.octet_length(text)
    spans = F.arrays_zip(F.concat(F.array(F.lit(0)), F.col(f"{removed}.end")).alias("start"),
                         F.concat(F.col(f"{removed}.start"), F.array(size)).alias("end"))

    def rest_of(span: Column) -> Column:
        start, end = span["start"].cast("int"), span["end"].cast("int")
        # In hexadecimal, bytes within a character begin with 8 to B, and first bytes of longer ones with C to F.
        after = F.hex(F.substring(data, start + 1, F.lit(3)))
        before = F.hex(F.substring(data, F.greatest(end - 3, F.lit(0)) + 1, F.least(end, F.lit(3))))
        first = start + F.length(F.regexp_extract(after, "^(?:[89AB].)*", 0)) / 2
        last = end - F.length(F.regexp_extract(before, "(?:[CD].|E.(?:[89AB].)?|F.(?:[89AB].){0,2})$", 0)) / 2
        length = F.greatest(last - first, F.lit(0)).cast("int")
        return F.substring(data, first.cast("int") + 1, length).cast("string")

    return F.array_join(F.transform(spans, rest_of), "")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(without_spans("text", "removed"))
    return (remove_repeats(docs.select(*COLUMNS)).withColumn("text", text)
            .filter((F.size("removed") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("bigint")).select(*COLUMNS))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = cut_lineage(find_contamination(docs, items).select("doc_id").distinct())
    return docs.select(*COLUMNS).join(leaks, "doc_id", "left_anti").select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2048 ids."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_copies), ("repeats", cut_repeats),
          ("decontamination", drop_leaks), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
