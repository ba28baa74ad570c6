"""Readers and writers for the file formats the jobs meet: delimited text,
headered CSV, manifests naming data files, whole documents, headerless sales
files, covariate files, images, and generic external tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALES_SCHEMA = "store int, dept int, date string, weekly_sales double, is_holiday string"
REQUEST_SCHEMA = "store int, dept int, date string, is_holiday string"
COVARIATE_SCHEMA = ("store int, date string, temperature double, fuel_price double, "
                    "markdown1 double, markdown2 double, markdown3 double, markdown4 double, "
                    "markdown5 double, cpi double, unemployment double, is_holiday string")


def read_delimited(spark: SparkSession, paths: Sequence[str], sep: str = "\t") -> DataFrame:
    """Lines of several text files split on ``sep`` (no quoting); trailing
    empty fields are kept.  Adds the source file path."""
    return spark.read.text(list(paths)).select(
        F.split(F.col("value"), _quote_regex(sep), -1).alias("fields"),
        F.col("_metadata.file_path").alias("source_file"))


def _quote_regex(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred column types."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_manifest(spark: SparkSession, manifest: str, schema: str) -> DataFrame:
    """Read every data file named in a manifest (one path, or a 'train test'
    pair, per line) as one CSV scan.  Only the list of paths, bounded by the
    manifest, reaches the driver."""
    paths = [p for r in spark.read.text(manifest).collect()
             for p in r[0].split() if p.strip()]
    return spark.read.csv(paths, schema=schema).withColumn(
        "source_file", F.col("_metadata.file_path"))


def read_sales(spark: SparkSession, paths: Sequence[str], kind: str = "history") -> DataFrame:
    """Headerless history rows (5 fields) or forecast requests (4 fields)."""
    schema = {"history": SALES_SCHEMA, "requests": REQUEST_SCHEMA}[kind]
    return spark.read.csv(list(paths), schema=schema)


def read_covariates(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """12-field store/week rows; 'NA' is missing; the markdowns also as an array."""
    df = spark.read.csv(list(paths), schema=COVARIATE_SCHEMA, nullValue="NA")
    return df.withColumn("markdowns", F.array(*[f"markdown{i}" for i in range(1, 6)]))


def read_documents(spark: SparkSession, dirs: Sequence[str]) -> DataFrame:
    """One row per file, over one or many folders: (path, text).

    File sources skip zero-length files (they have no splits), so the file
    index's listing, which Spark already keeps on the driver, is left-joined
    to the decoded contents: an empty file gives an empty text."""
    raw = spark.read.format("binaryFile").load(list(dirs))

    def norm(c):
        return F.regexp_replace(c, "^file:/+", "file:/")

    listing = spark.createDataFrame([(p,) for p in raw.inputFiles()], "path string") \
        .select(norm(F.col("path")).alias("path"))
    content = raw.select(norm(F.col("path")).alias("path"),
                         F.decode(F.col("content"), "UTF-8").alias("text"))
    return listing.join(content, "path", "left").select(
        "path", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def read_images(spark: SparkSession, manifest: DataFrame, image_root: str) -> DataFrame:
    """Image bytes joined to a manifest of (path, true_count); paths are
    relative to ``image_root``."""
    files = spark.read.format("binaryFile").load(image_root).select(
        F.col("path").alias("_full"), "content")
    root = image_root.rstrip("/") + "/"
    keyed = files.withColumn("path", F.regexp_replace("_full", r"^.*?" + _quote_regex(root), ""))
    return manifest.join(keyed.drop("_full"), "path", "left")


def write_records(df: DataFrame, path: str) -> str:
    """Lossless typed dump."""
    df.write.mode("overwrite").parquet(path)
    return path


def read_external(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """Scan an external table (for example ``jdbc`` with url and dbtable)."""
    return spark.read.format(fmt).options(**options).load()


def append_external(df: DataFrame, fmt: str, options: dict[str, str]) -> None:
    df.write.format(fmt).options(**options).mode("append").save()


def write_forecast(df: DataFrame, path: str, predicted_col: str = "predicted") -> str:
    """``Id,Weekly_Sales`` file holding predicted rows only, as one file."""
    out = df.filter(F.col(predicted_col)) if predicted_col in df.columns else df
    out.select("Id", "Weekly_Sales").coalesce(1).write.mode("overwrite") \
        .option("header", True).csv(path)
    return path
