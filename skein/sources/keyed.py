"""Keyed tables with insert-or-replace writes.

A keyed table lies in buckets by the hash of its keys.  A write reads and rewrites
only the buckets that its rows fall into, so a small batch costs little however
large the table is.  Each write ends with a small list that names the newest folder
of every bucket: until it is complete, readers see the table as it was, and a write
that broke off leaves no trace in it.  Folders of older versions stay, for readers
that still use them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skein.session import cut_lineage

BUCKETS = 64
VERSION_SCHEMA = "buckets int, columns string, folders map<int, string>"


def stored_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the complete versions of the table, oldest first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/versions")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(path)
                  if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))


def next_version(versions: Sequence[str]) -> str:
    return f"v{int(versions[-1][1:]) + 1 if versions else 1:06d}"


def _newest(spark: SparkSession, table_dir: str) -> Row | None:
    versions = stored_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.schema(VERSION_SCHEMA).parquet(f"{table_dir}/versions/{versions[-1]}").first()


def _read_buckets(spark: SparkSession, table_dir: str, version: Row, wanted: set[int] | None = None) -> DataFrame:
    columns = StructType.fromJson(json.loads(version.columns))
    paths = [f"{table_dir}/rows/{folder}/key_bucket={bucket}" for bucket, folder in sorted(version.folders.items())
             if wanted is None or bucket in wanted]
    return spark.read.schema(columns).parquet(*paths) if paths else spark.createDataFrame([], columns)


def read_keyed(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest version of the table, or None if nothing was ever written."""
    version = _newest(spark, table_dir)
    return version and _read_buckets(spark, table_dir, version)


def merge_rows(spark: SparkSession, table_dir: str, rows: DataFrame, keys: Sequence[str],
               combine: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Merge ``rows`` into the table and return its new version.

    ``combine`` gets the stored rows of the buckets concerned and the new rows, and
    gives one row for each key of both, with the same columns.  The first write fixes
    the number of ``buckets``; choose it so that a bucket of the full table suits a few
    tasks.  Nulls are keys like any other.
    """
    old = _newest(spark, table_dir)
    buckets = old.buckets if old else buckets
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    new = cut_lineage(rows)
    touched = {r[0] for r in new.select(bucket).distinct().collect()}
    columns = old.columns if old else new.schema.json()
    folders = dict(old.folders or {}) if old else {}
    version = next_version(stored_versions(spark, table_dir))
    before = (_read_buckets(spark, table_dir, old, touched) if old else new.limit(0)).select(*new.columns)
    # Rebalancing gives each bucket few files and splits those too large for one task.
    (combine(before, new).select(*new.columns).withColumn("key_bucket", bucket).hint("rebalance", F.col("key_bucket"))
     .write.mode("overwrite").partitionBy("key_bucket").parquet(f"{table_dir}/rows/{version}"))
    entry = Row(buckets=buckets, columns=columns, folders=folders | dict.fromkeys(touched, version))
    (spark.createDataFrame([entry], VERSION_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{table_dir}/versions/{version}"))
    return _read_buckets(spark, table_dir, entry)


def upsert(spark: SparkSession, table_dir: str, rows: DataFrame, keys: Sequence[str],
           stamp: str = "last_updated", buckets: int = BUCKETS) -> DataFrame:
    """Insert ``rows`` into the keyed table at ``table_dir``, replacing rows
    with the same key whatever their stamp; among new rows with one key the
    greatest ``stamp`` wins.  Returns the new version."""
    others = [c for c in rows.columns if c not in keys and c != stamp]

    def replace(old: DataFrame, new: DataFrame) -> DataFrame:
        both = new.withColumn("_new", F.lit(1)).unionByName(old.withColumn("_new", F.lit(0)))
        best = F.max(F.struct("_new", stamp, *others)).alias("_best")
        return both.groupBy(*keys).agg(best).select(*keys, *[f"_best.{c}" for c in (stamp, *others)])

    return merge_rows(spark, table_dir, rows, keys, replace, buckets)
