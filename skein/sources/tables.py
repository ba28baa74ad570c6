"""Reading and writing the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.session import cut_lineage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write CSV with a header; ``single_file`` funnels rows into one file.

    The rows are stored first, so that one task writes them but doesn't compute
    them.  Use it only for outputs whose size is bounded by the request (a
    forecast file, a prediction list).
    """
    out = cut_lineage(df).coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_text(df: DataFrame, column: str, path: str) -> str:
    """Write one line per row from a string column."""
    df.select(column).write.mode("overwrite").text(path)
    return path


def spread(df: DataFrame) -> DataFrame:
    """Spread a table with fewer input partitions than the cluster has cores.

    CPU-heavy parsing of a small file would otherwise run on one or two
    tasks.  Large inputs already have more partitions than cores and are
    returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
