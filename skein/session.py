"""Session construction and the shared work folder.

Jobs that cut lineage or persist intermediate tables write below the folder
the cluster names in ``spark.checkpoint.dir``.  That folder must be shared by
all executors (HDFS, S3, a network mount); it is read from the session, never
invented here, so that no job writes to a machine-local folder on a cluster.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# coalesces small shuffle partitions, and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "skein",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    This is the configured root, stable across applications, so stream
    checkpoints, stored models and keyed tables found there survive a
    restart.  On a cluster the setting is required; only a session running
    in local mode, where every task shares the driver's disk, gets a fresh
    scratch folder of its own when the setting is absent.  The session's
    DataFrame checkpoints are directed below the same root.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rstrip("/").rsplit("/", 1)[0]
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="run-")
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a folder shared by all executors")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/work/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, compression: str = "snappy", **options) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and return
    a DataFrame reading it.  ``options`` go to the Parquet writer.

    The plan is computed once (an RDD checkpoint would compute it twice:
    once for the action and again to write the checkpoint), the copy
    survives the loss of executors, and later plans start from a plain scan.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/lineage/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def code_tag(*modules) -> str:
    """A short hash of the source of the given modules, so stored results
    are recomputed when the code that produced them changes."""
    import inspect
    h = hashlib.md5()
    for m in modules:
        h.update(inspect.getsource(m).encode())
    return h.hexdigest()[:8]


def input_tag(spark: SparkSession, path: str, *code_modules) -> str:
    """A short tag that changes when the file or folder at ``path`` changes
    (qualified path, size and modification time), or when the source of any
    of ``code_modules`` changes."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    st = fs.getFileStatus(hpath)
    key = f"{fs.makeQualified(hpath).toString()}|{st.getLen()}|{st.getModificationTime()}"
    if code_modules:
        key += "|" + code_tag(*code_modules)
    return hashlib.md5(key.encode()).hexdigest()[:16]
