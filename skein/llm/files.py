"""Files that tasks write to and read from the shared folder.

A task writes under a name of its own and reports it in its result.  Readers go
by the stored list of reports, so files of failed or repeated attempts are never
read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it of a URI or a plain path."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def create(folder: str, suffix: str):
    """Open a new file with a unique name; gives (its URI, the stream)."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    where, path = locate(uri)
    where.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, where.open_output_stream(path)


def read_each(listed: DataFrame, reader: Callable, schema: str) -> DataFrame:
    """``reader`` over the stored list of files, with one task for each file."""
    count = listed.count()
    return listed.repartition(max(1, count), F.col("path")).mapInArrow(reader, schema)
