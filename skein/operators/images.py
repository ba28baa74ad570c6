"""Batch object counting over images and scoring of count errors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Detector = Callable[[bytes], int]


def count_objects(images: DataFrame, detector_factory: Callable[[], Detector],
                  path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Run a caller's detector over every image, giving ``(path, found_count)``.

    The detector is built once per task by ``detector_factory`` (so a model
    file is loaded once per task, not per image) and applied to Arrow batches
    of image bytes.  A failing image gets a NULL count.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detect = detector_factory()
        for b in batches:
            counts = []
            for content in b[content_col]:
                try:
                    counts.append(None if content is None else int(detect(bytes(content))))
                except Exception:
                    counts.append(None)
            yield pd.DataFrame({path_col: b[path_col],
                                "found_count": pd.array(counts, dtype="Int32")})

    return images.select(path_col, content_col).mapInPandas(
        run, f"{path_col} string, found_count int")


def count_error(truth: DataFrame, found: DataFrame, key: str = "path",
                group: str = "model") -> DataFrame:
    """Mean of |t - f| / (t + f) per ``group`` (0 when t + f = 0).

    Images need a non-NULL truth and a non-NULL found count; repeated
    detection rows count once, and several counts for one image keep the
    largest.
    """
    t = truth.filter(F.col("true_count").isNotNull()).groupBy(key).agg(
        F.max("true_count").alias("t"))
    f = (found.filter(F.col("found_count").isNotNull()).groupBy(key, group)
         .agg(F.max("found_count").alias("f")))
    both = f.join(t, key)
    err = F.when(F.col("t") + F.col("f") == 0, F.lit(0.0)).otherwise(
        F.abs(F.col("t") - F.col("f")) / (F.col("t") + F.col("f")))
    return both.groupBy(group).agg(F.count(F.lit(1)).alias("images"),
                                   F.avg(err).alias("mean_error"))
