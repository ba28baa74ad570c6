"""Face-detector jobs over ``face_manifest`` and ``face_detections``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skein.operators import images as I
from skein.sources.tables import read_table


def compare_face_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean relative count error of each detector against the true counts."""
    return I.count_error(read_table(spark, data_dir, "face_manifest"),
                         read_table(spark, data_dir, "face_detections"))


def count_faces(images: DataFrame, detector_factory: Callable[[], I.Detector]) -> DataFrame:
    """Found count per listed image, from a detector the caller supplies."""
    return I.count_objects(images, detector_factory)


COMPARE_FACE_DETECTORS_SQL = (
    "WITH t AS (SELECT path, max(true_count) AS t FROM face_manifest WHERE true_count IS NOT NULL "
    "GROUP BY path), f AS (SELECT path, model, max(found_count) AS f FROM face_detections "
    "WHERE found_count IS NOT NULL GROUP BY path, model) "
    "SELECT model, count(*) AS images, avg(CASE WHEN t + f = 0 THEN 0.0 ELSE abs(t - f) / "
    "(t + f) END) AS mean_error FROM f JOIN t USING (path) GROUP BY model")
