"""A day's quiz dimensions, built once per session and reused.

The sixteen dimension logs of one day are small and do not grow with the
answers, but every report needs all five dimensions built from them.  The
dimensions of a day are built once per application, kept with
``MEMORY_AND_DISK`` persistence and shared by the reports that follow; the
answers (the part that grows) still stream through each report.  Persisted
blocks lost with an executor are recomputed from their lineage.

The dimensions are kept for as long as the files of ``dim_lines`` stay the
same; once they are rewritten, the next use builds them anew.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import SparkSession

from studyhall.plans.quiz_dimensions import QuizDimensions, build_dimensions

_CACHE: dict[tuple[str, str, str], tuple[frozenset, QuizDimensions]] = {}


def _files(spark: SparkSession, data_dir: str) -> frozenset:
    """Names and times of the files that hold the dimension logs."""
    # Lists the files without opening them.
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{data_dir.rstrip('/')}/dim_lines.parquet")
    return frozenset(tuple(row) for row in found.select("path", "modificationTime", "length").collect())


def _parts(dims: QuizDimensions) -> tuple:
    return dims.chapter, dims.course, dims.major, dims.paper, dims.question


def day_dimensions(spark: SparkSession, data_dir: str, day: str) -> QuizDimensions:
    """The five dimensions of ``day``, built once per application and state of the logs."""
    key = (spark.sparkContext.applicationId, str(data_dir), day)
    files = _files(spark, data_dir)
    if key in _CACHE and _CACHE[key][0] != files:
        for df in _parts(_CACHE.pop(key)[1]):
            df.unpersist()
    if key not in _CACHE:
        built = _parts(build_dimensions(spark, data_dir, day))
        _CACHE[key] = files, QuizDimensions(*[d.persist(StorageLevel.MEMORY_AND_DISK) for d in built])
    return _CACHE[key][1]


def release(spark: SparkSession | None = None) -> None:
    """Drop cached snapshots (of one application, or all)."""
    app = spark.sparkContext.applicationId if spark is not None else None
    for key in [k for k in _CACHE if app is None or k[0] == app]:
        for df in _parts(_CACHE.pop(key)[1]):
            df.unpersist()
