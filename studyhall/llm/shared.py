"""Helpers shared by the text operators: inputs, and code for the workers."""

from __future__ import annotations

import tempfile
import zipfile
from functools import cache
from pathlib import Path

import studyhall
from pyspark.sql import DataFrame, SparkSession


@cache
def _packed() -> str:
    """The package's modules in one archive on the driver."""
    root = Path(studyhall.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="studyhall-")) / "studyhall.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(root.rglob("*.py")):
            out.write(module, module.relative_to(root.parent))
    return str(archive)


def with_code(df: DataFrame) -> DataFrame:
    """``df``, after making sure that the session's Python workers can import this package."""
    context = df.sparkSession.sparkContext
    if not any(name.endswith("/studyhall.zip") for name in context.listFiles):
        context.addPyFile(_packed())
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
