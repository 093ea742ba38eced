"""Warehouse tables on a file system: partitioned Parquet by path.

Writes bind by column name and route rows to ``dt``/``dn`` partitions by
their own values.  ``replace`` overwrites only the partitions present in the
data (dynamic partition overwrite), which makes reruns of a day idempotent;
``append`` adds files.  Reads give the schema explicitly so that ``dt`` stays
text (partition discovery would otherwise turn ``20240311`` into an int).
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_CODEC = "snappy"
# Files that a task keeps open at most; it sorts the rows of further partitions.
OPEN_FILES = 32


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _spread(df: DataFrame, partition_by: tuple[str, ...], files_per_partition: int | None) -> DataFrame:
    """Shape the write so each table partition gets few, large files.

    With a file count, rows are hashed into that many buckets per partition and
    repartitioned on (partition columns, bucket): every bucket lands in exactly
    one task, so a partition gets at most that many files, and a hot site is
    still written by several tasks.  Without one, a rebalance hint lets adaptive
    execution size the files and split skewed partitions.
    """
    if not partition_by:
        return df
    if files_per_partition:
        bucket = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_partition))
        return df.repartition(*[F.col(c) for c in partition_by], bucket)
    return df.hint("rebalance", *partition_by)


def keep_files_open(spark: SparkSession) -> None:
    """Let the session's tasks keep a file open for each partition that they write, instead of sorting all their rows first.

    The setting stays, as a stream reads it only after it has started.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    spark.conf.set(setting, str(max(OPEN_FILES, int(spark.conf.get(setting)))))


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: tuple[str, ...] = ("dt", "dn"),
    mode: str = "replace",
    files_per_partition: int | None = None,
    codec: str = DEFAULT_CODEC,
    dealt: bool = False,
) -> str:
    """Write ``df`` as table ``name`` under ``root``; returns the table path.

    ``mode``: ``replace`` (overwrite the partitions present), ``append`` or
    ``overwrite`` (replace the whole table).  ``dealt`` rows are written by the
    tasks that hold them.
    """
    path = table_path(root, name)
    out = df if dealt else _spread(df, partition_by, files_per_partition)
    writer = out.write.option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "append":
        writer = writer.mode("append")
    elif mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    keep_files_open(df.sparkSession)
    writer.parquet(path)
    return path


def replace_values(rows: DataFrame, root: str, name: str, column: str, values: Collection) -> None:
    """Put ``rows``, which mustn't read the table, in place of the partitions of ``values``, also of those left without rows."""
    write_table(rows, root, name, (column,), mode="replace")
    left = {row[0] for row in rows.select(column).distinct().collect()}
    for gone in sorted(set(values) - left):
        rows.drop(column).limit(0).write.mode("overwrite").parquet(f"{table_path(root, name)}/{column}={gone}")


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`write_table` with its declared schema."""
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.names)


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a written table whose columns aren't declared; days and sites stay text (``007`` isn't the number 7)."""
    path = table_path(root, name)
    found = spark.read.parquet(path).schema
    fields = [T.StructField(f.name, T.StringType(), True) if f.name in ("dt", "dn") else f for f in found]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's written tables, under the shared checkpoint folder."""
    base = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/studyhall-{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new run folder and read back.

    Cuts the lineage: later steps reread files that every executor can reach,
    so neither a lost executor nor a second use repeats the work.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` for several uses within the block, computed by the first of them.

    Its rows wait on the executors' own disks, take none of their memory and go after the
    block.  Unlike :func:`written`, nothing reaches the shared folders, where raw lines mustn't lie.
    """
    held = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield held
    finally:
        held.unpersist()
