"""Removal of given members from every stored table of a warehouse that names them.

Only partitions that hold one of the ids are written anew; all other files stay as they
are.  Rejected lines, which have no readable id, aren't searched.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from posixpath import dirname
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studyhall.sources.tables import keep_files_open, table_path, written

# Tables that every erasure reports, and the column that holds the member.
LOGS = {"members": "uid", "registrations": "uid", "payments": "uid", "answers": "userid"}
# Tables built from them.
BUILT = {
    "member_profile": "uid",
    "payment_history": "uid",
    "merged_payment_days": "uid",
    "payment_days": "uid",
    "member_totals": "uid",
    "profile_days": "uid",
    "profile_history": "uid",
    "latest_answers": "userid",
    "leaderboard": "userid",
    "answers_deduplicated": "userid",
    "answer_detail": "userid",
    "ads_top3_userdetail": "userid",
    "ads_low3_userdetail": "userid",
    "paper_top3": "userid",
    "paper_bottom3": "userid",
}
# Tables whose column ``userids`` lists members, separated by commas.
LISTS = ("ads_paper_scoresegment_user", "paper_score_bands")


def _stored(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]] | None:
    """A table with the names of its partition columns, which stay text; None if it isn't stored or has no files."""
    try:
        found = spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    first = found.select("_metadata.file_path").first()
    parts = re.findall(r"([^/=]+)=[^/]*/", unquote(first[0])[len(dirname(path)) :]) if first else []
    parts = [p for p in parts if p in found.columns]
    fields = [T.StructField(f.name, T.StringType()) if f.name in parts else f for f in found.schema]
    return spark.read.schema(T.StructType(fields)).parquet(path), parts


def _counts(table: DataFrame, parts: list[str], named: Column, gone: Column) -> DataFrame:
    """Per partition: rows that are ``named``, rows that are ``gone`` and all rows."""
    sums = [F.count_if(named).alias("named"), F.count_if(gone).alias("gone"), F.count("*").alias("rows")]
    return written(table.groupBy(*parts).agg(*sums), "partition-counts")


def _rewrite(table: DataFrame, parts: list[str], path: str, counts: DataFrame, kept: DataFrame) -> None:
    """Replace the partitions that have named rows by their rows in ``kept``.

    The tasks that read a partition's files write its new ones, which take the place of the
    old ones once all are written.
    """
    if not parts:
        written(kept, "kept").write.mode("overwrite").parquet(path)
        return

    def of(rows: DataFrame, some: DataFrame) -> DataFrame:
        return rows.join(some, [rows[p].eqNullSafe(some[p]) for p in parts], "left_semi")

    touched = counts.where("named > 0")
    emptied = touched.where("gone = rows")
    folders = [] if emptied.isEmpty() else of(table, emptied).select("_metadata.file_path").distinct().collect()
    keep_files_open(table.sparkSession)
    of(kept, touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    for folder in sorted({dirname(f["file_path"]) for f in folders}):
        kept.drop(*parts).limit(0).write.mode("overwrite").parquet(unquote(folder))


def _erase(spark: SparkSession, path: str, column: str, uids: Collection[int]) -> tuple[int, int]:
    """Remove rows whose ``column`` is one of ``uids``; returns how many went and how many stayed."""
    if (found := _stored(spark, path)) is None:
        return 0, 0
    table, parts = found
    named = F.coalesce(F.col(column).isin(*uids), F.lit(False))
    counts = _counts(table, parts, named, named)
    erased, rows = (n or 0 for n in counts.agg(F.sum("gone"), F.sum("rows")).first())
    if erased:
        _rewrite(table, parts, path, counts, table.where(~named))
    return erased, rows - erased


def _erase_from_lists(spark: SparkSession, path: str, uids: Collection[int]) -> None:
    """Take ``uids`` out of the lists in ``userids``; rows whose list becomes empty go."""
    if (found := _stored(spark, path)) is None:
        return
    table, parts = found
    ids, erased = F.split("userids", ","), F.array(*[F.lit(str(u)) for u in uids])
    named = F.coalesce(F.arrays_overlap(ids, erased), F.lit(False))
    left = F.filter(ids, lambda i: ~F.array_contains(erased, i))
    gone = named & (F.size(left) == 0)
    counts = _counts(table, parts, named, gone)
    if counts.where("named > 0").isEmpty():
        return
    kept = table.where(~gone).withColumn("userids", F.when(named, F.array_join(left, ",")).otherwise(F.col("userids")))
    _rewrite(table, parts, path, counts, kept)


def erase_members(spark: SparkSession, warehouse: str, uids: Collection[int]) -> DataFrame:
    """Erase members from all tables of a warehouse, on every site and day.

    Returns ``table_name``, ``erased`` and ``kept`` rows of the four log tables.  Other
    rows stay as they are; ids that occur nowhere, and erasing again, change nothing.
    """
    if not uids:
        raise ValueError("name at least one member")
    counts = [(name, *_erase(spark, table_path(warehouse, name), column, uids)) for name, column in LOGS.items()]
    for name, column in BUILT.items():
        _erase(spark, table_path(warehouse, name), column, uids)
    for name in LISTS:
        _erase_from_lists(spark, table_path(warehouse, name), uids)
    return spark.createDataFrame(counts, "table_name string, erased long, kept long")
