"""Shards by jump consistent hashing, with a place for every row in its shard.

A row's shard depends on its key and the number of shards only.  When a shard
is appended, a row either stays or moves into the new shard; no ring table is
kept.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Row numbers are given within blocks of a shard, so that one shard's rows are
# numbered by many tasks.
BLOCKS_PER_SHARD = 64


def jump_shard(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards`` - 1) of ``key`` by jump consistent hashing.

    Starting from shard 0, a draw ``r`` in (0, 1] seeded by the key and the
    current shard gives the next shard count at which the key would move,
    ``floor((shard + 1) / r)``.  The last shard reached below ``shards`` is the
    key's.  A null key is a key like any other.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1) / F.lit(float(1 << 31))
        later = F.struct(state["next"].alias("shard"), F.floor((state["next"] + 1) / draw).alias("next"))
        return F.when(state["next"] < shards, later).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(shards))  # each jump moves up by one shard at least
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row of ``docs`` in a shard.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, 2, ... without gaps within the shard, by key
    within blocks) and ``grown_shard``, the shard once one more is appended.
    A null text counts as empty.  Repeated rows share a shard and get a slot
    each; other columns are ignored; an empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(BLOCKS_PER_SHARD)).alias("block"),
    )
    blocks = rows.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = blocks.select(
        F.col("shard").alias("_shard"),
        F.col("block").alias("_block"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"),
    )
    within = Window.partitionBy("shard", "block").orderBy(key, "text_crc32", "size")
    numbered = rows.withColumn("place", F.row_number().over(within) - 1)
    placed = numbered.join(firsts, (F.col("shard") == F.col("_shard")) & (F.col("block") == F.col("_block")))
    return placed.select(
        key, "size", "text_crc32", "shard", (F.col("first") + F.col("place")).cast("long").alias("slot"), "grown_shard"
    )
