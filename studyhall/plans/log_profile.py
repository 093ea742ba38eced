"""Which keys the raw logs hold and what kinds of values, before anything relies on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyhall.functions.json_lines import is_single_object, object_entries, parse_object, parsed_ok
from studyhall.functions.scalars import strip_ws
from studyhall.sources.loads import raw_table
from studyhall.sources.specs import DIM_LOG_TABLE, LINE_SPECS


def source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all raw logs with their ``source``: the table, or the log that a dimension line names."""
    tables = dict.fromkeys(s.table for s in LINE_SPECS)
    source = lambda table: F.col("log") if table == DIM_LOG_TABLE else F.lit(table)
    return reduce(DataFrame.unionByName, [raw_table(spark, data_dir, t).select(source(t).alias("source"), "line") for t in tables])


def log_key_profile(lines: DataFrame) -> DataFrame:
    """Lines with text, a number, null or anything else under each key of a source, and the distinct values.

    Lines that aren't one JSON object are left out.  Of a repeated key the last value
    counts.  Values are counted where they lie and distributed by value, so a key with
    many values is counted by many tasks.
    """
    trimmed = lines.select("source", strip_ws("line").alias("line"))
    objects = trimmed.where(is_single_object(F.col("line")) & parsed_ok(parse_object(F.col("line"), ["uid"])))
    entries = object_entries(F.col("line"))
    later = lambda at: F.slice("keys", at + 2, F.size("keys"))
    last = F.filter("entries", lambda e, at: ~F.array_contains(later(at), e["key"]))
    parsed = objects.select("source", entries.alias("entries")).withColumn("keys", F.col("entries.key"))
    # One entry without a key stands for the line itself.
    line = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit("line").alias("type"), F.lit(None).cast("string").alias("value")))
    each = parsed.select("source", F.inline(F.concat(line, last)))
    of = lambda kind: F.count_if(F.col("type") == kind)
    kinds = {"texts": "text", "numbers": "number", "nulls": "null", "others": "other"}
    value = F.when(F.col("type").isin("text", "number"), F.col("value"))
    by_value = each.groupBy("source", "key", value.alias("value")).agg(F.count(F.lit(1)).alias("lines"), *[of(k).alias(c) for c, k in kinds.items()])
    by_key = by_value.groupBy("source", "key").agg(
        F.sum("lines").alias("lines"), *[F.sum(c).alias(c) for c in kinds], F.count("value").alias("distinct_values")
    )
    total = F.max(F.when(F.col("key").isNull(), F.col("lines"))).over(Window.partitionBy("source"))
    return by_key.withColumn("lines", total).where(F.col("key").isNotNull()).select("source", "key", "lines", *kinds, "distinct_values")
