"""The warehouse in named tables, fed batch by batch.

Batches may come in any order and more than once.  Personal data are masked before
anything is stored; rejected lines are kept with the values of those fields hidden.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studyhall.plans import members as member_plan
from studyhall.plans.pipelines import HISTORY_SCHEMA
from studyhall.sources import specs
from studyhall.sources.catalog import insert_batch, replace_partitions, replace_snapshot, snapshot
from studyhall.sources.loads import accepted, parse_lines, rejected, select_rows
from studyhall.sources.tables import computed_once, written

REJECTS = "rejected_lines"
# A name, phone or password with its value, also where the line breaks off.
HIDDEN_VALUES = r'("(?:fullname|phone|password)"\s*+:\s*+)("[^"\\]*+(?:\\.[^"\\]*+)*+"?|[^",}\s]++)'
PROFILE_SCHEMA = T.StructType([*specs.MEMBERS.schema.fields, T.StructField("sealed_line", T.BinaryType())])


def hide_values(line: Column) -> Column:
    """A raw line without the values of its name, phone and password."""
    return F.regexp_replace(line, HIDDEN_VALUES, '$1"******"')


def _store_rejects(parsed: DataFrame, spec: specs.LogSpec, database: str, batch: str) -> None:
    rows = rejected(parsed, spec).withColumn("line", hide_values(F.col("line")))
    insert_batch(rows.drop("source"), f"{database}.{REJECTS}_{spec.source}", batch)


def load_lines(lines: DataFrame, spec: specs.LogSpec, database: str, batch: str) -> None:
    """Load a batch of one log's raw lines into its typed table, and the rejected ones beside it.

    Logs that grow keep the rows of all batches; complete lists replace the days or sites present.
    """
    with computed_once(parse_lines(lines, spec)) as parsed:
        if spec.appends:
            insert_batch(accepted(parsed, spec), f"{database}.{spec.name}", batch, spec.partition_by)
        else:
            replace_partitions(accepted(parsed, spec), f"{database}.{spec.name}", spec.partition_by)
        _store_rejects(parsed, spec, database, batch)


def load_text_logs(spark: SparkSession, logs_dir: str, database: str, batch: str) -> DataFrame:
    """Load all raw logs from text files, a folder per log, into named tables.

    Each line of a file is a record.  Returns the rows that the tables hold per
    ``source``, ``dt`` and ``dn``; logs without a day have no ``dt``.
    """
    counts = []
    for spec in specs.LINE_SPECS:
        lines = spark.read.text(f"{logs_dir.rstrip('/')}/{spec.source}").select(F.col("value").alias("line"))
        load_lines(lines, spec, database, batch)
        day = F.col("dt") if "dt" in spec.columns else F.lit(None).cast("string")
        counts.append(
            spark.table(f"{database}.{spec.name}").groupBy(day.alias("dt"), F.col("dn"))
            .agg(F.count(F.lit(1)).alias("loaded"))
            .select(F.lit(spec.source).alias("source"), "dt", "dn", "loaded")
        )
    return reduce(DataFrame.unionByName, counts)


def _merge_profiles(lines: DataFrame, database: str, key: bytes) -> None:
    """Merge the members of a batch into the current profiles.

    Of a member's lines on one day the greatest as text wins, so a profile keeps
    its line, encrypted, to be compared with lines of later batches.
    """
    name = f"{database}.current_profiles"
    columns = specs.MEMBERS.columns
    current = snapshot(lines.sparkSession, name, PROFILE_SCHEMA)
    opened = current.select(F.aes_decrypt("sealed_line", F.lit(key)).cast("string").alias("line"), *columns)
    both = opened.unionByName(lines)
    others = [c for c in columns if c not in (*member_plan.MEMBER, "dt")]
    best = both.groupBy(*member_plan.MEMBER).agg(F.max(F.struct("dt", "line", *others)).alias("best"))
    kept = [F.col(c) if c in member_plan.MEMBER else F.col(f"best.{c}") for c in columns]
    replace_snapshot(best.select(*kept, F.aes_encrypt("best.line", F.lit(key)).alias("sealed_line")), name)


def _merge_payments(spark: SparkSession, database: str, batch: str) -> None:
    """Sum the days that a batch touches again, from all batches, and merge them into the history.

    Days that the batch held when it was merged before count too, so payments that
    it no longer holds leave the history.
    """
    day, payments = ["uid", "dn", "dt"], spark.table(f"{database}.{specs.PAYMENTS.name}")
    merged = f"{database}.merged_payment_days"
    before = snapshot(spark, merged, T.StructType([*payments.select(*day).schema.fields, T.StructField("batch", T.StringType())]))
    own = [rows.where(F.col("batch") == batch).select(*day, F.lit(held).alias("held")) for rows, held in ((payments, True), (before, False))]
    days = written(own[0].union(own[1]).groupBy(*day).agg(F.max("held").alias("held")), "payment-days")
    touched = payments.join(days, day, "left_semi")
    rows = member_plan.payment_days(touched, spark.table(f"{database}.{specs.VIP_LEVELS.name}"))
    name = f"{database}.payment_history"
    replace_snapshot(member_plan.merge_payment_day(snapshot(spark, name, HISTORY_SCHEMA), rows, days), name)
    insert_batch(days.where("held").select(*day), merged, batch)


def member_batch(member_lines: DataFrame, payment_lines: DataFrame, database: str, batch: str, key: bytes) -> None:
    """Add a batch of member and payment lines to the stored tables, history and current profiles.

    VIP levels must be loaded before.  ``key`` (16, 24 or 32 bytes) encrypts
    member lines in the profile table and must stay the same for all batches.
    """
    with computed_once(parse_lines(member_lines, specs.MEMBERS)) as parsed:
        rows = select_rows(parsed, lambda r: r["_reason"].isNull(), ["line", *specs.MEMBERS.columns]).drop("_reason")
        _merge_profiles(rows, database, key)
        _store_rejects(parsed, specs.MEMBERS, database, batch)
    load_lines(payment_lines, specs.PAYMENTS, database, batch)
    _merge_payments(payment_lines.sparkSession, database, batch)


def member_summary(spark: SparkSession, database: str) -> DataFrame:
    """Current profiles with the money, VIP level and start of each member's open payment version."""
    paid = member_plan.open_versions(spark.table(f"{database}.payment_history"))
    profiles = spark.table(f"{database}.current_profiles").select("uid", "fullname", "memberlevel", F.col("dt").alias("profile_dt"), "dn")
    return profiles.join(paid.drop("end_time"), member_plan.MEMBER, "left").select(
        "uid", "fullname", "memberlevel", "profile_dt", "paymoney", "vip_level", "start_time", "dn"
    )
