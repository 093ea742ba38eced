"""Stored histories of members that a batch changes in a few parts only.

Members are dealt into a fixed number of parts by a hash of their id.  A batch reads and
writes the parts of the members it names; all other parts keep their files.  Each part
holds what a member's history is built from, one row per member and day, beside the
history itself, so days can arrive late, be repeated or be replaced.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studyhall.functions.scalars import yyyymmdd_to_iso
from studyhall.operators.history import OPEN_END, close_versions
from studyhall.plans import members as member_plan
from studyhall.plans.batches import hide_values
from studyhall.plans.pipelines import HISTORY_SCHEMA
from studyhall.sources import specs
from studyhall.sources.catalog import checked_name
from studyhall.sources.loads import accepted, parse_lines, rejected, select_rows
from studyhall.sources.tables import computed_once, read_table, replace_values, table_path, write_table, written

MEMBER = member_plan.MEMBER
PARTS = 64
PART = T.StructField("part", T.IntegerType())
PAYMENT_DAYS, PAYMENT_HISTORY, MEMBER_TOTALS = "payment_days", "payment_history", "member_totals"
PROFILE_DAYS, PROFILE_HISTORY = "profile_days", "profile_history"
PROFILE_SCHEMA = T.StructType([*specs.MEMBERS.schema.fields, T.StructField("sealed_line", T.BinaryType()), PART])
VERSION_COLUMNS = [c for c in specs.MEMBERS.columns if c not in ("dt", "dn")] + ["start_time", "end_time", "dn"]


def _part() -> Column:
    return F.pmod(F.xxhash64("uid"), F.lit(PARTS)).cast("int").alias("part")


def _stored(spark: SparkSession, warehouse: str, name: str, schema: T.StructType, parts: Collection[int]) -> DataFrame:
    """The given parts of a table; a table that isn't stored yet has no rows."""
    try:
        return read_table(spark, warehouse, name, schema).where(F.col("part").isin(*parts))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _parts(rows: DataFrame) -> set[int]:
    return {row["part"] for row in rows.select("part").distinct().collect()}


def _store_rejects(parsed: DataFrame, spec: specs.LogSpec, warehouse: str, batch: str) -> None:
    rows = rejected(parsed, spec).withColumn("line", hide_values(F.col("line")))
    write_table(rows, warehouse, f"rejected_lines/batch={checked_name(batch)}", (), mode="overwrite")


# ------------------------------------------------------------------ payments


def _merge_payment_days(day_rows: DataFrame, touched: DataFrame, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """Put ``day_rows`` in place of the ``touched`` members' days; returns their history before and after."""
    spark, parts = touched.sparkSession, _parts(touched)
    members = touched.select(*MEMBER).distinct()
    schema = T.StructType([*HISTORY_SCHEMA.fields, PART])
    before = written(_stored(spark, warehouse, PAYMENT_HISTORY, schema, parts).join(members, MEMBER, "left_semi"), "history-before")
    days = _stored(spark, warehouse, PAYMENT_DAYS, schema, parts)
    replaced = touched.select(*MEMBER, yyyymmdd_to_iso("dt").alias("start_time"))
    kept = days.join(replaced, [*MEMBER, "start_time"], "left_anti").select(*schema.names)
    days = written(kept.union(day_rows.select(*HISTORY_SCHEMA.names, _part())), "payment-days")
    total = close_versions(days, MEMBER, "paymoney").withColumn("paymoney", F.col("paymoney").cast(HISTORY_SCHEMA["paymoney"].dataType))
    history = written(total.select(*schema.names), "history")
    for name, rows in ((PAYMENT_DAYS, days), (PAYMENT_HISTORY, history), (MEMBER_TOTALS, member_plan.open_versions(history).drop("start_time", "end_time"))):
        replace_values(rows, warehouse, name, "part", parts)
    return before, history.join(members, MEMBER, "left_semi")


def _versions(history: DataFrame, when: str) -> DataFrame:
    columns = [c for c in HISTORY_SCHEMA.names if c not in MEMBER]
    return history.groupBy(*MEMBER).agg(
        F.array_sort(F.collect_list(F.struct("start_time", *[c for c in columns if c != "start_time"]))).alias(f"all_{when}"),
        F.count(F.lit(1)).alias(f"versions_{when}"),
        F.max(F.when(F.col("end_time") == OPEN_END, F.col("paymoney"))).alias(f"paid_{when}"),
    )


def load_payment_lines(lines: DataFrame, vip_levels: DataFrame, warehouse: str) -> None:
    """Store the payment log of all days and the payment history, totals and rejected lines that follow from it."""
    parsed = parse_lines(lines, specs.PAYMENTS)
    write_table(accepted(parsed, specs.PAYMENTS), warehouse, specs.PAYMENTS.name, ("dt", "dn"), mode="overwrite")
    _store_rejects(parsed, specs.PAYMENTS, warehouse, "payments")
    payments = read_table(lines.sparkSession, warehouse, specs.PAYMENTS.name, specs.PAYMENTS.schema)
    touched = written(payments.select(*MEMBER, "dt", _part()).distinct(), "paying-members")
    _merge_payment_days(member_plan.payment_days(payments, vip_levels), touched, warehouse)


def correct_payment_day(lines: DataFrame, vip_levels: DataFrame, warehouse: str, day: str) -> DataFrame:
    """Replace a day's stored payments by a corrected log of that day, and report whose history changes.

    Lines of other days are left out.  The payments themselves are replaced last, so a
    run that breaks off can be repeated; applying a correction again changes nothing.
    """
    day, spark = member_plan.validate_day(day), lines.sparkSession
    parsed = parse_lines(lines, specs.PAYMENTS)
    _store_rejects(parsed, specs.PAYMENTS, warehouse, f"payments_corrected_{day}")
    corrected = written(accepted(parsed, specs.PAYMENTS).where(F.col("dt") == day), "corrected-payments")
    held = read_table(spark, warehouse, specs.PAYMENTS.name, specs.PAYMENTS.schema).where(F.col("dt") == day)
    touched = written(held.union(corrected).select(*MEMBER, "dt", _part()).distinct(), "paying-members")
    before, after = _merge_payment_days(member_plan.payment_days(corrected, vip_levels), touched, warehouse)
    both = _versions(before, "before").join(_versions(after, "after"), MEMBER, "full")
    changed = written(
        both.where(~F.col("all_before").eqNullSafe(F.col("all_after"))).select(
            *MEMBER, *[F.coalesce(f"versions_{w}", F.lit(0)).alias(f"versions_{w}") for w in ("before", "after")], "paid_before", "paid_after"
        ),
        "changed-histories",
    )
    write_table(corrected.drop("dt"), warehouse, f"{specs.PAYMENTS.name}/dt={day}", ("dn",), mode="overwrite")
    return changed


# ------------------------------------------------------------------ profiles


def profile_versions(days: DataFrame) -> DataFrame:
    """Versions of each member's profile from one profile per member and day, with the days they were valid."""
    by_day = Window.partitionBy(*MEMBER).orderBy("dt")
    profile = F.struct(*[c for c in specs.MEMBERS.columns if c not in (*MEMBER, "dt")])
    changes = days.withColumn("_same", F.lag(profile).over(by_day).eqNullSafe(profile)).where("not _same")
    start = changes.withColumn("start_time", yyyymmdd_to_iso("dt"))
    return start.withColumn("end_time", F.coalesce(F.lead("start_time").over(by_day), F.lit(OPEN_END)))


def _greatest(lines: DataFrame) -> DataFrame:
    """Of each member's lines on one day the greatest as text, with its columns."""
    others = [c for c in specs.MEMBERS.columns if c not in (*MEMBER, "dt")]
    best = lines.groupBy(*MEMBER, "dt").agg(F.max(F.struct("line", *others)).alias("best"))
    return best.select("best.line", *[F.col(c) if c in (*MEMBER, "dt") else F.col(f"best.{c}") for c in specs.MEMBERS.columns], _part())


def add_profile_lines(lines: DataFrame, warehouse: str, batch: str, key: bytes) -> None:
    """Merge a batch of raw member lines into the stored profile history.

    Batches may hold any lines in any order, and come again.  Of a member's lines on one
    day the greatest as text counts, so it is kept, encrypted with ``key`` (16, 24 or 32
    bytes, the same for all batches); names, phones and passwords are masked.  Lines
    whose ``dt`` isn't a valid day are left out.

    Each batch keeps its lines in a folder of its own, so they are written once and not
    again with every later batch.
    """
    spark = lines.sparkSession
    valid = F.col("dt").rlike("^[0-9]{8}$") & yyyymmdd_to_iso("dt").try_cast("date").isNotNull() & (F.length("dt") == 8)

    def stored(name: str, parts: Collection[int]) -> DataFrame:
        sealed = _stored(spark, warehouse, name, PROFILE_SCHEMA, parts)
        return sealed.select(F.aes_decrypt("sealed_line", F.lit(key)).cast("string").alias("line"), *specs.MEMBERS.columns)

    own = f"{PROFILE_DAYS}/batch={checked_name(batch)}"
    with computed_once(parse_lines(lines, specs.MEMBERS)) as parsed:
        _store_rejects(parsed, specs.MEMBERS, warehouse, batch)
        rows = select_rows(parsed, lambda r: r["_reason"].isNull(), ["line", *specs.MEMBERS.columns]).drop("_reason")
        days = _greatest(stored(own, range(PARTS)).union(rows.where(valid))).hint("rebalance", "part")
        # Encrypted text can't be compressed, so lines are encrypted where they are written.
        sealed = days.withColumn("sealed_line", F.aes_encrypt("line", F.lit(key))).select(*PROFILE_SCHEMA.names)
        write_table(sealed, warehouse, own, ("part",), mode="replace", dealt=True)
    parts = _parts(_stored(spark, warehouse, own, PROFILE_SCHEMA, range(PARTS)))
    # A batch has one line per member and day, so the lines can be dealt by member at once, as the versions need them.
    history = profile_versions(_greatest(stored(PROFILE_DAYS, parts).repartition(*MEMBER)).drop("line"))
    write_table(history.select(*VERSION_COLUMNS, "part"), warehouse, PROFILE_HISTORY, ("part",), mode="replace")


def read_profile_history(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.parquet(table_path(warehouse, PROFILE_HISTORY)).select(*VERSION_COLUMNS)
