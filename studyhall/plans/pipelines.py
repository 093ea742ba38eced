"""Entry jobs that write the warehouse: member day, quiz loads, quiz warehouse, reports.

A warehouse is a root folder of partitioned Parquet tables.  Builders replace
only the partitions present in their output, so rerunning a day rewrites that
day and nothing else.  Logs arrive in batches: each has a folder of its own in
the tables that grow, so a later batch adds its rows to days already loaded,
and loading a batch again replaces that batch alone.  The payment history is rebuilt into
a fresh snapshot folder and a one-row pointer table names the current one; a
snapshot is never written over its own input.

Accepted and rejected lines are written by a scan each, without a cache that
would grow with the log.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studyhall.plans import answer_detail as detail_plan
from studyhall.plans import members as member_plan
from studyhall.plans import quiz_dimensions as dims_plan
from studyhall.plans import reports as report_plan
from studyhall.sources import specs
from studyhall.plans.answer_stats import answers_deduplicated
from studyhall.sources.loads import accepted, load_answers, parse_lines, raw_lines, raw_table, rejected
from studyhall.sources.tables import read_stored, read_table, table_path, write_table, written

REJECTS_TABLE = "rejected_lines"
FIRST_BATCH = "first"
REJECTS_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in ("source", "line", "reason")]
)
SUMMARY_SCHEMA = "table string, dt string, dn string, rows bigint"
HISTORY_TABLE = "payment_history"
MERGED_DAYS = "merged_payment_days"
HISTORY_POINTER = "payment_history_current"
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType(), True),
        T.StructField("paymoney", T.DecimalType(20, 4), True),
        T.StructField("vip_level", T.StringType(), True),
        T.StructField("start_time", T.StringType(), True),
        T.StructField("end_time", T.StringType(), True),
        T.StructField("dn", T.StringType(), True),
    ]
)


def load_logs(spark: SparkSession, data_dir: str, warehouse: str, log_specs: tuple[specs.LogSpec, ...], batch: str = FIRST_BATCH) -> None:
    """Load each log of a batch into its typed table and its rejected lines into ``rejected_lines``.

    Snapshot tables whose spec doesn't append replace the days and sites present.
    Rejected lines of every batch are kept.
    """
    if not re.fullmatch("[A-Za-z0-9_-]+", batch):
        raise ValueError(f"a batch is named by letters, digits, _ and -, got {batch!r}")
    for spec in log_specs:
        parsed = parse_lines(raw_lines(spark, data_dir, spec), spec)
        if spec.appends:
            write_table(accepted(parsed, spec), warehouse, f"{spec.name}/batch={batch}", spec.partition_by, mode="overwrite")
        else:
            write_table(accepted(parsed, spec), warehouse, spec.name, spec.partition_by, mode="replace")
        write_table(rejected(parsed, spec), warehouse, f"{REJECTS_TABLE}/{spec.source}/batch={batch}", (), mode="overwrite")


def read_log_table(spark: SparkSession, warehouse: str, spec: specs.LogSpec) -> DataFrame:
    return read_table(spark, warehouse, spec.name, spec.schema)


def read_rejects(spark: SparkSession, warehouse: str, log_specs: tuple[specs.LogSpec, ...]) -> DataFrame:
    paths = [table_path(warehouse, f"{REJECTS_TABLE}/{s.source}") for s in log_specs]
    return spark.read.schema(REJECTS_SCHEMA).option("recursiveFileLookup", True).parquet(*paths)


# ------------------------------------------------------------------ members


def write_history_snapshot(spark: SparkSession, warehouse: str, history: DataFrame, day: str) -> str:
    """Write a history snapshot to a new folder and point the current pointer at it."""
    path = table_path(warehouse, f"{HISTORY_TABLE}/snapshot={day}-{uuid.uuid4().hex}")
    history.write.mode("errorifexists").parquet(path)
    pointer = spark.createDataFrame([(path, day)], "path string, day string")
    pointer.write.mode("overwrite").parquet(table_path(warehouse, HISTORY_POINTER))
    return path


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_history(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """The current payment-history snapshot, or None before the first run."""
    pointer = _read_if_present(spark, table_path(warehouse, HISTORY_POINTER))
    row = None if pointer is None else pointer.first()
    return None if row is None else spark.read.schema(HISTORY_SCHEMA).parquet(row["path"])


def merge_payments(spark: SparkSession, warehouse: str, batch: str) -> DataFrame:
    """Merge a loaded batch of payments into the current history and return the new snapshot.

    The days that the batch touches are summed again, for its members only, from
    the payments of all batches; their later versions follow.  Days that the batch
    held when it was merged before are summed too.  Batches in any order, repeats
    and corrected ones included, give the same history as building it in one pass.
    """
    payments = read_log_table(spark, warehouse, specs.PAYMENTS)
    new = spark.read.schema(specs.PAYMENTS.schema).parquet(table_path(warehouse, f"{specs.PAYMENTS.name}/batch={batch}"))
    held = new.select("uid", "dn", "dt").distinct()
    merged = table_path(warehouse, f"{MERGED_DAYS}/batch={batch}")
    before = _read_if_present(spark, merged)
    days = written(held if before is None else held.union(before.select("uid", "dn", "dt")).distinct(), "payment-days")
    touched = payments.join(days, ["uid", "dn", "dt"], "left_semi")
    day_rows = member_plan.payment_days(touched, read_log_table(spark, warehouse, specs.VIP_LEVELS))
    history = current_history(spark, warehouse)
    if history is None:
        history = spark.createDataFrame([], HISTORY_SCHEMA)
    path = write_history_snapshot(spark, warehouse, member_plan.merge_payment_day(history, day_rows, days), batch)
    held.write.mode("overwrite").parquet(merged)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def member_daily_run(spark: SparkSession, data_dir: str, warehouse: str, day: str, batch: str = FIRST_BATCH) -> DataFrame:
    """Load the six member logs, build the day's profiles and a new history snapshot.

    Returns the payment history after the run (all paying days up to ``day``).
    Rerunning the same day rewrites the same partitions with the same rows and
    writes an identical new snapshot.
    """
    day = member_plan.validate_day(day)
    load_logs(spark, data_dir, warehouse, specs.MEMBER_SPECS, batch)
    t = {s.name: read_log_table(spark, warehouse, s) for s in specs.MEMBER_SPECS}
    profile = member_plan.member_profile(
        t["members"], t["registrations"], t["ads"], t["member_sites"], t["payments"], t["vip_levels"], day
    )
    write_table(profile, warehouse, "member_profile", ("dt", "dn"), mode="replace")
    history = member_plan.payment_history(t["payments"], t["vip_levels"], day)
    path = write_history_snapshot(spark, warehouse, history, day)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def payment_history_replay(spark: SparkSession, payments: DataFrame, vip_levels: DataFrame, days: list[str], warehouse: str) -> DataFrame:
    """Apply days to the payment history one at a time, in arrival order.

    Each step merges the day's :func:`daily_member_payments` into the current
    history and writes a new snapshot, which the next step reads (this also
    cuts the lineage between steps).  A replayed day replaces its own versions,
    so it changes nothing.
    """
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    for day in days:
        day_rows = member_plan.daily_member_payments(payments, vip_levels, day)
        merged = member_plan.merge_payment_day(history, day_rows)
        path = write_history_snapshot(spark, warehouse, merged, day)
        history = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    return history


# ------------------------------------------------------------------ quizzes


def quiz_load_run(spark: SparkSession, data_dir: str, warehouse: str, batch: str = FIRST_BATCH) -> DataFrame:
    """Load the sixteen quiz dimension logs and the answers into day tables.

    Returns the rows written per table, day and site.
    """
    load_logs(spark, data_dir, warehouse, specs.QUIZ_DIMENSION_SPECS, batch)
    write_table(load_answers(spark, data_dir), warehouse, "answers", ("dt", "dn"), mode="replace")
    return table_counts(spark, warehouse, [s.name for s in specs.QUIZ_DIMENSION_SPECS] + ["answers"])


def table_counts(spark: SparkSession, warehouse: str, names: list[str]) -> DataFrame:
    """Rows written per table, day and site.

    The summary is a few rows per table, so it is collected when the run ends
    and returned as a fixed DataFrame: a later rerun that replaces the tables'
    files does not invalidate it.
    """
    parts = []
    for name in names:
        parts.append(
            read_stored(spark, warehouse, name).groupBy("dt", "dn")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table"), "dt", "dn", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return spark.createDataFrame(out.collect(), SUMMARY_SCHEMA)


def _warehouse_dimensions(spark: SparkSession, warehouse: str, day: str) -> dims_plan.QuizDimensions:
    def day_rows(spec: specs.LogSpec) -> DataFrame:
        return read_log_table(spark, warehouse, spec).where(F.col("dt") == F.lit(day))

    return dims_plan.QuizDimensions(
        chapter=dims_plan.chapter_dimension(*[day_rows(s) for s in (specs.CHAPTERS, specs.CHAPTER_LISTS, specs.POINTS, specs.POINT_QUESTIONS)]),
        course=dims_plan.course_dimension(*[day_rows(s) for s in (specs.SITE_COURSES, specs.COURSES, specs.COURSE_SUBJECTS)]),
        major=dims_plan.major_dimension(*[day_rows(s) for s in (specs.MAJORS, specs.QUIZ_WEBSITES, specs.BUSINESSES)]),
        paper=dims_plan.paper_dimension(*[day_rows(s) for s in (specs.PAPER_VIEWS, specs.CENTER_PAPERS, specs.CENTERS, specs.PAPERS)]),
        question=dims_plan.question_dimension(*[day_rows(s) for s in (specs.QUESTIONS, specs.QUESTION_TYPES)]),
    )


DIMENSION_TABLES = ("dws_chapter", "dws_course", "dws_major", "dws_paper", "dws_question")


def write_dimensions(spark: SparkSession, warehouse: str, day: str) -> None:
    """Build the five dimensions of ``day`` from loaded tables; the reports need no more."""
    day = member_plan.validate_day(day)
    dims = _warehouse_dimensions(spark, warehouse, day)
    for name, df in zip(DIMENSION_TABLES, (dims.chapter, dims.course, dims.major, dims.paper, dims.question)):
        write_table(df, warehouse, name, ("dt", "dn"), mode="replace")


def quiz_warehouse_run(spark: SparkSession, warehouse: str, day: str) -> DataFrame:
    """Build the five dimensions of ``day`` and the wide answer detail from loaded tables."""
    write_dimensions(spark, warehouse, day)
    answers = read_table(spark, warehouse, "answers", specs.ANSWER_SCHEMA).where(F.col("dt") == F.lit(day))
    stored = _stored_dimensions(spark, warehouse, day)
    detail = detail_plan.answer_detail(detail_plan.dealt_answers(answers), stored)
    write_table(detail, warehouse, "answer_detail", ("dt", "dn"), mode="replace", dealt=True)
    return table_counts(spark, warehouse, list(DIMENSION_TABLES) + ["answer_detail"]).where(F.col("dt") == F.lit(day))


def _stored_dimensions(spark: SparkSession, warehouse: str, day: str) -> dims_plan.QuizDimensions:
    def read(name: str) -> DataFrame:
        return read_stored(spark, warehouse, name).where(F.col("dt") == F.lit(day))

    return dims_plan.QuizDimensions(*[read(n) for n in DIMENSION_TABLES])


REPORTS = (
    "ads_paper_avgtimeandscore",
    "ads_paper_maxdetail",
    "ads_top3_userdetail",
    "ads_low3_userdetail",
    "ads_paper_scoresegment_user",
    "ads_user_paper_detail",
    "ads_user_question_detail",
)


def quiz_report_run(spark: SparkSession, warehouse: str, day: str) -> DataFrame:
    """Compute the seven reports of ``day`` from the stored dimensions and answers.

    Report partitions of the day are replaced, so a rerun does not double them.
    """
    day = member_plan.validate_day(day)
    dims = _stored_dimensions(spark, warehouse, day)
    answers = read_table(spark, warehouse, "answers", specs.ANSWER_SCHEMA).where(F.col("dt") == F.lit(day))
    base = detail_plan.weighted_answers(answers, dims)
    outputs = (
        report_plan.paper_avg_score_time(base),
        report_plan.paper_score_range(base),
        report_plan.paper_top3(base, dims),
        report_plan.paper_bottom3(base, dims),
        report_plan.paper_score_bands(base),
        report_plan.paper_pass_rate(base),
        report_plan.question_accuracy(base),
    )
    for name, df in zip(REPORTS, outputs):
        write_table(df, warehouse, name, ("dt", "dn"), mode="replace")
    return table_counts(spark, warehouse, list(REPORTS)).where(F.col("dt") == F.lit(day))


def write_deduplicated_answers(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Write one row per distinct answer-log row with its copy count, by day and site."""
    rows = answers_deduplicated(raw_table(spark, data_dir, "answer_log"))
    write_table(rows, warehouse, "answers_deduplicated", ("dt", "dn"), mode="replace")
    return table_counts(spark, warehouse, ["answers_deduplicated"])


def compact_answer_day(spark: SparkSession, warehouse: str, day: str, files_per_partition: int = 2) -> DataFrame:
    """Rewrite one day of the answer table into at most N files per site.

    The day's rows are read, written to a new folder, and that folder's rows
    replace the day's partitions (dynamic overwrite), so other days are
    untouched and the replaced files are never read while being overwritten.
    """
    day = member_plan.validate_day(day)
    staging = table_path(warehouse, f"_staging/answers-{day}-{uuid.uuid4().hex}")
    rows = read_table(spark, warehouse, "answers", specs.ANSWER_SCHEMA).where(F.col("dt") == F.lit(day))
    rows.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(specs.ANSWER_SCHEMA).parquet(staging).select(*specs.ANSWER_COLUMNS)
    write_table(staged, warehouse, "answers", ("dt", "dn"), mode="replace", files_per_partition=files_per_partition, codec="zstd")
    return read_table(spark, warehouse, "answers", specs.ANSWER_SCHEMA).where(F.col("dt") == F.lit(day))
