"""Loads: raw log lines -> typed rows, with rejected lines kept apart.

Each load is ``read -> trim -> from_json -> validate -> select``; the typed
columns come from the field specs in :mod:`studyhall.sources.specs`.  Nothing
is parsed in Python: the JSON reader, number casts and masks are Spark
expressions, so a load is a single scan-and-project stage that scales with the
number of files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyhall.functions.json_lines import is_single_object, parse_object, parsed_ok
from studyhall.functions import sql_text as sql
from studyhall.functions.scalars import score1, strip_ws
from studyhall.sources.specs import (
    ANSWER_COLUMNS,
    ANSWER_ID_COLUMNS,
    LINE_SPECS,
    RAW_SCHEMAS,
    Field,
    LogSpec,
)

REASON_NOT_OBJECT = "not_object"
REASON_BAD_NUMBER = "bad_number"


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw input table (one Parquet file or folder per table).

    Known tables are read with their declared schema, which skips footer-based
    schema inference on every read.
    """
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_lines(spark: SparkSession, data_dir: str, spec: LogSpec) -> DataFrame:
    """The raw lines of one log; dimension logs are picked out of ``dim_lines``."""
    df = raw_table(spark, data_dir, spec.table)
    if spec.log is not None:
        return df.where(F.col("log") == F.lit(spec.log)).select("line")
    return df.select("line")


def _raw_value(f: Field) -> str:
    values = [f"_j.{sql.quote_ident(k)}" for k in f.json_keys]
    return values[0] if len(values) == 1 else f"coalesce({', '.join(values)})"


_TYPED_SQL = {
    "text": lambda x: x,
    "trim": sql.strip_ws,
    "int": sql.int_or_zero,
    "int32": lambda x: f"try_cast({sql.int_or_zero(x)} AS INT)",
    "score": sql.score1,
    "score0": sql.score1_or_zero,
    "name_mask": sql.mask_name,
    "phone_mask": sql.mask_phone,
    "password": sql.redact_password,
    "regsource_name": sql.decode_regsource,
}


def _typed_sql(f: Field) -> str:
    if f.kind not in _TYPED_SQL:
        raise ValueError(f"unknown field kind {f.kind!r} for {f.name}")
    return _TYPED_SQL[f.kind](_raw_value(f))


def parse_lines(lines: DataFrame, spec: LogSpec, line_col: str = "line") -> DataFrame:
    """Every input line with its typed columns and a ``_reason`` (NULL = accepted).

    ``_reason`` is ``not_object`` when the trimmed line is not exactly one JSON
    object, else ``bad_number`` when an int field is present but not numeric.
    The typed projection is generated as SQL text from the field spec.
    """
    keys = [k for f in spec.fields for k in f.json_keys]
    trimmed = lines.select(F.col(line_col).alias("line"), strip_ws(F.col(line_col)).alias("_t"))
    j = parse_object(F.col("_t"), keys)
    parsed = trimmed.select("line", j.alias("_j"), is_single_object(F.col("_t")).alias("_one"))
    parsed = parsed.select("line", "_j", (parsed_ok(F.col("_j")) & F.col("_one")).alias("_obj"))
    typed = [f"CAST({_typed_sql(f)} AS {f.spark_type.simpleString()}) AS {sql.quote_ident(f.name)}" for f in spec.fields]
    bad = [f"({_raw_value(f)} IS NOT NULL AND ({_typed_sql(f)}) IS NULL)" for f in spec.int_fields]
    bad_number = " OR ".join(bad) if bad else "false"
    reason = f"CASE WHEN NOT _obj THEN '{REASON_NOT_OBJECT}' WHEN {bad_number} THEN '{REASON_BAD_NUMBER}' END AS _reason"
    return parsed.selectExpr("line", reason, *typed)


def select_rows(parsed: DataFrame, keep, cols: list[str]) -> DataFrame:
    """``cols`` and ``_reason`` of the rows meeting ``keep(row)``, via a generator.

    A plain filter on ``_reason`` would be pushed below the projection that
    parses the line and inline ``from_json`` once per field it reads; selecting
    through ``inline`` keeps a single parse per line.
    """
    return parsed.select(F.inline(F.filter(F.array(F.struct(*cols, "_reason")), keep)))


def accepted(parsed: DataFrame, spec: LogSpec) -> DataFrame:
    return select_rows(parsed, lambda r: r["_reason"].isNull(), spec.columns).select(*spec.columns)


def rejected(parsed: DataFrame, spec: LogSpec) -> DataFrame:
    bad = select_rows(parsed, lambda r: r["_reason"].isNotNull(), ["line"])
    return bad.select(F.lit(spec.source).alias("source"), F.col("line"), F.col("_reason").alias("reason"))


def load_log(spark: SparkSession, data_dir: str, spec: LogSpec) -> DataFrame:
    """Typed rows of one log: one row per accepted line, repeats kept."""
    return accepted(parse_lines(raw_lines(spark, data_dir, spec), spec), spec)


def load_day(spark: SparkSession, data_dir: str, spec: LogSpec, day: str) -> DataFrame:
    """The day-``day`` snapshot rows of a dated log."""
    return load_log(spark, data_dir, spec).where(F.col("dt") == F.lit(day))


def rejected_lines(spark: SparkSession, data_dir: str, specs: tuple[LogSpec, ...] = LINE_SPECS) -> DataFrame:
    """Every raw line that the loads reject: ``source, line, reason``.

    One scan per raw table: the lines of all its logs are parsed once, with
    every int key any of them reads, and each line's int fields are checked by
    its own log's spec.  Accepted plus rejected lines equal the input of each
    source.
    """
    parts = []
    for table in dict.fromkeys(s.table for s in specs):
        table_specs = [s for s in specs if s.table == table]
        raw = raw_table(spark, data_dir, table)
        if table_specs[0].log is None:
            lines = raw.select(F.lit(table).alias("_source"), "line")
        else:
            logs = [s.log for s in table_specs]
            lines = raw.where(F.col("log").isin(logs)).select(F.col("log").alias("_source"), "line")
        keys = [k for s in table_specs for f in s.int_fields for k in f.json_keys]
        trimmed = lines.select("_source", "line", strip_ws(F.col("line")).alias("_t"))
        parsed = trimmed.select(
            "_source", "line", parse_object(F.col("_t"), keys).alias("_j"), is_single_object(F.col("_t")).alias("_one")
        )
        parsed = parsed.select("_source", "line", "_j", (parsed_ok(F.col("_j")) & F.col("_one")).alias("_obj"))
        cases = []
        for spec in table_specs:
            bad = " OR ".join(f"({_raw_value(f)} IS NOT NULL AND ({_typed_sql(f)}) IS NULL)" for f in spec.int_fields) or "false"
            cases.append(f"WHEN _source = '{spec.source}' THEN {bad}")
        bad_number = f"CASE {' '.join(cases)} ELSE false END"
        reason = f"CASE WHEN NOT _obj THEN '{REASON_NOT_OBJECT}' WHEN {bad_number} THEN '{REASON_BAD_NUMBER}' END AS _reason"
        checked = parsed.selectExpr("_source", "line", reason)
        bad_rows = checked.select(F.inline(F.filter(F.array(F.struct("_source", "line", "_reason")), lambda r: r["_reason"].isNotNull())))
        parts.append(bad_rows.select(F.col("_source").alias("source"), "line", F.col("_reason").alias("reason")))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- answers


def type_answers(answer_log: DataFrame) -> DataFrame:
    """Answer-log rows typed: NULL ids and counts become 0, score is rounded.

    ``score`` is the logged text trimmed, read as a number and rounded half up
    to one place; text that is not a number gives NULL.  All other text
    columns are copied unchanged.
    """
    cols = []
    for c in ANSWER_COLUMNS:
        if c in ANSWER_ID_COLUMNS:
            cols.append(F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c))
        elif c == "score":
            cols.append(score1(F.col("score")).alias("score"))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return answer_log.select(*cols)


def load_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per answer-log row, repeats kept."""
    return type_answers(raw_table(spark, data_dir, "answer_log"))


# Rows that one task holds at most, about, when rows are compared or grouped.
ROWS_A_TASK = 3 << 19


def dealt(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt into tasks by ``columns``: more rows make more tasks, not larger ones."""
    tasks = 1 + rows.count() // ROWS_A_TASK
    if tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(*columns)
    return rows.repartition(tasks, *columns)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Identical rows once (NULL equal to NULL).

    Rows are dealt before they are compared.  Comparing them where they are read
    as well would keep all rows of a file split in memory, to find few copies.
    """
    return dealt(rows, *rows.columns).dropDuplicates()


def distinct_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed answers with identical raw rows counted once.

    Duplicates are removed on the raw columns (before typing, so rows that
    differ only in score text stay apart).
    """
    raw = raw_table(spark, data_dir, "answer_log").select(*ANSWER_COLUMNS)
    return type_answers(distinct_rows(raw))
