"""Structured Streaming jobs over the answer log.

* :func:`start_answer_load` appends typed answers to a table partitioned by
  ``dt``/``dn``.  The file sink and the checkpoint together give exactly-once
  output: a stop and restart resumes from the saved offsets, neither losing
  nor repeating a file's rows.
* :func:`start_paper_stats` keeps running counts and score sums per paper view
  and day in the state store.  Each micro-batch is partially aggregated before
  its shuffle, so a hot paper view adds one partial row per task, not all its
  rows to one task.  Every trigger rewrites only the days whose totals it
  changed; as totals replace older ones, a repeated trigger is harmless.

The source watches a folder for answer-log Parquet files (``file_glob``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from studyhall.functions.scalars import score1
from studyhall.sources.loads import type_answers
from studyhall.sources.specs import ANSWER_COLUMNS, ANSWER_SCHEMA, RAW_ANSWER_SCHEMA
from studyhall.sources.tables import keep_files_open, read_table, table_path, write_table, written

STATS_SCHEMA = T.StructType(
    [
        T.StructField("paperviewid", T.LongType()),
        T.StructField("answers", T.LongType()),
        T.StructField("scored", T.LongType()),
        T.StructField("scoresum", T.DecimalType(20, 1)),
        T.StructField("rightcount", T.LongType()),
        T.StructField("dt", T.StringType()),
        T.StructField("dn", T.StringType()),
    ]
)
STATS_COLUMNS = STATS_SCHEMA.names


def answer_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw answer rows streamed from the Parquet files of ``folder``."""
    reader = spark.readStream.schema(RAW_ANSWER_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_answer_load(stream: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append typed answers to ``<out_root>/answers``, partitioned by day and site."""
    writer = (
        type_answers(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("dt", "dn")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    keep_files_open(stream.sparkSession)
    return writer.start(table_path(out_root, "answers"))


def paper_stats(stream: DataFrame) -> DataFrame:
    """Running answers, scored rows, score sum and right answers per paper view and day."""
    s = score1("score")
    return stream.groupBy("paperviewid", "dt", "dn").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count(s).alias("scored"),
        F.sum(s).cast("decimal(20,1)").alias("scoresum"),
        F.count(F.when(F.col("question_answer") == 1, F.lit(1))).alias("rightcount"),
    )


def start_paper_stats(stream: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``<out_root>/paper_stats`` equal to the running result.

    Each trigger brings the new totals of the papers it changed; only the days that
    they belong to are written anew.  Totals replace older ones, so a trigger that is
    repeated after a failure changes nothing.
    """

    def publish(batch: DataFrame, _batch_id: int) -> None:
        rows = changed = written(batch.select(*STATS_COLUMNS), "paper-stats")
        try:
            stored = read_paper_stats(batch.sparkSession, out_root)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            same_days = stored.join(changed.select("dt").distinct(), "dt", "left_semi")
            others = same_days.join(changed, ["paperviewid", "dt", "dn"], "left_anti").select(*STATS_COLUMNS)
            rows = written(others.union(changed), "paper-stats")  # read before they are replaced
        write_table(rows, out_root, "paper_stats", ("dt",), mode="replace")

    writer = (
        paper_stats(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_answer_load(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(ANSWER_SCHEMA).parquet(table_path(out_root, "answers")).select(*ANSWER_COLUMNS)


def read_paper_stats(spark: SparkSession, out_root: str) -> DataFrame:
    return read_table(spark, out_root, "paper_stats", STATS_SCHEMA)
