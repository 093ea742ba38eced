"""The best members of each paper while answers are still coming in.

A later answer to a question replaces the earlier one, so totals can fall and members can
leave the board.  Each trigger therefore adds the latest answers of its batch to a table,
in a folder of its own, and builds the boards that they belong to anew from that table.
Which answer is the latest doesn't depend on the order of batches, and a trigger that is
repeated after a failure writes its own folder again, so nothing is lost or counted twice.
Keep the checkpoint as long as the tables: batches are numbered by it.

Papers and days are dealt into parts; a trigger reads and writes the parts of its answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from studyhall.operators.ranking import dense_rank_top
from studyhall.plans.answer_stats import user_paper_scores
from studyhall.sources.loads import type_answers
from studyhall.sources.specs import ANSWER_SCHEMA
from studyhall.sources.tables import read_table, replace_values, write_table, written

PARTS = 256
LATEST, BOARD = "latest_answers", "leaderboard"
PAPER = ["paperviewid", "dt", "dn"]
QUESTION = ["userid", "questionid", *PAPER]
ANSWER = ["lasttime", "score", "question_answer"]
LATEST_SCHEMA = T.StructType([*[ANSWER_SCHEMA[c] for c in QUESTION + ANSWER], T.StructField("part", T.IntegerType())])
BOARD_SCHEMA = T.StructType(
    [
        T.StructField("paperviewid", T.LongType()),
        T.StructField("userid", T.LongType()),
        T.StructField("place", T.IntegerType()),
        T.StructField("totalscore", T.DecimalType(20, 1)),
        T.StructField("questions", T.LongType()),
        T.StructField("dt", T.StringType()),
        T.StructField("dn", T.StringType()),
    ]
)


def best_members(answers: DataFrame, k: int) -> DataFrame:
    """Members with one of the ``k`` greatest totals of a paper, day and site; equal totals share a place."""
    totals = user_paper_scores(answers).where("totalscore is not null")
    ranked = dense_rank_top(totals, PAPER, "totalscore", k, rank_col="place")
    return ranked.select(*[F.col(f.name).cast(f.dataType) for f in BOARD_SCHEMA])


def start_leaderboard(stream: DataFrame, out_root: str, checkpoint: str, k: int = 3, available_now: bool = True) -> StreamingQuery:
    """Keep ``<out_root>/leaderboard`` up to date with a stream of raw answers."""
    part = F.pmod(F.xxhash64("paperviewid", "dt"), F.lit(PARTS)).cast("int").alias("part")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = batch.groupBy(*QUESTION).agg(F.max(F.struct(*ANSWER)).alias("latest")).select(*QUESTION, "latest.*", part)
        write_table(latest, out_root, f"{LATEST}/batch={batch_id}", ("part",), mode="overwrite")
        stored = spark.read.schema(T.StructType([*LATEST_SCHEMA, T.StructField("batch", T.LongType())])).parquet(f"{out_root}/{LATEST}")
        parts = {row["part"] for row in stored.where(F.col("batch") == batch_id).select("part").distinct().collect()}
        boards = best_members(stored.where(F.col("part").isin(*parts)), k).withColumn("part", part)
        replace_values(written(boards, BOARD), out_root, BOARD, "part", parts)

    writer = type_answers(stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_leaderboard(spark: SparkSession, out_root: str) -> DataFrame:
    return read_table(spark, out_root, BOARD, BOARD_SCHEMA)
