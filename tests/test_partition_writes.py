"""Tasks that write many partitions keep their files open instead of sorting their rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from studyhall.sources.specs import RAW_ANSWER_SCHEMA
from studyhall.sources.tables import write_table
from studyhall.streaming.answers import answer_stream, read_answer_load, start_answer_load

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def day_site():
    return {"dt": (F.col("id") % 4).cast("string"), "dn": (F.col("id") % 3).cast("string")}


def test_tables_write_partitions_without_sorting(spark, scratch):
    spark.conf.set(SETTING, "0")
    path = write_table(spark.range(0, 1200, 1, 1).withColumns(day_site()), scratch, "table")
    assert int(spark.conf.get(SETTING)) >= 12
    assert spark.read.parquet(path).groupBy("dt", "dn").count().where("count = 100").count() == 12


def test_streams_write_partitions_without_sorting(spark, scratch):
    spark.conf.set(SETTING, "0")
    values = {"userid": F.col("id")} | day_site()
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_ANSWER_SCHEMA]
    spark.range(0, 1200, 1, 1).select(*columns).write.parquet(f"{scratch}/log")
    start_answer_load(answer_stream(spark, f"{scratch}/log"), f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert int(spark.conf.get(SETTING)) >= 12
    assert read_answer_load(spark, f"{scratch}/out").select("userid").distinct().count() == 1200
