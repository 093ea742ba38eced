"""Line checks, whole numbers, streams over folders and unnamed papers, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from studyhall import jobs
from studyhall.functions.json_lines import is_single_object, parse_object, parsed_ok
from studyhall.functions.scalars import int_or_zero
from studyhall.functions.sql_text import int_or_zero as int_or_zero_sql


def test_one_object_of_any_depth(spark):
    cases = {
        '{"uid":"1"}': True,
        '{"a":{"b":{"c":{"d":{"e":[1,[2,{"f":3}]]}}}}}': True,
        '{"a":"}{"}': True,
        "{}": True,
        '{"a":1} junk': False,
        '{"a":1}{"b":2}': False,
        '{"a":1},{"b":2}': False,
        '{"a":1}]': False,
        '{"a":1},2]}': False,
        '{"a":1},"y":0}': False,
        "[]": False,
        "null": False,
        "5": False,
        "": False,
        '{"a":1': False,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", is_single_object(F.col("t")).alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == cases


@pytest.mark.parametrize(
    ("text", "value"),
    [("1.9999999", 1), ("-1.9999999", -1), ("0.99999999999", 0), ("2.7", 2), ("12", 12), (".99999999", 0), ("-.5", 0), ("19999999e-7", 1), ("1.2e3", 1200), ("9223372036854775807", 2**63 - 1), (None, 0), ("x", None), ("1.2.3", None)],
)
def test_whole_numbers_are_truncated(spark, text, value):
    rows = spark.createDataFrame([(text,)], "t string")
    assert rows.select(int_or_zero("t").alias("v"), F.expr(int_or_zero_sql("t")).alias("w")).first() == (value, value)


def test_bare_numbers_are_read_as_written(spark):
    long = r'x\\\"{[5,' * 20_000
    cases = {
        '{"a":1.50,"b":"1.50"}': ("1.50", "1.50"),
        '{ "a" : 12345678.90 , "b":-0.0e+5}': ("12345678.90", "-0.0e+5"),
        '{"a":{"b":1,"c":[2,{"d":"}"}]},"b":3.10}': ('{"b":1,"c":[2,{"d":"}"}]}', "3.10"),
        r'{"b":"\\\":7,","a":10.0}': ("10.0", r'\":7,'),
        '{"c":"' + long + '","a":1.10,"b":null}': ("1.10", None),
        '{"a":true,"b":1}': ("true", "1"),
        '{"a":1.2.3,"b":1}': None,
        '{"a":01,"b":1}': None,
        '{"a":1 2}': None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_object(F.col("t"), ["a", "b"]).alias("j"))
    got = {r.t: (r.a, r.b) if r.ok else None for r in rows.select("t", "j.a", "j.b", parsed_ok(F.col("j")).alias("ok")).collect()}
    assert got == cases


def test_streams_read_a_folder_like_a_file(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/answer_log.parquet")
    raw.repartition(3).write.parquet(f"{scratch}/answer_log.parquet")
    assert jobs.streaming_answer_load(spark, scratch).count() == raw.count()
    assert jobs.streaming_answer_load(spark, small_dir).count() == raw.count()
    assert jobs.streaming_paper_stats(spark, scratch).count() == jobs.streaming_paper_stats(spark, small_dir).count()
