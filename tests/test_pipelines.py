"""Pipelines write partitioned tables, rerun safely and compact without loss."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from studyhall import jobs
from studyhall.plans import answer_detail
from studyhall.plans import pipelines as P
from studyhall.sources import loads, specs
from studyhall.sources.tables import read_stored, read_table, write_table


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_member_day_rerun_changes_nothing(spark, small_dir, scratch):
    first = _multiset(P.member_daily_run(spark, small_dir, scratch, "20240312"))
    profile = _multiset(spark.read.parquet(f"{scratch}/member_profile"))
    second = _multiset(P.member_daily_run(spark, small_dir, scratch, "20240312"))
    assert first == second
    assert profile == _multiset(spark.read.parquet(f"{scratch}/member_profile"))
    members = read_table(spark, scratch, "members", specs.MEMBERS.schema)
    assert members.count() == loads.load_log(spark, small_dir, specs.MEMBERS).count()
    assert members.where(F.col("password") != "******").count() == 0
    rejects = P.read_rejects(spark, scratch, specs.MEMBER_SPECS)
    assert rejects.count() == loads.rejected_lines(spark, small_dir, specs.MEMBER_SPECS).count()


def test_replace_keeps_other_partitions(spark, scratch):
    schema = "v bigint, dt string, dn string"
    write_table(spark.createDataFrame([(1, "d1", "a"), (2, "d2", "a")], schema), scratch, "t")
    write_table(spark.createDataFrame([(3, "d2", "a")], schema), scratch, "t")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/t").select("v", F.col("dt").cast("string"), "dn").collect())
    assert got == [(1, "d1", "a"), (3, "d2", "a")]


def test_quiz_pipelines_end_to_end(spark, small_dir, scratch):
    loaded = P.quiz_load_run(spark, small_dir, scratch)
    assert loaded.where(F.col("table") == "answers").agg(F.sum("rows")).first()[0] == loads.raw_table(spark, small_dir, "answer_log").count()
    P.quiz_warehouse_run(spark, scratch, "20240311")
    reports = P.quiz_report_run(spark, scratch, "20240311")
    again = P.quiz_report_run(spark, scratch, "20240311")
    assert _multiset(reports) == _multiset(again)
    tables = {r.table for r in reports.collect()}
    assert tables == set(P.REPORTS)


def test_wide_detail_is_written_by_the_tasks_that_join_it(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(answer_detail, "ANSWERS_A_TASK", 100)
    P.quiz_load_run(spark, small_dir, scratch)
    P.quiz_warehouse_run(spark, scratch, "20240311")
    answers = read_table(spark, scratch, "answers", specs.ANSWER_SCHEMA).where("dt = '20240311'")
    tasks = answer_detail.dealt_answers(answers).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 10 and max(t["count"] for t in tasks) < 300
    stored = read_stored(spark, scratch, "answer_detail")
    assert stored.select("_metadata.file_path").distinct().count() > 10
    assert _multiset(stored.select(*answer_detail.DETAIL_COLUMNS)) == _multiset(jobs.answer_detail(spark, small_dir, "20240311"))


def test_compact_day_keeps_rows_and_caps_files(spark, small_dir, scratch):
    answers = loads.load_answers(spark, small_dir)
    write_table(answers, scratch, "answers")
    before_other = _multiset(read_table(spark, scratch, "answers", specs.ANSWER_SCHEMA).where(F.col("dt") != "20240311"))
    out = P.compact_answer_day(spark, scratch, "20240311", files_per_partition=2)
    assert _multiset(out) == _multiset(answers.where(F.col("dt") == "20240311"))
    after_other = _multiset(read_table(spark, scratch, "answers", specs.ANSWER_SCHEMA).where(F.col("dt") != "20240311"))
    assert before_other == after_other
    for part in glob.glob(f"{scratch}/answers/dt=20240311/dn=*"):
        files = [f for f in os.listdir(part) if f.endswith(".parquet")]
        assert 1 <= len(files) <= 2, part


def test_deduplicated_answers_written_by_day_and_site(spark, odd_dir, scratch):
    summary = P.write_deduplicated_answers(spark, odd_dir, scratch)
    written = spark.read.parquet(f"{scratch}/answers_deduplicated")
    raw = loads.raw_table(spark, odd_dir, "answer_log")
    assert written.agg(F.sum("copies")).first()[0] == raw.count()
    assert written.count() == raw.dropDuplicates().count()
    assert summary.agg(F.sum("rows")).first()[0] == written.count()


def _payments(spark, folder, *lines):
    spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(f"{folder}/payment_lines.parquet")
    return folder


def test_later_batches_add_payments_and_repeats_change_nothing(spark, scratch):
    # Made-up payments; the second batch is late for the first batch's day.
    line = '{"uid":"1","paymoney":"%s","vip_id":"3","siteid":"1","dt":"%s","dn":"007"}'
    first = _payments(spark, f"{scratch}/a", line % ("1.5", "20240311"), line % ("2", "20240312"), "junk")
    late = _payments(spark, f"{scratch}/b", line % ("4", "20240311"), "more junk")
    levels = spark.createDataFrame([{"vip_id": 3, "vip_level": "gold", "dn": "007"}], "vip_id bigint, vip_level string, dn string")
    columns = [F.col(f.name) if f.name in levels.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in specs.VIP_LEVELS.schema]

    def run(warehouse, batches):
        write_table(levels.select(*columns), warehouse, specs.VIP_LEVELS.name, specs.VIP_LEVELS.partition_by)
        for batch, folder in batches:
            P.load_logs(spark, folder, warehouse, (specs.PAYMENTS,), batch)
            history = P.merge_payments(spark, warehouse, batch)
        assert P.read_log_table(spark, warehouse, specs.PAYMENTS).count() == 3
        assert P.read_rejects(spark, warehouse, (specs.PAYMENTS,)).count() == 2
        return sorted((str(r.paymoney), r.start_time, r.end_time, r.dn) for r in history.collect())

    expected = [("5.5000", "2024-03-11", "2024-03-12", "007"), ("7.5000", "2024-03-12", "9999-12-31", "007")]
    assert run(f"{scratch}/w1", [("a", first), ("b", late), ("a", first)]) == expected
    assert run(f"{scratch}/w2", [("b", late), ("a", first), ("b", late)]) == expected
