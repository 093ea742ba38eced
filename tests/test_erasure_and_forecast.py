"""Erasing members and predicting payers; all rows are made up for the tests."""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import functions as F

from studyhall import jobs
from studyhall.plans.erasure import erase_members
from studyhall.plans.forecast import payment_forecast
from studyhall.sources.tables import checkpoint_root, read_stored, write_table


def _rows(df):
    return sorted(map(str, df.collect()))


def _files(spark, path):
    return {r[0] for r in spark.read.parquet(path).select("_metadata.file_path").distinct().collect()}


def test_only_partitions_with_erased_members_change(spark, scratch):
    answers = [(1, "x", "d1", "a"), (1, "y", "d1", "a"), (4, "z", "d1", "a"), (2, "only", "d2", "b c"), (5, "v", "d3", None), (None, "n", "d3", "a"), (12, "m", "d4", "a")]
    write_table(spark.createDataFrame(answers, "userid long, v string, dt string, dn string"), scratch, "answers")
    members = spark.createDataFrame([(1, "x", "d1", "a"), (7, "y", "d1", "a")], "uid long, v string, dt string, dn string")
    write_table(members, scratch, "members/batch=007")
    lists = [("1,4,1", "d1", "a"), ("1", "d1", "b"), ("12,21", "d2", "a")]
    write_table(spark.createDataFrame(lists, "userids string, dt string, dn string"), scratch, "paper_score_bands", ("dt",))
    before = _files(spark, f"{scratch}/answers")
    got = {r.table_name: (r.erased, r.kept) for r in erase_members(spark, scratch, [1, 2, 3]).collect()}
    assert got == {"members": (1, 1), "registrations": (0, 0), "payments": (0, 0), "answers": (3, 4)}
    left = read_stored(spark, scratch, "answers")
    assert _rows(left.select("userid", "v", "dt", "dn")) == sorted(f"Row(userid={u}, v={v!r}, dt={d!r}, dn={n!r})" for u, v, d, n in answers if u not in (1, 2))
    assert {f for f in before if "d3" in f or "d4" in f} <= _files(spark, f"{scratch}/answers")
    assert _rows(spark.read.parquet(f"{scratch}/members/batch=007").select("uid")) == ["Row(uid=7)"]
    assert sorted(r.userids for r in read_stored(spark, scratch, "paper_score_bands").collect()) == ["12,21", "4"]
    assert [(r.erased, r.kept) for r in erase_members(spark, scratch, [1, 2, 3]).orderBy("table_name").collect()] == [(0, 4), (0, 1), (0, 0), (0, 0)]


def test_kept_rows_are_written_once(spark, scratch):
    rows = [(u, f"v{u}", "d1", "a") for u in range(20)] + [(1, "only", "d2", "a")]
    write_table(spark.createDataFrame(rows, "userid long, v string, dt string, dn string"), scratch, "answers")
    copies = lambda: set(Path(checkpoint_root(spark).removeprefix("file:")).glob("studyhall-kept-*"))
    before = copies()
    assert [r.kept for r in erase_members(spark, scratch, [1]).where("table_name = 'answers'").collect()] == [19]
    assert sorted(r.v for r in read_stored(spark, scratch, "answers").collect()) == sorted(f"v{u}" for u in range(20) if u != 1)
    assert copies() == before


def test_forecast_ignores_the_last_day_and_beats_the_bound(spark, small_dir):
    logs = [jobs.load_log(spark, small_dir, s) for s in (jobs.specs.MEMBERS, jobs.specs.PAYMENTS, jobs.specs.REGISTRATIONS)]
    answers = jobs.load_answers(spark, small_dir)
    rows = payment_forecast(*logs, answers).collect()
    day = "20240313"
    known = {(r.uid, r.dn) for r in logs[0].where(F.col("dt") < day).select("uid", "dn").collect()}
    assert len(rows) == len(known) and {(r.uid, r.dn) for r in rows} == known
    earlier = {(r.uid, r.dn) for r in logs[1].where("dt = '20240312'").collect()}
    share = sum(m in earlier for m in known) / len(known)
    loss = lambda chance: -sum(math.log(c if r.paid else 1 - c) for r in rows for c in [chance(r)]) / len(rows)
    assert loss(lambda r: r.chance) <= 1.05 * loss(lambda r: share)
    other = logs[1].where(F.col("dt") < day).union(logs[1].where(F.col("dt") == day).limit(1))
    again = {(r.uid, r.dn): r.chance for r in payment_forecast(logs[0], other, logs[2], answers.where(F.col("dt") < day)).collect()}
    assert all(abs(again[r.uid, r.dn] - r.chance) < 1e-9 for r in rows)


def test_forecast_without_days_to_learn_from(spark):
    members = spark.createDataFrame([(1, "a", "d1"), (2, None, "d1"), (3, "a", "d2")], "uid long, dn string, dt string")
    pay = "uid long, dn string, dt string, paymoney string"
    answers = spark.createDataFrame([], "userid long, dn string, dt string, question_answer long")
    rows = payment_forecast(members, spark.createDataFrame([(1, "a", "d2", "x"), (2, None, "d2", "1")], pay), members, answers).collect()
    assert sorted((r.uid, r.chance, r.paid) for r in rows) == [(1, 0.25, True), (2, 0.25, False)]
    assert payment_forecast(members, spark.createDataFrame([], pay), members, answers).count() == 0
