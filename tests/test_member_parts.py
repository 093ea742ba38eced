"""Part-wise stored histories equal a build from all lines; the lines are made up or taken from the odd tables."""

from __future__ import annotations

import json
from itertools import groupby

from pyspark.sql import functions as F

from studyhall.plans import member_parts as parts
from studyhall.plans import members
from studyhall.plans.erasure import erase_members
from studyhall.sources import specs
from studyhall.sources.loads import load_log, raw_lines
from studyhall.sources.tables import read_table

KEY = b"0123456789abcdef"


def _lines(spark, rows):
    return spark.createDataFrame([(r if isinstance(r, str) else json.dumps(r),) for r in rows], "line string")


def _files(spark, path):
    return {r[0] for r in spark.read.parquet(path).select("_metadata.file_path").distinct().collect()}


def _rows(df):
    return sorted(map(str, df.collect()))


def test_a_corrected_day_leaves_nothing_behind(spark, odd_dir, scratch):
    lines, levels = raw_lines(spark, odd_dir, specs.PAYMENTS), load_log(spark, odd_dir, specs.VIP_LEVELS)
    parts.load_payment_lines(lines, levels, scratch)
    stored = lambda: read_table(spark, scratch, "payment_history", parts.HISTORY_SCHEMA)
    payments = load_log(spark, odd_dir, specs.PAYMENTS)
    before = members.payment_history(payments, levels, "20991231")
    assert _rows(stored()) == _rows(before)
    of_day = F.get_json_object(F.trim("line"), "$.dt") == "20240312"
    corrected = lines.where(of_day & (F.pmod(F.xxhash64("line"), F.lit(3)) != 0)).distinct()
    report = {(r.uid, r.dn): r for r in parts.correct_payment_day(corrected, levels, scratch, "20240312").collect()}
    expected = read_table(spark, scratch, "payments", specs.PAYMENTS.schema)
    assert expected.where("dt <> '20240312' or dt is null").count() == payments.where("dt <> '20240312' or dt is null").count()
    after = members.payment_history(expected, levels, "20991231")
    assert _rows(stored()) == _rows(after)
    versions = lambda df: {k: sorted(map(str, g)) for k, g in groupby(sorted(df.collect(), key=lambda r: (r.uid, r.dn)), lambda r: (r.uid, r.dn))}
    old, new = versions(before), versions(after)
    changed = {k for k in old | new if old.get(k) != new.get(k)}
    assert set(report) == changed != set()
    assert all((r.versions_before, r.versions_after) == (len(old.get(k, [])), len(new.get(k, []))) for k, r in report.items())
    assert parts.correct_payment_day(corrected, levels, scratch, "20240312").count() == 0


def test_a_correction_rewrites_only_parts_of_its_members(spark, scratch):
    pay = lambda uid, day, money: {"uid": str(uid), "vip_id": "1", "paymoney": money, "dt": day, "dn": "a"}
    levels = spark.createDataFrame([(1, "gold", "a")], "vip_id bigint, vip_level string, dn string")
    parts.load_payment_lines(_lines(spark, [pay(u, "20240101", "5") for u in range(20)] + [pay(3, "20240102", "n/a"), "{"]), levels, scratch)
    parts.correct_payment_day(_lines(spark, [pay(3, "20240103", "9")]), levels, scratch, "20240103")
    before = _files(spark, f"{scratch}/payment_history")
    got = parts.correct_payment_day(_lines(spark, [pay(3, "20240103", "7"), "["]), levels, scratch, "20240103").collect()
    assert [(r.uid, r.versions_before, r.versions_after, int(r.paid_before), int(r.paid_after)) for r in got] == [(3, 3, 3, 14, 12)]
    assert len(before - _files(spark, f"{scratch}/payment_history")) == 1
    gone = parts.correct_payment_day(_lines(spark, []), levels, scratch, "20240101").collect()
    assert sorted(r.uid for r in gone) == list(range(20)) and {r.versions_after for r in gone} == {0, 2}
    assert [r.paymoney for r in read_table(spark, scratch, "payment_history", parts.HISTORY_SCHEMA).orderBy("start_time").collect()] == [None, 7]
    assert spark.read.parquet(f"{scratch}/rejected_lines").count() == 2


def test_profile_versions_for_any_batches(spark, scratch):
    at = lambda day, phone, **more: {"uid": "1", "dn": "a", "dt": day, "phone": phone, "password": "secret", "fullname": "Wang", **more}
    first = [at("20240103", "13800000001"), at("20240101", "13800000001"), at("20240230", "1"), {"uid": "2", "dt": "20240101"}, "{"]
    late = [at("20240102", "13900000001"), at("20240103", "13800000001", qq="5"), at("20240104", "13800000001", qq="5")]
    for batch, rows in (("one", first), ("two", late), ("one", first)):
        parts.add_profile_lines(_lines(spark, rows), scratch, batch, KEY)
    # Of the two lines of 3 January the one without qq is greater as text: } comes after the comma.
    got = parts.read_profile_history(spark, scratch)
    assert sorted((r.uid, r.phone or "", r.qq or "", r.start_time, r.end_time) for r in got.collect()) == [
        (1, "138*****0001", "", "2024-01-01", "2024-01-02"),
        (1, "138*****0001", "", "2024-01-03", "2024-01-04"),
        (1, "138*****0001", "5", "2024-01-04", "9999-12-31"),
        (1, "139*****0001", "", "2024-01-02", "2024-01-03"),
        (2, "", "", "2024-01-01", "9999-12-31"),
    ]
    stored = " ".join(_rows(spark.read.parquet(f"{scratch}/profile_days")))
    assert "secret" not in stored and "Wang" not in stored and "13800000001" not in stored
    assert spark.read.parquet(f"{scratch}/rejected_lines").count() == 1


def test_profile_lines_are_read_once(spark, scratch, count_reads):
    twice = {"uid": "1", "dn": "a", "dt": "20240101", "qq": "1"}
    lines, reads = count_reads(_lines(spark, [twice, twice, {"uid": "1", "dt": "20240101"}, {"dt": "20240102"}, {"uid": "2"}, "{"]))
    for times in (1, 2):
        parts.add_profile_lines(lines, scratch, "one", KEY)
        assert reads.value == 6 * times
        got = parts.read_profile_history(spark, scratch).select("uid", "dn", "start_time").collect()
        assert sorted(map(str, map(tuple, got))) == ["(0, None, '2024-01-02')", "(1, 'a', '2024-01-01')", "(1, None, '2024-01-01')"]
        assert spark.read.parquet(f"{scratch}/rejected_lines").count() == 1


def test_lines_of_earlier_batches_stay_in_their_files(spark, scratch):
    member = lambda day, **more: {"uid": "1", "dn": "a", "dt": day, **more}
    parts.add_profile_lines(_lines(spark, [member("20240101", qq="1"), member("20240102", qq="2")]), scratch, "one", KEY)
    before = _files(spark, f"{scratch}/profile_days")
    parts.add_profile_lines(_lines(spark, [member("20240102", qq="3")]), scratch, "two", KEY)
    assert before < _files(spark, f"{scratch}/profile_days")
    # A batch that comes again with other lines adds them to those it had.
    parts.add_profile_lines(_lines(spark, [member("20240103", qq="4")]), scratch, "one", KEY)
    got = parts.read_profile_history(spark, scratch).orderBy("start_time").collect()
    assert [(r.qq, r.start_time) for r in got] == [("1", "2024-01-01"), ("3", "2024-01-02"), ("4", "2024-01-03")]


def test_erased_members_leave_the_stored_histories(spark, scratch):
    levels = spark.createDataFrame([(1, "gold", "a")], "vip_id bigint, vip_level string, dn string")
    pay = [{"uid": str(u), "vip_id": "1", "paymoney": "5", "dt": "20240101", "dn": "a"} for u in (1, 2, 3)]
    parts.load_payment_lines(_lines(spark, pay), levels, scratch)
    parts.add_profile_lines(_lines(spark, [{"uid": str(u), "dt": "20240101", "dn": "a"} for u in (1, 2, 3)]), scratch, "one", KEY)
    erase_members(spark, scratch, [2])
    for name in ("payments", "payment_days", "payment_history", "member_totals", "profile_days", "profile_history"):
        assert sorted(r.uid for r in spark.read.parquet(f"{scratch}/{name}").select("uid").collect()) == [1, 3], name
    parts.add_profile_lines(_lines(spark, [{"uid": "2", "dt": "20240102", "dn": "a"}]), scratch, "two", KEY)
    assert [r.start_time for r in parts.read_profile_history(spark, scratch).where("uid = 2").collect()] == ["2024-01-02"]
