"""The line rule, typed loads and rejected lines."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from studyhall.sources import loads, specs

# Lines made up for the test, including deliberately broken ones.
PAYMENT_LINES = [
    '{"uid":"1","paymoney":" 9.90 ","siteid":"2","vip_id":"3","dt":"20240311","dn":"north"}',
    '  {"uid":2,"paymoney":150.5,"siteid":"2.7","vip_id":"1","dt":"20240311","dn":"north"}\t',
    "{}",
    "",
    "null",
    "7",
    "[]",
    '[{"uid":"1"}]',
    '{"uid":"3","paymoney":"1",',
    '{"uid":"4","dt":"20240311"}\x00junk',
    '{"uid":"5"} {"uid":"6"}',
    '{"uid":"x","dt":"20240311"}',
    "{'uid':'7'}",
    '{"uid":"8","note":"a } { [ ] \\" quote"}',
]


def _lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def test_line_rule_and_int_fields(spark):
    parsed = loads.parse_lines(_lines(spark, PAYMENT_LINES), specs.PAYMENTS)
    reasons = [r["_reason"] for r in parsed.collect()]
    assert reasons == [
        None,
        None,
        None,
        "not_object",
        "not_object",
        "not_object",
        "not_object",
        "not_object",
        "not_object",
        "not_object",
        "not_object",
        "bad_number",
        "not_object",
        None,
    ]
    ok = loads.accepted(parsed, specs.PAYMENTS).collect()
    assert [tuple(r) for r in ok] == [
        (1, " 9.90 ", 2, 3, "20240311", "north"),
        (2, "150.5", 2, 1, "20240311", "north"),
        (0, None, 0, 0, None, None),
        (8, None, 0, 0, None, None),
    ]


def test_accepted_plus_rejected_equals_input(spark, odd_dir):
    for spec in specs.LINE_SPECS:
        lines = loads.raw_lines(spark, odd_dir, spec)
        parsed = loads.parse_lines(lines, spec)
        n_in = lines.count()
        n_ok = loads.accepted(parsed, spec).count()
        n_bad = loads.rejected(parsed, spec).count()
        assert n_ok + n_bad == n_in, spec.name


def test_load_parses_each_line_once(spark, small_dir):
    plan = loads.load_log(spark, small_dir, specs.QUESTIONS)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_members_are_masked(spark, small_dir):
    members = loads.load_log(spark, small_dir, specs.MEMBERS)
    raw = loads.raw_table(spark, small_dir, "member_lines")
    bad = members.where(
        (F.col("password") != "******")
        | (F.col("phone").isNotNull() & ~F.col("phone").rlike(r"^.{3}\*{5}.{0,4}$"))
        | (F.col("fullname").isNotNull() & ~F.col("fullname").endswith("xx"))
    )
    assert bad.count() == 0
    assert members.count() <= raw.count()


def test_answers_keep_repeats_and_zero_missing_ids(spark, odd_dir):
    raw = loads.raw_table(spark, odd_dir, "answer_log")
    typed = loads.load_answers(spark, odd_dir)
    assert typed.count() == raw.count()
    nulls = typed.where(" OR ".join(f"{c} IS NULL" for c in specs.ANSWER_ID_COLUMNS)).count()
    assert nulls == 0


def test_rejected_reasons_by_source(spark, small_dir):
    rej = loads.rejected_lines(spark, small_dir)
    counts = Counter((r.source, r.reason) for r in rej.collect())
    assert all(reason in ("not_object", "bad_number") for _, reason in counts)
    assert {s for s, _ in counts} <= {s.source for s in specs.LINE_SPECS}


def test_extra_masks_through_the_spec(spark):
    # A made-up member line with personal data.
    line = '{"uid":"1","email":"ann@mail.example","userip":"10.0.0.1","fullname":"Ann","dt":"20240311","dn":"north"}'
    spec = specs.with_kinds(specs.MEMBERS, email="name_mask", userip="password")
    row = loads.accepted(loads.parse_lines(_lines(spark, [line]), spec), spec).first()
    assert (row.email, row.userip, row.fullname) == ("axx", "******", "Axx")


def test_one_scan_rejects_equal_per_log_rejects(spark, odd_dir):
    one_scan = Counter(tuple(r) for r in loads.rejected_lines(spark, odd_dir).collect())
    per_log = Counter()
    for spec in specs.LINE_SPECS:
        parsed = loads.parse_lines(loads.raw_lines(spark, odd_dir, spec), spec)
        per_log.update(tuple(r) for r in loads.rejected(parsed, spec).collect())
    assert one_scan == per_log
