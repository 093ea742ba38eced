"""Study sessions, return rates and open mistakes on small answer rows."""

from __future__ import annotations

from studyhall.plans import learning


def test_sessions_split_after_longer_pauses_only(spark):
    times = ["2024-03-10 23:50:00", "2024-03-11 00:20:00", "2024-03-11 00:50:01", "2024-03-11 00:50:01", "2024-02-30 10:00:00", "soon", None]
    rows = [(1, "a", i % 2, i % 2, t) for i, t in enumerate(times)]
    answers = spark.createDataFrame(rows, "userid bigint, dn string, questionid bigint, question_answer bigint, lasttime string")
    got = sorted(tuple(r) for r in learning.study_sessions(answers).collect())
    assert got == [
        (1, "a", "2024-03-10 23:50:00", "2024-03-11 00:20:00", 1800, 2, 2, 1),
        (1, "a", "2024-03-11 00:50:01", "2024-03-11 00:50:01", 0, 2, 2, 1),
    ]


def test_sessions_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        rows = [(1, "a", 1, 1, "2024-03-31 01:50:00"), (1, "a", 1, 1, "2024-03-31 02:10:00"), (1, "a", 1, 1, "2024-03-31 03:05:00")]
        answers = spark.createDataFrame(rows, "userid bigint, dn string, questionid bigint, question_answer bigint, lasttime string")
        assert sorted(r["seconds"] for r in learning.study_sessions(answers).collect()) == [0, 1200]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_retention_counts_calendar_days(spark):
    rows = [(1, "a", "20240228"), (1, "a", "20240301"), (1, "a", "20240301"), (2, "a", "20240228"), (3, "a", "20240230")]
    got = sorted(tuple(r) for r in learning.activity_retention(spark.createDataFrame(rows, "userid bigint, dn string, dt string")).collect())
    assert [(c, d, after, size, n, str(rate)) for c, d, after, size, n, rate in got] == [
        ("20240228", "a", 0, 2, 2, "1.00"),
        ("20240228", "a", 2, 2, 1, "0.50"),
    ]


def test_mistakes_end_with_a_right_answer_at_the_latest_time(spark):
    answers = spark.createDataFrame(
        [(1, 5, "a", 0, "t2", "x"), (1, 5, "a", 1, "t2", "y"), (1, 6, "a", 1, None, "x"), (1, 6, "a", 0, "t1", "x"), (1, 7, "a", None, "t1", "x")],
        "userid bigint, questionid bigint, dn string, question_answer bigint, lasttime string, useranswer string",
    )
    questions = spark.createDataFrame(
        [(6, "a", "d1", "A"), (6, "a", "d2", "C"), (6, "a", "d2", "B")], "questionid bigint, dn string, dt string, answer string"
    )
    assert [tuple(r) for r in learning.mistake_book(answers, questions).collect()] == [(1, 6, "a", 2, 1, "t1", "B")]


def test_sessions_send_answers_to_other_tasks_once(spark):
    answers = spark.createDataFrame([(1, "a", 1, 1, "2024-03-10 23:50:00")], "userid long, dn string, questionid long, question_answer long, lasttime string")
    assert learning.study_sessions(answers)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
