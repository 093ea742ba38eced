"""Queries without exact SQL, checked against brute-force results."""

from __future__ import annotations

from pyspark.sql import functions as F

from studyhall import jobs
from studyhall.plans import answer_detail as D
from studyhall.plans import answer_stats as S
from studyhall.plans.day_snapshot import day_dimensions
from studyhall.sources import loads

KEY = ["paperviewid", "dt", "dn"]


def test_distinct_users_estimate_within_bounds(spark, medium_dir):
    est = jobs.paper_distinct_users_approx(spark, medium_dir)
    exact = jobs.paper_distinct_users(spark, medium_dir)
    rows = est.join(exact, KEY).select("users_approx", "users").collect()
    assert len(rows) == exact.count() == est.count()
    errors = [abs(r.users_approx - r.users) / r.users for r in rows]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_score_quantiles_rank_within_one_percent(spark, medium_dir):
    answers = loads.distinct_answers(spark, medium_dir).where(F.col("score").isNotNull())
    est = {tuple(r[k] for k in KEY): r for r in jobs.paper_score_quantiles_approx(spark, medium_dir).collect()}
    groups = {}
    for r in answers.select(*KEY, "score").collect():
        groups.setdefault(tuple(r[k] for k in KEY), []).append(r.score)
    assert set(groups) == set(est)
    for key, scores in groups.items():
        scores.sort()
        n = len(scores)
        assert est[key].answers == n
        for q, value in ((0.5, est[key].p50), (0.9, est[key].p90)):
            below = sum(s < value for s in scores)
            at_or_below = sum(s <= value for s in scores)
            target = q * n
            # Some rank among the copies of the value lies within 1% of n of the target rank.
            assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1, (key, q)


def test_answer_detail_rows_equal_fan_out_weights(spark, small_dir):
    day = jobs.QUIZ_DAY
    dims = day_dimensions(spark, small_dir, day)
    answers = D.day_answers(spark, small_dir, day)
    weights = D.weighted_answers(answers, dims).agg(F.sum("m")).first()[0]
    detail = jobs.answer_detail(spark, small_dir)
    assert len(detail.columns) == 119
    assert detail.count() == weights
    matched_weights = D.weighted_answers(answers, dims, match_question=True).agg(F.sum("m")).first()[0]
    assert jobs.answer_detail_matched(spark, small_dir).count() == matched_weights
    # Every detail row carries its answer's own score and flag.
    per_answer = detail.groupBy("userid", "questionid", "lasttime").agg(F.countDistinct("user_question_answer").alias("flags"))
    assert per_answer.where(F.col("flags") > 1).count() <= answers.groupBy("userid", "questionid", "lasttime").agg(
        F.countDistinct("question_answer").alias("f")
    ).where(F.col("f") > 1).count()


def test_loaded_days_newest_first(spark, odd_dir):
    days = [r.dt for r in jobs.loaded_days(spark, odd_dir, n=2).collect()]
    all_days = sorted({r.dt for r in loads.raw_table(spark, odd_dir, "answer_log").select("dt").distinct().collect()}, reverse=True)
    assert days == all_days[:2]


def test_hardest_questions_ties_included(spark):
    rows = [(1, 10, 0, "d", "s"), (1, 11, 0, "d", "s"), (1, 12, 1, "d", "s"), (1, 13, 1, "d", "s"), (1, 13, 0, "d", "s")]
    df = spark.createDataFrame(rows, "paperviewid bigint, questionid bigint, question_answer bigint, dt string, dn string")
    got = sorted((r.questionid, r.rk) for r in S.hardest_questions(df, k=1).collect())
    assert got == [(10, 1), (11, 1)]
