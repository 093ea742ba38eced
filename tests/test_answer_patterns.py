"""Shared mistakes, options, recommendations and tutoring lists on small answers made up for the tests."""

from __future__ import annotations
from studyhall.plans import answer_stats

ANSWERS = "userid bigint, dn string, questionid bigint, useranswer string, question_answer bigint"


def _rows(df):
    return sorted(map(str, df.collect()))


def test_tutoring_lists_don_t_depend_on_id_blocks(spark, monkeypatch):
    scores = spark.createDataFrame(
        [(7, u, float(u % 3), "d", "a") for u in range(20)] + [(7, 99, 60.0, "d", "a"), (7, 98, None, "d", "a")],
        "paperviewid bigint, userid bigint, totalscore double, dt string, dn string",
    )
    whole = answer_stats.tutoring_lists(scores, 6).orderBy("list_no").collect()
    assert [r.members for r in whole] == [6, 6, 6, 2]
    assert whole[0].userids == "0,3,6,9,12,15" and whole[1].userids == "18,1,4,7,10,13"
    monkeypatch.setattr(answer_stats, "ID_BLOCK", 4)
    assert answer_stats.tutoring_lists(scores, 6).orderBy("list_no").collect() == whole
