"""Finding identical answers in tasks of bounded size."""

from __future__ import annotations

from studyhall.plans.answer_stats import answers_deduplicated
from studyhall.sources import loads, specs


def answers(spark):
    """A thousand rows, most of them twice."""
    columns = [f"if(id % 7 = 0, null, id % 500) as {c}" if c == "spendtime" else f"cast(id % 500 as string) as {c}" for c in specs.ANSWER_COLUMNS]
    return spark.range(1000).selectExpr(*columns)


def assert_dealt_before_compared(found):
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange") :]
    assert found.rdd.getNumPartitions() == 21


def test_more_rows_make_more_tasks_and_are_dealt_before_they_are_compared(spark, monkeypatch):
    monkeypatch.setattr(loads, "ROWS_A_TASK", 50)
    rows = answers(spark)
    assert_dealt_before_compared(loads.distinct_rows(rows))
    assert loads.distinct_rows(rows).count() == len({tuple(r) for r in rows.collect()})


def test_copies_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(loads, "ROWS_A_TASK", 50)
    assert_dealt_before_compared(answers_deduplicated(answers(spark)))
    assert sum(r["copies"] for r in answers_deduplicated(answers(spark)).collect()) == 1000
