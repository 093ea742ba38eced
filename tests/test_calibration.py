"""The distributed fit against a dense solver, on answers drawn for the test."""

from __future__ import annotations

import numpy as np

from studyhall.plans import calibration
from studyhall.plans.calibration import calibrate

SCHEMA = "userid long, questionid long, dn string, correct int"


def dense(rows):
    """Newton's method on all abilities and hardness values at once."""
    members, questions = (sorted({(r[i], r[2]) for r in rows}) for i in (0, 1))
    at = np.array([(members.index((u, d)), len(members) + questions.index((q, d))) for u, q, d, _ in rows])
    y = np.array([r[3] for r in rows])
    x = np.zeros(len(members) + len(questions))
    for _ in range(40):
        p = 1 / (1 + np.exp(x[at[:, 1]] - x[at[:, 0]]))
        slope, bend = -x, np.eye(len(x))
        for (i, j), e, w in zip(at, y - p, p * (1 - p)):
            slope[i] += e
            slope[j] -= e
            bend[i, i] += w
            bend[j, j] += w
            bend[i, j] -= w
            bend[j, i] -= w
        x = x + np.clip(np.linalg.solve(bend, slope), -1, 1)
    return {q: 1 / (1 + np.exp(-h)) for q, h in zip(questions, x[len(members) :])}


def test_fit_equals_a_dense_solver_and_mirrors_when_answers_are_swapped(spark):
    draw = np.random.default_rng(5)
    rows = [(int(u), int(q), d, int(draw.random() < 0.2 + 0.12 * (q % 6))) for d in "ab" for u, q in draw.integers(0, 25, (160, 2))]
    rows += [(0, 3, "a", 1)] * 300 + [(99, 98, "a", 1), (99, 97, "b", 0)]
    found = {(r.questionid, r.dn): r for r in calibrate(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = dense(rows)
    assert found.keys() == expected.keys()
    assert max(abs(found[q].difficulty - d) for q, d in expected.items()) < 1e-6
    assert found[3, "a"].answers == sum(r[1:3] == (3, "a") for r in rows)
    assert found[97, "b"].rightcount == 0 and found[98, "a"].rightcount == 1
    swapped = calibrate(spark.createDataFrame([(*r[:3], 1 - r[3]) for r in rows], SCHEMA)).collect()
    assert max(abs(r.difficulty + found[r.questionid, r.dn].difficulty - 1) for r in swapped) < 1e-6
    assert calibrate(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rounds_leave_answers_in_place(spark, monkeypatch):
    plans, written = [], calibration.written

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, name)

    monkeypatch.setattr(calibration, "written", noted)
    monkeypatch.setattr(calibration, "GROUP_ROWS", 20)
    rows = [(u, q, "a", (u + q) % 3 % 2) for u in range(30) for q in range(8)]
    found = {r.questionid: r.difficulty for r in calibrate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert max(abs(found[q] - d) for (q, _), d in dense(rows).items()) < 1e-6
    rounds = [p.split("FlatMapCoGroupsInArrow")[1] for p in plans if "FlatMapCoGroupsInArrow" in p]
    assert rounds and all("Exchange hash" not in p.split("InMemoryTableScan")[0] for p in rounds)
