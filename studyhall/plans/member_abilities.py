"""Abilities of a group of members, and what their answers say about the hardness of questions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Newton steps at most this wide leave an error of less than their square.
SMALL_STEP = 1e-5
GROUP_COLUMNS = "dn string, group long, questions array<long>, member binary, question binary, answers binary, correct binary"
SUM_COLUMNS = "questionid long, dn string, slope double, bend double, abilities double, members long"


def pack_group(rows: pa.Table) -> pa.Table:
    """One row for the answers of a site's group of members, whose members and ``questions`` are numbered from 0."""
    _, member = np.unique(rows.column("userid").to_numpy(), return_inverse=True)
    questions, question = np.unique(rows.column("questionid").to_numpy(), return_inverse=True)
    packed = {"member": member.astype(np.int32), "question": question.astype(np.int32)}
    packed |= {c: rows.column(c).to_numpy().astype(np.float64) for c in ("answers", "correct")}
    return pa.table(
        {"dn": [rows.column("dn")[0]], "group": [rows.column("group")[0]], "questions": [questions]}
        | {c: pa.array([values.tobytes()], pa.binary()) for c, values in packed.items()}
    )


def answer_sums(group: pa.Table, asked: pa.Table) -> pa.Table:
    """Slope and curvature for each question of a packed group, with each member at the ability that fits their answers best.

    ``asked`` has the group's questions and their ``hardness``.  ``abilities`` and
    ``members`` count every member at one of the questions that they answered.
    """
    asked = asked.sort_by("questionid")
    value = lambda name, kind: np.frombuffer(group.column(name)[0].as_buffer(), kind)
    member, question, answers, correct = value("member", np.int32), value("question", np.int32), value("answers", float), value("correct", float)
    hardness = asked.column("hardness").to_numpy()[question]
    right = np.bincount(member, correct)
    ability, step = np.zeros(len(right)), np.ones(1)
    while np.abs(step).max() > SMALL_STEP:
        chance = 1 / (1 + np.exp(hardness - ability[member]))
        expected = answers * chance
        slope = right - np.bincount(member, expected) - ability
        step = np.clip(slope / (np.bincount(member, expected * (1 - chance)) + 1), -1, 1)
        ability += step
    chance = 1 / (1 + np.exp(hardness - ability[member]))
    expected = answers * chance
    one = np.zeros(len(ability), np.int32)
    one[member] = question
    n = len(asked)
    return pa.table(
        {
            "questionid": asked.column("questionid"),
            "dn": asked.column("dn"),
            "slope": np.bincount(question, expected - correct, n),
            "bend": np.bincount(question, expected * (1 - chance), n),
            "abilities": np.bincount(one, ability, n),
            "members": np.bincount(one, minlength=n),
        }
    )
