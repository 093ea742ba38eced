"""The prefix trie against one built conversation by conversation; all turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

from studyhall.llm.conversation_trie import gather_turns, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int"


def plain(conversations):
    """Rows of the trie from a dictionary of all beginnings."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}

    def total(p):
        below = [total(q) for q in children[p]]
        words = len(p[-1][1].split()) if p else 0
        return sum(b[0] for b in below) or 1, (len(members[p]) - 1) * words + sum(b[1] for b in below)

    for p, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(p))
        yield (min(own), len(p), min(members[p[:-1]]) if p else None, len(own), len(children[p]), *total(p), sha256(ends.encode()).hexdigest())


def rows_of(spark, conversations):
    return prefix_trie(spark.createDataFrame([(c, t, 0) for c, t in conversations.items()], SCHEMA))


def test_trie_equals_one_of_all_beginnings(spark):
    draw = random.Random(1)
    turns = [("user", "hello there"), ("assistant", "hello there"), ("user", ""), ("", "one two\tthree"), ("user", "a")]
    conversations = {c * 700: [draw.choice(turns[: 2 + c % 4]) for _ in range(draw.choice([0, 1, 2, 3, 5, 8, 13]))] for c in range(1, 120)}
    conversations |= {c: turns[:4] for c in range(2000, 2040)}
    found = [tuple(r) for r in rows_of(spark, conversations).collect()]
    assert sorted(found, key=str) == sorted(plain(conversations), key=str)


def test_small_tries(spark):
    for conversations in ({5: []}, {5: [("user", "x y")]}, {5: [("user", "x y")], 3: [("user", "x y")] * 2, 4: []}):
        assert sorted(map(tuple, rows_of(spark, conversations).collect()), key=str) == sorted(plain(conversations), key=str)
    assert rows_of(spark, {5: []}).count() == 1
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert prefix_trie(spark.createDataFrame([(1, None, 0)], SCHEMA)).count() == 1


def test_turns_are_ordered_with_missing_ones_first(spark):
    rows = [(1, 2, "b", "two", 0), (1, None, None, None, 0), (1, 1, "a", "one", 0), (1, 1, "a", "one", 0), (2, 1, "x", None, 0)]
    found = dict(gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns int")).collect())
    assert [tuple(t) for t in found[1]] == [("", ""), ("a", "one"), ("a", "one"), ("b", "two")]
    assert [tuple(t) for t in found[2]] == [("x", "")]
