"""The profile of raw log keys equals a count with another JSON reader."""

from __future__ import annotations

import json
from collections import defaultdict

from studyhall.plans.log_profile import log_key_profile, source_lines
from studyhall.sources.loads import rejected_lines


class Number(str):
    """A bare number as it is written."""


def _expected(rows):
    lines, kinds, values = defaultdict(int), defaultdict(lambda: [0, 0, 0, 0]), defaultdict(set)
    for source, line in rows:
        parsed = json.loads(line.strip("".join(map(chr, range(33)))), parse_int=Number, parse_float=Number, strict=False)
        lines[source] += 1
        for key, value in parsed.items():
            kind = 1 if isinstance(value, Number) else 0 if isinstance(value, str) else 2 if value is None else 3
            kinds[source, key][kind] += 1
            if kind < 2:
                values[source, key].add(str(value))
    return sorted((s, k, lines[s], *n, len(values[s, k])) for (s, k), n in kinds.items())


def test_profile_of_written_lines(spark):
    # Made-up lines.
    rows = [
        ("x", '{"a":"5","b":1.50,"B":null,"a":7}'),
        ("x", ' {"a":5,"b":1.5,"c":{"a":1,"a":2},"d":[1,"x"]}\t'),
        ("x", '{"a":"","b":-1e400,"c":true,"":"\\u00e4"}'),
        ("x", '{"a":"[1]","b":12345678901234567890123456789012345678901234567890}'),
        ("x", "{}"),
        ("y", '{"a":"true"}'),
    ]
    broken = [("x", '{"a":1} {'), ("x", "[]"), ("x", ""), ("x", None), ("z", "5"), ("x", '{"a":1')]
    got = log_key_profile(spark.createDataFrame(rows + broken, "source string, line string"))
    assert sorted(map(tuple, got.collect())) == _expected(rows)


def test_profile_of_the_raw_logs(spark, odd_dir):
    lines = source_lines(spark, odd_dir)
    wrong = rejected_lines(spark, odd_dir).where("reason = 'not_object'").select("source", "line").collect()
    wrong = set(map(tuple, wrong))
    rows = [tuple(r) for r in lines.collect() if tuple(r) not in wrong]
    assert sorted(map(tuple, log_key_profile(lines).collect())) == _expected(rows)
