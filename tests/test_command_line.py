"""The command line reads its arguments."""

from __future__ import annotations

from studyhall.__main__ import _parser


def test_loads_take_a_batch_name():
    args = ["--data", "raw", "--warehouse", "wh"]
    assert _parser().parse_args(["quiz-load", *args, "--batch", "b2"]).batch == "b2"
    assert _parser().parse_args(["member-day", *args, "--day", "20240313"]).batch == "first"
