"""The board after any batches equals the board of all answers; the answers are made up for the tests."""

from __future__ import annotations

from studyhall.sources.specs import ANSWER_COLUMNS, RAW_ANSWER_SCHEMA
from studyhall.streaming import answers as streams
from studyhall.streaming import leaderboard


def _answers(spark, rows):
    keys = ("userid", "paperviewid", "questionid", "lasttime", "score", "dt")
    given = [dict(zip(keys, r), dn="a", question_answer=1) for r in rows]
    names = RAW_ANSWER_SCHEMA.names
    assert set(ANSWER_COLUMNS) <= set(names)
    return spark.createDataFrame([tuple(g.get(n) for n in names) for g in given], RAW_ANSWER_SCHEMA).coalesce(1)


def test_members_leave_the_board_and_restarts_change_nothing(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"

    def run():
        leaderboard.start_leaderboard(streams.answer_stream(spark, landing), out, ckpt, k=2).awaitTermination()
        rows = leaderboard.read_leaderboard(spark, out).collect()
        return sorted((r.dt, r.paperviewid, r.place, r.userid, int(r.totalscore), r.questions) for r in rows)

    files = lambda: {r[0] for r in spark.read.parquet(f"{out}/leaderboard").select("_metadata.file_path").distinct().collect()}
    first = [(1, 7, 1, "t2", "50", "d1"), (1, 7, 2, "t2", "40", "d1"), (2, 7, 1, "t1", "90", "d1"), (3, 7, 1, "t1", "10", "d1"), (4, 8, 1, None, "5", "d2"), (5, 9, 1, "t1", "6", "d1")]
    _answers(spark, first).write.parquet(landing)
    others = [("d1", 9, 1, 5, 6, 1), ("d2", 8, 1, 4, 5, 1)]
    assert run() == [("d1", 7, 1, 1, 90, 2), ("d1", 7, 1, 2, 90, 1), ("d1", 7, 2, 3, 10, 1), *others]
    before = files()
    # An older answer arrives late, a later one lowers a total, one is sent again, and one has no score.
    late = [(2, 7, 1, "t0", "99", "d1"), (1, 7, 1, "t3", "0", "d1"), (3, 7, 1, "t1", "10", "d1"), (5, 9, 1, "t2", "x", "d1")]
    _answers(spark, late).write.mode("append").parquet(landing)
    expected = [("d1", 7, 1, 2, 90, 1), ("d1", 7, 2, 1, 40, 2), others[1]]
    assert run() == expected
    assert run() == expected
    assert before & files(), "the board without new answers keeps its file"
