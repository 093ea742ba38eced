"""Streaming loads equal the batch load and survive restarts without duplicates."""

from __future__ import annotations

import shutil

from studyhall.sources import loads
from studyhall.streaming import answers as S


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_load_restart_no_loss_no_repeat(spark, small_dir, scratch):
    landing = f"{scratch}/landing"
    out = f"{scratch}/out"
    ckpt = f"{scratch}/ckpt"
    shutil.os.makedirs(landing)
    shutil.copy(f"{small_dir}/answer_log.parquet", f"{landing}/part-1.parquet")
    S.start_answer_load(S.answer_stream(spark, landing), out, ckpt).awaitTermination()
    first = S.read_answer_load(spark, out).count()
    # Restart on the same checkpoint with nothing new: no row is repeated.
    S.start_answer_load(S.answer_stream(spark, landing), out, ckpt).awaitTermination()
    assert S.read_answer_load(spark, out).count() == first
    # A new file arrives: only its rows are added.
    shutil.copy(f"{small_dir}/answer_log.parquet", f"{landing}/part-2.parquet")
    S.start_answer_load(S.answer_stream(spark, landing), out, ckpt).awaitTermination()
    batch = loads.load_answers(spark, small_dir)
    assert _multiset(S.read_answer_load(spark, out)) == sorted(_multiset(batch) * 2)


def test_paper_stats_state_survives_restart(spark, small_dir, scratch):
    landing = f"{scratch}/landing"
    shutil.os.makedirs(landing)
    shutil.copy(f"{small_dir}/answer_log.parquet", f"{landing}/part-1.parquet")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    S.start_paper_stats(S.answer_stream(spark, landing), out, ckpt).awaitTermination()
    shutil.copy(f"{small_dir}/answer_log.parquet", f"{landing}/part-2.parquet")
    S.start_paper_stats(S.answer_stream(spark, landing), out, ckpt).awaitTermination()
    once = {(r.paperviewid, r.dt, r.dn): r for r in S.paper_stats(loads.raw_table(spark, small_dir, "answer_log")).collect()}
    twice = {(r.paperviewid, r.dt, r.dn): r for r in S.read_paper_stats(spark, out).collect()}
    assert set(once) == set(twice)
    for key, r in once.items():
        t = twice[key]
        assert (t.answers, t.scored, t.rightcount) == (2 * r.answers, 2 * r.scored, 2 * r.rightcount)
        assert t.scoresum == (2 * r.scoresum if r.scoresum is not None else None)


def test_only_changed_days_are_written_again(spark, small_dir, scratch):
    raw = loads.raw_table(spark, small_dir, "answer_log")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    files = lambda: {r[0] for r in spark.read.parquet(f"{out}/paper_stats").select("_metadata.file_path").distinct().collect()}
    raw.where("dt <= '20240312'").coalesce(1).write.parquet(landing)
    S.start_paper_stats(S.answer_stream(spark, landing), out, ckpt).awaitTermination()
    before = files()
    raw.where("dt > '20240312'").union(raw.where("dt = '20240312'").limit(5)).coalesce(1).write.mode("append").parquet(landing)
    S.start_paper_stats(S.answer_stream(spark, landing), out, ckpt).awaitTermination()
    assert {f for f in before if "20240311" in f} == {f for f in files() if "20240311" in f} != set()
    assert not {f for f in before if "20240312" in f} & files()
    assert _multiset(S.read_paper_stats(spark, out)) == _multiset(S.paper_stats(spark.read.parquet(landing)).select(*S.STATS_COLUMNS))
