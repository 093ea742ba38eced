"""Kept dimensions follow their logs."""

from __future__ import annotations

from studyhall.plans.day_snapshot import day_dimensions
from studyhall.sources.loads import raw_table


def test_rewritten_logs_give_fresh_dimensions(spark, small_dir, scratch):
    lines = raw_table(spark, small_dir, "dim_lines")
    lines.write.parquet(f"{scratch}/dim_lines.parquet")
    assert day_dimensions(spark, scratch, "20240311").paper.count() > 0
    lines.where("log <> 'paper_view'").write.mode("overwrite").parquet(f"{scratch}/dim_lines.parquet")
    assert day_dimensions(spark, scratch, "20240311").paper.count() == 0
