"""Plan shape: no Python UDFs, day filters applied, hot groups not funnelled."""

from __future__ import annotations

import re

from studyhall import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_headline_jobs(spark, small_dir):
    for job in (jobs.paper_top3, jobs.paper_score_bands, jobs.member_profile, jobs.payment_history, jobs.user_paper_scores):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_ranking_windows_see_distinct_scores_only(spark, small_dir):
    plan = jobs.paper_top3(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # The only window ranks (paper view, score) pairs after a distinct aggregate.
    assert plan.count("Window [") == 1
    window_part = plan[plan.index("Window ["):]
    assert "Aggregate [paperviewid" in window_part


def test_answer_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.paper_score_range(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "answer_log" in line and "FileScan" in line]
    assert scan and all("useranswer" not in line for line in scan)


def test_day_filter_reaches_the_answer_scan(spark, small_dir):
    plan = _plan(jobs.paper_pass_rate(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "answer_log" in line]
    assert scans and all("EqualTo(dt," in line for line in scans)


def test_warehouse_reads_prune_day_partitions(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    from studyhall.sources import loads, specs
    from studyhall.sources.tables import read_table, write_table

    write_table(loads.load_answers(spark, small_dir), scratch, "answers")
    df = read_table(spark, scratch, "answers", specs.ANSWER_SCHEMA).where(F.col("dt") == "20240311")
    plan = _plan(df)
    assert re.search(r"PartitionFilters: \[isnotnull\(dt#\d+\), \(dt#\d+ = 20240311\)\]", plan)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    names = (jobs.paper_score_bands, jobs.paper_top3, jobs.member_profile, jobs.payment_history, jobs.user_paper_scores)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([sorted(map(tuple, job(spark, small_dir).collect()), key=str) for job in names])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
