"""Named jobs over a folder of raw input tables: ``job(spark, data_dir) -> DataFrame``.

Each function reads the raw tables of ``data_dir`` (``answer_log``,
``member_lines``, ``reg_lines``, ``payment_lines``, ``dim_lines``), runs one
warehouse load, builder, report or check, and returns the resulting
DataFrame without collecting it.  Day parameters default to the run days
below and can be passed explicitly.  Jobs that must write (pipelines,
snapshots, streams) write under a fresh folder of the session's shared
checkpoint folder (``spark.checkpoint.dir``), or of its SQL warehouse folder
when no checkpoint folder is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyhall.plans import answer_detail as detail_plan
from studyhall.plans import answer_stats as stats
from studyhall.plans import accounts as account_plan
from studyhall.plans import answer_patterns, calibration, erasure, forecast, learning, log_profile
from studyhall.plans import members as member_plan
from studyhall.plans import pipelines
from studyhall.plans import quiz_dimensions as dims_plan
from studyhall.plans import reports as report_plan
from studyhall.plans.day_snapshot import day_dimensions
from studyhall.sources import specs
from studyhall.sources.loads import (
    distinct_answers,
    load_answers,
    load_day,
    load_log,
    raw_table,
    rejected_lines as rejected_line_rows,
)
from studyhall.sources.tables import run_folder, write_table
from studyhall.streaming import answers as streams
from studyhall.streaming import leaderboard

# Default run days: the quiz reports' day and the member day (history up to it).
QUIZ_DAY = "20240311"
MEMBER_DAY = "20240313"
# Default date for the as-of view of the payment history.
AS_OF_DATE = "2024-03-12"
# Default arrival order for the replayed history (out of order, with a repeat).
REPLAY_DAYS = ("20240311", "20240313", "20240312", "20240312")


# ------------------------------------------------------------------ loads


def _load(spec: specs.LogSpec):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return load_log(spark, data_dir, spec)

    job.__name__ = f"load_{spec.name}"
    job.__doc__ = f"Typed rows of the {spec.source} log (accepted lines only, repeats kept)."
    return job


load_registrations = _load(specs.REGISTRATIONS)
load_ads = _load(specs.ADS)
load_members = _load(specs.MEMBERS)
load_member_sites = _load(specs.MEMBER_SITES)
load_payments = _load(specs.PAYMENTS)
load_vip_levels = _load(specs.VIP_LEVELS)
load_chapters = _load(specs.CHAPTERS)
load_chapter_lists = _load(specs.CHAPTER_LISTS)
load_points = _load(specs.POINTS)
load_point_questions = _load(specs.POINT_QUESTIONS)
load_site_courses = _load(specs.SITE_COURSES)
load_courses = _load(specs.COURSES)
load_course_subjects = _load(specs.COURSE_SUBJECTS)
load_quiz_websites = _load(specs.QUIZ_WEBSITES)
load_majors = _load(specs.MAJORS)
load_businesses = _load(specs.BUSINESSES)
load_paper_views = _load(specs.PAPER_VIEWS)
load_center_papers = _load(specs.CENTER_PAPERS)
load_papers = _load(specs.PAPERS)
load_centers = _load(specs.CENTERS)
load_questions = _load(specs.QUESTIONS)
load_question_types = _load(specs.QUESTION_TYPES)


def load_answer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed answer rows, repeats kept."""
    return load_answers(spark, data_dir)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line the loads reject, with its source and reason."""
    return rejected_line_rows(spark, data_dir)


def rejected_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality summary: rejected lines per source and reason, all and distinct."""
    return rejected_line_rows(spark, data_dir).groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("line").alias("distinct_lines")
    )


def log_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which keys the raw logs hold, how often, and with what kinds of values."""
    return log_profile.log_key_profile(log_profile.source_lines(spark, data_dir))


def loaded_days(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n newest days of the answer table."""
    return stats.loaded_days(raw_table(spark, data_dir, "answer_log"), n)


# ------------------------------------------------------------------ members


def _member_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return member_plan.load_member_logs(spark, data_dir)


def member_profile(spark: SparkSession, data_dir: str, day: str = MEMBER_DAY) -> DataFrame:
    t = _member_tables(spark, data_dir)
    return member_plan.member_profile(
        t["members"], t["registrations"], t["ads"], t["member_sites"], t["payments"], t["vip_levels"], day
    )


def member_profile_typed(spark: SparkSession, data_dir: str, day: str = MEMBER_DAY) -> DataFrame:
    """The member profile under the typed-reducer rules (see ``member_profile``)."""
    t = _member_tables(spark, data_dir)
    return member_plan.member_profile(
        t["members"], t["registrations"], t["ads"], t["member_sites"], t["payments"], t["vip_levels"], day, variant="typed"
    )


def daily_member_payments(spark: SparkSession, data_dir: str, day: str = MEMBER_DAY) -> DataFrame:
    return member_plan.daily_member_payments(load_log(spark, data_dir, specs.PAYMENTS), load_log(spark, data_dir, specs.VIP_LEVELS), day)


def payment_history(spark: SparkSession, data_dir: str, day: str = MEMBER_DAY) -> DataFrame:
    return member_plan.payment_history(load_log(spark, data_dir, specs.PAYMENTS), load_log(spark, data_dir, specs.VIP_LEVELS), day)


def payment_history_replay(spark: SparkSession, data_dir: str, days: tuple[str, ...] = REPLAY_DAYS) -> DataFrame:
    payments = load_log(spark, data_dir, specs.PAYMENTS)
    vips = load_log(spark, data_dir, specs.VIP_LEVELS)
    return pipelines.payment_history_replay(spark, payments, vips, list(days), run_folder(spark, "history-replay"))


def vip_level_distribution(spark: SparkSession, data_dir: str, day: str = MEMBER_DAY) -> DataFrame:
    return member_plan.vip_level_distribution(payment_history(spark, data_dir, day))


def payment_as_of(spark: SparkSession, data_dir: str, day: str = MEMBER_DAY, as_of: str = AS_OF_DATE) -> DataFrame:
    return member_plan.payment_as_of(payment_history(spark, data_dir, day), as_of)


def vip_level_changes(spark: SparkSession, data_dir: str, day: str = MEMBER_DAY) -> DataFrame:
    return member_plan.vip_level_changes(payment_history(spark, data_dir, day))


def top_spenders(spark: SparkSession, data_dir: str, day: str = MEMBER_DAY, k: int = 10) -> DataFrame:
    return member_plan.top_spenders(payment_history(spark, data_dir, day), k)


def member_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_plan.latest_profiles(member_plan.parsed_member_rows(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member accounts grouped by shared phone numbers and mail addresses."""
    return account_plan.linked_accounts(raw_table(spark, data_dir, "member_lines"))


def member_site_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_plan.member_site_conflicts(load_log(spark, data_dir, specs.MEMBERS))


def registration_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_plan.registration_source_mix(load_log(spark, data_dir, specs.REGISTRATIONS))


def members_without_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_plan.members_without_registration(load_log(spark, data_dir, specs.MEMBERS), load_log(spark, data_dir, specs.REGISTRATIONS))


def payments_unknown_vip(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_plan.payments_unknown_vip(member_plan.distinct_payments(spark, data_dir), load_log(spark, data_dir, specs.VIP_LEVELS))


def site_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_plan.site_daily_revenue(member_plan.distinct_payments(spark, data_dir))


def advert_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, payers and revenue that each advert brought in."""
    payments = member_plan.distinct_payments(spark, data_dir)
    return member_plan.advert_revenue(member_latest_profile(spark, data_dir), payments, load_log(spark, data_dir, specs.ADS))


def member_daily_run(spark: SparkSession, data_dir: str, day: str = MEMBER_DAY) -> DataFrame:
    return pipelines.member_daily_run(spark, data_dir, run_folder(spark, "members"), day)


# ------------------------------------------------------------------ quiz dimensions and detail


def chapter_dimension(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    return dims_plan.build_chapter(spark, data_dir, day)


def course_dimension(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    return dims_plan.build_course(spark, data_dir, day)


def major_dimension(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    return dims_plan.build_major(spark, data_dir, day)


def paper_dimension(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    return dims_plan.build_paper(spark, data_dir, day)


def question_dimension(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    return dims_plan.build_question(spark, data_dir, day)


def _dealt_day_answers(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    return detail_plan.day_answers(spark, data_dir, day).hint("rebalance")


def answer_detail(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    return detail_plan.answer_detail(_dealt_day_answers(spark, data_dir, day), day_dimensions(spark, data_dir, day))


def answer_detail_matched(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    dims = day_dimensions(spark, data_dir, day)
    return detail_plan.answer_detail(_dealt_day_answers(spark, data_dir, day), dims, match_question=True)


# ------------------------------------------------------------------ reports


def _base(spark: SparkSession, data_dir: str, day: str):
    dims = day_dimensions(spark, data_dir, day)
    return detail_plan.weighted_answers(detail_plan.day_answers(spark, data_dir, day), dims), dims


def paper_avg_score_time(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    base, _ = _base(spark, data_dir, day)
    return report_plan.paper_avg_score_time(base)


def paper_score_range(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    base, _ = _base(spark, data_dir, day)
    return report_plan.paper_score_range(base)


def paper_top3(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    base, dims = _base(spark, data_dir, day)
    return report_plan.paper_top3(base, dims)


def paper_bottom3(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    base, dims = _base(spark, data_dir, day)
    return report_plan.paper_bottom3(base, dims)


def paper_top3_per_site(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    base, dims = _base(spark, data_dir, day)
    return report_plan.paper_top3_per_site(base, dims)


def paper_score_bands(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    base, _ = _base(spark, data_dir, day)
    return report_plan.paper_score_bands(base)


def paper_pass_rate(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    base, _ = _base(spark, data_dir, day)
    return report_plan.paper_pass_rate(base)


def paper_pass_rate_all(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    base, _ = _base(spark, data_dir, day)
    return report_plan.paper_pass_rate(base, keep_one_sided=True)


def question_accuracy(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    base, _ = _base(spark, data_dir, day)
    return report_plan.question_accuracy(base)


def question_error_rate(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    base, _ = _base(spark, data_dir, day)
    return report_plan.question_error_rate(base)


# ------------------------------------------------------------------ answer analytics


def chapter_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.chapter_accuracy(distinct_answers(spark, data_dir))


def point_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.point_accuracy(distinct_answers(spark, data_dir), load_log(spark, data_dir, specs.POINT_QUESTIONS))


def hardest_questions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return stats.hardest_questions(distinct_answers(spark, data_dir), k)


def paper_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.paper_distinct_users(distinct_answers(spark, data_dir))


def paper_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.paper_distinct_users_approx(raw_table(spark, data_dir, "answer_log"))


def paper_score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.paper_score_quantiles_approx(distinct_answers(spark, data_dir))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_daily_activity(distinct_answers(spark, data_dir))


def user_paper_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_paper_scores(distinct_answers(spark, data_dir))


def late_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.late_answers(raw_table(spark, data_dir, "answer_log"))


def answers_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.answers_deduplicated(raw_table(spark, data_dir, "answer_log"))


def question_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.question_type_usage(distinct_answers(spark, data_dir), load_log(spark, data_dir, specs.QUESTIONS))


def site_course_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.site_course_engagement(distinct_answers(spark, data_dir), load_log(spark, data_dir, specs.SITE_COURSES))


def study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's answers split into study sessions at pauses of over 30 minutes."""
    return learning.study_sessions(distinct_answers(spark, data_dir))


def activity_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members of each first day come back some days later."""
    return learning.activity_retention(raw_table(spark, data_dir, "answer_log"))


def mistake_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions that members still get wrong, with the right answer."""
    return learning.mistake_book(raw_table(spark, data_dir, "answer_log"), load_log(spark, data_dir, specs.QUESTIONS))


def course_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapters begun out of all chapters, per member and course."""
    return learning.course_progress(raw_table(spark, data_dir, "answer_log"), load_log(spark, data_dir, specs.CHAPTERS))


def copied_answers(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Pairs of members who gave the same wrong answers to at least n questions."""
    return answer_patterns.copied_answers(raw_table(spark, data_dir, "answer_log"), n)


def option_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who chooses which answer to each question."""
    return answer_patterns.option_analysis(raw_table(spark, data_dir, "answer_log"))


def course_recommendations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k courses that members with similar courses study."""
    return answer_patterns.course_recommendations(raw_table(spark, data_dir, "answer_log"), load_log(spark, data_dir, specs.SITE_COURSES), k)


def tutoring_lists(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Members who failed a paper, weakest first, in lists of n."""
    return stats.tutoring_lists(user_paper_scores(spark, data_dir), n)


def orphan_answers(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    answers = distinct_answers(spark, data_dir).where(F.col("dt") == F.lit(day))
    ids = {
        "sitecourse": load_day(spark, data_dir, specs.SITE_COURSES, day),
        "chapter": load_day(spark, data_dir, specs.CHAPTERS, day),
        "major": load_day(spark, data_dir, specs.MAJORS, day),
        "paperview": load_day(spark, data_dir, specs.PAPER_VIEWS, day),
        "question": load_day(spark, data_dir, specs.QUESTIONS, day),
    }
    return stats.orphan_answers(answers, ids)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        load_log(spark, data_dir, s).select(F.lit(s.log).alias("log"), "dn", "dt", F.col(s.id_field).alias("id"))
        for s in specs.QUIZ_DIMENSION_SPECS
    ]
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    return stats.snapshot_changes(ids)


# ------------------------------------------------------------------ pipelines


def quiz_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipelines.quiz_load_run(spark, data_dir, run_folder(spark, "quiz-load"))


def quiz_warehouse_run(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    warehouse = run_folder(spark, "quiz-warehouse")
    pipelines.quiz_load_run(spark, data_dir, warehouse)
    return pipelines.quiz_warehouse_run(spark, warehouse, day)


def quiz_report_run(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY) -> DataFrame:
    warehouse = run_folder(spark, "quiz-report")
    pipelines.quiz_load_run(spark, data_dir, warehouse)
    pipelines.write_dimensions(spark, warehouse, day)
    return pipelines.quiz_report_run(spark, warehouse, day)


def compact_answer_day(spark: SparkSession, data_dir: str, day: str = QUIZ_DAY, files_per_partition: int = 2) -> DataFrame:
    warehouse = run_folder(spark, "compact")
    write_table(load_answers(spark, data_dir), warehouse, "answers", ("dt", "dn"), mode="replace")
    return pipelines.compact_answer_day(spark, warehouse, day, files_per_partition)


# ------------------------------------------------------------------ streams


def answer_log_files(data_dir: str) -> str:
    """A pattern for the answer log that streams accept whether it is one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/answer_log.parque[t]"


def streaming_answer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "answer-stream")
    q = streams.start_answer_load(streams.answer_stream(spark, answer_log_files(data_dir)), out, f"{out}/_checkpoint")
    q.awaitTermination()
    return streams.read_answer_load(spark, out)


def streaming_paper_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "paper-stats")
    q = streams.start_paper_stats(streams.answer_stream(spark, answer_log_files(data_dir)), out, f"{out}/_checkpoint")
    q.awaitTermination()
    return streams.read_paper_stats(spark, out)


def streaming_leaderboard(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Members with the k greatest totals of each paper, from the answers as a stream."""
    out = run_folder(spark, "leaderboard")
    stream = streams.answer_stream(spark, answer_log_files(data_dir))
    leaderboard.start_leaderboard(stream, out, f"{out}/_checkpoint", k).awaitTermination()
    return leaderboard.read_leaderboard(spark, out)


def question_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difficulty of every question once the ability of those who answered it is taken into account."""
    return calibration.calibrate(calibration.judged_answers(spark, data_dir))


def member_erasure(spark: SparkSession, data_dir: str, uids: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Store the typed member, registration, payment and answer logs, and erase members from them."""
    warehouse = run_folder(spark, "erasure")
    pipelines.load_logs(spark, data_dir, warehouse, (specs.MEMBERS, specs.REGISTRATIONS, specs.PAYMENTS))
    write_table(load_answers(spark, data_dir), warehouse, "answers", ("dt", "dn"), mode="replace")
    return erasure.erase_members(spark, warehouse, uids)


def payment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of every known member to pay on the last logged day, learned from the days before."""
    logs = [load_log(spark, data_dir, s) for s in (specs.MEMBERS, specs.PAYMENTS, specs.REGISTRATIONS)]
    return forecast.payment_forecast(*logs, load_answers(spark, data_dir))
