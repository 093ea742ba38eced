"""How members learn: study sessions, return rates, open mistakes and course progress.

These read the answer log itself.  A very active member may hold a large part
of it, so answers are reduced to distinct days or chapters before anything is
ordered per member; only sessions order the answers themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyhall.functions.scalars import ratio2, yyyymmdd_to_iso
from studyhall.sources.loads import distinct_rows

MEMBER = ["userid", "dn"]
LONGEST_PAUSE = 30 * 60


def _clock_seconds(time: str) -> Column:
    """Seconds of a ``yyyy-MM-dd HH:mm:ss`` clock time since 1970, without a time zone; NULL for other text."""
    text = F.col(time)
    valid = (F.length(text) == 19) & text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    clock = F.when(valid, text).try_cast("timestamp_ntz")
    return F.unix_date(clock.cast("date")).cast("bigint") * 86400 + F.hour(clock) * 3600 + F.minute(clock) * 60 + F.second(clock)


def study_sessions(answers: DataFrame, longest_pause: int = LONGEST_PAUSE) -> DataFrame:
    """Answers of each member and site split where they pause for more than ``longest_pause`` seconds.

    Answers without a valid time are left out.  A member's answers are sent to one task
    once, with the columns that sessions need; sorting them there can use the disk.
    """
    timed = answers.select(*MEMBER, "questionid", "question_answer", "lasttime", _clock_seconds("lasttime").alias("at"))
    by_time = Window.partitionBy(*MEMBER).orderBy("at")
    pause = F.col("at") - F.lag("at").over(by_time)
    starts = timed.where(F.col("at").isNotNull()).withColumn("_start", F.when(pause.isNull() | (pause > longest_pause), F.col("at")))
    return (
        starts.withColumn("session", F.max("_start").over(by_time))
        .groupBy(*MEMBER, "session")
        .agg(
            F.min("lasttime").alias("start_time"),
            F.max("lasttime").alias("end_time"),
            (F.max("at") - F.min("at")).alias("seconds"),
            F.count(F.lit(1)).alias("answers"),
            F.countDistinct("questionid").alias("questions"),
            F.count(F.when(F.col("question_answer") == 1, 1)).alias("rightcount"),
        )
        .drop("session")
    )


def activity_retention(answer_log: DataFrame) -> DataFrame:
    """Members of each first day and site who are active again some calendar days later.

    Rows whose ``dt`` isn't a valid ``yyyyMMdd`` day are left out.
    """
    valid = (F.length("dt") == 8) & F.col("dt").rlike("^[0-9]{8}$")
    active = answer_log.select(*MEMBER, "dt").distinct()
    active = active.withColumn("day", F.when(valid, yyyymmdd_to_iso("dt")).try_cast("date")).where("day is not null")
    first = active.withColumn("first", F.min("day").over(Window.partitionBy(*MEMBER)))
    back = first.groupBy(
        F.date_format("first", "yyyyMMdd").alias("cohort"), "dn", F.date_diff("day", "first").alias("days_after")
    ).agg(F.count(F.lit(1)).alias("members"))
    size = F.max(F.when(F.col("days_after") == 0, F.col("members"))).over(Window.partitionBy("cohort", "dn"))
    sized = back.withColumn("cohort_size", size)
    return sized.select("cohort", "dn", "days_after", "cohort_size", "members", ratio2("members", "cohort_size").alias("rate"))


def mistake_book(answer_log: DataFrame, questions: DataFrame) -> DataFrame:
    """Questions that a member's latest answer got wrong, with the newest right answer.

    Only answers flagged 0 or 1 count, identical rows once.  Of several answers
    at the latest time, a right one settles the question.
    """
    flagged = distinct_rows(answer_log.where(F.col("question_answer").isin(0, 1)))
    key = ["userid", "questionid", "dn"]
    latest = flagged.groupBy(*key).agg(
        F.count(F.lit(1)).alias("tries"),
        F.count(F.when(F.col("question_answer") == 0, 1)).alias("wrongcount"),
        F.max(F.struct("lasttime", "question_answer")).alias("_last"),
    )
    texts = questions.groupBy("questionid", "dn", "dt").agg(F.min("answer").alias("answer"))
    newest = texts.groupBy("questionid", "dn").agg(F.max(F.struct("dt", "answer")).alias("_newest"))
    open_ = latest.where("_last.question_answer = 0").join(newest, ["questionid", "dn"], "left")
    return open_.select(
        *key, "tries", "wrongcount", F.col("_last.lasttime").alias("lasttime"), F.col("_newest.answer").alias("rightanswer")
    )


def course_progress(answer_log: DataFrame, chapters: DataFrame) -> DataFrame:
    """Chapters that each member has begun, out of those in the site's newest chapter snapshot, per course."""
    newest = chapters.groupBy("dn").agg(F.max("dt").alias("dt"))
    current = chapters.join(newest, ["dn", "dt"], "left_semi").select("courseid", "chapterid", "dn").distinct()
    sizes = current.groupBy("courseid", "dn").agg(F.count(F.lit(1)).alias("chapters"))
    begun = answer_log.where("chapterid is not null").select("userid", "chapterid", "dn").distinct()
    per_course = begun.join(current, ["chapterid", "dn"]).groupBy("userid", "courseid", "dn").agg(F.count(F.lit(1)).alias("begun"))
    return per_course.join(sizes, ["courseid", "dn"]).select(
        "userid", "courseid", "dn", "begun", "chapters", ratio2("begun", "chapters").alias("share")
    )
