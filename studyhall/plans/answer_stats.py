"""Answer analytics counted on the answers themselves (no dimension fan-out).

Unless said otherwise these read the answer log with identical rows counted
once (:func:`studyhall.sources.loads.distinct_answers`), ids and flags NULL->0
and the score rounded to one place.  Groups are keyed by day and site; hot
paper views are handled by partial (map-side) aggregation, never by sampling
or capping rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyhall.functions.scalars import ratio2, strip_ws
from studyhall.operators.aggregates import mean_2dp, tenths
from studyhall.operators.ranking import dense_rank_within
from studyhall.sources.loads import dealt
from studyhall.sources.specs import ANSWER_COLUMNS

DAY_SITE = ["dt", "dn"]


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def accuracy_by(answers: DataFrame, key: str) -> DataFrame:
    """Answers, right (flag 1), wrong (flag 0) and right rate per key, day and site."""
    right = _count_if(F.col("question_answer") == 1)
    wrong = _count_if(F.col("question_answer") == 0)
    agg = answers.groupBy(key, *DAY_SITE).agg(
        F.count(F.lit(1)).alias("answers"), right.alias("rightcount"), wrong.alias("wrongcount")
    )
    return agg.select(
        key,
        "answers",
        "rightcount",
        "wrongcount",
        ratio2("rightcount", F.col("rightcount") + F.col("wrongcount")).alias("rate"),
        *DAY_SITE,
    )


def chapter_accuracy(answers: DataFrame) -> DataFrame:
    return accuracy_by(answers, "chapterid")


def point_accuracy(answers: DataFrame, point_questions: DataFrame) -> DataFrame:
    """Accuracy per knowledge point through that day's point-question links.

    An answer counts once per distinct point linked to its question (repeated
    links count once); unlinked answers drop out.
    """
    links = point_questions.select("pointid", "questionid", *DAY_SITE).distinct()
    return accuracy_by(answers.join(links, ["questionid", *DAY_SITE]), "pointid")


def hardest_questions(answers: DataFrame, k: int = 5) -> DataFrame:
    """The k lowest right-rates per paper view, day and site (dense rank, ties in)."""
    flagged = answers.where(F.col("question_answer").isin(0, 1))
    agg = flagged.groupBy("paperviewid", "questionid", *DAY_SITE).agg(
        F.count(F.lit(1)).alias("answers"), _count_if(F.col("question_answer") == 1).alias("_right")
    )
    rated = agg.withColumn("rate", ratio2("_right", "answers"))
    ranked = dense_rank_within(rated, ["paperviewid", *DAY_SITE], [F.col("rate").asc()], k)
    return ranked.select("paperviewid", "questionid", "answers", "rate", F.col("rk").cast("int").alias("rk"), *DAY_SITE)


def paper_distinct_users(answers: DataFrame) -> DataFrame:
    """Exact distinct users and (deduplicated) answers per paper view, day and site."""
    return answers.groupBy("paperviewid", *DAY_SITE).agg(
        F.countDistinct("userid").alias("users"), F.count(F.lit(1)).alias("answers")
    ).select("paperviewid", "users", "answers", *DAY_SITE)


# log2 of the HLL sketch's register count: relative error about 0.8%; small
# groups are counted exactly while the sketch is still a coupon list.
DISTINCT_USERS_LG_K = 14
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000


def paper_distinct_users_sketches(answer_log: DataFrame) -> DataFrame:
    """Mergeable HLL sketches of the users of each paper view, day and site.

    Sketches are built with partial aggregation (one small sketch per task and
    group) and can be stored and unioned later, e.g. across days.
    """
    return answer_log.groupBy("paperviewid", *DAY_SITE).agg(
        F.hll_sketch_agg("userid", DISTINCT_USERS_LG_K).alias("users_sketch")
    )


def paper_distinct_users_approx(answer_log: DataFrame) -> DataFrame:
    """Estimated distinct users per paper view, day and site."""
    sketches = paper_distinct_users_sketches(answer_log)
    return sketches.select("paperviewid", F.hll_sketch_estimate("users_sketch").alias("users_approx"), *DAY_SITE)


def paper_score_quantiles_approx(answers: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of the score per paper view, day and site."""
    scored = answers.where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = scored.groupBy("paperviewid", *DAY_SITE).agg(q.alias("_q"), F.count(F.lit(1)).alias("answers"))
    return agg.select(
        "paperviewid",
        F.col("_q")[0].cast("decimal(10,1)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,1)").alias("p90"),
        "answers",
        *DAY_SITE,
    )


def user_daily_activity(answers: DataFrame) -> DataFrame:
    """Answers, distinct questions, right answers, time and mean score per user and day."""
    scored = F.col("score").isNotNull()
    agg = answers.groupBy("userid", *DAY_SITE).agg(
        F.count(F.lit(1)).alias("answers"),
        F.countDistinct("questionid").alias("questions"),
        _count_if(F.col("question_answer") == 1).alias("rightcount"),
        F.sum("spendtime").alias("spendtime"),
        F.sum(F.when(scored, tenths("score"))).alias("_s10"),
        F.count(F.when(scored, F.lit(1))).alias("_ns"),
    )
    return agg.select(
        "userid", "answers", "questions", "rightcount", "spendtime", mean_2dp("_s10", "_ns", 10).alias("avgscore"), *DAY_SITE
    )


PASS_TOTAL = 60


def user_paper_scores(answers: DataFrame) -> DataFrame:
    """Each user's total per paper view and day, counting the latest answer per question.

    The latest answer has the greatest ``lasttime``; ties keep the greatest
    score (NULL lowest), then the greater flag.
    """
    key = ["userid", "paperviewid", "questionid", *DAY_SITE]
    latest = answers.groupBy(*key).agg(F.max(F.struct("lasttime", "score", "question_answer")).alias("_a"))
    agg = latest.groupBy("userid", "paperviewid", *DAY_SITE).agg(
        F.count(F.lit(1)).alias("questions"),
        F.sum("_a.score").cast("decimal(20,1)").alias("totalscore"),
        _count_if(F.col("_a.question_answer") == 1).alias("rightcount"),
    )
    return agg.select(
        "userid",
        "paperviewid",
        "questions",
        "totalscore",
        "rightcount",
        (F.col("totalscore") >= PASS_TOTAL).alias("passed"),
        *DAY_SITE,
    )


# Members whose ids fall into one block of this length are ordered in one task.
ID_BLOCK = 1 << 20


def tutoring_lists(scores: DataFrame, n: int = 50) -> DataFrame:
    """Members who failed a paper on a day, weakest first, in lists of ``n``.

    ``scores`` are rows of :func:`user_paper_scores`.  A member's place is the number of
    members with lower scores or in earlier blocks of ids, plus the place within the
    block, so no task orders all members of a popular paper.
    """
    paper = ["paperviewid", *DAY_SITE]
    failed = scores.where(F.col("totalscore") < PASS_TOTAL).select(*paper, "userid", "totalscore")
    failed = failed.withColumn("block", F.floor(F.col("userid") / ID_BLOCK))
    block = [*paper, "totalscore", "block"]
    before = Window.partitionBy(*paper).orderBy("totalscore", "block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = failed.groupBy(*block).agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select(*block, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    in_block = F.row_number().over(Window.partitionBy(*block).orderBy("userid")) - 1
    placed = failed.withColumn("at", in_block).join(starts, block).withColumn("at", F.col("start") + F.col("at"))
    lists = placed.groupBy(*paper, (F.floor(F.col("at") / n) + 1).alias("list_no")).agg(
        F.count(F.lit(1)).alias("members"),
        F.min("totalscore").alias("lowscore"),
        F.max("totalscore").alias("highscore"),
        F.array_sort(F.collect_list(F.struct("at", "userid"))).alias("placed"),
    )
    return lists.select(
        "paperviewid", "list_no", "members", "lowscore", "highscore", F.array_join("placed.userid", ",").alias("userids"), *DAY_SITE
    )


def late_answers(answer_log: DataFrame) -> DataFrame:
    """Answers logged one or more days after they were given, per day, site and delay.

    Identical raw rows count once.  Copies of a row share its delay, so late
    rows are picked first and only they are deduplicated: the shuffle carries
    the late rows, not the whole log.
    """
    given = F.to_date(F.try_to_timestamp(F.col("lasttime"), F.lit("yyyy-MM-dd HH:mm:ss")))
    logged = F.to_date(F.try_to_timestamp(F.col("dt"), F.lit("yyyyMMdd")))
    late = answer_log.select(*ANSWER_COLUMNS).withColumn("days_late", F.datediff(logged, given)).where(F.col("days_late") >= 1)
    rows = late.dropDuplicates(list(ANSWER_COLUMNS))
    return rows.groupBy(*DAY_SITE, "days_late").agg(F.count(F.lit(1)).alias("answers")).select(
        "dt", "dn", F.col("days_late").cast("int").alias("days_late"), "answers"
    )


def answers_deduplicated(answer_log: DataFrame) -> DataFrame:
    """One row per distinct raw answer row (NULL equal to NULL) with its copy count."""
    return dealt(answer_log.select(*ANSWER_COLUMNS), *ANSWER_COLUMNS).groupBy(*ANSWER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def question_type_usage(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Answers and right rate per question type (that day's greatest type of the question)."""
    qtype = questions.groupBy("questionid", *DAY_SITE).agg(F.max("questypeid").alias("questypeid"))
    typed = answers.join(qtype, ["questionid", *DAY_SITE], "left")
    agg = typed.groupBy("questypeid", *DAY_SITE).agg(
        F.count(F.lit(1)).alias("answers"), _count_if(F.col("question_answer") == 1).alias("rightcount")
    )
    return agg.select("questypeid", "answers", "rightcount", ratio2("rightcount", "answers").alias("rate"), *DAY_SITE)


def site_course_engagement(answers: DataFrame, site_courses: DataFrame) -> DataFrame:
    """Users, answers and time per site course and day, named from that day's snapshot."""
    names = site_courses.groupBy("sitecourseid", *DAY_SITE).agg(F.min(strip_ws("sitecoursename")).alias("sitecoursename"))
    agg = answers.groupBy("sitecourseid", *DAY_SITE).agg(
        F.countDistinct("userid").alias("users"), F.count(F.lit(1)).alias("answers"), F.sum("spendtime").alias("spendtime")
    )
    return agg.join(names, ["sitecourseid", *DAY_SITE], "left").select(
        "sitecourseid", "sitecoursename", "users", "answers", "spendtime", *DAY_SITE
    )


ORPHAN_DIMENSIONS = (
    ("sitecourse", "sitecourseid"),
    ("chapter", "chapterid"),
    ("major", "majorid"),
    ("paperview", "paperviewid"),
    ("question", "questionid"),
)


def orphan_answers(answers: DataFrame, dimension_ids: dict[str, DataFrame]) -> DataFrame:
    """Answers whose dimension id has no row that day and site, per site and dimension.

    ``dimension_ids`` maps a dimension name to its day's rows holding the id
    column named in :data:`ORPHAN_DIMENSIONS`.
    """
    flagged = answers
    for name, col in ORPHAN_DIMENSIONS:
        ids = dimension_ids[name].select(col, "dn").distinct().withColumn(f"_{name}", F.lit(True))
        flagged = flagged.join(ids, [col, "dn"], "left")
    absent = [
        F.when(F.col(f"_{name}").isNull(), F.struct(F.lit(name).alias("dimension"), F.col(col).alias("id")))
        for name, col in ORPHAN_DIMENSIONS
    ]
    missing = flagged.select("dn", F.explode(F.array_compact(F.array(*absent))).alias("of")).select("dn", "of.*")
    return missing.groupBy("dn", "dimension").agg(F.count(F.lit(1)).alias("missing"), F.countDistinct("id").alias("ids"))


def snapshot_changes(ids: DataFrame) -> DataFrame:
    """Ids that vanish from or appear in the next loaded day of each log and site.

    ``ids`` holds ``log, dn, dt, id`` of accepted snapshot lines.  Days are the
    distinct days of each log; for consecutive days E < F, ``gone`` counts ids
    on E but not F and ``added`` ids on F but not E, per (log, dn, F).  Each
    id's own next and previous days come from one window over the id, so no
    day is joined against another.
    """
    ids = ids.where(F.col("dt").isNotNull()).select("log", "dn", "dt", "id").distinct()
    day_order = Window.partitionBy("log").orderBy("dt")
    days = ids.select("log", "dt").distinct()
    days = days.select("log", "dt", F.lead("dt").over(day_order).alias("next_day"), F.lag("dt").over(day_order).alias("prev_day"))
    per_id = Window.partitionBy("log", "dn", "id").orderBy("dt")
    marked = ids.join(days, ["log", "dt"]).select(
        "log",
        "dn",
        "dt",
        "next_day",
        "prev_day",
        F.lead("dt").over(per_id).alias("id_next"),
        F.lag("dt").over(per_id).alias("id_prev"),
    )
    gone = (
        marked.where(F.col("next_day").isNotNull() & ~F.col("id_next").eqNullSafe(F.col("next_day")))
        .groupBy("log", "dn", F.col("next_day").alias("f"))
        .agg(F.count(F.lit(1)).alias("gone"))
    )
    added = (
        marked.where(F.col("prev_day").isNotNull() & ~F.col("id_prev").eqNullSafe(F.col("prev_day")))
        .groupBy("log", "dn", F.col("dt").alias("f"))
        .agg(F.count(F.lit(1)).alias("added"))
    )
    frame = days.where(F.col("next_day").isNotNull()).join(ids.select("log", "dn").distinct(), "log")
    out = frame.select("log", "dn", F.col("next_day").alias("f"))
    out = out.join(gone, ["log", "dn", "f"], "left").join(added, ["log", "dn", "f"], "left")
    return out.select(
        "log", "dn", F.col("f").alias("dt"), F.coalesce("gone", F.lit(0)).alias("gone"), F.coalesce("added", F.lit(0)).alias("added")
    )


def loaded_days(answer_log: DataFrame, n: int = 10) -> DataFrame:
    """The n most recent distinct days of the answer table, newest first."""
    return answer_log.select("dt").distinct().orderBy(F.col("dt").desc()).limit(n)
