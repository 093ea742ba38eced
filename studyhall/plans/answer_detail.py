"""Wide answer detail and the weighted answer base of the paper reports.

The wide detail joins every answer of day D to its course, chapter, major,
paper and question dimension rows.  The chapter dimension holds one row per
point-question of a chapter, so each answer repeats once per such row (and per
repeated row of any other dimension).  That fan-out is the defined result of
the detail table, and the reports weigh answers by it.

The reports never build the fanned-out rows.  :func:`weighted_answers` keeps
one row per answer (and paper name) with ``m``, the product of the answer's
match counts in the five dimensions.  Counts per key are tiny tables next to
the answers, so the joins stay broadcast-sized, the hot paper view causes no
skewed shuffle, and the aggregate work is proportional to the answers rather
than to the fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyhall.operators.joins import count_matches, site_join
from studyhall.plans.quiz_dimensions import QuizDimensions, build_dimensions
from studyhall.sources.loads import load_answers

DETAIL_COLUMNS = (
    "userid courseid questionid useranswer istrue lasttime opertype paperid spendtime chapterid "
    "chaptername chapternum chapterallnum outchapterid chapterlistname pointid questype pointyear "
    "chapter pointname excisenum pointdescribe pointlevel typelist point_score thought remid "
    "pointnamelist typelistids pointlist sitecourseid siteid sitecoursename coursechapter "
    "course_sequence course_status course_creator course_createtime servertype helppaperstatus "
    "boardid showstatus majorid coursename isadvc chapterlistid pointlistid courseeduid "
    "edusubjectid businessid majorname shortname major_status major_sequence major_creator "
    "major_createtime businessname sitename domain multicastserver templateserver multicastgateway "
    "multicastport paperviewid paperviewname paperparam openstatus explainurl iscontest "
    "contesttime conteststarttime contestendtime contesttimelimit dayiid paper_status "
    "paper_view_creator paper_view_createtime paperviewcatid modifystatus description paperuse "
    "testreport centerid paper_sequence centername centeryear centertype provideuser "
    "centerviewtype paper_stage papercatid paperyear suitnum papername totalscore "
    "question_parentid questypeid quesviewtype question_content question_answer "
    "question_analysis question_limitminute score splitscore lecture question_creator "
    "question_createtime question_modifystatus question_attanswer question_questag "
    "question_vanalysisaddr question_difficulty quesskill vdeoaddr question_description "
    "question_splitscoretype user_question_answer dt dn"
).split()

SCOPE = ("dt", "dn")
# Answers that one task joins and writes: they become several wide rows each.
ANSWERS_A_TASK = 20_000


def day_answers(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """Typed answers of one day, repeats kept."""
    return load_answers(spark, data_dir).where(F.col("dt") == F.lit(day))


def dealt_answers(answers: DataFrame) -> DataFrame:
    """Answers dealt evenly into tasks by day and site, so that their detail can be written where it is made.

    The detail has several wide rows for each answer; sending those to other
    tasks takes many times the disk that sending the answers does.
    """
    tasks = 1 + answers.count() // ANSWERS_A_TASK
    return answers.repartitionByRange(tasks, *SCOPE, F.xxhash64(*answers.columns))


def answer_detail(answers: DataFrame, dims: QuizDimensions, match_question: bool = False) -> DataFrame:
    """The 119-column wide answer table of one day.

    The answer keeps its score, chapter and major; the paper id comes from the
    paper, course id, site and show status from the course, chapter list and
    point list from the chapter.  The answer's 0/1 flag becomes
    ``user_question_answer``; ``question_answer`` is the question's answer
    text.  With ``match_question`` the chapter join also matches
    ``questionid``, so an answer meets only its own point-question rows.
    """
    a = answers.select(
        "userid",
        "questionid",
        "useranswer",
        "istrue",
        "lasttime",
        "opertype",
        "spendtime",
        "chapterid",
        "sitecourseid",
        "majorid",
        "paperviewid",
        "score",
        F.col("question_answer").alias("user_question_answer"),
        "dt",
        "dn",
    )
    ch = dims.chapter.select(
        "chapterid",
        "chaptername",
        "chapternum",
        "chapterallnum",
        "outchapterid",
        "chapterlistname",
        "pointid",
        "questype",
        "pointyear",
        "chapter",
        "pointname",
        "excisenum",
        "pointdescribe",
        "pointlevel",
        "typelist",
        "point_score",
        "thought",
        "remid",
        "pointnamelist",
        "typelistids",
        "pointlist",
        "chapterlistid",
        "pointlistid",
        "dt",
        "dn",
        *(["questionid"] if match_question else []),
    )
    co = dims.course.select(
        "sitecourseid",
        "courseid",
        "siteid",
        "sitecoursename",
        "coursechapter",
        F.col("sequence").alias("course_sequence"),
        F.col("status").alias("course_status"),
        F.col("sitecourse_creator").alias("course_creator"),
        F.col("sitecourse_createtime").alias("course_createtime"),
        "servertype",
        "helppaperstatus",
        "boardid",
        "showstatus",
        "coursename",
        "isadvc",
        "courseeduid",
        "edusubjectid",
        "dt",
        "dn",
    )
    mj = dims.major.select(
        "majorid",
        "businessid",
        "majorname",
        "shortname",
        F.col("status").alias("major_status"),
        F.col("sequence").alias("major_sequence"),
        "major_creator",
        "major_createtime",
        "businessname",
        "sitename",
        "domain",
        "multicastserver",
        "templateserver",
        "multicastgateway",
        "multicastport",
        "dt",
        "dn",
    )
    pa = dims.paper.select(
        "paperviewid",
        "paperid",
        "paperviewname",
        "paperparam",
        "openstatus",
        "explainurl",
        "iscontest",
        "contesttime",
        "conteststarttime",
        "contestendtime",
        "contesttimelimit",
        "dayiid",
        F.col("status").alias("paper_status"),
        "paper_view_creator",
        "paper_view_createtime",
        "paperviewcatid",
        "modifystatus",
        "description",
        "paperuse",
        "testreport",
        "centerid",
        F.col("sequence").alias("paper_sequence"),
        "centername",
        "centeryear",
        "centertype",
        "provideuser",
        "centerviewtype",
        F.col("stage").alias("paper_stage"),
        "papercatid",
        "paperyear",
        "suitnum",
        "papername",
        "totalscore",
        "dt",
        "dn",
    )
    qu = dims.question.select(
        "questionid",
        F.col("parentid").alias("question_parentid"),
        "questypeid",
        "quesviewtype",
        F.col("content").alias("question_content"),
        F.col("answer").alias("question_answer"),
        F.col("analysis").alias("question_analysis"),
        F.col("limitminute").alias("question_limitminute"),
        "splitscore",
        "lecture",
        F.col("creator").alias("question_creator"),
        F.col("createtime").alias("question_createtime"),
        F.col("modifystatus").alias("question_modifystatus"),
        F.col("attanswer").alias("question_attanswer"),
        F.col("questag").alias("question_questag"),
        F.col("vanalysisaddr").alias("question_vanalysisaddr"),
        F.col("difficulty").alias("question_difficulty"),
        "quesskill",
        "vdeoaddr",
        F.col("description").alias("question_description"),
        F.col("splitscoretype").alias("question_splitscoretype"),
        "dt",
        "dn",
    )
    # The chapter join repeats each answer once per point-question row, so it
    # goes last: the other joins then copy each wide row once, not per repeat.
    out = site_join(a, co, ["sitecourseid"], scope=SCOPE)
    out = site_join(out, mj, ["majorid"], scope=SCOPE)
    out = site_join(out, pa, ["paperviewid"], scope=SCOPE)
    out = site_join(out, qu, ["questionid"], scope=SCOPE)
    out = site_join(out, ch, ["chapterid", "questionid"] if match_question else ["chapterid"], scope=SCOPE)
    return out.select(*DETAIL_COLUMNS)


def build_answer_detail(spark: SparkSession, data_dir: str, day: str, match_question: bool = False) -> DataFrame:
    answers = day_answers(spark, data_dir, day).hint("rebalance")
    return answer_detail(answers, build_dimensions(spark, data_dir, day), match_question)


def weighted_answers(answers: DataFrame, dims: QuizDimensions, match_question: bool = False) -> DataFrame:
    """One row per day-D answer and paper name, with its fan-out weight ``m``.

    ``m`` is the number of wide-detail rows the answer (under that paper name)
    becomes: the product of its match counts in the course, chapter, major,
    paper and question dimensions.  Answers missing any dimension drop out,
    exactly as in the inner-joined detail.
    """
    chapter_keys = ["chapterid", "questionid", "dt", "dn"] if match_question else ["chapterid", "dt", "dn"]
    c_course = count_matches(dims.course, ["sitecourseid", "dt", "dn"], "n_course")
    c_chapter = count_matches(dims.chapter, chapter_keys, "n_chapter")
    c_major = count_matches(dims.major, ["majorid", "dt", "dn"], "n_major")
    c_question = count_matches(dims.question, ["questionid", "dt", "dn"], "n_question")
    c_paper = count_matches(dims.paper, ["paperviewid", "paperviewname", "dt", "dn"], "n_paper")
    out = answers.join(c_course, ["sitecourseid", "dt", "dn"])
    out = out.join(c_chapter, chapter_keys)
    out = out.join(c_major, ["majorid", "dt", "dn"])
    out = out.join(c_question, ["questionid", "dt", "dn"])
    out = out.join(c_paper, ["paperviewid", "dt", "dn"])
    m = F.col("n_course") * F.col("n_chapter") * F.col("n_major") * F.col("n_question") * F.col("n_paper")
    return out.withColumn("m", m).drop("n_course", "n_chapter", "n_major", "n_question", "n_paper")
