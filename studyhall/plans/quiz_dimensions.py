"""Daily quiz dimensions: chapter, course, major, paper and question.

Each builder takes the day-D rows of its loads and joins them within the same
day and site.  Every matching pair gives a row, so repeated or multiple matches
multiply rows; that is the data's own fan-out and is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyhall.operators.joins import site_join
from studyhall.sources import specs
from studyhall.sources.loads import load_day, load_log

SNAPSHOT_SCOPE = ("dt", "dn")

CHAPTER_COLUMNS = (
    "chapterid chapterlistid chaptername sequence showstatus status chapter_creator chapter_createtime "
    "chapter_courseid chapternum chapterallnum outchapterid chapterlistname pointid questionid questype "
    "pointname pointyear chapter excisenum pointlistid pointdescribe pointlevel typelist point_score "
    "thought remid pointnamelist typelistids pointlist dt dn"
).split()

COURSE_COLUMNS = (
    "sitecourseid siteid courseid sitecoursename coursechapter sequence status sitecourse_creator "
    "sitecourse_createtime helppaperstatus servertype boardid showstatus majorid coursename isadvc "
    "chapterlistid pointlistid courseeduid edusubjectid dt dn"
).split()

MAJOR_COLUMNS = (
    "majorid businessid siteid majorname shortname status sequence major_creator major_createtime "
    "businessname sitename domain multicastserver templateserver multicastgateway multicastport dt dn"
).split()

PAPER_COLUMNS = (
    "paperviewid paperid paperviewname paperparam openstatus explainurl iscontest contesttime "
    "conteststarttime contestendtime contesttimelimit dayiid status paper_view_creator "
    "paper_view_createtime paperviewcatid modifystatus description paperuse paperdifficult testreport "
    "paperuseshow centerid sequence centername centeryear centertype provideuser centerviewtype stage "
    "papercatid courseid paperyear suitnum papername totalscore chapterid chapterlistid dt dn"
).split()

QUESTION_COLUMNS = (
    "questionid parentid questypeid quesviewtype content answer analysis limitminute score splitscore "
    "status optnum lecture creator createtime modifystatus attanswer questag vanalysisaddr difficulty "
    "quesskill vdeoaddr viewtypename description papertypename remark splitscoretype dt dn"
).split()


def chapter_dimension(chapters: DataFrame, chapter_lists: DataFrame, points: DataFrame, point_questions: DataFrame) -> DataFrame:
    """Chapter x chapter list x knowledge point x point-question, all inner."""
    c = chapters.select(
        "chapterid",
        "chapterlistid",
        "chaptername",
        "sequence",
        "showstatus",
        F.col("showstatus").alias("status"),
        F.col("creator").alias("chapter_creator"),
        F.col("createtime").alias("chapter_createtime"),
        F.col("courseid").alias("chapter_courseid"),
        "chapternum",
        "outchapterid",
        "dt",
        "dn",
    )
    cl = chapter_lists.select("chapterlistid", "chapterallnum", "chapterlistname", "dt", "dn")
    p = points.select(
        "pointid",
        "chapterid",
        "pointname",
        "pointyear",
        "chapter",
        "excisenum",
        "pointlistid",
        "pointdescribe",
        "pointlevel",
        "typelist",
        F.col("score").alias("point_score"),
        "thought",
        "remid",
        "pointnamelist",
        "typelistids",
        "pointlist",
        "dt",
        "dn",
    )
    pq = point_questions.select("pointid", "questionid", "questype", "dt", "dn")
    out = site_join(c, cl, ["chapterlistid"], scope=SNAPSHOT_SCOPE)
    out = site_join(out, p, ["chapterid"], scope=SNAPSHOT_SCOPE)
    out = site_join(out, pq, ["pointid"], scope=SNAPSHOT_SCOPE)
    return out.select(*CHAPTER_COLUMNS)


def course_dimension(site_courses: DataFrame, courses: DataFrame, course_subjects: DataFrame) -> DataFrame:
    """Site course x course x course subject, all inner on ``courseid``."""
    sc = site_courses.withColumnsRenamed({"creator": "sitecourse_creator", "createtime": "sitecourse_createtime"})
    co = courses.select("courseid", "majorid", "coursename", "isadvc", "chapterlistid", "pointlistid", "dt", "dn")
    cs = course_subjects.select("courseid", "courseeduid", "edusubjectid", "dt", "dn")
    out = site_join(sc, co, ["courseid"], scope=SNAPSHOT_SCOPE)
    out = site_join(out, cs, ["courseid"], scope=SNAPSHOT_SCOPE)
    return out.select(*COURSE_COLUMNS)


def major_dimension(majors: DataFrame, quiz_websites: DataFrame, businesses: DataFrame) -> DataFrame:
    """Major x course website (``siteid``) x business line (``businessid``), inner."""
    m = majors.withColumnsRenamed({"creator": "major_creator", "createtime": "major_createtime"})
    w = quiz_websites.select(
        "siteid", "sitename", "domain", "multicastserver", "templateserver", "multicastgateway", "multicastport", "dt", "dn"
    )
    b = businesses.select("businessid", "businessname", "dt", "dn")
    out = site_join(m, w, ["siteid"], scope=SNAPSHOT_SCOPE)
    out = site_join(out, b, ["businessid"], scope=SNAPSHOT_SCOPE)
    return out.select(*MAJOR_COLUMNS)


def paper_dimension(paper_views: DataFrame, center_papers: DataFrame, centers: DataFrame, papers: DataFrame) -> DataFrame:
    """Paper view, optional center link and center, required paper."""
    pv = paper_views.withColumnsRenamed({"creator": "paper_view_creator", "createtime": "paper_view_createtime"})
    cp = center_papers.select("paperviewid", "centerid", "sequence", "dt", "dn")
    ce = centers.select("centerid", "centername", "centeryear", "centertype", "provideuser", "centerviewtype", "stage", "dt", "dn")
    pa = papers.select(
        "paperid", "papercatid", "courseid", "paperyear", "suitnum", "papername", "totalscore", "chapterid", "chapterlistid", "dt", "dn"
    )
    out = site_join(pv, cp, ["paperviewid"], how="left", scope=SNAPSHOT_SCOPE)
    out = site_join(out, ce, ["centerid"], how="left", scope=SNAPSHOT_SCOPE)
    out = site_join(out, pa, ["paperid"], scope=SNAPSHOT_SCOPE)
    return out.select(*PAPER_COLUMNS)


def question_dimension(questions: DataFrame, question_types: DataFrame) -> DataFrame:
    """Question x question type on ``questypeid`` (not ``quesviewtype``), inner."""
    qt = question_types.select("questypeid", "viewtypename", "description", "papertypename", "remark", "splitscoretype", "dt", "dn")
    out = site_join(questions, qt, ["questypeid"], scope=SNAPSHOT_SCOPE)
    return out.select(*QUESTION_COLUMNS)


@dataclass
class QuizDimensions:
    """The five dimensions of one day, or of several, told apart by ``dt``."""

    chapter: DataFrame
    course: DataFrame
    major: DataFrame
    paper: DataFrame
    question: DataFrame


def _day_rows(spark: SparkSession, data_dir: str, day: str | None, *log_specs: specs.LogSpec) -> list[DataFrame]:
    return [load_log(spark, data_dir, s) if day is None else load_day(spark, data_dir, s, day) for s in log_specs]


def build_chapter(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    return chapter_dimension(*_day_rows(spark, data_dir, day, specs.CHAPTERS, specs.CHAPTER_LISTS, specs.POINTS, specs.POINT_QUESTIONS))


def build_course(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    return course_dimension(*_day_rows(spark, data_dir, day, specs.SITE_COURSES, specs.COURSES, specs.COURSE_SUBJECTS))


def build_major(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    return major_dimension(*_day_rows(spark, data_dir, day, specs.MAJORS, specs.QUIZ_WEBSITES, specs.BUSINESSES))


def build_paper(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    return paper_dimension(*_day_rows(spark, data_dir, day, specs.PAPER_VIEWS, specs.CENTER_PAPERS, specs.CENTERS, specs.PAPERS))


def build_question(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    return question_dimension(*_day_rows(spark, data_dir, day, specs.QUESTIONS, specs.QUESTION_TYPES))


def build_dimensions(spark: SparkSession, data_dir: str, day: str | None) -> QuizDimensions:
    """The dimensions of ``day``, or those of all days in the same tables if it is None."""
    return QuizDimensions(
        chapter=build_chapter(spark, data_dir, day),
        course=build_course(spark, data_dir, day),
        major=build_major(spark, data_dir, day),
        paper=build_paper(spark, data_dir, day),
        question=build_question(spark, data_dir, day),
    )
