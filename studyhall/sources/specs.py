"""Field specs of the 23 raw logs: which JSON keys feed which typed column.

A spec lists output columns in write order.  ``kind`` says how the value is
made from the JSON text:

* ``text``    – the value as logged (NULL when missing)
* ``trim``    – the value with U+0000..U+0020 stripped from both ends
* ``int``     – decimal text truncated toward zero, 0 when missing; text that is
  present but not a number rejects the line
* ``int32``   – as ``int`` but stored as a 32-bit int
* ``score``   – number rounded half up to one place, NULL when missing or bad
* ``score0``  – as ``score`` but 0.0 when missing
* ``name_mask``, ``phone_mask``, ``password`` – personal data masks
* ``regsource_name`` – decoded from the trimmed ``regsource`` value

``keys`` lists the JSON keys to read, first present one wins (for keys logged
under two spellings).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

DIM_LOG_TABLE = "dim_lines"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = "text"
    keys: tuple[str, ...] = ()

    @property
    def json_keys(self) -> tuple[str, ...]:
        return self.keys or (self.name,)

    @property
    def spark_type(self) -> T.DataType:
        return {
            "int": T.LongType(),
            "int32": T.IntegerType(),
            "score": T.DecimalType(10, 1),
            "score0": T.DecimalType(10, 1),
        }.get(self.kind, T.StringType())


@dataclass(frozen=True)
class LogSpec:
    """One raw log and the typed table it loads into."""

    name: str  # typed table name
    table: str  # raw table holding the lines
    log: str | None  # value of the ``log`` column for dimension lines
    fields: tuple[Field, ...] = field(default_factory=tuple)
    partition_by: tuple[str, ...] = ("dt", "dn")

    @property
    def appends(self) -> bool:
        """Later batches add rows to the table; the other tables replace the days or sites present."""
        return self.partition_by == ("dt", "dn") and self.name not in ("registrations", "members", "chapters")

    @property
    def source(self) -> str:
        """Name used for rejected lines: the log name, or the raw table name."""
        return self.log or self.table

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])

    @property
    def int_fields(self) -> list[Field]:
        return [f for f in self.fields if f.kind in ("int", "int32")]

    @property
    def id_field(self) -> str:
        """The first int field: the id that a snapshot line describes."""
        return self.int_fields[0].name


def with_kinds(spec: LogSpec, **kinds: str) -> LogSpec:
    """A copy of ``spec`` with some fields read under another kind.

    Used to mask more personal data than the default three fields, e.g.
    ``with_kinds(MEMBERS, email="name_mask", userip="password")``.
    """
    unknown = set(kinds) - set(spec.columns)
    if unknown:
        raise ValueError(f"{spec.name} has no fields {sorted(unknown)}")
    fields = tuple(Field(f.name, kinds.get(f.name, f.kind), f.keys) for f in spec.fields)
    return LogSpec(spec.name, spec.table, spec.log, fields, spec.partition_by)


def _f(spec: str) -> tuple[Field, ...]:
    """Compact field list: ``name`` or ``name:kind`` or ``name:kind:key1|key2``."""
    out = []
    for item in spec.split():
        parts = item.split(":")
        name = parts[0]
        kind = parts[1] if len(parts) > 1 and parts[1] else "text"
        keys = tuple(parts[2].split("|")) if len(parts) > 2 else ()
        out.append(Field(name, kind, keys))
    return tuple(out)


# Member-side logs.
REGISTRATIONS = LogSpec(
    "registrations",
    "reg_lines",
    None,
    _f(
        "uid:int appkey:trim appregurl:trim bdp_uuid:trim createtime:trim domain:trim "
        "isranreg:trim regsource:trim regsourcename:regsource_name:regsource websiteid:int "
        "dt:trim dn:trim"
    ),
)
ADS = LogSpec("ads", DIM_LOG_TABLE, "ad", _f("adid:int adname:trim dn:trim"), ("dn",))
MEMBERS = LogSpec(
    "members",
    "member_lines",
    None,
    _f(
        "uid:int ad_id:int birthday email fullname:name_mask iconurl lastlogin mailaddr "
        "memberlevel password:password paymoney phone:phone_mask qq register regupdatetime "
        "unitname userip zipcode dt dn"
    ),
)
MEMBER_SITES = LogSpec(
    "member_sites",
    DIM_LOG_TABLE,
    "website",
    _f("siteid:int sitename siteurl delete:int32 createtime creator dn"),
    ("dn",),
)
PAYMENTS = LogSpec("payments", "payment_lines", None, _f("uid:int paymoney siteid:int vip_id:int dt dn"))
VIP_LEVELS = LogSpec(
    "vip_levels",
    DIM_LOG_TABLE,
    "vip_level",
    _f("vip_id:int vip_level start_time end_time last_modify_time max_free min_free next_level operator dn"),
    ("dn",),
)

# Quiz dimension snapshots (one per day and site).
CHAPTERS = LogSpec(
    "chapters",
    DIM_LOG_TABLE,
    "chapter",
    _f(
        "chapterid:int chapterlistid:int chaptername sequence showstatus creator createtime "
        "courseid:int chapternum:int outchapterid:int dt dn"
    ),
)
CHAPTER_LISTS = LogSpec(
    "chapter_lists",
    DIM_LOG_TABLE,
    "chapter_list",
    _f("chapterlistid:int chapterlistname courseid:int chapterallnum:int sequence status creator createtime dt dn"),
)
POINTS = LogSpec(
    "points",
    DIM_LOG_TABLE,
    "point",
    _f(
        "pointid:int courseid:int pointname pointyear chapter creator createtime status modifystatus "
        "excisenum:int pointlistid:int chapterid:int sequence pointdescribe pointlevel typelist "
        "score:score thought remid pointnamelist typelistids pointlist dt dn"
    ),
)
POINT_QUESTIONS = LogSpec(
    "point_questions",
    DIM_LOG_TABLE,
    "point_question",
    _f("pointid:int questionid:int questype:int:questtype|questype creator createtime dt dn"),
)
SITE_COURSES = LogSpec(
    "site_courses",
    DIM_LOG_TABLE,
    "site_course",
    _f(
        "sitecourseid:int siteid:int courseid:int sitecoursename coursechapter sequence status "
        "creator createtime helppaperstatus servertype boardid:int showstatus dt dn"
    ),
)
COURSES = LogSpec(
    "courses",
    DIM_LOG_TABLE,
    "course",
    _f(
        "courseid:int majorid:int coursename coursechapter sequence::sequnece|sequence isadvc "
        "creator createtime status chapterlistid:int pointlistid:int dt dn"
    ),
)
COURSE_SUBJECTS = LogSpec(
    "course_subjects",
    DIM_LOG_TABLE,
    "course_edusubject",
    _f("courseeduid:int edusubjectid:int courseid:int creator createtime majorid:int dt dn"),
)
QUIZ_WEBSITES = LogSpec(
    "quiz_websites",
    DIM_LOG_TABLE,
    "qz_website",
    _f(
        "siteid:int sitename domain sequence multicastserver templateserver status creator "
        "createtime multicastgateway multicastport dt dn"
    ),
)
MAJORS = LogSpec(
    "majors",
    DIM_LOG_TABLE,
    "major",
    _f("majorid:int businessid:int siteid:int majorname shortname status sequence creator createtime columm_sitetype dt dn"),
)
BUSINESSES = LogSpec(
    "businesses",
    DIM_LOG_TABLE,
    "business",
    _f("businessid:int businessname sequence status creator createtime siteid:int dt dn"),
)
PAPER_VIEWS = LogSpec(
    "paper_views",
    DIM_LOG_TABLE,
    "paper_view",
    _f(
        "paperviewid:int paperid:int paperviewname paperparam openstatus explainurl iscontest "
        "contesttime conteststarttime contestendtime contesttimelimit dayiid:int status creator "
        "createtime paperviewcatid:int modifystatus description papertype downurl paperuse "
        "paperdifficult testreport paperuseshow dt dn"
    ),
)
CENTER_PAPERS = LogSpec(
    "center_papers",
    DIM_LOG_TABLE,
    "center_paper",
    _f("paperviewid:int centerid:int openstatus sequence creator createtime dt dn"),
)
PAPERS = LogSpec(
    "papers",
    DIM_LOG_TABLE,
    "paper",
    _f(
        "paperid:int papercatid:int courseid:int paperyear chapter suitnum papername status "
        "creator createtime totalscore:score chapterid:int chapterlistid:int dt dn"
    ),
)
CENTERS = LogSpec(
    "centers",
    DIM_LOG_TABLE,
    "center",
    _f(
        "centerid:int centername centeryear centertype openstatus centerparam description creator "
        "createtime sequence provideuser centerviewtype stage dt dn"
    ),
)
QUESTIONS = LogSpec(
    "questions",
    DIM_LOG_TABLE,
    "question",
    _f(
        "questionid:int parentid:int questypeid:int quesviewtype:int content answer analysis "
        "limitminute score:score0 splitscore:score0 status optnum:int lecture creator createtime "
        "modifystatus attanswer questag vanalysisaddr difficulty quesskill vdeoaddr dt dn"
    ),
)
QUESTION_TYPES = LogSpec(
    "question_types",
    DIM_LOG_TABLE,
    "question_type",
    _f(
        "quesviewtype:int viewtypename questypeid:int description status creator createtime "
        "papertypename sequence remark splitscoretype dt dn"
    ),
)

MEMBER_SPECS = (REGISTRATIONS, ADS, MEMBERS, MEMBER_SITES, PAYMENTS, VIP_LEVELS)
QUIZ_DIMENSION_SPECS = (
    CHAPTERS,
    CHAPTER_LISTS,
    POINTS,
    POINT_QUESTIONS,
    SITE_COURSES,
    COURSES,
    COURSE_SUBJECTS,
    QUIZ_WEBSITES,
    MAJORS,
    BUSINESSES,
    PAPER_VIEWS,
    CENTER_PAPERS,
    PAPERS,
    CENTERS,
    QUESTIONS,
    QUESTION_TYPES,
)
LINE_SPECS = MEMBER_SPECS + QUIZ_DIMENSION_SPECS

# The answer log arrives already split into typed fields.
ANSWER_ID_COLUMNS = (
    "userid",
    "paperviewid",
    "chapterid",
    "sitecourseid",
    "questionid",
    "majorid",
    "paperid",
    "spendtime",
    "question_answer",
)
ANSWER_COLUMNS = (
    "userid",
    "paperviewid",
    "chapterid",
    "sitecourseid",
    "questionid",
    "majorid",
    "useranswer",
    "istrue",
    "lasttime",
    "opertype",
    "paperid",
    "spendtime",
    "score",
    "question_answer",
    "dt",
    "dn",
)
ANSWER_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.DecimalType(10, 1)
            if c == "score"
            else (T.LongType() if c in ANSWER_ID_COLUMNS else T.StringType()),
            True,
        )
        for c in ANSWER_COLUMNS
    ]
)

# Declared schemas of the raw input tables.
RAW_ANSWER_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c in ANSWER_ID_COLUMNS else T.StringType(), True) for c in ANSWER_COLUMNS]
)
_LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType(), True)])
RAW_SCHEMAS = {
    "answer_log": RAW_ANSWER_SCHEMA,
    "member_lines": _LINE_SCHEMA,
    "reg_lines": _LINE_SCHEMA,
    "payment_lines": _LINE_SCHEMA,
    DIM_LOG_TABLE: T.StructType([T.StructField("log", T.StringType(), True), T.StructField("line", T.StringType(), True)]),
}
