"""Hardness of questions, told apart from the ability of the members who answered them.

An answer is right with probability ``1 / (1 + exp(hardness - ability))``.  Abilities and
hardness have standard normal priors, so exactly one set of values fits best.  The fit
goes back and forth: the best ability of every member given the hardness of questions,
then a Newton step for every hardness.  Both leave out what all values of a site have in
common, which would converge slowly; each site's mean is therefore taken off after each
round, as the best fit has mean 0.

Answers are dealt into groups of members once and kept there.  A round sends the hardness
of questions to the groups and a few sums for each question back, but no answers.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyhall.sources.loads import distinct_rows, raw_table
from studyhall.sources.specs import ANSWER_COLUMNS
from studyhall.sources.tables import written

QUESTION = ["questionid", "dn"]
# The fit ends when no hardness changes by more than this.
TOLERANCE = 1e-7
# Pairs of member and question in a group of members, about.
GROUP_ROWS = 1 << 19


def judged_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of all days that are right (1) or wrong (0), identical rows once."""
    rows = distinct_rows(raw_table(spark, data_dir, "answer_log").select(*ANSWER_COLUMNS))
    return rows.where("question_answer in (0, 1)").select("userid", "questionid", "dn", F.col("question_answer").alias("correct"))


def calibrate(answers: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Number of answers, right ones and ``difficulty`` of every question.

    ``answers`` has ``userid``, ``questionid``, ``dn`` and ``correct`` (0 or 1), a row per
    answer.  ``difficulty`` is the chance that a member of ability 0 is wrong.
    No answers give no questions.
    """
    from studyhall.llm.shared import with_code  # needs packages that the other reports do without
    from studyhall.plans import member_abilities

    known = with_code(answers).dropna(subset=["userid", *QUESTION])
    counts = written(
        known.groupBy("userid", *QUESTION).agg(F.count("*").alias("answers"), F.sum("correct").cast("long").alias("correct")), "answer-counts"
    )
    totals = counts.groupBy(*QUESTION).agg(F.sum("answers").alias("answers"), F.sum("correct").alias("rightcount"))
    questions = written(totals.withColumn("hardness", F.lit(0.0)), "hardness")
    groups = 1 + counts.count() // GROUP_ROWS
    group = F.pmod(F.xxhash64("userid"), F.lit(groups)).alias("group")
    packed = counts.select("*", group).groupBy("dn", "group").applyInArrow(member_abilities.pack_group, member_abilities.GROUP_COLUMNS)
    # With fewer tasks than usual, Spark would send the groups to other tasks in every round.
    tasks = max(groups, int(answers.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    members = packed.repartition(tasks, "dn", "group").sortWithinPartitions("dn", "group").persist(StorageLevel.MEMORY_AND_DISK)
    members.count()  # once stored, they stay in place
    change = 1.0
    while change > tolerance:
        named = members.select(*[F.col(c).alias(c) for c in ("dn", "group")], F.explode("questions").alias("questionid"))
        asked = named.join(questions.select(*QUESTION, "hardness"), QUESTION)
        both = members.groupBy("dn", "group").cogroup(asked.groupBy("dn", "group"))
        sums = both.applyInArrow(member_abilities.answer_sums, member_abilities.SUM_COLUMNS)
        sums = sums.groupBy(*QUESTION).agg(*[F.sum(c).alias(c) for c in ("slope", "bend", "abilities", "members")])
        # At most 1 wide, so that a step can't run away.
        step = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (F.col("slope") - F.col("hardness")) / (F.col("bend") + 1)))
        moved = written(questions.drop("before").join(sums, QUESTION).withColumn("moved", F.col("hardness") + step), "moved-hardness")
        mean = (F.sum("abilities") + F.sum("moved")) / (F.sum("members") + F.count("*"))
        means = moved.groupBy("dn").agg(mean.alias("mean"))
        centred = moved.join(means, "dn").select(
            *QUESTION, "answers", "rightcount", (F.col("moved") - F.col("mean")).alias("hardness"), F.col("hardness").alias("before")
        )
        questions = written(centred, "hardness")
        change = questions.agg(F.max(F.abs(F.col("hardness") - F.col("before")))).first()[0] or 0.0
    members.unpersist()
    return questions.select("questionid", "dn", "answers", "rightcount", (1 / (1 + F.exp(-F.col("hardness")))).alias("difficulty"))
