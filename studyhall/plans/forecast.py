"""Chance that a member pays on the next day.

A logistic regression learns who paid on the last known day from what the logs said
before it, and is applied to what they say by now.  Every fact is measured against the
other members at the same time, so it means the same at both times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyhall.sources.tables import written

MEMBER = ["uid", "dn"]
FACTS = ["paying_days", "paid_last", "amount", "answers", "right_answers", "registered"]
# Keeps weights small where few members paid.
PENALTY = 0.01
LEAST_CHANCE = 1e-6


def _facts(members: DataFrame, payments: DataFrame, registrations: DataFrame, answers: DataFrame, before: str) -> DataFrame:
    """What is known of each member from logs dated before a day, as distances from the mean in standard deviations."""
    earlier = F.col("dt") < before
    paid = payments.where(earlier)
    last = paid.agg(F.max("dt")).first()[0]
    parts = [
        paid.groupBy(*MEMBER).agg(
            F.count_distinct("dt").alias("paying_days"),
            F.max(F.when(F.col("dt") == F.lit(last), 1).otherwise(0)).alias("paid_last"),
            F.log1p(F.greatest(F.lit(0), F.sum(F.col("paymoney").try_cast("decimal(10,4)")))).alias("amount"),
        ),
        answers.where(earlier).groupBy(F.col("userid").alias("uid"), "dn").agg(
            F.log1p(F.count("*")).alias("answers"), F.log1p(F.count_if(F.col("question_answer") == 1)).alias("right_answers")
        ),
        registrations.where(earlier).select(*MEMBER, F.lit(1).alias("registered")).distinct(),
    ]
    known = reduce(lambda left, right: left.join(right, MEMBER, "left"), parts, members)
    known = written(known.select(*MEMBER, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FACTS]), "member-facts")
    usual = known.agg(*[F.avg(f).alias(f"{f}_mean") for f in FACTS], *[F.stddev_pop(f).alias(f"{f}_spread") for f in FACTS]).first()
    scaled = [((F.col(f) - (usual[f"{f}_mean"] or 0.0)) / (usual[f"{f}_spread"] or 1.0)).alias(f) for f in FACTS]
    return known.select(*MEMBER, *scaled)


def payment_forecast(members: DataFrame, payments: DataFrame, registrations: DataFrame, answers: DataFrame) -> DataFrame:
    """``chance`` that each member pays on the last day of ``payments``, and whether it ``paid``.

    Members are those logged before that day; nothing dated on it or later changes a
    chance.  If nobody or everybody paid on the day before, or there is none, all get
    the same chance.  Without dated payments there is no day to predict and no row.
    """
    day = payments.agg(F.max("dt")).first()[0] or ""
    learned = payments.where(F.col("dt") < day).agg(F.max("dt")).first()[0] or ""
    known = written(members.where(F.col("dt") < day).select(*MEMBER).distinct(), "known-members")
    payers = lambda on: payments.where(F.col("dt") == on).select(*MEMBER, F.lit(True).alias("paid")).distinct()
    n, paid = known.join(payers(learned), MEMBER, "left").agg(F.count("*"), F.count("paid")).first()
    if 0 < paid < n:
        vectors = VectorAssembler(inputCols=FACTS, outputCol="facts")
        seen = _facts(known, payments, registrations, answers, learned).join(payers(learned), MEMBER, "left")
        model = LogisticRegression(featuresCol="facts", labelCol="label", regParam=PENALTY, standardization=False).fit(
            vectors.transform(seen.withColumn("label", F.col("paid").isNotNull().cast("double")))
        )
        now = model.transform(vectors.transform(_facts(known, payments, registrations, answers, day)))
        chances = now.select(*MEMBER, vector_to_array("probability")[1].alias("chance"))
    else:
        chances = known.select(*MEMBER, F.lit((paid + 1) / (n + 2)).alias("chance"))
    bounded = F.greatest(F.lit(LEAST_CHANCE), F.least(F.lit(1 - LEAST_CHANCE), "chance"))
    return chances.join(payers(day), MEMBER, "left").select(*MEMBER, bounded.alias("chance"), F.coalesce("paid", F.lit(False)).alias("paid"))
