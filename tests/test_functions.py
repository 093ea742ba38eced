"""Scalar functions: trimming, numbers, rounding, masks, bands and rates."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from studyhall.functions import scalars as S
from studyhall.functions import sql_text as Q


def _eval(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def _eval_sql(spark, values, template, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.selectExpr(template("v")).collect()]


def test_int_fields_truncate_toward_zero(spark):
    values = ["4", "3.7", "-2.5", None, "x", " 5 "]
    assert _eval(spark, values, S.int_or_zero) == [4, 3, -2, 0, None, 5]
    assert _eval_sql(spark, values, Q.int_or_zero) == [4, 3, -2, 0, None, 5]


def test_score_rounds_half_up_away_from_zero(spark):
    values = ["2.25", "-2.25", "0.15", "100.05", " 99.95", "abc", None, "1e2"]
    want = [Decimal("2.3"), Decimal("-2.3"), Decimal("0.2"), Decimal("100.1"), Decimal("100.0"), None, None, Decimal("100.0")]
    assert _eval(spark, values, S.score1) == want
    assert _eval_sql(spark, values, Q.score1) == want


def test_trim_strips_control_characters_and_decodes_source(spark):
    values = [" 3\t", "0", "\x001\x1f", "5", None, "Mobile"]
    assert _eval(spark, values, S.strip_ws) == ["3", "0", "1", "5", None, "Mobile"]
    want = ["App", "other", "PC", "other", "other", "other"]
    assert _eval(spark, values, lambda c: S.decode_regsource(S.strip_ws(c))) == want
    assert _eval_sql(spark, values, Q.decode_regsource) == want


def test_masks(spark):
    # Names and phone numbers below are made up for the test.
    names = ["王小明", "", None, "Ann"]
    assert _eval(spark, names, S.mask_name) == ["王xx", None, None, "Axx"]
    assert _eval_sql(spark, names, Q.mask_name) == ["王xx", None, None, "Axx"]
    phones = ["13812345678", "12345", None, "138123456789"]
    want = ["138*****5678", None, None, "138*****5678"]
    assert _eval(spark, phones, S.mask_phone) == want
    assert _eval_sql(spark, phones, Q.mask_phone) == want
    assert _eval(spark, ["secret"], S.redact_password) == ["******"]


def test_score_bands(spark):
    scores = [Decimal(x) if x is not None else None for x in ["0", "20", "20.1", "60", "80.5", "100", "100.1", "-1", None]]
    got = _eval(spark, scores, S.score_band, "decimal(10,1)")
    assert got == ["0-20", "0-20", "20-40", "40-60", "80-100", "80-100", None, None, None]


@pytest.mark.parametrize(
    "part,total,want",
    [(29, 200, "0.15"), (4, 7, "0.57"), (1, 3, "0.33"), (2, 3, "0.67"), (1, 8, "0.13"), (0, 5, "0.00"), (5, 5, "1.00"), (1, 0, None)],
)
def test_ratio_half_up_is_exact(spark, part, total, want):
    df = spark.createDataFrame([(part, total)], "a bigint, n bigint")
    got = df.select(S.ratio2("a", "n")).first()[0]
    assert got == (Decimal(want) if want else None)


def test_round_half_up_negative_and_large(spark):
    df = spark.createDataFrame([(-5, 2), (5, 2), (10**12 + 10**4, 2 * 10**6), (10**12 + 1, 2 * 10**6)], "a bigint, n bigint")
    got = [r[0] for r in df.select(S.round_half_up("a", "n", 2, "decimal(20,2)")).collect()]
    assert got == [Decimal("-2.50"), Decimal("2.50"), Decimal("500000.01"), Decimal("500000.00")]
