"""Scalar column functions: trimming, number reading, rounding, masking, decoding.

All are built from Spark's own expressions so they stay inside whole-stage
code generation; none is a Python UDF.  ANSI mode is on by default in Spark 4,
so every conversion that may meet bad text uses ``try_cast``/``try_*`` and
yields NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: what "trimming" strips at both ends of a
# line or a value (Spark's own ``trim`` keeps tabs and control characters).
WS_CHARS = "".join(chr(c) for c in range(0x21))

# Registration source codes and their names; anything else decodes to "other".
REGSOURCE_NAMES = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}
REGSOURCE_OTHER = "other"

# Score bands of the paper reports: closed at 0 for the first band, then
# left-open, right-closed 20-point bands up to 100.
SCORE_BANDS = [
    ("0-20", 0, 20),
    ("20-40", 20, 40),
    ("40-60", 40, 60),
    ("60-80", 60, 80),
    ("80-100", 80, 100),
]

# Masks applied to personal data in member profiles.
NAME_MASK_SUFFIX = "xx"
PHONE_MASK_MIDDLE = "*****"
PASSWORD_MASK = "******"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip characters U+0000..U+0020 from both ends of a string."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def is_number(text: Column | str) -> Column:
    """True when the text reads as a decimal number (surrounding blanks allowed)."""
    return _col(text).try_cast("decimal(38,6)").isNotNull()


def int_or_zero(text: Column | str) -> Column:
    """An int field of a log: the text read as a decimal, truncated toward zero.

    A missing value (NULL) gives 0.  Text that is present but not a number gives
    NULL, which the loads treat as a reason to reject the line.
    """
    t = _col(text)
    as_int = t.try_cast("decimal(38,19)").try_cast("bigint")
    whole = F.substring_index(t, ".", 1).try_cast("bigint")
    plain = t.rlike("^[ +-]*[0-9]+[.][0-9]* *$")
    return F.when(t.isNull(), F.lit(0).cast("bigint")).when(plain, whole).otherwise(as_int)


def decimal_or_null(text: Column | str, type_: str = "decimal(10,4)") -> Column:
    """Trimmed text read as a decimal of the given type; NULL when not a number."""
    return strip_ws(text).try_cast(type_)


def score1(text: Column | str) -> Column:
    """Score text, trimmed, read as a number and rounded half up to one place.

    Casting text straight to ``decimal(10,1)`` rounds HALF_UP (away from zero)
    from the full text, so ``2.25`` gives 2.3 and ``-2.25`` gives -2.3.
    """
    return strip_ws(text).try_cast("decimal(10,1)")


def round_half_up(num: Column | str, den: Column | str, places: int, type_: str) -> Column:
    """Exact ``num / den`` rounded half up (away from zero) to ``places``.

    ``num`` and ``den`` are integral (den > 0).  The quotient is computed with
    integer arithmetic, so there is no double rounding through an intermediate
    scale: ``sign(n) * ((2*|n|*10^p + d) div (2*d)) / 10^p``.  NULL when ``den``
    is 0 or NULL.
    """
    n = _col(num).cast("bigint")
    d = _col(den).cast("bigint")
    scale = 10**places
    a = F.abs(n) * (2 * scale) + d
    b = d * 2
    # Floor division of non-negative integers, done exactly: (a - a mod b) / b.
    q = ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("bigint")
    signed = F.when(n < 0, -q).otherwise(q)
    value = signed.cast("decimal(38,0)") / F.lit(scale).cast("decimal(38,0)")
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(value).cast(type_)


def ratio2(part: Column | str, total: Column | str) -> Column:
    """``part / total`` as ``decimal(4,2)``, rounded half up; NULL when total is 0."""
    return round_half_up(part, total, 2, "decimal(4,2)")


def score_band(score: Column | str) -> Column:
    """20-point score band label, or NULL for negative, above-100 or NULL scores."""
    s = _col(score)
    expr = None
    for label, lo, hi in SCORE_BANDS:
        cond = (s >= lo) & (s <= hi) if lo == 0 else (s > lo) & (s <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def decode_regsource(trimmed: Column | str) -> Column:
    """Registration source code (already trimmed) to its name; else ``other``."""
    t = _col(trimmed)
    expr = None
    for code, name in REGSOURCE_NAMES.items():
        expr = F.when(t == code, F.lit(name)) if expr is None else expr.when(t == code, F.lit(name))
    return expr.otherwise(F.lit(REGSOURCE_OTHER))


def mask_name(c: Column | str) -> Column:
    """First character (code point) followed by ``xx``; NULL when empty or missing."""
    t = _col(c)
    return F.when(t.isNull() | (F.char_length(t) == 0), F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(t, 1, 1), F.lit(NAME_MASK_SUFFIX))
    )


def mask_phone(c: Column | str) -> Column:
    """Characters 1-3, five stars, characters 8-11; NULL when under 11 characters."""
    t = _col(c)
    return F.when(F.char_length(t) >= 11, F.concat(F.substring(t, 1, 3), F.lit(PHONE_MASK_MIDDLE), F.substring(t, 8, 4))).otherwise(
        F.lit(None).cast("string")
    )


def redact_password(_c: Column | str | None = None) -> Column:
    """A password is never stored: always six stars."""
    return F.lit(PASSWORD_MASK)


def yyyymmdd_to_iso(c: Column | str) -> Column:
    """``yyyyMMdd`` text to ``yyyy-MM-dd`` text."""
    t = _col(c)
    return F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2))
