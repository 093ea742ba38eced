"""SQL-text forms of the load expressions, for building wide projections in one call.

A load projects two dozen typed columns, each a small expression tree.  Built
with the Column API that is hundreds of client-to-JVM calls per load; as SQL
text it is one ``selectExpr`` call, parsed and analysed on the JVM side.  These
templates mirror :mod:`studyhall.functions.scalars` (tests check that both give
the same values).
"""

from __future__ import annotations

from studyhall.functions.scalars import (
    NAME_MASK_SUFFIX,
    PASSWORD_MASK,
    PHONE_MASK_MIDDLE,
    REGSOURCE_NAMES,
    REGSOURCE_OTHER,
)

# U+0000..U+0020 as a Spark SQL string literal (unicode escapes).
WS_LITERAL = "'" + "".join(f"\\u{c:04x}" for c in range(0x21)) + "'"


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_ws(x: str) -> str:
    return f"btrim({x}, {WS_LITERAL})"


def int_or_zero(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN CAST(0 AS BIGINT) WHEN {x} RLIKE '^[ +-]*[0-9]+[.][0-9]* *$' THEN try_cast(substring_index({x}, '.', 1) AS BIGINT) ELSE try_cast(try_cast({x} AS DECIMAL(38,19)) AS BIGINT) END"


def score1(x: str) -> str:
    return f"try_cast({strip_ws(x)} AS DECIMAL(10,1))"


def score1_or_zero(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN CAST(0 AS DECIMAL(10,1)) ELSE {score1(x)} END"


def mask_name(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR char_length({x}) = 0 THEN CAST(NULL AS STRING) ELSE concat(substring({x}, 1, 1), {literal(NAME_MASK_SUFFIX)}) END"


def mask_phone(x: str) -> str:
    return (
        f"CASE WHEN char_length({x}) >= 11 THEN concat(substring({x}, 1, 3), {literal(PHONE_MASK_MIDDLE)}, "
        f"substring({x}, 8, 4)) ELSE CAST(NULL AS STRING) END"
    )


def redact_password(_x: str) -> str:
    return literal(PASSWORD_MASK)


def decode_regsource(x: str) -> str:
    cases = " ".join(f"WHEN {literal(code)} THEN {literal(name)}" for code, name in REGSOURCE_NAMES.items())
    return f"CASE {strip_ws(x)} {cases} ELSE {literal(REGSOURCE_OTHER)} END"
