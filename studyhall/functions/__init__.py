"""Column expressions shared by the loads, builders and reports."""

from studyhall.functions.scalars import (
    WS_CHARS,
    decimal_or_null,
    decode_regsource,
    int_or_zero,
    is_number,
    mask_name,
    mask_phone,
    ratio2,
    redact_password,
    round_half_up,
    score1,
    score_band,
    strip_ws,
    yyyymmdd_to_iso,
)
from studyhall.functions.json_lines import is_single_object, parse_object

__all__ = [
    "WS_CHARS",
    "decimal_or_null",
    "decode_regsource",
    "int_or_zero",
    "is_number",
    "is_single_object",
    "mask_name",
    "mask_phone",
    "parse_object",
    "ratio2",
    "redact_password",
    "round_half_up",
    "score1",
    "score_band",
    "strip_ws",
    "yyyymmdd_to_iso",
]
