"""Strict reading of one-JSON-object-per-line logs with Spark's JSON reader.

``from_json`` reads the first JSON value of its input and ignores whatever
follows it, so ``{"a":"1"} junk`` parses.  A log line is only accepted when,
after trimming, it is exactly one JSON object, so the check below reads the line
as a member of a list and of another object: anything after it breaks one of them.
Grammar errors inside the object are caught by ``from_json`` itself
(corrupt-record column set).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Spark JSON reader options that keep it to standard JSON.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


def is_single_object(trimmed: Column) -> Column:
    """True when the (already trimmed) text is one JSON value that is an object.

    Only the outer structure is tested here; combine with ``parse_object``'s
    corrupt-record test for full validation.
    """
    # What follows the object can continue a list or an enclosing object, never both.
    in_list = F.json_array_length(F.concat(F.lit("["), trimmed, F.lit(",0]"))) == 2
    in_object = F.get_json_object(F.concat(F.lit('{"x":'), trimmed, F.lit(',"y":0}')), "$.y") == "0"
    return F.coalesce(trimmed.startswith("{") & in_list & in_object, F.lit(False))


def object_schema(keys: list[str]) -> T.StructType:
    """All keys read as text, plus the corrupt-record column."""
    fields = [T.StructField(k, T.StringType(), True) for k in dict.fromkeys(keys)]
    fields.append(T.StructField(CORRUPT, T.StringType(), True))
    return T.StructType(fields)


STRING = r'"(?:[^"\\]++|\\.)*+"'


def _own_value_pattern(start: str, value: str, depth: int = 3) -> str:
    """Pattern of a value that an object's own key holds, with all that stands before it.

    ``start`` tells such values from others.  Strings, and objects and lists in up to
    ``depth`` levels, are passed over as they are.
    """
    nested = "(?!)"
    for _ in range(depth):
        nested = rf'[\[{{](?:[^"\[\]{{}}]++|{STRING}|{nested})*+[\]}}]'
    before = rf'(?:^\{{|[^"\[{{]++|{nested}|{STRING}(?!\s*+:\s*+{start}))*+{STRING}\s*+:\s*+'
    return rf"\G({before}){value}"


# Only what JSON allows as a number matches, so malformed ones still fail to parse.
BARE_NUMBER = _own_value_pattern("-?[0-9]", r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,}])")
TEXT = _own_value_pattern('"', rf'"({STRING[1:]})')


def quote_numbers(trimmed: Column) -> Column:
    """The text of an object with its own bare numbers put in quotes as they are written."""
    # Most lines have text values only; finding that out is much cheaper than the full pattern.
    bare = trimmed.rlike(r'"\s*+:\s*+-?[0-9]')
    return F.when(bare, F.regexp_replace(trimmed, BARE_NUMBER, '$1"$2"')).otherwise(trimmed)


def parse_object(trimmed: Column, keys: list[str]) -> Column:
    """Parse text into a struct of the given keys, every value as text.

    A bare number comes back as it is written (``1.50``): it is put in quotes
    first, as the JSON reader would render it anew.  A missing key or JSON
    ``null`` is NULL.
    """
    return F.from_json(quote_numbers(trimmed), object_schema(keys), STRICT_JSON_OPTIONS)


def object_entries(trimmed: Column) -> Column:
    """All keys of an object with the type and text of their values, in the order of the line.

    ``type`` is ``text``, ``number``, ``null`` or ``other``; a key that the object
    repeats has several entries.
    """
    # Texts get a leading = to tell them from numbers, lists and objects, which are read as text too.
    marked = quote_numbers(F.regexp_replace(trimmed, TEXT, '$1"=$2'))
    entries = F.map_entries(F.from_json(marked, "map<string,string>", STRICT_JSON_OPTIONS))

    def typed(entry: Column) -> Column:
        value = entry["value"]
        kind = F.when(value.isNull(), "null").when(value.startswith("="), "text").when(value.rlike("^-?[0-9]"), "number").otherwise("other")
        return F.struct(entry["key"].alias("key"), kind.alias("type"), F.regexp_replace(value, "^=", "").alias("value"))

    return F.transform(entries, typed)


def parsed_ok(parsed: Column) -> Column:
    """The struct from ``parse_object`` holds an object without grammar errors."""
    return parsed.isNotNull() & parsed.getField(CORRUPT).isNull()
