"""Strict JSON parsing that preserves the source text of values.

On its own, ``from_json`` ignores text after the first value, cannot distinguish the string ``"[]"``
from the array ``[]`` when reading either as a string, and reserializes ``1.50`` as ``1.5``. These
expressions work around those limitations without leaving the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlweave.functions.arrays import let, prefix_scan

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches a bracket and everything up to the next bracket outside a string literal.
_BRACKET_SEGMENT_PATTERN = rf'[\[\]{{}}](?:{_STRING_PATTERN}|[^"\[\]{{}}]++)*+'
_UP_TO_SEPARATOR_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^",:]++)*+)[,:]'
# Safe as a delimiter because valid JSON never contains this control character unescaped.
_SPLIT_MARKER = "\x01"


def parse_array(text: Column) -> Column:
    """Parse ``text`` as an array of strings. Return null unless it is exactly one valid JSON array."""
    return _parse_with_sentinel(text, "array<string>", F.array(_checksum(text)))


def string_field(json_col: str, key: str) -> Column:
    """Extract the string value of a top-level ``key`` from the JSON object in ``json_col``.

    Return null if the JSON is malformed or not an object, or the value is missing or not a string.
    """
    parsed = F.from_json(
        _parse_with_sentinel(F.col(json_col), "string", _checksum(json_col)),
        f"{key} string",
    )[key]
    raw_value = F.expr(let(get_raw_member("members", key), members=children(json_col)))

    def is_string(value: Column) -> Column:
        return F.when(
            value.rlike(r'\A[-0-9\[{"tf]'), raw_value.startswith('"')
        ).otherwise(True)

    strings = F.filter(F.array(parsed), is_string)
    return F.when(F.col(json_col).rlike(r"\A\s*\{"), F.get(strings, 0))


def _checksum(text: Column | str) -> Column:
    return F.xxhash64(text).cast("string")


def _parse_with_sentinel(text: Column, schema: str, sentinel: Column) -> Column:
    """Parse ``text`` inside a wrapper array, followed by a ``sentinel`` of the same type.

    The sentinel parses as the second and last element only if the first value has no trailing
    content. It contains the checksum of ``text`` so that the input cannot spoof it.
    """
    suffix = F.substr(F.to_json(F.array(sentinel)), F.lit(2))
    wrapped = F.concat(F.lit("["), text, F.lit(","), suffix)
    candidates = F.array(F.from_json(wrapped, f"array<{schema}>", STRICT_JSON_OPTIONS))
    valid = F.filter(
        candidates, lambda parsed: F.slice(parsed, 2, 2) == F.array(sentinel)
    )
    return F.get(F.get(valid, 0), 0)


def children(container: str) -> str:
    """Build SQL for the raw text of a valid JSON array's elements or object's keys and values.

    The text is split into segments at each bracket, and a prefix sum gives each segment's nesting
    depth. Only commas and colons at depth 1 separate children, so any nesting depth is supported.
    """
    delimited = let(
        f"""concat_ws('', transform(stretches, (stretch, i) -> CASE depths[i] WHEN 0 THEN ''
            WHEN 1 THEN regexp_replace(stretch, r'{_UP_TO_SEPARATOR_PATTERN}', '$1{_SPLIT_MARKER}')
            ELSE stretch END))""",
        stretches=f"regexp_extract_all({container}, r'{_BRACKET_SEGMENT_PATTERN}', 0)",
        steps="transform(stretches, stretch -> IF(left(stretch, 1) IN ('[', '{'), 1, -1))",
        depths=prefix_scan("steps"),
    )
    trimmed = rf"transform(split(substr({delimited}, 2), '{_SPLIT_MARKER}'), text -> btrim(text, ' \t\r\n'))"
    return f"array_remove({trimmed}, '')"


def get_raw_member(members: str, key: str) -> str:
    """Build SQL for the raw text of the last value for ``key`` in an object's ``children``."""
    raw_key = f"get({members}, i - 1)"
    matches_key = rf"""{raw_key} = '"{key}"'
        OR contains({raw_key}, '\\') AND get_json_object({raw_key}, '$') = '{key}'"""
    return f"try_element_at(filter({members}, (_, i) -> i % 2 = 1 AND ({matches_key})), -1)"


def may_be_reserialized(parsed: str) -> str:
    """Build a SQL predicate for text that starts like a Spark-serialized number or container."""
    return f"""contains('-0123456789"{{[', left({parsed}, 1))"""


def original_value_text(parsed: str, raw_value: str) -> str:
    """Build SQL that returns ``parsed`` for JSON strings and ``raw_value`` for other values."""
    is_not_string = f"""NOT startswith({raw_value}, '"')"""
    return (
        f"IF({may_be_reserialized(parsed)} AND {is_not_string}, {raw_value}, {parsed})"
    )
