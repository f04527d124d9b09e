"""Parse flat JSON objects into string maps, preserving values exactly as written.

On its own, ``from_json`` would accept trailing garbage, coerce nested values to strings and
normalise ``1.50`` to ``1.5``. The structure is therefore validated and numbers are quoted first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 8259 tokens. Possessive quantifiers keep matching linear in the input length.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

_MEMBER = f"{_STRING}{_SPACE}:{_SPACE}(?:{_STRING}|{_NUMBER}|true|false|null){_SPACE}"
_OBJECT = rf"\{{{_SPACE}(?:{_MEMBER}(?:,{_SPACE}{_MEMBER})*+)?\}}{_SPACE}"
_ARRAY = rf"\[{_SPACE}(?:{_OBJECT}(?:,{_SPACE}{_OBJECT})*+)?\]{_SPACE}"
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++)*+)({_NUMBER})'
_MAY_BE_REWRITTEN = r":\s*+(?:-0|-?\d++[.eE])"


def parse_flat_object(column: str) -> Column:
    """Parse a flat JSON object into a map, returning null for any other input."""
    return _parse(column, _OBJECT, "map<string, string>")


def parse_flat_object_array(column: str) -> Column:
    """Parse a JSON array of flat objects into an array of maps, or null for any other input."""
    return _parse(column, _ARRAY, "array<map<string, string>>")


def member_value_sql(map_sql: str, key_sql: str) -> str:
    """Return SQL for a key's value, or null if it is absent. Duplicate keys use the last value."""
    reverse_position = (
        f"nullif(array_position(reverse(map_keys({map_sql})), {key_sql}), 0)"
    )
    return f"element_at(map_values({map_sql}), -int({reverse_position}))"


def _parse(column: str, pattern: str, schema: str) -> Column:
    raw_json = F.col(column)
    with_quoted_numbers = F.when(
        raw_json.rlike(_MAY_BE_REWRITTEN),
        F.regexp_replace(raw_json, _NEXT_NUMBER, '$1"$2"'),
    ).otherwise(raw_json)
    return F.from_json(
        F.when(raw_json.rlike(rf"\A{_SPACE}{pattern}\z"), with_quoted_numbers), schema
    )
