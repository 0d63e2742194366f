"""Strict JSON parsing with built-in expressions.

``from_json`` alone is too permissive for API responses: it ignores anything after the first value,
and it reports malformed JSON and type mismatches in the same way. These helpers distinguish
those cases while still parsing well-formed input only once.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    transform,
    when,
)

WHITE_SPACE = r"[ \t\r\n]*+"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_SENTINEL_KEY = f"k{uuid.uuid4().hex[-15:]}"

_STRING_MARKER = "_"
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
# Group 1 matches everything, including keys, through the opening quote of the next string value.
_NEXT_STRING_VALUE = (
    rf'\G((?:[^"]++|"{_REST_OF_STRING}{WHITE_SPACE}:)*+")({_REST_OF_STRING})'
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def unpack_struct(struct_col: Column) -> Column:
    """Expand an expensive struct expression into one column per field.

    A generator is used because Catalyst inlines a plain projection into every downstream filter,
    which would parse the same body again for each condition.
    """
    return inline(array(struct_col))


def starts_with_brace(text: Column) -> Column:
    """Check whether the first non-whitespace character is an opening brace."""
    return text.rlike(rf"\A{WHITE_SPACE}\{{")


def is_json_object(text: Column) -> Column:
    """Check whether the entire string is a single valid JSON object. Never returns null."""
    return _parse_single_object(text, "struct<>").isNotNull()


def parse_json_object(
    text: Column, schema: str, fallback: Column | None = None
) -> Column:
    """Parse a JSON object as ``schema`` (a struct or map type), returning null for any other input.

    ``fallback`` is returned for a valid object that does not match the schema. It is evaluated only
    for those rows, so an expensive expression is acceptable.
    """
    parsed = _parse_single_object(text, schema)
    return (
        parsed
        if fallback is None
        else coalesce(parsed, when(is_json_object(text), fallback))
    )


def parse_deduplicated_members(text: Column) -> Column:
    """Parse a valid JSON object into ``array<struct<key, value>>`` of strings, keeping the last entry per key."""

    def deduplicate_keys(members: Column) -> Column:
        keys, size = members["key"], F.size(members)
        deduplicated = let(
            reverse(keys),
            lambda reversed_keys: F.filter(
                members,
                lambda member, i: array_position(reversed_keys, member["key"])
                == size - i,
            ),
        )
        return when(F.size(array_distinct(keys)) == size, members).otherwise(
            deduplicated
        )

    return let(map_entries(from_json(text, "map<string, string>")), deduplicate_keys)


def mark_strings(text: Column) -> Column:
    """Prefix every string value in valid JSON with the marker that ``json_type`` requires."""
    return regexp_replace(text, _NEXT_STRING_VALUE, f"$1{_STRING_MARKER}$2")


def json_type(marked_value: Column) -> Column:
    """Return the JSON type of a value parsed as a string from the output of ``mark_strings``."""
    return (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith(_STRING_MARKER), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _parse_single_object(text: Column, schema: str) -> Column:
    """Parse exactly one JSON object, or return null.

    The input is wrapped in an array and followed by a sentinel object, which is the second element only if
    nothing but whitespace trails the first. The key is random, so input cannot forge the sentinel or the wrapper.
    """
    is_map = schema.startswith("map<")
    fields = [
        f"{_SENTINEL_KEY}: struct<>",
        schema.removeprefix("struct<").removesuffix(">"),
    ]
    element_schema = schema if is_map else f"struct<{', '.join(filter(None, fields))}>"
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":{{}}}}]}}')
    )

    def unwrap(parsed: Column) -> Column:
        payload, sentinel = (get(parsed[_SENTINEL_KEY], index) for index in (0, 1))
        is_valid = parsed["damage"].isNull() & sentinel[_SENTINEL_KEY].isNotNull()
        return when(
            is_valid,
            payload.dropFields(_SENTINEL_KEY) if fields[1] and not is_map else payload,
        )

    wrapper_schema = f"{_SENTINEL_KEY} array<{element_schema}>, damage string"
    return let(
        when(
            starts_with_brace(text),
            from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS),
        ),
        unwrap,
    )
