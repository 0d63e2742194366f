"""Response schemas, parsers and failure classification for the three services."""

from http import HTTPStatus

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    from_json,
    is_variant_null,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    try_variant_get,
    when,
    zip_with,
)

from trophylake.functions.json_text import (
    WHITE_SPACE,
    is_json_object,
    json_type,
    let,
    mark_strings,
    starts_with_brace,
    parse_json_object,
)

# Scalars are declared as strings because the services may send the same field quoted or unquoted.
CATALOG_TEXT_FIELDS = ("name", "developer", "publisher", "owners", "price")
CATALOG_INTEGER_FIELDS = ("positive", "negative", "playtime", "ccu")
_CATALOG_ENTRY_SCHEMA = (
    "struct<"
    + ", ".join(
        f"{field}: string" for field in CATALOG_TEXT_FIELDS + CATALOG_INTEGER_FIELDS
    )
    + ">"
)
# The parser would normalize a decimal or exponent in a string field (4.50 to 4.5) unless it is quoted first.
_UNQUOTED_FLOAT_PATTERN = (
    rf'("(?:{"|".join(CATALOG_TEXT_FIELDS)})"{WHITE_SPACE}:{WHITE_SPACE})'
    r"(-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)"
)

_ACHIEVEMENT_SCHEMA = "struct<name: string, percent: string>"
_ACHIEVEMENT_RESPONSE_SCHEMA = (
    "struct<achievementpercentages: struct<achievements: array<{element}>>>"
)

# Use a variant because the number 12.7 is a valid count but the string "12.7" is not.
_PLAYER_RESPONSE_SCHEMA = "struct<response: struct<player_count: variant>>"
# 90% of responses have exactly this format, and starting a JSON parser costs ten times as much as this regex.
_PLAYER_FAST_PATH_PATTERN = (
    r'\A\{"response":\{"player_count":(0|[1-9][0-9]{0,17}),"result":1\}\}\z'
)

# Outcomes for requests that returned no usable body, and for those that returned a list.
FAILED_OUTCOMES = ("no_reply", "http_error", "bad_body")
SUCCESSFUL_LIST_OUTCOMES = ("empty_list", "ok")

# States for a page that lists games, the final page of a complete crawl, and a null or blank page.
GOOD_PAGE = "good"
LAST_PAGE = "empty_object"
NO_BODY = "no_body"


def is_error(status: Column) -> Column:
    """Check whether an HTTP status is an error. Returns null if there was no response."""
    return status >= HTTPStatus.BAD_REQUEST.value


def is_throttled(status: Column) -> Column:
    """Check whether the request was rate limited (HTTP 429)."""
    return status == HTTPStatus.TOO_MANY_REQUESTS.value


def is_down(status: Column) -> Column:
    """Check whether the service was unavailable, as opposed to having no data for the game. Never returns null."""
    return (
        status.isNull()
        | is_throttled(status)
        | (status >= HTTPStatus.INTERNAL_SERVER_ERROR.value)
    )


def is_successful_response(status: Column, body: Column) -> Column:
    """Check whether a response has a non-error status and a JSON object body. Never returns null."""
    return when(
        ~is_error(status)
        & (body.rlike(_PLAYER_FAST_PATH_PATTERN) | is_json_object(body)),
        True,
    ).otherwise(False)


def parse_player_response(status: Column, body: Column) -> Column:
    """Parse a player count response into ``struct<outcome, parsed_count>``.

    The count is a JSON number truncated toward zero or a quoted integer, and must fit in 64 bits.
    It is null unless the outcome is ``ok``.
    """

    def build_result(outcome: Column, count: Column) -> Column:
        return struct(outcome.alias("outcome"), count.alias("parsed_count"))

    def classify(response: Column) -> Column:
        value = response["response"]["player_count"]
        is_numeric = to_json(value).rlike(r'\A(?:-?[0-9]|"-?[0-9]+"\z)')
        # The cast would clamp the double 2 ** 63 to the maximum bigint.
        is_overflow = (schema_of_variant(value) == "DOUBLE") & (
            try_variant_get(value, "$", "double") >= 2.0**63
        )
        failure = _classify_failure(status, response).when(
            value.isNull() | is_variant_null(value), "no_count"
        )
        return let(
            when(is_numeric & ~is_overflow, try_variant_get(value, "$", "bigint")),
            lambda count: build_result(
                failure.when(count.isNull(), "bad_count").otherwise("ok"), count
            ),
        )

    # A variant cannot hold an object with duplicate keys, so replace such a count with a non-numeric placeholder.
    has_count = from_json(body, _PLAYER_RESPONSE_SCHEMA.replace("variant", "string"))[
        "response"
    ]["player_count"].isNotNull()
    fallback = from_json(
        when(has_count, '{"response":{"player_count":{}}}').otherwise("{}"),
        _PLAYER_RESPONSE_SCHEMA,
    )
    parsed = let(
        when(
            ~is_error(status),
            parse_json_object(body, _PLAYER_RESPONSE_SCHEMA, fallback),
        ),
        classify,
    )
    return let(
        when(~is_error(status), regexp_extract(body, _PLAYER_FAST_PATH_PATTERN, 1)),
        lambda digits: when(
            digits != "", build_result(lit("ok"), digits.try_cast("bigint"))
        ).otherwise(parsed),
    )


def parse_achievement_response(status: Column, body: Column) -> Column:
    """Parse an achievement response into ``struct<outcome, elements: array<struct<name, percent>>>``.

    ``percent`` remains a string. Non-object elements become null, preserving array positions.
    """

    def classify(response: Column) -> Column:
        elements = _get_achievements(response)
        outcome = (
            _classify_failure(status, response)
            .when(elements.isNull(), "no_list")
            .when(size(elements) == 0, "empty_list")
            .otherwise("ok")
        )
        return struct(outcome.alias("outcome"), elements.alias("elements"))

    permissive_schema = _ACHIEVEMENT_RESPONSE_SCHEMA.format(element="string")
    raw, marked = (
        _get_achievements(from_json(text, permissive_schema))
        for text in (body, mark_strings(body))
    )
    parsed_elements = struct(
        _parse_each_object(raw, marked, _ACHIEVEMENT_SCHEMA).alias("achievements")
    )
    fallback = struct(parsed_elements.alias("achievementpercentages"))
    schema = _ACHIEVEMENT_RESPONSE_SCHEMA.format(element=_ACHIEVEMENT_SCHEMA)
    return let(
        when(~is_error(status), parse_json_object(body, schema, fallback)), classify
    )


def page_state(body: Column) -> Column:
    """Return ``good`` for a non-empty JSON object, otherwise the reason the page ends its crawl."""
    return (
        when(body.isNull() | body.rlike(rf"\A{WHITE_SPACE}\z"), NO_BODY)
        .when(~starts_with_brace(body), "not_object")
        .when(
            body.rlike(rf"\A{WHITE_SPACE}\{{{WHITE_SPACE}\}}{WHITE_SPACE}\z"), LAST_PAGE
        )
        .when(is_json_object(body), GOOD_PAGE)
        .otherwise("cut_off")
    )


def page_entries(body: Column) -> Column:
    """Parse a catalog page into ``array<struct<key, value>>``, preserving order and duplicate keys.

    ``value`` holds the schema's fields as strings, and is null if the entry is not an object.
    """

    def parse_entries(page: Column) -> Column:
        raw, marked = (
            from_json(text, "map<string, string>")
            for text in (page, mark_strings(page))
        )
        fallback = arrays_zip(
            map_keys(raw).alias("key"),
            _parse_each_object(
                map_values(raw), map_values(marked), _CATALOG_ENTRY_SCHEMA
            ).alias("value"),
        )
        parsed = map_entries(
            parse_json_object(page, f"map<string, {_CATALOG_ENTRY_SCHEMA}>")
        )
        return coalesce(parsed, when(is_json_object(page), fallback))

    return let(regexp_replace(body, _UNQUOTED_FLOAT_PATTERN, '$1"$2"'), parse_entries)


def _classify_failure(status: Column, response: Column) -> Column:
    return (
        when(status.isNull(), "no_reply")
        .when(is_error(status), "http_error")
        .when(response.isNull(), "bad_body")
    )


def _get_achievements(response: Column) -> Column:
    return response["achievementpercentages"]["achievements"]


def _parse_each_object(
    raw_values: Column, marked_values: Column, schema: str
) -> Column:
    """Parse each object in an array of JSON values separately, so one invalid value does not affect the rest."""
    return zip_with(
        raw_values,
        marked_values,
        lambda raw, marked: when(json_type(marked) == "object", from_json(raw, schema)),
    )
