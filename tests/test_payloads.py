"""API response parsing tests. All response bodies, including the malformed ones, are synthetic."""

import json
from random import Random

import pyarrow as pa
from pyspark.sql.functions import col, lit, size, transform

from tests.support import count_body, make_achievement_body, make_catalog_page_body
from trophylake.functions.json_text import (
    is_json_object,
    json_type,
    parse_deduplicated_members,
    mark_strings,
)
from trophylake.functions.payloads import (
    parse_achievement_response,
    page_entries,
    page_state,
    parse_player_response,
)
from trophylake.functions.text import to_integer, to_number


def evaluate(spark, column_fn, texts) -> dict:
    """Apply a column function to each string and return the results keyed by input."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    results = (
        df.select("text", column_fn(col("text")).alias("value")).toArrow().to_pylist()
    )
    return {row["text"]: row["value"] for row in results}


def test_is_json_object_matches_strict_parser_on_fuzzed_input(spark):
    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng, texts = Random(0), set()
    for body in [
        count_body(12),
        make_achievement_body({'a"}': 1.5, "b\\": None}),
        make_catalog_page_body({10: "{", 20: None}),
    ] * 700:
        start = rng.randrange(len(body) + 1)
        texts.add(
            body[:start]
            + rng.choice(["", *'{}[]",:\\ \n0x'])
            + body[start + rng.choice([0, 1, 4, 99]) :]
        )
    assert evaluate(spark, is_json_object, texts) == {
        text: is_object(text) for text in texts
    }


def test_player_count_truncates_numbers_and_accepts_quoted_integers(spark):
    expected = {
        '{"response":{"player_count":12,"result":1}}': ("ok", 12),
        '{"response":{"player_count":012,"result":1}}': ("bad_body", None),
        '{"response":{"player_count":12,"result":1}': ("bad_body", None),
        count_body(0): ("ok", 0),
        count_body(12.7): ("ok", 12),
        count_body(-12.7): ("ok", -12),
        count_body("-4"): ("ok", -4),
        count_body(2**63 - 1): ("ok", 2**63 - 1),
        count_body(2**63): ("bad_count", None),
        '{"response":{"player_count":9.223372036854775808e18}}': ("bad_count", None),
        '{"response":{"player_count":-9.223372036854775808e18}}': ("ok", -(2**63)),
        '{"response":{"player_count":1e3}}': ("ok", 1000),
        '{"response":{"player_count":{"a":1,"a":2}}}': ("bad_count", None),
        '{"response":{"player_count":5}}],"x":[1': ("bad_body", None),
        '{"response":{"player_count":5}},{"response":{}}': ("bad_body", None),
        count_body("12.7"): ("bad_count", None),
        count_body(True): ("bad_count", None),
        count_body([3]): ("bad_count", None),
        count_body(None): ("no_count", None),
        '{"response":{"Player_Count":7}}': ("no_count", None),
        '{"response":7}': ("no_count", None),
        "[]": ("bad_body", None),
        None: ("bad_body", None),
    }
    responses = evaluate(
        spark, lambda body: parse_player_response(lit(200), body), expected
    )
    assert {
        body: tuple(response.values()) for body, response in responses.items()
    } == expected


def test_http_status_is_checked_before_body(spark):
    def get_outcome(status):
        return parse_player_response(status.cast("int"), lit(count_body(3)))["outcome"]

    expected = {None: "no_reply", "399": "ok", "400": "http_error", "503": "http_error"}
    assert evaluate(spark, get_outcome, expected) == expected


def test_malformed_element_becomes_null_without_affecting_others(spark):
    elements = [
        {"percent": "7.5", "name": "é"},
        3,
        '{"name":"text"}',
        {"name": "B", "extra": []},
    ]
    body = json.dumps({"achievementpercentages": {"achievements": elements}})
    assert evaluate(
        spark, lambda text: parse_achievement_response(lit(200), text), [body]
    )[body] == {
        "outcome": "ok",
        "elements": [
            {"name": "é", "percent": "7.5"},
            None,
            None,
            {"name": "B", "percent": None},
        ],
    }


def test_large_array_is_parsed_without_truncation(spark):
    elements = [{"name": f'name "{i}"', "percent": 1} for i in range(20_000)]
    bodies = [
        json.dumps({"achievementpercentages": {"achievements": array}})
        for array in (elements, [*elements, 3])
    ]
    sizes = evaluate(
        spark,
        lambda body: size(parse_achievement_response(lit(200), body)["elements"]),
        bodies,
    )
    assert [sizes[body] for body in bodies] == [20_000, 20_001]


def test_page_state_classifies_each_crawl_stop_reason(spark):
    expected = {
        '\n\t {"10":{}} ': "good",
        '{"x":null}': "good",
        " { } ": "empty_object",
        " \n": "no_body",
        None: "no_body",
        '{"10":{"name"': "cut_off",
        '{"10":{}} trailing': "cut_off",
        '{"1":{"name":"a"}}],"x":[1': "cut_off",
        '{"1":{"name":"a"}}]}': "cut_off",
        '{"1":{"name":"a"}},{}': "cut_off",
        "<html>": "not_object",
        "[]": "not_object",
    }
    assert evaluate(spark, page_state, expected) == expected


def test_page_entries_preserve_order_and_duplicate_keys(spark):
    body = '{"10":{"name":"X"},"20":7,"10":{"name":["Y"],"new":1}}'
    entries = evaluate(spark, page_entries, [body])[body]
    assert [
        (entry["key"], entry["value"] and entry["value"]["name"]) for entry in entries
    ] == [
        ("10", "X"),
        ("20", None),
        ("10", '["Y"]'),
    ]


def test_numbers_in_string_fields_preserve_original_formatting(spark):
    body = r'{"1":{"price":4.50,"name" : 1e3,"owners":12345678.90,"publisher":7,"developer":"\"price\":1.50"}}'
    ((entry,),) = evaluate(spark, page_entries, [body]).values()
    field_values = [
        entry["value"][field]
        for field in ("price", "name", "owners", "publisher", "developer")
    ]
    assert field_values == ["4.50", "1e3", "12345678.90", "7", '"price":1.50']


def test_json_type_distinguishes_quoted_from_unquoted_values(spark):
    def get_member_types(text):
        return transform(
            parse_deduplicated_members(mark_strings(text)),
            lambda member: json_type(member["value"]),
        )

    body = '{"a":"old","b":"1","c":"true","d":true,"e":"{}","f":{"x":"y"},"g":[],"h":null,"a":1}'
    expected = [
        "string",
        "string",
        "boolean",
        "string",
        "object",
        "array",
        "null",
        "number",
    ]
    assert evaluate(spark, get_member_types, [body]) == {body: expected}


def test_numeric_parsers_accept_only_plain_numeric_strings(spark):
    numbers = {
        "12.5": 12.5,
        "-1e2": -100.0,
        "12.5 %": None,
        "5f": None,
        "inf": None,
        "": None,
        None: None,
    }
    integers = {
        "-7": -7,
        "007": 7,
        "4.0": None,
        " 4": None,
        "4\n": None,
        "9" * 19: None,
    }
    assert evaluate(spark, to_number, numbers) == numbers
    assert evaluate(spark, to_integer, integers) == integers
