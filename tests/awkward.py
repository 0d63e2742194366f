"""Small input tables with many ties, duplicates, nulls, boundary values and malformed responses.

All data is synthetic, including the corrupted response bodies. Values are drawn from short
lists so that rows collide in every way the jobs are designed to handle.
"""

import json
from datetime import timedelta
from random import Random

from tests.support import at, make_catalog_row, count_body, page
from trophylake.tables import (
    ACHIEVEMENT_RESPONSES,
    BRONZE_ACHIEVEMENTS,
    BRONZE_CATALOG,
    BRONZE_PLAYER_COUNTS,
    CATALOG_PAGES,
    PLAYER_RESPONSES,
    Table,
)

HOT_GAME = 70
APP_IDS = [-7, 0, *range(10, 300, 10), 2**63 - 1]

# The last two strings sort differently by code point than by UTF-16 code unit.
TITLES = [
    "Reef",
    "reef",
    " Reef ",
    "",
    "  ",
    "007",
    'say "hi", \\ then\r\nleave\r',
    "～",
    "\U0001f3ae",
    None,
]
STUDIOS = [
    "Alder",
    " ALDER ",
    "Birch, Ltd.",
    "ÉCLAIR",
    "éclair",
    "\tAlder",
    "",
    " ",
    None,
    *map(str, range(150)),
]
PERCENTAGES = [
    0.0,
    0.5,
    0.5,
    1.0,
    5.0,
    12.5,
    20.0,
    50.0,
    95.0,
    99.9,
    100.0,
    100.5,
    -1.0,
    float("nan"),
    None,
]
PLAYER_COUNTS = [None, -1, 0, 1, 2, 2, 9, 10, 100, 1_000, 10_000]

# Timestamps on both sides of day, week and incremental load boundaries.
TIMESTAMPS = [
    at(day, microseconds=offset)
    for day in (0, 1, 2, 7, 8, 28, 49)
    for offset in (-1, 0, 1_500_000)
]

NON_OBJECT_BODIES = [None, "", " \n", "<html>", "[]", '[{"a":1}]', "null", "5", '"{}"']
MALFORMED_JSON_OBJECTS = [
    '{"a":',
    '{"a":{"b":1}',
    "{} x",
    "{}{}",
    '{"a":1}}',
    "{'a':1}",
    '{"a":01}',
    '{"a":"\t"}',
]

PLAYER_COUNT_BODIES = [
    *map(
        count_body,
        [0, 1, 2, 5, 5, 5, 40, 900, -3, 12.7, -0.7, 1e3, "12", "-4", 2**62] * 3,
    ),
    *map(count_body, [2**63, 1e30, "12.7", "many", "", True, None, [1], {"n": 1}]),
    '\n{ "extra" : [1, {}], "response" : { "player_count" : 7 } }\t',
    '{"response":{"Player_Count":7}}',
    '{"response":"{\\"player_count\\":7}"}',
    '{"response":[{"player_count":7}]}',
    '{"response":null}',
    "{}",
]
MISSING_ACHIEVEMENTS_BODIES = [
    "{}",
    '{"achievementpercentages":7}',
    '{"achievementpercentages":{"achievements":null}}',
    '{"achievementpercentages":{"achievements":"[{}]"}}',
    '{"achievementpercentages":{"achievements":{"name":"A"}}}',
]
RAW_PERCENT_VALUES = [
    0,
    0.5,
    0.5,
    12.5,
    "12.5",
    "7",
    100,
    120,
    -1,
    1e-3,
    "NaN",
    "n/a",
    "12.5 %",
    "5f",
    "",
    True,
    [1],
    None,
]
EDGE_CASE_ELEMENTS = [
    None,
    3,
    [],
    '{"name":"inside a string"}',
    {},
    {"name": 17, "percent": 2},
    {"percent": 2, "x": {}},
]
EDGE_CASE_KEYS = ["", "app_10", "10.0", "-10", "010", "١٠", "10\n", "1" * 18, "1" * 19]
EDGE_CASE_ENTRIES = [None, 3, [], '{"name":"inside a string"}', {}]
FIELD_VALUES = [
    7,
    "7",
    -2,
    4.5,
    "4.5",
    "n/a",
    "",
    True,
    None,
    [1, "a"],
    {"b": 1, "a": "_"},
    2**63,
    'q"\\{',
]


def generate_edge_case_tables(seed: int) -> dict[Table, list[tuple]]:
    """Generate all six input tables, with about a third of the rows skewed to one game and about 10% duplicates."""
    rng = Random(seed)
    tables = {
        CATALOG_PAGES: _random_catalog_pages(rng),
        PLAYER_RESPONSES: _random_response_rows(
            rng, [rng.choice(PLAYER_COUNT_BODIES) for _ in range(500)]
        ),
        ACHIEVEMENT_RESPONSES: _random_response_rows(
            rng, [_random_achievement_body(rng) for _ in range(120)]
        ),
        BRONZE_CATALOG: [_random_catalog_row(rng) for _ in range(130)],
        BRONZE_PLAYER_COUNTS: [
            (
                _random_nullable_appid(rng),
                *map(rng.choice, (TITLES, PLAYER_COUNTS, TIMESTAMPS)),
            )
            for _ in range(90)
        ],
        BRONZE_ACHIEVEMENTS: [
            row for _ in range(110) for row in _random_achievement_rows(rng)
        ],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return tables


def _random_appid(rng: Random) -> int:
    return HOT_GAME if rng.random() < 1 / 3 else rng.choice(APP_IDS)


def _random_nullable_appid(rng: Random) -> int | None:
    return _maybe_edge_case(rng, _random_appid(rng), [None], 0.05)


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: list, probability: float = 0.15
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_response_rows(rng: Random, bodies: list[str]) -> list[tuple]:
    rows = []
    for call_id, body in enumerate(bodies):
        fetched_at = rng.choice(TIMESTAMPS)
        landed_at = fetched_at + timedelta(hours=1, microseconds=rng.choice([-1, 0, 1]))
        status = _maybe_edge_case(
            rng, 200, [None, None, 304, 399, 400, 404, 429, 429, 500, 503], 0.35
        )
        body = _maybe_edge_case(
            rng, body, NON_OBJECT_BODIES + MALFORMED_JSON_OBJECTS, 0.1
        )
        rows.append(
            (
                call_id,
                _random_appid(rng),
                rng.choice([1, 1, 2]),
                fetched_at,
                landed_at,
                status,
                body,
            )
        )
    return rows


def _random_achievement_body(rng: Random) -> str:
    achievements = [
        {
            "name": _maybe_edge_case(rng, f"A0_{index}", TITLES),
            "percent": rng.choice(RAW_PERCENT_VALUES),
        }
        for index in range(rng.choice([0, 3, 9, 10, 14]))
    ]
    elements = [
        _maybe_edge_case(rng, element, EDGE_CASE_ELEMENTS, 0.05)
        for element in achievements
    ]
    return _maybe_edge_case(
        rng,
        json.dumps({"achievementpercentages": {"achievements": elements}}),
        MISSING_ACHIEVEMENTS_BODIES,
    )


def _build_json_object(members: list[tuple[str, str]]) -> str:
    """Build a JSON object from keys and serialized values. Unlike a dict, this allows duplicate keys."""
    return (
        "{" + ", ".join(f"{json.dumps(key)} : {value}" for key, value in members) + "}"
    )


def _random_catalog_entry(rng: Random) -> str:
    names = rng.sample([*BRONZE_CATALOG.names[2:10], "appid", "Name"], 6) + [
        "tags"
    ] * rng.randrange(3)
    fields = [(name, rng.choice(FIELD_VALUES)) for name in names] + [
        ("name", rng.choice(TITLES))
    ]
    entry_json = _build_json_object(
        [(name, json.dumps(value)) for name, value in fields]
    )
    return _maybe_edge_case(
        rng, entry_json, [json.dumps(entry) for entry in EDGE_CASE_ENTRIES], 0.1
    )


def _random_catalog_pages(rng: Random) -> list[tuple]:
    rows = []
    for crawl_id, page_count in enumerate([25, *[4] * 24]):
        for page_number in range(page_count):
            keys = [
                _maybe_edge_case(rng, str(_random_appid(rng)), EDGE_CASE_KEYS)
                for _ in range(rng.randint(1, 5))
            ]
            body = (
                "\n\t "
                + _build_json_object(
                    [(key, _random_catalog_entry(rng)) for key in keys]
                )
                + "\r\n"
            )
            error_rate = 0.0 if crawl_id == 0 and page_number < 20 else 0.25
            if rng.random() >= error_rate / 3:
                body = _maybe_edge_case(
                    rng,
                    body,
                    [*NON_OBJECT_BODIES, *MALFORMED_JSON_OBJECTS, "{}", " { } "],
                    error_rate,
                )
                rows.append(page(crawl_id, page_number, body, rng.choice(TIMESTAMPS)))
    return rows


def _random_catalog_row(rng: Random) -> tuple:
    return make_catalog_row(
        _random_nullable_appid(rng),
        _maybe_edge_case(rng, "Reef", TITLES, 0.5),
        rng.choice(TIMESTAMPS),
        developer=_maybe_edge_case(rng, rng.choice(STUDIOS), STUDIOS[:9], 0.4),
        publisher=_maybe_edge_case(rng, rng.choice(STUDIOS), [None, ""], 0.3),
        positive=rng.choice([None, -5, 0, 40, 2**63 - 1]),
        owners=rng.choice([None, "unknown", "0 .. 20,000", "20,000 .. 50,000"]),
        price=rng.choice(
            [None, "", "0", "000", "999", "1000", "4.99", "-5", "1234567890", "5\n"]
        ),
        ccu=rng.choice([*PLAYER_COUNTS, 4, 5, 20, 21, -(2**63)]),
        catalog_page=rng.randrange(3),
    )


def _random_achievement_rows(rng: Random) -> list[tuple]:
    appid = _random_nullable_appid(rng)
    pulled_at = rng.choice(TIMESTAMPS)
    title = _maybe_edge_case(rng, "Reef", TITLES, 0.5)
    player_count = rng.choice(PLAYER_COUNTS)
    series = (appid or 0) % 11
    return [
        (
            appid,
            title,
            _maybe_edge_case(
                rng,
                f"A{series}_{index}",
                [*TITLES, f"A{series}_0", f"A{series + 1}_1"],
                0.1,
            ),
            _maybe_edge_case(rng, rng.randrange(1_000) / 10, PERCENTAGES, 0.4),
            _maybe_edge_case(rng, player_count, PLAYER_COUNTS, 0.05),
            pulled_at,
        )
        for index in range(rng.choice([1, 4, 9, 10, 15, 18]))
    ]
