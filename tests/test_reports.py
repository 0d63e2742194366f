"""Report tests on small tables with hand-computed expected results, focusing on ties, nulls and boundary values."""

import math
from datetime import date

import pytest
from pytest import approx

from tests.support import (
    at,
    call,
    make_catalog_row,
    count_body,
    page,
    make_achievement_rows,
    collect_sorted_rows,
    write_tables,
)
from trophylake.cli import jobs
from trophylake.tables import (
    ACHIEVEMENT_RESPONSES,
    BRONZE_ACHIEVEMENTS,
    BRONZE_CATALOG,
    BRONZE_PLAYER_COUNTS,
    CATALOG_PAGES,
    PLAYER_RESPONSES,
)

TABLES = {
    "pages": CATALOG_PAGES,
    "player_calls": PLAYER_RESPONSES,
    "list_calls": ACHIEVEMENT_RESPONSES,
    "catalog": BRONZE_CATALOG,
    "counts": BRONZE_PLAYER_COUNTS,
    "achievements": BRONZE_ACHIEVEMENTS,
}


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a job runner that takes input rows (keyed as in ``TABLES``) and job parameters and returns sorted rows."""

    def run_job(name: str, **kwargs) -> list[tuple]:
        tables = {
            table: kwargs.pop(key) for key, table in TABLES.items() if key in kwargs
        }
        return collect_sorted_rows(
            jobs()[name](
                spark, write_tables(tmp_path_factory.mktemp("tables"), tables), **kwargs
            )
        )

    return run_job


def make_padded_achievement_rows(
    appid: int,
    *percentages: float | None,
    length: int = 0,
    names: str = "ABCDEFGHIJKL",
    **kwargs,
) -> list[tuple]:
    """Build one pull of achievements named A, B, etc. from the percentages, padded to ``length`` with 50s."""
    return make_achievement_rows(
        appid,
        dict(zip(names, [*percentages, *[50] * (length - len(percentages))])),
        **kwargs,
    )


def test_hardest_games_counts_percentages_strictly_between_0_and_1(run):
    achievements = [
        *make_padded_achievement_rows(1, 0, 0.5, 1, length=10),
        *make_padded_achievement_rows(2, 0.5, length=10, players=0) * 2,
        *make_padded_achievement_rows(3, 0.9, 0.99, length=10),
        *make_padded_achievement_rows(4, 0.1, None, length=10),
        *make_padded_achievement_rows(5, *[0] * 10),
        *make_padded_achievement_rows(6, 0.1, length=10, when=at(-1)),
        *make_padded_achievement_rows(6, length=11),
    ]
    expected = [
        (1, 10, 1, 0.5, 2),
        (2, 10, 1, 0.5, 3),
        (3, 10, 2, 0.9, 1),
        (6, 11, 0, 50.0, 4),
    ]
    assert run("hardest_games", achievements=achievements) == expected


def test_easiest_full_completion_gives_ties_the_same_rank(run):
    achievements = [
        *make_padded_achievement_rows(1, 60, 20, 20, length=10),
        *make_padded_achievement_rows(2, 20, length=10, players=1),
        *make_achievement_rows(2, {None: None}, players=2),
        *make_padded_achievement_rows(3, 0, length=10),
        *make_padded_achievement_rows(4, length=10, players=1),
        *make_padded_achievement_rows(5, 101, length=10),
    ]
    expected = [
        (1, 5, 10, 20.0, "B", 1),
        (2, 2, 10, 20.0, "A", 1),
        (3, 5, 10, 0.0, "A", 3),
    ]
    assert run("easiest_full_completion", achievements=achievements) == expected


def test_rarity_tier_lower_bound_is_inclusive(run):
    achievements = [
        *make_padded_achievement_rows(
            1, 0, 0.99, 1, 5, 20, 49.9, 50, 100, -1, math.nan
        ),
        *make_padded_achievement_rows(1, 70),
        *make_padded_achievement_rows(2, None),
    ]
    assert run("rarity_breakdown", achievements=achievements) == [
        (1, 8, 1, 1, 1, 1, 2, 2)
    ]


def test_top100_keeps_duplicates_and_sorts_null_names_first_and_nan_last(run):
    achievements = [
        *make_padded_achievement_rows(1, 2, math.nan, None, *[0] * 5),
        *make_achievement_rows(1, {"A": 2, None: 2}),
        *make_padded_achievement_rows(2, 1, length=9),
    ]
    leaderboard = run("hardest_top100", achievements=achievements)
    assert [(row[0], row[3]) for row in leaderboard] == [
        (1, None),
        (2, "A"),
        (3, "A"),
        (4, "B"),
    ]
    assert (
        len(
            run("hardest_top100", achievements=make_padded_achievement_rows(1, 5) * 101)
        )
        == 100
    )


def test_ranks_rarity_per_game_and_globally(run):
    achievements = [
        *make_padded_achievement_rows(1, 0, 7, 3, 3, 9),
        *make_padded_achievement_rows(2, 7),
        *make_padded_achievement_rows(3, 0),
    ]
    three_rarest = [(1, 1, "C", 3), (1, 2, "D", 3), (1, 3, "B", 7), (2, 1, "A", 7)]
    assert run("hardest_per_game", achievements=achievements) == three_rarest
    assert run("achievement_rarity_rank", achievements=achievements) == [
        (1, "B", 7, 3, 3, 0.4),
        (1, "C", 3, 1, 1, 0.0),
        (1, "D", 3, 1, 1, 0.0),
        (1, "E", 9, 4, 5, 0.8),
        (2, "A", 7, 1, 3, 0.4),
    ]


def test_difficulty_by_developer_and_by_owners_and_price(run):
    achievements = [
        *make_padded_achievement_rows(1, 10, 30),
        *make_padded_achievement_rows(2, 10),
        *make_padded_achievement_rows(3, 0),
    ]
    catalog = [
        make_catalog_row(1, "A", at(-1), developer="Former", price="0"),
        make_catalog_row(1, "A", at(), developer=" ÉCHO ", owners="few", price="999"),
        make_catalog_row(2, "B", at(), developer="écho", owners="few", price="1000"),
    ]
    assert run("developer_difficulty", achievements=achievements, catalog=catalog) == [
        ("écho", 2, 3, 15, 10, 1)
    ]
    assert run("owners_price_cube", achievements=achievements, catalog=catalog) == [
        (None, None, 3, 4, 12.5),
        (None, "budget", 1, 2, 20),
        (None, "full", 1, 1, 10),
        (None, "unknown", 1, 1, 0),
        ("few", None, 2, 3, approx(50 / 3)),
        ("few", "budget", 1, 2, 20),
        ("few", "full", 1, 1, 10),
        ("unknown", None, 1, 1, 0),
        ("unknown", "unknown", 1, 1, 0),
    ]


def test_completion_correlation_uses_official_player_count(run):
    games = [(1, 10, 0, 99), (2, 20, 9, 9), (3, 30, 99, 0), (4, 99, -1, 0)]
    correlations = run(
        "completion_correlations",
        achievements=[
            row
            for appid, percentage, _, _ in games
            for row in make_padded_achievement_rows(appid, percentage)
        ],
        counts=[(appid, "A", players, at()) for appid, _, players, _ in games]
        + [(1, "A", 5000, at(-1))],
        catalog=[
            make_catalog_row(appid, "A", at(), ccu=ccu) for appid, _, _, ccu in games
        ],
    )
    assert correlations == [("achievements", 4, None), ("players", 3, approx(1))]


def test_distributions_use_only_percentages_from_0_to_100(run):
    achievements = [
        *make_padded_achievement_rows(
            1, 0, 4.9, 5, 100, 101, -1, math.nan, None, None, None, players=9
        ),
        *make_padded_achievement_rows(2, *[None] * 10, players=10),
        *make_padded_achievement_rows(3, length=9),
    ]
    histogram = run("completion_histogram", achievements=achievements)
    empty_bins = [(lower_bound, 0, 0, 0.75) for lower_bound in range(10, 95, 5)]
    assert histogram == [(0, 2, 1, 0.5), (5, 1, 1, 0.75), *empty_bins, (95, 1, 1, 1)]
    assert run("game_completion_quartiles", achievements=achievements) == [
        approx((1, 4, 3.675, 4.95, 28.75))
    ]
    assert run("difficulty_by_popularity", achievements=achievements) == [
        (2, 1, 10, approx(27.475)),
        (10, 1, 10, None),
    ]


def test_reverting_to_earlier_title_creates_new_version(run):
    observations = [(0, "A"), (1, "A"), (2, "A"), (2, "a"), (3, None), (4, "A")]
    assert run(
        "game_name_history",
        catalog=[make_catalog_row(1, name, at(day)) for day, name in observations],
    ) == [
        (1, 1, "A", at(0), at(2), 2),
        (1, 2, "a", at(2), at(4), 1),
        (1, 3, "A", at(4), None, 1),
    ]


def test_changes_and_drift_between_pulls(run):
    pulls = [
        (0, {"A": 10, "B": 5}),
        (7, {"A": 40, None: 1}),
        (7, {"A": 90}),
        (14, {"A": 20, "B": None}),
    ]
    achievements = [
        row
        for day, percentages in pulls
        for row in make_achievement_rows(1, percentages, at(day))
    ]
    expected_changes = [
        (1, at(7), "B", at(0), "removed"),
        (1, at(14), "B", at(7), "added"),
    ]
    assert (
        run("achievement_list_changes", achievements=achievements) == expected_changes
    )
    assert run("completion_drift", achievements=achievements) == [
        (1, "A", 3, 10, 20, 5, 30)
    ]


def test_player_counts_over_time(run):
    player_calls = [
        call(1, 10, at(0), count_body(8)),
        *[call(2, 10, at(0), count_body(4))] * 2,
        call(3, 10, at(1), count_body(2)),
        call(4, 10, at(7), count_body(6)),
        *[call(5, 10, at(8), count_body(9), 500)] * 2,
        call(6, 20, at(0), count_body(1)),
        call(7, 20, at(1), None, None),
    ]
    list_calls = [
        call(1, 10, at(-1), "{}"),
        call(2, 10, at(0), None, 403),
        call(3, 10, at(8, seconds=0.9), "{}"),
    ]
    assert run(
        "player_count_as_of_call", player_calls=player_calls, list_calls=list_calls
    ) == [
        (1, 10, at(-1), None, None, None),
        (2, 10, at(0), 4, at(0), 0),
        (3, 10, at(8, seconds=0.9), 6, at(7), 86_400),
    ]
    assert run("daily_player_trend", player_calls=player_calls) == [
        (10, date(2025, 1, 6), 2, 8, 6, 8, None, 1),
        (10, date(2025, 1, 7), 1, 2, 2, 5, -6, 1),
        (10, date(2025, 1, 13), 1, 6, 6, 4, None, 1),
        (20, date(2025, 1, 6), 1, 1, 1, 1, None, 2),
    ]
    assert run("false_zero_counts", player_calls=player_calls) == [
        (10, 6, at(7), 1, at(8))
    ]


def test_outage_recovery_requires_valid_response(run):
    # The second-to-last body is intentionally truncated.
    responses = [
        (10, 200, "{}"),
        (10, 429, None),
        (20, None, None),
        (30, 500, "{}"),
        (10, 200, "<html>"),
    ]
    responses += [
        (40, 503, None),
        (40, 503, None),
        (20, 200, '{"response":'),
        (30, 200, "{}"),
    ]
    calls = [
        call(hour, appid, at(hours=hour), body, status)
        for hour, (appid, status, body) in enumerate(responses)
    ] * 2
    assert run("call_outages", player_calls=calls) == [
        ("players", 1, 1, at(hours=1), at(hours=3), 3, 3)
    ]
    assert run("outage_retry_list", player_calls=calls) == [
        ("players", 10, 1, at(hours=1), at(), 8),
        ("players", 20, 1, at(hours=2), None, None),
    ]


def test_refresh_queue_is_limited_to_budget(run):
    calls = [
        call(appid, appid, at(hours=hour), "{}")
        for appid, hour in [(1, 0), (2, 9), (3, 5), (4, 8)]
    ]
    counts = [(2, "A", 10, at()), (4, "A", 100, at())]
    assert run(
        "stale_lookup_queue",
        player_calls=[*calls, call(5, 5, at(hours=10), "")],
        counts=counts,
        budget=2,
    ) == [
        (1, "players", 4, at(hours=8), 2, 200),
        (2, "players", 1, at(hours=0), 10, 10),
    ]


def test_deduplication_keeps_latest_row_including_nulls(run):
    achievements = [
        *make_padded_achievement_rows(1, 90) * 2,
        (1, None, "A", 5.0, None, at(1)),
        (1, "Z", "A", None, 9, at(1)),
    ]
    deduplicated_rows = run(
        "dedupe_bronze_achievements",
        achievements=[
            *achievements,
            *make_achievement_rows(1, {None: 1}),
            *make_padded_achievement_rows(None, 1),
        ],
    )
    assert deduplicated_rows == [(1, None, "A", 5.0, None, at(1), at(0), 4)]


def test_column_profile_counts_nan_and_empty_strings_as_non_null(run):
    achievements = make_achievement_rows(1, {"é😀": math.nan, "": math.nan, None: None})
    profile = {
        row[:2]: row[2:]
        for row in run("profile_bronze_columns", achievements=achievements)
    }
    assert len(profile) == 22 and profile["bronze_catalog", "name"] == (
        0,
        0,
        0,
        0,
        None,
    )
    assert profile["bronze_achievements", "achievement_name"] == (3, 1, 2, 1, 2)
    assert profile["bronze_achievements", "percentage"] == (3, 1, 1, 2, None)


def test_schema_drift_includes_pages_past_crawl_cutoff(run):
    first_page = page(
        1, 0, '{"1":{"price":"5"},"2":{"price":5,"price":"6"},"3":7}', at(0)
    )
    pages = [
        first_page,
        first_page,
        page(1, 5, '{"x":{"price":"7","tags":{"name":1}}}', at(1)),
    ]
    expected = [
        ("price", "string", 3, at(0), at(1), True),
        ("tags", "object", 1, at(1), at(1), False),
    ]
    assert run("catalog_schema_drift", pages=pages) == expected


def test_silver_eligibility_reports(run):
    achievements = [
        *make_padded_achievement_rows(1, 10) * 9,
        *make_achievement_rows(1, {"B": 60}, at(1)),
        *make_padded_achievement_rows(2, length=9),
        *make_padded_achievement_rows(3, 5, players=1),
    ]
    catalog = [
        make_catalog_row(appid, name, at())
        for appid, name in [(1, "A"), (5, ""), (6, None)]
    ]
    counts = [(1, "A", 5, at()), (4, "A", 0, at())]
    assert run(
        "game_dropout_funnel", achievements=achievements, catalog=catalog, counts=counts
    ) == [
        (1, 1, 1, 10, 10, "in_silver", False),
        (2, 0, 0, 9, 0, "too_few_achievements", True),
        (3, 0, 0, 1, 0, "too_few_players", True),
        (4, 0, 1, 0, 0, "no_achievements", True),
        (5, 1, 0, 0, 0, "never_counted", False),
        (6, 1, 0, 0, 0, "unnamed", False),
    ]
    assert run("rerun_inflation", achievements=achievements) == [
        (1, 10, 2, 2, True, 15, 35)
    ]
    sweep = {
        row[:2]: row[2:]
        for row in run("silver_threshold_sweep", achievements=achievements)
    }
    assert (len(sweep), sweep[0, 1], sweep[1, 10], sweep[10, 1]) == (
        25,
        (3, 20, 30.25),
        (1, 10, 15),
        (0, 0, None),
    )


def test_catalog_count_factor_of_two_tolerance_is_inclusive(run):
    games = list(enumerate([(2, 1), (21, 10), (0, 0), (None, 5), (7, -1)]))
    catalog = [make_catalog_row(appid, "A", at(), ccu=ccu) for appid, (ccu, _) in games]
    counts = [
        (appid, "A", official_count, at()) for appid, (_, official_count) in games
    ]
    assert run("catalog_count_reliability", catalog=catalog, counts=counts) == [
        (None, 4, 1, 2, 1, 4)
    ]


def test_five_shared_names_form_family_and_70_percent_overlap_forms_similar_pair(run):
    names_by_appid = {
        1: "ABCDEFGHI",
        2: "ABCDEFGJ",
        3: "EFGHIvwxyz",
        4: "vwxyz",
        5: "ABCD",
    }
    achievements = [
        row
        for appid, names in names_by_appid.items()
        for row in make_padded_achievement_rows(
            appid, *[appid] * len(names), names=names
        )
    ]
    assert run("similar_achievement_lists", achievements=achievements) == [
        (1, 2, 7, 0.7)
    ]
    assert run("game_families", achievements=achievements) == [
        (1, 1, 4),
        (2, 1, 4),
        (3, 1, 4),
        (4, 1, 4),
        (5, 5, 1),
    ]
    assert run("family_difficulty", achievements=achievements) == [
        (1, 4, 32, 2.5, 1, 1),
        (5, 1, 4, 5, 5, 5),
    ]


def test_studio_that_is_both_developer_and_publisher_connects_networks(run):
    credits = [(1, "C", " B "), (2, "b", "a, inc"), (None, "D", "")]
    catalog = [
        make_catalog_row(appid, "A", at(), developer=developer, publisher=publisher)
        for appid, developer, publisher in credits
    ]
    network = [(studio, "a, inc", 3, 2) for studio in ("a, inc", "b", "c")]
    assert run("studio_networks", catalog=catalog) == [*network, ("d", "d", 1, 0)]
    achievements = [
        *make_padded_achievement_rows(1, 0, 20),
        *make_padded_achievement_rows(2, 20),
    ]
    assert run("network_difficulty", catalog=catalog, achievements=achievements) == [
        ("a, inc", 2, 3, 15, 20, 1)
    ]


def test_adjusted_game_ease_removes_achievement_name_effects(run):
    # Compute the effects of achievement names A and B before the tenth iteration.
    effect_a = effect_b = 0.0
    for _ in range(9):
        effect_a, effect_b = (30 + (effect_a + effect_b) / 2 + effect_a) / 12, (
            -30 + (effect_a + effect_b) / 2
        ) / 11
    expected = [
        approx((1, 2, 50, 50 - (effect_a + effect_b) / 2)),
        approx((2, 1, 80, 80 - effect_a)),
    ]
    assert (
        run(
            "adjusted_game_ease",
            achievements=[
                *make_padded_achievement_rows(1, 80, 20),
                *make_padded_achievement_rows(2, 80),
            ],
        )
        == expected
    )


def test_streaming_summary_counts_all_titles_toward_minimum(run):
    achievements = [
        *make_padded_achievement_rows(1, 10, 30, None) * 3,
        (1, None, None, None, 2, at()),
        *make_padded_achievement_rows(2, length=9),
    ]
    expected = [(1, None, 0, None, None, None, 2), (1, "Game 1", 3, 20, 10, 30, 5)]
    assert run("stream_gold_summary", achievements=achievements) == expected


def test_call_is_late_only_when_lag_exceeds_one_hour(run):
    outcomes = [(None, 0), (429, 3600), (400, 3601), (399, 0)]
    calls = [
        (call_id, 1, 7, at(), at(seconds=lag), status, "")
        for call_id, (status, lag) in enumerate(outcomes)
    ]
    assert run(
        "stream_hourly_call_health",
        player_calls=calls * 2,
        list_calls=[call(0, 1, at(hours=1), "{}")],
    ) == [
        ("achievements", 1, at(hours=1), 1, 0, 0, 0, 0),
        ("players", 7, at(), 4, 1, 1, 1, 1),
    ]
