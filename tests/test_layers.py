"""Bronze, silver and gold layer tests on small, hand-checkable tables. Malformed response bodies are synthetic."""

import math

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    at,
    call,
    make_catalog_row,
    count_body,
    make_df,
    make_achievement_body,
    get_metrics,
    page,
    make_catalog_page_body,
    collect_sorted_rows,
    write_tables,
)
from trophylake import SilverRule
from trophylake.plans.achievements import achievement_rows
from trophylake.plans.catalog import CRAWL_STOPS, ingest_catalog
from trophylake.plans.gold import (
    build_gold,
    build_gold_completion_friendly,
    build_gold_hardest_achievements,
)
from trophylake.plans.layers import run_all_layers, run_bronze_layer
from trophylake.plans.lookups import build_daily_schedule
from trophylake.plans.player_counts import build_player_count_rows
from trophylake.plans.silver import (
    build_silver_achievements,
    silver_preview,
    silver_rows,
)
from trophylake.reports.calls import call_quota_usage
from trophylake.tables import (
    ACHIEVEMENT_RESPONSES,
    BRONZE_ACHIEVEMENTS,
    BRONZE_CATALOG,
    BRONZE_PLAYER_COUNTS,
    CATALOG_PAGES,
    GOLD_HARDEST,
    GOLD_SUMMARY,
    PLAYER_RESPONSES,
)

NAN = float("nan")
RULE = SilverRule(min_players=1, min_achievements=3)

# (appid, game name, player count, achievements). The silver rule filters out games 2, 3, 5 and the null appid.
ACHIEVEMENT_LISTS = [
    (1, "A", 10, [("a1", 50), ("a2", 0), ("a3", None)]),
    (2, "B", 1, [("b1", 10), ("b2", 10), ("b3", 10)]),
    (3, "C", 5, [("c1", 90), ("c2", 80)]),
    (4, "D", 7, [("d1", 30), ("d1", 30), (None, 60)]),
    (5, "E", None, [("e1", 5), ("e2", 5), ("e3", 5)]),
    (6, "F", 2, [("f1", NAN), ("f2", 1), ("f3", 2)]),
    (7, "G", 3, [("g1", 40), ("g2", 20)]),
    (7, "G2", 3, [("g1", 60)]),
    (8, "I", 4, [("i1", None), ("i2", None), ("i3", None)]),
    (None, "H", 9, [("h1", 1), ("h2", 1), ("h3", 1)]),
]

LANDING_ROWS = {
    CATALOG_PAGES: [
        page(1, 0, '{"10":{"name":"Old"},"10":{"name":"Reef"},"x":{},"15":null}'),
        page(
            1, 1, make_catalog_page_body({10: "Reef", 20: "Dune", 30: None, 40: "Moss"})
        ),
        page(1, 2, "<html>"),
        page(1, 3, make_catalog_page_body({50: "Behind the stop"})),
    ],
    PLAYER_RESPONSES: [
        call(1, 10, at(61), count_body(7)),
        call(2, 20, at(61), count_body(9)),
        call(3, 20, at(62), count_body(9), status=500),
    ],
    ACHIEVEMENT_RESPONSES: [
        call(1, 10, at(63), make_achievement_body({"A": 10, "B": "30", "C": "n/a"})),
        call(2, 20, at(63), make_achievement_body({"A": 1}), status=429),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    bronze_rows = [
        (appid, name, *entry, players, at())
        for appid, name, players, entries in ACHIEVEMENT_LISTS
        for entry in entries
    ]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        {**LANDING_ROWS, BRONZE_ACHIEVEMENTS: bronze_rows},
    )


def test_silver_filters_by_row_count_and_rerun_overwrites(spark, data_dir, warehouse):
    build_silver_achievements(spark, data_dir, warehouse, SilverRule(0, 1))
    silver_df = build_silver_achievements(spark, data_dir, warehouse, RULE)
    assert collect_sorted_rows(silver_df.groupBy("appid").count()) == [
        (1, 3),
        (4, 3),
        (6, 3),
        (7, 3),
        (8, 3),
    ]
    assert_same_rows(silver_rows(silver_df, RULE), silver_df)

    preview_df = silver_preview(spark, data_dir, RULE, size=4)
    assert preview_df.count() == 4 and preview_df.exceptAll(silver_df).isEmpty()
    assert_same_rows(silver_preview(spark, data_dir, RULE), silver_df)


def test_summary_ignores_nulls_and_treats_nan_as_max(spark, data_dir, warehouse):
    build_silver_achievements(spark, data_dir, warehouse, RULE)
    expected = [
        (1, "A", 3, 25, 0, 50, 10),
        (4, "D", 1, 40, 30, 60, 7),
        (6, "F", 3, NAN, 1, NAN, 2),
        (7, "G", 2, 30, 20, 40, 3),
        (7, "G2", 1, 60, 60, 60, 3),
        (8, "I", 3, None, None, None, 4),
    ]
    assert_same_rows(build_gold(warehouse), make_df(spark, GOLD_SUMMARY, expected))


def test_games_are_returned_easiest_first(spark, data_dir):
    games = build_gold_completion_friendly(spark, data_dir, rule=RULE).collect()
    assert [game.game_name for game in games] == ["F", "G2", "D", "G", "A", "I"]


@pytest.mark.usefixtures("as_if_large")
def test_achievements_are_written_and_returned_rarest_first(spark, data_dir, warehouse):
    returned = [
        row.percentage
        for row in build_gold_hardest_achievements(
            spark, data_dir, warehouse, RULE
        ).collect()
    ]
    files = sorted(warehouse.read(GOLD_HARDEST).inputFiles())
    written = [
        value
        for file in files
        for value in pq.read_table(file)["percentage"].to_pylist()
    ]
    assert len(files) > 1
    for *percentages, last in (returned, written):
        assert percentages == [1, 2, 20, 30, 30, 40, 50, 60, 60] and math.isnan(last)


def test_bronze_keeps_duplicates_and_reports_data_quality_metrics(
    spark, data_dir, warehouse
):
    games_df = run_bronze_layer(spark, data_dir, warehouse)
    assert collect_sorted_rows(games_df) == [
        (10, 2, 2, 6, 7),
        (20, 1, 1, 0, 0),
        (30, 1, 0, 0, None),
        (40, 1, 1, 0, 0),
    ]
    assert collect_sorted_rows(warehouse.read(CRAWL_STOPS)) == [
        (1, 2, "not_object", 1, at(60, minutes=1))
    ]
    assert get_metrics(warehouse, "bronze.catalog") == {"rejected_entries": 2}
    assert get_metrics(warehouse, "bronze.player_counts") == {"defaulted_counts": 2}
    expected_metrics = {
        "missing_answers": 1,
        "failed_answers": 1,
        "unreadable_percents": 2,
    }
    assert get_metrics(warehouse, "bronze.achievements") == expected_metrics


def test_second_load_appends_and_returns_only_new_rows(spark, data_dir, warehouse):
    first_df, second_df = (ingest_catalog(spark, data_dir, warehouse) for _ in range(2))
    assert_same_rows(second_df, first_df)
    assert warehouse.read(BRONZE_CATALOG).count() == 2 * first_df.count() == 10


def test_full_pipeline_with_one_lookup_per_game_then_silver_and_gold_rebuild(
    spark, data_dir, warehouse
):
    summary_df = run_all_layers(spark, data_dir, warehouse, RULE, once_per_game=True)
    assert collect_sorted_rows(summary_df) == [(10, "Reef", 3, 20.0, 10.0, 30.0, 7)]
    assert {name: df.count() for name, df in warehouse.list_tables("gold").items()} == {
        "app_achievement_summary": 1,
        "completion_friendly_games": 1,
        "hardest_achievements": 2,
    }
    build_silver_achievements(
        spark, warehouse.root, warehouse, SilverRule(min_players=7, min_achievements=3)
    )
    assert build_gold(warehouse).isEmpty()


def test_every_player_count_call_consumes_budget(spark):
    catalog_df = make_df(
        spark,
        BRONZE_CATALOG,
        [
            make_catalog_row(appid, "A", at(day))
            for day, appid in enumerate([30, 20, 10])
        ],
    )
    counts_df = build_player_count_rows(
        catalog_df,
        make_df(spark, PLAYER_RESPONSES, LANDING_ROWS[PLAYER_RESPONSES]),
        budget=2,
    )
    assert collect_sorted_rows(counts_df.select("appid", "player_count")) == [
        (20, 0),
        (30, 0),
    ]


def test_only_successful_achievement_calls_consume_budget(spark):
    counts_df = make_df(
        spark,
        BRONZE_PLAYER_COUNTS,
        [(20, "A", 9, at()), (10, "B", 7, at()), (30, "C", None, at())],
    )
    responses = [
        *LANDING_ROWS[ACHIEVEMENT_RESPONSES],
        call(3, 30, at(), make_achievement_body({"A": 1})),
    ]
    result_df = achievement_rows(
        counts_df, make_df(spark, ACHIEVEMENT_RESPONSES, responses), budget=1
    )
    assert collect_sorted_rows(result_df.groupBy("appid").count()) == [(10, 3)]


def test_achievement_lookups_start_on_a_new_day(spark):
    catalog_df = make_df(
        spark,
        BRONZE_CATALOG,
        [make_catalog_row(appid, "A", at()) for appid in (10, 20, 20, 30)],
    )
    counts_df = make_df(
        spark, BRONZE_PLAYER_COUNTS, [(30, "A", 9, at()), (20, "A", -1, at())]
    )
    assert collect_sorted_rows(
        build_daily_schedule(catalog_df, counts_df, 2).select(
            "day_no", "slot_no", "endpoint", "appid"
        )
    ) == [
        (1, 1, "players", 30),
        (1, 2, "players", 20),
        (2, 1, "players", 10),
        (3, 1, "achievements", 30),
        (3, 2, "achievements", 20),
        (4, 1, "achievements", 10),
    ]


def test_call_expires_from_quota_window_after_exactly_24_hours(spark, tmp_path):
    timestamps = [at(0.5), at(0.5), at(1.5, microseconds=-1), at(1.5)]
    data_dir = write_tables(
        tmp_path,
        {
            PLAYER_RESPONSES: [
                call(call_no, 10, ts, "{}") for call_no, ts in enumerate(timestamps)
            ]
        },
    )
    usage_df = call_quota_usage(spark, data_dir, daily_limit=2)
    assert collect_sorted_rows(usage_df) == [
        (1, at(0).date(), 2, 2, 0, 0),
        (1, at(1).date(), 2, 3, 1, 0),
    ]
